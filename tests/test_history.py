"""Tests for the SCD2 customer history: merges against a sequential reference, conflicts, metrics and repair."""

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from daybook.errors import AmbiguousMergeError
from daybook.operators import intervals
from daybook.operators.alerts import MERGE_FAILURE, ROW_COUNT_ANOMALY
from daybook.operators.scd2 import CLOSE_ONLY, TRACKED_COLUMNS, MergeRule, merge_history
from daybook.plans.history import merge_unless_ambiguous
from daybook.plans.table_updates import stage_merge, record_merge_metrics, write_merge
from daybook.schemas import HISTORY_SCHEMA, OPEN_END_DATE
from daybook.sources.datasets import read_table
from daybook.sources.warehouse import CLOSED
from tests.support import (
    to_multiset,
    make_booking,
    make_customer,
    create_input_df,
    values,
)


def reference_merge_batch(history, batch, rule):
    """Merge one batch into a list of history rows in place, following the SCD2 merge specification."""

    def has_changed(old, new):
        return old != new and (rule.null_safe or None not in (old, new))

    for update in batch:
        matched_rows = [
            row
            for row in history
            if row["customer_id"] == update["customer_id"] is not None
        ]
        open_before = [row for row in matched_rows if row["valid_to"] == OPEN_END_DATE]
        for row in open_before:
            if any(
                has_changed(row[column], update[column]) for column in TRACKED_COLUMNS
            ):
                row["valid_to"] = update["valid_from"]
        open_after = [row for row in open_before if row["valid_to"] == OPEN_END_DATE]
        if not (open_after if rule.reopen else open_before):
            history.append({**update, "valid_to": OPEN_END_DATE})


def make_random_customer(rng, **fixed_fields):
    return make_customer(
        customer_name=rng.choice(["Ada"] * 9 + ["ada"]),
        customer_address=rng.choice(["Pier"] * 9 + ["Pier "]),
        phone_number=rng.choice(["1", "1", "2", None]),
        email=rng.choice(["a"] * 9 + ["b", None]),
        valid_from=rng.choice(
            [date(2024, 1, 1)] * 9 + [date(2023, 1, 1), date(2025, 1, 1), OPEN_END_DATE]
        ),
        valid_to=rng.choice([OPEN_END_DATE, OPEN_END_DATE, date(2024, 6, 1)]),
        **fixed_fields,
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("reopen", [False, True])
def test_single_pass_merge_matches_sequential_merges(spark, reopen, null_safe):
    rng = random.Random(1)
    rule = MergeRule(reopen, null_safe)
    ids = [*range(300), None, None]
    history = [
        make_random_customer(rng, customer_id=rng.choice(ids)) for _ in range(500)
    ]
    batches = [
        [
            make_random_customer(rng, customer_id=cust_id, date_str=str(day))
            for cust_id in rng.sample(ids, 180)
        ]
        for day in range(8)
    ]
    updates_df = create_input_df(
        spark, "customer_feed", [row for batch in reversed(batches) for row in batch]
    )
    merged_df = merge_history(
        create_input_df(spark, "stored_customers", history), updates_df, rule
    )

    for batch in batches:
        reference_merge_batch(history, batch, rule)
    assert to_multiset(merged_df) == to_multiset(
        {name: row[name] for name in HISTORY_SCHEMA.names} for row in history
    )


def test_merge_does_not_rewrite_closed_partition_files(spark, warehouse):
    closed = make_customer(valid_to=date(2024, 2, 1))
    current = make_customer(valid_from=date(2024, 2, 1))
    history = warehouse.history().write(
        create_input_df(spark, "stored_customers", [closed, current])
    )
    files_before = set(history.read([CLOSED]).inputFiles())
    write_merge(
        history,
        create_input_df(
            spark, "customer_feed", [make_customer(valid_from=date(2025, 1, 1))]
        ),
        CLOSE_ONLY,
    )

    assert files_before < set(history.read([CLOSED]).inputFiles())
    assert values(history.read(), "valid_to") == [date(2024, 2, 1), date(2025, 1, 1)]


def test_ambiguous_batch_alerts_and_leaves_history_unchanged(spark, warehouse):
    warehouse.history().write(
        create_input_df(spark, "stored_customers", [make_customer()])
    )
    valid_batch = [make_customer(customer_id=2, date_str="a")]
    ambiguous_batch = [make_customer(date_str="b")] * 2
    with pytest.raises(AmbiguousMergeError):
        merge_unless_ambiguous(
            warehouse,
            create_input_df(spark, "customer_feed", valid_batch + ambiguous_batch),
        )
    assert values(warehouse.alerts().read(), "date_str", "detail_type") == [
        ("b", MERGE_FAILURE)
    ]
    assert values(warehouse.history().read(), "customer_id") == [1]

    merge_unless_ambiguous(
        warehouse, create_input_df(spark, "customer_feed", valid_batch)
    )
    assert values(warehouse.history().read(), "customer_id") == [1, 2]


def test_row_count_growth_above_batch_size_alerts_without_failing(spark, warehouse):
    history = warehouse.history()
    updates_df = create_input_df(
        spark, "customer_feed", [make_customer(), make_customer(customer_id=2)]
    )
    staged_merge = stage_merge(history, updates_df, CLOSE_ONLY)
    metrics_df = record_merge_metrics(
        warehouse, history.read(), updates_df.limit(1), staged_merge, "merge"
    )

    assert values(metrics_df, "anomaly") == [True]
    (alert,) = warehouse.alerts().read().collect()
    assert alert.detail_type == ROW_COUNT_ANOMALY
    assert json.loads(alert.detail) == {
        "job_name": "merge",
        "date_str": "2025-03-01",
        "row_count_before": 0,
        "row_count_after": 2,
        "expected_max": 1,
    }


def test_as_of_join_finds_effective_version_in_long_histories_with_wide_date_ranges(
    spark,
):
    rng = random.Random(6)

    def random_date():
        return date(rng.choice([1900, 2020, 2024, 2999]), 1, 1) + timedelta(
            rng.randrange(150)
        )

    def random_version(cust_id):
        start = random_date()
        end = rng.choice(
            [start + timedelta(rng.randrange(-2, 9))] * 18
            + [random_date(), date(9999, 12, 30)]
        )
        return cust_id, start, end, rng.choice("ab")

    versions = [
        random_version(cust_id)
        for cust_id in [1] * 400 + [2] * 60 + [3] * 10 + [None] * 50
    ]
    days = [
        None,
        date(1, 1, 1),
        date(2022, 6, 1),
        OPEN_END_DATE,
        *(random_date() for _ in range(300)),
    ]
    lookup_keys = [(cust_id, day) for cust_id in (1, 2, 3, 4, None) for day in days]

    def get_effective_version(cust_id, day):
        matches = [
            v[1:]
            for v in versions
            if cust_id and day and v[0] == cust_id and v[1] <= day < v[2]
        ]
        return max(matches, default=(None, None, None))

    history = [
        make_customer(customer_id=cust_id, valid_from=start, valid_to=end, email=email)
        for cust_id, start, end, email in versions
    ]
    bookings_df = create_input_df(
        spark,
        "booking_feed",
        [
            make_booking(customer_id=cust_id, booking_date=day)
            for cust_id, day in lookup_keys
        ],
    )
    joined_df = intervals.as_of_join(
        bookings_df,
        create_input_df(spark, "stored_customers", history),
        "booking_date",
        ["email"],
    )
    actual = to_multiset(
        joined_df.select(
            "customer_id", "booking_date", "valid_from", "valid_to", "email"
        )
    )
    assert actual == Counter(
        (*key, *get_effective_version(*key)) for key in lookup_keys
    )


def test_history_repair_passes_audit_and_is_idempotent(spark, awkward_dir):
    corrupt_df = read_table(spark, awkward_dir, "stored_customers")
    repaired_df = intervals.repair_history(corrupt_df)
    assert not all(values(intervals.audit_history(corrupt_df), "sound"))
    assert all(values(intervals.audit_history(repaired_df), "sound"))
    assert to_multiset(intervals.repair_history(repaired_df)) == to_multiset(
        repaired_df
    )
