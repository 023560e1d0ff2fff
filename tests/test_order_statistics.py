"""Tests for ranks, quantiles, running sums and sampling against pure-Python reference results."""

import random
import time
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from daybook.operators.order_statistics import (
    SMALL_GROUP_THRESHOLD,
    compute_quantiles,
    compute_max_abs_running_sum,
    compute_median_and_mad,
    with_rank,
)
from daybook.operators.sampling import sample_per_group
from daybook.reports.feeds import batch_inspection_sample
from daybook.schemas import BOOKINGS, LONG, build_schema
from daybook.sources.datasets import create_dataframe
from tests.awkward_data import awkward_tables
from tests.support import (
    to_multiset,
    make_booking,
    create_input_df,
    settings,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def groups():
    """Return groups of varying size with ties, negatives, and values in one bucket or thousands."""
    rng = random.Random(2)
    spreads = [1, 3, 150, 10_000, 10**15]
    sizes = [*range(1, 41), 500, 501, 2000, 3000, 3001]
    return {
        size: [rng.randint(-spreads[size % 5], spreads[size % 5]) for _ in range(size)]
        for size in sizes
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    pairs = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    return create_dataframe(spark, pairs, build_schema(key=LONG, value=LONG))


def test_quantiles_match_reference(rows, groups):
    actual_df = compute_quantiles(
        rows.groupBy("key", "value").count(), ["key"], parts=5
    )
    assert values(actual_df, "key", "value") == [
        (key, sorted(group_values)[ceil(quintile * len(group_values) / 5) - 1])
        for key, group_values in groups.items()
        for quintile in range(1, 5)
    ]


@pytest.mark.parametrize(
    "small_group", [20, 10_000], ids=["some groups are large", "all are small"]
)
def test_median_and_mad_match_reference(rows, groups, small_group):
    medians = {
        key: median_low(group_values)
        for key, group_values in groups.items()
        if len(group_values) >= 10
    }
    actual_df = compute_median_and_mad(
        rows, ["key"], min_rows=10, small_group=small_group
    )
    assert values(actual_df, "key", "median", "deviation") == [
        (key, median, median_low(abs(value - median) for value in groups[key]))
        for key, median in medians.items()
    ]


def test_filter_on_deviation_does_not_sort_once_per_value(spark):
    df = spark.range(SMALL_GROUP_THRESHOLD).selectExpr(
        "id DIV 1000000 AS key", f"id * 7919 % {SMALL_GROUP_THRESHOLD} AS value"
    )
    start_time = time.monotonic()
    actual = compute_median_and_mad(df, ["key"]).filter("deviation > 0").collect()
    assert actual == [(0, SMALL_GROUP_THRESHOLD // 2 - 1, SMALL_GROUP_THRESHOLD // 4)]
    # This normally takes about a second; sorting once per value would take several minutes.
    assert time.monotonic() - start_time < 30


def test_max_abs_running_sum_matches_reference(rows, groups):
    def compute_expected(group_values):
        weights = (
            count * (value % 3 - 1)
            for value, count in sorted(Counter(group_values).items())
        )
        return max(map(abs, accumulate(weights)))

    actual_df = compute_max_abs_running_sum(
        rows.withColumn("weight", F.expr("pmod(value, 3) - 1")), ["key"]
    )
    assert values(actual_df, "key", "swing") == [
        (key, compute_expected(group_values)) for key, group_values in groups.items()
    ]


def test_ranks_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_rank(spark.range(1000).repartition(5), [F.desc("id")])
    assert values(ranked_df, "rank", "id") == [
        (rank, 1000 - rank) for rank in range(1, 1001)
    ]


def test_inspection_sample_has_up_to_ten_input_rows_per_group(spark, awkward_dir):
    feed = awkward_tables()["booking_feed"]
    group_sizes = Counter(
        (row["date_str"], row["booking_type"])
        for row in feed
        if row["booking_type"] is not None
    )
    sample = batch_inspection_sample(spark, awkward_dir).toArrow()

    assert not to_multiset(sample.select(BOOKINGS.schema.names)) - to_multiset(feed)
    assert to_multiset(
        sample.select(["date_str", "booking_type", "group_rows", "sample_no"])
    ) == Counter(
        (*group, size, i + 1)
        for group, size in group_sizes.items()
        for i in range(min(size, 10))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, booking_feed=awkward_tables()["booking_feed"][::-1]
    )
    sample = to_multiset(batch_inspection_sample(spark, awkward_dir))
    assert to_multiset(batch_inspection_sample(spark, reversed_dir)) == sample
    assert to_multiset(batch_inspection_sample(spark, awkward_dir, seed=1)) != sample


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    ids = [0] * 6 + [1, 2, 3, None]
    num_batches = 2000
    sample_size = 3
    feed = [
        make_booking(booking_id=booking_id, date_str=str(batch))
        for batch in range(num_batches)
        for booking_id in ids
    ]
    sample_df = sample_per_group(
        create_input_df(spark, "booking_feed", feed), ["date_str"], sample_size, seed=0
    )
    samples_by_batch = defaultdict(list)
    for batch, booking_id in values(sample_df, "date_str", "booking_id"):
        samples_by_batch[batch].append(booking_id)

    sample_counts = Counter(
        booking_id
        for sampled_ids in samples_by_batch.values()
        for booking_id in sampled_ids
    )
    for booking_id, count in Counter(ids).items():
        assert sample_counts[booking_id] == pytest.approx(
            num_batches * sample_size * count / len(ids), rel=0.12
        )
    # Sampling without replacement picks three of the six duplicates with probability 6/10 * 5/9 * 4/8.
    assert list(samples_by_batch.values()).count([0, 0, 0]) == pytest.approx(
        num_batches / 6, rel=0.15
    )
