"""Tests for the daily load of CSV files from a landing folder: table writes, batch rejection and recovery."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from json import loads

import pytest

from daybook.errors import BatchRefused, ConcurrentCommitError, LedgerNotUpdatedError
from daybook.operators import quality
from daybook.operators.alerts import (
    FILE_CHECK_FAILURE,
    JOB_STATE_CHANGE,
    LEDGER_FAILURE,
    MERGE_FAILURE,
    QUALITY_FAILURE,
    UPSERT_FAILURE,
)
from daybook.plans.daily_load import DailyLoad
from daybook.plans.events import enqueue_warehouse_events
from daybook.plans.loads import load_failure_outbox, load_from_files
from daybook.plans.loads_sql import FAILURE_NOTIFICATIONS
from daybook.plans.quarantine import QuarantiningSource
from daybook.plans.rollback import roll_back_batch
from daybook.plans.watching import get_load_attempts_table, load_changed_batches
from daybook.schemas import BOOKINGS, CUSTOMERS, OPEN_END_DATE
from daybook.sources.files import VersionedDocument
from daybook.sources.landing import LandingFolder
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_booking,
    make_customer,
    write_landing_batch,
    write_landing_file,
    stopped_before_commit_to,
    values,
    write_tables,
)

MONDAY = "2025-03-03"
TUESDAY = "2025-03-04"
WEDNESDAY = "2025-03-05"
ADDRESS_CHANGE_DATE = date(2025, 3, 4)
ADA = make_customer()
MOVED_ADA = make_customer(customer_address="9 Quay", valid_from=ADDRESS_CHANGE_DATE)
BEN = make_customer(customer_id=2, customer_name="Ben Reed")
VERSION_COLUMNS = ("customer_id", "valid_from", "valid_to")
FACT_COLUMNS = (
    "date_str",
    "customer_id",
    "booking_type",
    "total_amount_sum",
    "total_quantity_sum",
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def job(spark, landing, warehouse):
    return DailyLoad(LandingFolder(spark, str(landing)), warehouse)


@pytest.fixture
def job_that_knows_ada(job, tmp_path):
    job.warehouse.adopt_tables(
        write_tables(tmp_path / "earlier", stored_customers=[ADA])
    )
    return job


def get_alerts(job):
    return values(job.warehouse.alerts().read(), "date_str", "detail_type", "error")


def test_loads_three_daily_batches_into_empty_warehouse(job, landing, warehouse):
    monday_bookings = [
        make_booking(booking_id=1, quantity=2),
        make_booking(booking_id=2, booking_status="Cancelled", amount=5),
        make_booking(booking_id=3, discount=None),
        make_booking(booking_id=4, quantity=0),
        make_booking(booking_id=5, customer_id=2),
    ]
    write_landing_batch(landing, MONDAY, monday_bookings, [ADA])
    assert job.load_object(BOOKINGS.key(MONDAY)).accepted == [MONDAY]
    write_landing_batch(
        landing, TUESDAY, [make_booking(customer_id=2, discount=None)], [MOVED_ADA, BEN]
    )
    write_landing_batch(
        landing, WEDNESDAY, [make_booking(booking_type="Car", amount=1)], [MOVED_ADA]
    )
    assert job.catch_up().accepted == [TUESDAY, WEDNESDAY]

    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [
        (MONDAY, 1, "Hotel", 85, 4),
        (TUESDAY, 2, "Hotel", None, 1),
        (WEDNESDAY, 1, "Car", -9, 1),
    ]
    assert values(warehouse.history().read(), *VERSION_COLUMNS) == [
        (1, ADA["valid_from"], ADDRESS_CHANGE_DATE),
        (1, ADDRESS_CHANGE_DATE, OPEN_END_DATE),
        (2, BEN["valid_from"], OPEN_END_DATE),
    ]
    metric_columns = (
        "date_str",
        "row_count_before",
        "active_before",
        "row_count_after",
        "active_after",
    )
    metrics_df = warehouse.merge_metrics().read()
    assert values(metrics_df, *metric_columns) == [
        (TUESDAY, 1, 1, 2, 1),
        (WEDNESDAY, 2, 1, 3, 2),
    ]
    assert warehouse.ledger().batches == [MONDAY, TUESDAY, WEDNESDAY]
    assert get_alerts(job) == []


@pytest.mark.parametrize(
    ("customers", "ledger", "detail_type", "error"),
    [
        (None, [MONDAY], FILE_CHECK_FAILURE, f"Missing paired file for {MONDAY}"),
        ([], [MONDAY], LEDGER_FAILURE, f"File pair for {MONDAY} already processed"),
        ([], [], QUALITY_FAILURE, "Customer Data Check Failed: Size is 0"),
    ],
)
def test_rejected_batch_alerts_raises_and_writes_no_data(
    job, landing, customers, ledger, detail_type, error
):
    write_landing_batch(landing, MONDAY, [make_booking()], customers)
    job.warehouse.ledger().start_from(ledger)
    with pytest.raises(BatchRefused, match=error):
        job.load_object(BOOKINGS.key(MONDAY))

    (alert,) = job.warehouse.alerts().read().collect()
    assert (alert.detail_type, alert.error) == (detail_type, error)
    assert loads(alert.detail) == {
        "job_name": "daily_load",
        "date_str": MONDAY,
        "error": error,
    }
    assert not job.warehouse.fact().exists and not job.warehouse.history().exists
    assert job.warehouse.ledger().batches == ledger


@pytest.mark.parametrize("stop", ["booking_fact", "customer_history", "ledger"])
def test_restart_after_interruption_applies_batch_exactly_once(
    job_that_knows_ada, landing, warehouse, stop
):
    write_landing_batch(landing, TUESDAY, [make_booking()], [MOVED_ADA])
    with stopped_before_commit_to(stop):
        job_that_knows_ada.catch_up()
    job_that_knows_ada.catch_up()

    # Merging the same batch twice would have inserted a new open row for Ada.
    assert values(warehouse.history().read(), *VERSION_COLUMNS) == [
        (1, ADA["valid_from"], ADDRESS_CHANGE_DATE)
    ]
    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [
        (TUESDAY, 1, "Hotel", 90, 1)
    ]
    assert values(warehouse.merge_metrics().read(), "date_str") == [TUESDAY]
    assert warehouse.ledger().batches == [TUESDAY]


def test_snapshot_keeps_fact_consistent_with_history(job, landing, warehouse):
    def read_snapshot():
        fact, history = warehouse.snapshot()
        return values(fact.read(), "date_str"), values(history.read(), "customer_id")

    write_landing_batch(landing, MONDAY, [make_booking()], [ADA])
    with stopped_before_commit_to("customer_history"):
        job.catch_up()
    assert read_snapshot() == ([], [])
    job.catch_up()

    write_landing_batch(landing, TUESDAY, [make_booking(customer_id=2)], [BEN])
    for _ in range(2):
        with stopped_before_commit_to("customer_history"):
            job.catch_up()
    assert read_snapshot() == ([MONDAY], [1])
    with pytest.raises(ConcurrentCommitError):
        warehouse.snapshot().fact.note({})
    job.catch_up()

    with stopped_before_commit_to("customer_history"):
        roll_back_batch(job, TUESDAY)
    assert read_snapshot() == ([MONDAY, TUESDAY], [1, 2])
    roll_back_batch(job, TUESDAY)
    assert read_snapshot() == ([MONDAY], [1])


def test_reprocess_upserts_totals_and_removes_rejected_batch_from_ledger(
    job, landing, warehouse
):
    write_landing_batch(
        landing,
        MONDAY,
        [make_booking(), make_booking(booking_id=2, customer_id=2)],
        [ADA, BEN],
    )
    write_landing_batch(landing, TUESDAY, [make_booking()], [ADA])
    job.catch_up()
    write_landing_batch(landing, MONDAY, [make_booking(amount=Decimal("10.50"))], [ADA])
    write_landing_batch(landing, TUESDAY, [make_booking(amount=-1)], [ADA])
    job.reprocess([TUESDAY, MONDAY])
    versions = (
        warehouse.fact().version,
        warehouse.history().version,
        warehouse.ledger().version,
    )
    assert list(job.catch_up().refused) == [TUESDAY]

    assert values(
        warehouse.fact().read(), "date_str", "customer_id", "total_amount_sum"
    ) == [
        (MONDAY, 1, Decimal("0.50")),
        (MONDAY, 2, 90),
        (TUESDAY, 1, 90),
    ]
    assert warehouse.ledger().batches == [MONDAY]
    assert versions == (
        warehouse.fact().version,
        warehouse.history().version,
        warehouse.ledger().version,
    )


def test_failed_merge_alerts_and_leaves_tables_unchanged(
    job_that_knows_ada, landing, warehouse
):
    lenient_job = replace(
        job_that_knows_ada, quality_rules=[quality.has_rows(CUSTOMERS)]
    )
    write_landing_batch(landing, TUESDAY, [make_booking()], [ADA, MOVED_ADA])
    with pytest.raises(Exception, match="customer 1 occurs twice"):
        lenient_job.catch_up()

    ((batch, detail_type, error),) = get_alerts(lenient_job)
    assert (batch, detail_type) == (TUESDAY, MERGE_FAILURE) and "occurs twice" in error
    assert values(warehouse.history().read(), *VERSION_COLUMNS) == [
        (1, ADA["valid_from"], OPEN_END_DATE)
    ]
    assert warehouse.fact().read().isEmpty() and warehouse.ledger().batches == []


def test_lost_ledger_write_alerts_and_raises(job, monkeypatch):
    original_write = VersionedDocument.write

    def drop_ledger_writes(document, version, content):
        if "processed_dates" not in content:
            original_write(document, version, content)

    monkeypatch.setattr(VersionedDocument, "write", drop_ledger_writes)
    with pytest.raises(LedgerNotUpdatedError):
        job.record(job.warehouse.ledger(), [MONDAY])
    assert get_alerts(job) == [(MONDAY, LEDGER_FAILURE, "Failed to update checkpoint")]


def test_concurrent_load_of_same_batch_rejects_second_commit(
    job_that_knows_ada, landing, warehouse
):
    write_landing_batch(landing, TUESDAY, [make_booking()], [MOVED_ADA])
    stale_run = job_that_knows_ada.admit({TUESDAY: True})
    job_that_knows_ada.catch_up()
    with pytest.raises(ConcurrentCommitError):
        job_that_knows_ada.write_tables(stale_run)
    assert values(warehouse.history().read(), *VERSION_COLUMNS) == [
        (1, ADA["valid_from"], ADDRESS_CHANGE_DATE)
    ]
    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [
        (TUESDAY, 1, "Hotel", 90, 1)
    ]


def test_quarantines_invalid_rows_without_rejecting_batch(job, landing, warehouse):
    write_landing_batch(
        landing,
        MONDAY,
        [make_booking(), make_booking(booking_id=2, amount=-1)],
        [ADA, BEN, BEN],
    )
    assert replace(
        job, source=QuarantiningSource(job.source, warehouse)
    ).catch_up().accepted == [MONDAY]

    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [
        (MONDAY, 1, "Hotel", 90, 1)
    ]
    assert values(warehouse.table("set_aside_bookings").read(), "reasons") == [
        "negative:amount"
    ]
    assert (
        values(warehouse.table("set_aside_customers").read(), "reasons")
        == ["repeated:customer_id"] * 2
    )


def test_rejects_unreadable_batch_and_loads_others_in_single_pass(
    job, landing, warehouse, tmp_path
):
    for batch in (MONDAY, TUESDAY, WEDNESDAY):
        write_landing_batch(landing, batch, [make_booking()], [ADA])
    # Synthetic input: a spreadsheet delivered with a CSV file name.
    (landing / BOOKINGS.key(TUESDAY)).write_bytes(b"PK\x03\x04\xff\xfe")
    fact_df = load_from_files(
        job.source, write_tables(tmp_path / "earlier"), warehouse.path
    )

    assert (
        values(fact_df, "date_str") == warehouse.ledger().batches == [MONDAY, WEDNESDAY]
    )
    ((batch, detail_type, error),) = get_alerts(job)
    assert (batch, detail_type) == (TUESDAY, FILE_CHECK_FAILURE) and BOOKINGS.key(
        TUESDAY
    ) in error
    assert values(warehouse.merge_metrics().read(), "history_version") == [2, 2]


def test_failed_upsert_alerts_and_leaves_tables_unchanged(job, landing, warehouse):
    large_bookings = [
        make_booking(booking_id=i, amount=Decimal("9" * 16)) for i in (1, 2)
    ]
    write_landing_batch(landing, MONDAY, large_bookings, [ADA])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        job.catch_up()
    assert [alert[:2] for alert in get_alerts(job)] == [(MONDAY, UPSERT_FAILURE)]
    assert values(warehouse.failed_runs().read(), "date_str") == [MONDAY]
    assert not warehouse.fact().exists and not warehouse.history().exists


def test_unchanged_rejected_batch_is_retried_and_alerts_again_only_on_explicit_load(
    job, landing, monkeypatch
):
    write_landing_batch(landing, MONDAY, [make_booking(amount=-1)], [ADA])
    with stopped_before_commit_to("failed_runs"):
        job.catch_up()
    assert list(job.catch_up().refused) == [MONDAY]
    with monkeypatch.context() as patch:
        patch.delattr(LandingFolder, "records")
        assert job.catch_up().refused == {}
    assert len(get_alerts(job)) == job.warehouse.failed_runs().read().count() == 1

    with pytest.raises(BatchRefused):
        job.load_object(BOOKINGS.key(MONDAY))
    assert len(get_alerts(job)) == 2


def test_watch_loads_only_newly_complete_or_corrected_file_pairs(
    job, landing, warehouse, monkeypatch
):
    write_landing_batch(landing, MONDAY, [make_booking()], None)
    write_landing_batch(landing, TUESDAY, [make_booking(amount=-1)], [ADA])
    write_landing_batch(landing, WEDNESDAY, [make_booking()], None)
    write_landing_file(landing, CUSTOMERS.key(WEDNESDAY), "")
    assert list(load_changed_batches(job).refused) == [TUESDAY, WEDNESDAY]

    write_landing_batch(landing, MONDAY, None, [ADA])
    write_landing_batch(landing, TUESDAY, [make_booking(amount=30)], None)
    with stopped_before_commit_to("ledger"):
        load_changed_batches(job)
    assert (
        load_changed_batches(job).accepted
        == warehouse.ledger().batches
        == [MONDAY, TUESDAY]
    )
    write_landing_batch(landing, MONDAY, None, [ADA, BEN])
    load_changed_batches(job)
    monkeypatch.delattr(LandingFolder, "records")
    load_changed_batches(job)

    assert sorted(get_load_attempts_table(warehouse).read().collect()) == [
        (1, TUESDAY, 1, 1, "refused", None),
        (1, WEDNESDAY, 1, 0, "empty", None),
        (2, MONDAY, 1, 1, "loaded", 90),
        (2, TUESDAY, 1, 1, "loaded", 20),
        (3, MONDAY, 1, 2, "already_processed", None),
    ]
    assert [error for *_, error in get_alerts(job)] == [
        f"File pair for {MONDAY} already processed",
        "Booking Data Check Failed: amount has negative values",
        "Customer Data Check Failed: Size is 0",
    ]


def test_load_cleans_up_temporary_files(job, landing, tmp_path, monkeypatch):
    write_landing_batch(landing, MONDAY, [make_booking()], [ADA])
    monkeypatch.setattr("daybook.sources.scratch.shared_root", lambda _: str(tmp_path))
    assert job.catch_up().accepted == [MONDAY]
    assert list((tmp_path / "daybook" / "interim").iterdir()) == []


def test_each_failure_is_written_to_outbox_once_with_id_and_timestamp(
    spark, awkward_dir, warehouse
):
    with stopped_before_commit_to("outbox"):
        load_failure_outbox(spark, awkward_dir, warehouse.path)
    outbox_df = enqueue_warehouse_events(warehouse).read()
    row_count = assert_matches_sql(
        outbox_df.select("rule", "detail_type", "date_str"),
        awkward_dir,
        FAILURE_NOTIFICATIONS,
    )

    rows = outbox_df.collect()
    ended_at = {
        row.date_str: row.event_time
        for row in rows
        if row.detail_type == JOB_STATE_CHANGE
    }
    assert len({row.event_id for row in rows} - {None}) == row_count
    assert all(
        row.error and row.job_name and row.event_time <= ended_at[row.date_str]
        for row in rows
    )
    (unmerged_batch,) = (
        row.date_str for row in rows if row.detail_type == MERGE_FAILURE
    )
    assert (
        unmerged_batch not in warehouse.ledger().batches
        and warehouse.fact().read([unmerged_batch]).isEmpty()
    )

    warehouse.alerts().note({})
    assert to_multiset(enqueue_warehouse_events(warehouse).read()) == to_multiset(
        outbox_df
    )
