"""Tests for batch rollback, inactive customer purges and booking recovery for late-arriving customers."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.errors import DaybookError
from daybook.plans.daily_load import DailyLoad
from daybook.plans.facts import fact_aggregate, fact_late_customer_recovery
from daybook.plans.retention import (
    customer_retention_purge,
    get_erasures_table,
    purge_inactive_customers,
)
from daybook.plans.rollback import roll_back_batch
from daybook.schemas import CUSTOMERS
from daybook.sources.landing import LandingFolder
from daybook.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_booking,
    make_customer,
    write_landing_batch,
    stopped_before_commit_to,
    values,
    write_tables,
)

EXISTING_FACT_ROW = {
    "booking_type": "Hotel",
    "customer_id": 1,
    "total_amount_sum": 7,
    "total_quantity_sum": 7,
}


@pytest.fixture
def loaded(spark, tmp_path):
    """Load batches, grouped by run, into a new warehouse. Every batch updates the same customer."""
    for month, batch in enumerate("abc", 1):
        bookings = [make_booking(), make_booking(booking_id=2, booking_type="Car")]
        write_landing_batch(
            tmp_path,
            batch,
            bookings,
            [
                make_customer(valid_from=date(2025, month, 1)),
                make_customer(customer_id=None),
            ],
        )
    legacy_dir = write_tables(
        tmp_path / "earlier",
        stored_customers=[make_customer()],
        stored_fact=[EXISTING_FACT_ROW | {"date_str": "b"}],
    )

    def load(*runs, adopt=True):
        warehouse = Warehouse.at(spark, None)
        job = DailyLoad(
            LandingFolder(spark, str(tmp_path)),
            warehouse.adopt_tables(legacy_dir) if adopt else warehouse,
        )
        for batches in runs:
            job.load(dict.fromkeys(batches, True))
        return job

    return load


def get_warehouse_state(job):
    return (
        to_multiset(job.warehouse.fact().read()),
        to_multiset(job.warehouse.history().read()),
        job.warehouse.ledger().batches,
    )


def test_rollback_matches_loading_remaining_batches_despite_interruptions(loaded):
    job = loaded()
    with stopped_before_commit_to("customer_history"):
        job.load({"a": True, "b": True})
    job.load({"a": True, "b": True})
    job.load({"c": True})
    for failure_point in ("customer_history", "ledger"):
        with stopped_before_commit_to(failure_point):
            roll_back_batch(job, "b")
    roll_back_batch(job, "b")
    version = job.warehouse.history().version
    roll_back_batch(job, "b")
    assert job.catch_up().accepted == [] and job.warehouse.history().version == version
    assert get_warehouse_state(job) == get_warehouse_state(loaded("ac"))


def test_rollback_of_first_batch_and_only_remaining_batch(loaded):
    job = loaded("a", "b", adopt=False)
    roll_back_batch(job, "a")
    assert get_warehouse_state(job) == get_warehouse_state(loaded("b", adopt=False))
    roll_back_batch(job, "b")
    assert get_warehouse_state(job) == ({}, {}, [])


def test_rollback_fails_without_changes_when_exact_replay_is_impossible(
    loaded, tmp_path
):
    job = loaded("abc")
    state_before = get_warehouse_state(job)
    write_landing_batch(tmp_path, "c", None, [make_customer()])
    with pytest.raises(DaybookError, match="was replaced"):
        roll_back_batch(job, "b")
    (tmp_path / CUSTOMERS.key("c")).unlink()
    with pytest.raises(DaybookError, match="is gone"):
        roll_back_batch(job, "b")
    assert get_warehouse_state(job) == state_before

    purge_inactive_customers(job.warehouse, date(2025, 1, 1))
    with pytest.raises(DaybookError, match="purged"):
        roll_back_batch(job, "c")


def test_purge_erases_customer_data_from_all_files_and_records_ids(
    spark, tmp_path, warehouse
):
    inactive = [
        make_customer(customer_id=cust_id, customer_name="Lapsed")
        for cust_id in (5, 5, 6, None)
    ]
    retained = [make_customer(customer_id=cust_id) for cust_id in (1, 2, 3)]
    retained += [
        make_customer(customer_id=cust_id, valid_from=date(2025, 2, 1))
        for cust_id in (3, None)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stored_customers=inactive + retained,
        stored_fact=[EXISTING_FACT_ROW | {"date_str": "20250201"}],
        booking_feed=[
            make_booking(customer_id=2, date_str="2024-02-30"),
            make_booking(customer_id=5, date_str="20250131"),
        ],
        customer_feed=[make_customer(customer_id=None)],
    )
    history = warehouse.adopt_tables(data_dir).history()
    history.overwrite(history.read())
    with stopped_before_commit_to("customer_history"):
        customer_retention_purge(spark, data_dir, warehouse.path)
    assert warehouse.history().read().count() == 9

    for _ in range(2):
        assert values(
            customer_retention_purge(spark, data_dir, warehouse.path), "customer_id"
        ) == [None, 1, 2, 3, 3]
    assert values(
        get_erasures_table(warehouse).read(), "customer_id", "erased_rows"
    ) == [(None, 1), (5, 2), (6, 1)]
    files = Path(warehouse.history().path).rglob("*.parquet")
    assert {
        name.as_py() for file in files for name in pq.read_table(file)["customer_name"]
    } == {"Ada Quill"}
    assert warehouse.fact().version == 1


def test_late_customer_recovery_updates_fact_and_keeps_unmatched_bookings_pending(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        booking_feed=[
            make_booking(booking_id=i, customer_id=i, date_str="a") for i in (1, 2, 3)
        ],
        customer_feed=[
            make_customer(customer_id=1, date_str="a"),
            make_customer(customer_id=2, date_str="b"),
        ],
    )
    fact_late_customer_recovery(spark, data_dir, warehouse.path)
    assert to_multiset(warehouse.fact().read()) == {("Hotel", 2, "a", 90, 1): 1}
    assert to_multiset(warehouse.table("waiting_bookings").read()) == to_multiset(
        [make_booking(booking_id=3, customer_id=3, date_str="a")]
    )


def test_unmatched_customer_amounts_do_not_overflow_aggregation(spark, tmp_path):
    large_bookings = [
        make_booking(customer_id=2, amount=Decimal("9999999999999999.99"), discount=0)
    ] * 2
    data_dir = write_tables(
        tmp_path,
        booking_feed=[make_booking(), *large_bookings],
        customer_feed=[make_customer()],
    )
    assert to_multiset(fact_aggregate(spark, data_dir)) == {
        ("Hotel", 1, "2025-03-01", 90, 1): 1
    }
