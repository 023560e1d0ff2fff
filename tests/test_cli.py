"""Tests for the command-line interface."""

from datetime import date

import pytest

from daybook.catalog import JOBS
from daybook.cli import main
from daybook.schemas import BOOKINGS, OPEN_END_DATE
from daybook.sources import tables
from tests.support import (
    make_booking,
    make_customer,
    write_landing_batch,
    values,
    write_tables,
)


@pytest.fixture
def daybook(spark, capsys):
    """Run a CLI command in the test Spark session, assert its exit status and return stdout plus stderr."""

    def run(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run


def test_adopt_existing_tables_and_reload_rejected_batch(
    daybook, spark, tmp_path, warehouse
):
    legacy_dir = write_tables(tmp_path / "earlier", stored_customers=[make_customer()])
    ledger_path = tmp_path / "processed.json"
    ledger_path.write_text('{"processed_dates": ["day1"]}')
    warehouse_args = ("--warehouse", warehouse.path)
    path_args = ("--landing", tmp_path, *warehouse_args)
    updated_customer = make_customer(valid_from=date(2025, 1, 1))
    write_landing_batch(tmp_path, "day1", [make_booking()], [make_customer()])
    write_landing_batch(tmp_path, "day2", [make_booking(amount=-1)], [updated_customer])
    write_landing_batch(tmp_path, "day3", [make_booking()], None)

    table_args = (
        "--fact",
        f"{legacy_dir}/stored_fact.parquet",
        "--history",
        f"{legacy_dir}/stored_customers.parquet",
    )
    daybook("adopt", *warehouse_args, *table_args, "--ledger", ledger_path)
    backlog = daybook("status", *path_args)
    assert (
        backlog.index("missing_pair")
        < backlog.index("|ready")
        < backlog.index("already_processed")
    )
    assert "amount has negative values" in daybook(
        "load", *path_args, "--key", BOOKINGS.key("day2"), status=1
    )

    write_landing_batch(tmp_path, "day2", [make_booking(amount=11)], [updated_customer])
    output = daybook("load", *path_args, "--reopen", status=1)
    assert "loaded day2" in output and "Missing paired file for day3" in output
    assert values(warehouse.history().read(), "valid_to") == [
        date(2025, 1, 1),
        OPEN_END_DATE,
    ]

    write_landing_batch(tmp_path, "day2", [make_booking(amount=12)], [updated_customer])
    daybook("reprocess", "day2", *path_args)
    daybook("show", "booking_fact", *warehouse_args, "--save", tmp_path / "export")
    assert values(spark.read.parquet(str(tmp_path / "export")), "total_amount_sum") == [
        2
    ]
    assert (
        daybook("unused", "booking_fact", *warehouse_args).split()
        == warehouse.fact().unused_folders()
        != []
    )


def test_run_job_by_name(daybook, awkward_dir, warehouse):
    assert [line.split()[0] for line in daybook("jobs").splitlines()] == list(JOBS)
    assert "only showing top 3 rows" in daybook(
        "run", "fact_rollup", "--data", awkward_dir, "--rows", 3
    )
    daybook(
        "run",
        "scd2_history_repair",
        "--data",
        awkward_dir,
        "--warehouse",
        warehouse.path,
    )
    assert warehouse.table("repaired_history").exists


def test_invalid_arguments_print_error_messages(daybook, awkward_dir, warehouse):
    warehouse_args = ("--warehouse", warehouse.path)
    assert "writes no tables" in daybook(
        "run", "fact_rollup", "--data", awkward_dir, *warehouse_args, status=1
    )
    assert "there is no table" in daybook("show", "mistyped", *warehouse_args, status=1)


def test_watch_withdraw_and_purge_commands(daybook, tmp_path, warehouse, monkeypatch):
    path_args = ("--landing", tmp_path, "--warehouse", warehouse.path)
    for batch, cust_id in (("2024-01-01", 1), ("2025-01-01", 2), ("2025-01-02", 3)):
        write_landing_batch(
            tmp_path,
            batch,
            [make_booking(customer_id=cust_id)],
            [make_customer(customer_id=cust_id)],
        )
    write_landing_batch(tmp_path, "2025-01-03", [], [make_customer(customer_id=4)])
    daybook("watch", *path_args)
    assert values(warehouse.table("outbox").read(), "rule") == [
        "custom_event",
        "job_failed",
    ]

    daybook("withdraw", "2025-01-02", *path_args)
    # Reset per-run state, since a real CLI purge would be a separate run.
    monkeypatch.delitem(tables._created_by_current_run, warehouse.history().path)
    assert (
        daybook("purge", "2024-06-01", *path_args).split()
        == warehouse.history().unused_folders()
        != []
    )
    assert daybook("load", *path_args) == "" and values(
        warehouse.history().read(), "customer_id"
    ) == [2]


@pytest.mark.parametrize(
    "job",
    ["scd2_close_and_open_merge", "scd2_merge_metrics", "reprocess_resent_batches"],
)
def test_merge_jobs_are_idempotent(daybook, awkward_dir, warehouse, job):
    daybook("run", job, "--data", awkward_dir, "--warehouse", warehouse.path)
    version = warehouse.history().version
    daybook("run", job, "--data", awkward_dir, "--warehouse", warehouse.path)
    assert warehouse.history().version == version > 1


def test_unchanged_rejected_batch_can_be_retried_with_different_options(
    daybook, tmp_path, warehouse
):
    path_args = ("--landing", tmp_path, "--warehouse", warehouse.path)
    write_landing_batch(
        tmp_path,
        "day",
        [make_booking(), make_booking(booking_id=2, amount=-1)],
        [make_customer()],
    )
    daybook("load", *path_args, status=1)
    assert "loaded day" in daybook("load", *path_args, "--quarantine", "--retry")
