"""Tests for tables, upserts, the processed-batch ledger and the shared scratch directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from daybook.errors import ConcurrentCommitError, DaybookError, SchemaMismatchError
from daybook.plans.table_updates import write_upsert
from daybook.sources.scratch import shared_root
from tests.support import create_input_df, values, write_tables

FACT_COLUMNS = ("date_str", "customer_id", "total_amount_sum")


def make_fact_rows(*rows):
    fixed_values = {"booking_type": "Hotel", "total_quantity_sum": 1}
    return [dict(zip(FACT_COLUMNS, row, strict=True)) | fixed_values for row in rows]


@pytest.fixture
def totals(spark):
    return lambda *rows: create_input_df(
        spark, "stored_fact", make_fact_rows(*rows)
    ).coalesce(1)


def test_upsert_is_idempotent_and_preserves_unmatched_rows(warehouse, totals):
    fact = warehouse.fact().write(totals(("a", 1, 10), ("b", 1, 20), ("b", 2, 30)))
    other_partition_files = fact.read(["a"]).inputFiles()
    for _ in range(2):
        write_upsert(fact, totals(("b", 1, None), ("b", 3, 40)), ["b"])
        assert values(fact.read(), *FACT_COLUMNS) == [
            ("a", 1, 10),
            ("b", 1, None),
            ("b", 2, 30),
            ("b", 3, 40),
        ]
    assert fact.read(["a"]).inputFiles() == other_partition_files
    assert "action" not in fact.read().columns


def test_upsert_rejects_duplicate_source_keys_and_leaves_table_unchanged(
    warehouse, totals
):
    fact = warehouse.fact().write(totals(("a", 1, 10)))
    with pytest.raises(Exception, match="key occurs twice"):
        write_upsert(fact, totals(("a", 2, 5), ("a", 2, 5)), ["a"])
    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [("a", 1, 10)]


def test_external_files_are_read_in_place_and_not_modified(warehouse, totals, tmp_path):
    external_path = write_tables(
        tmp_path / "earlier", stored_fact=make_fact_rows(("a", 1, 10), ("b", 1, 20))
    )
    original_contents = {
        path: path.read_bytes()
        for path in Path(external_path).rglob("*")
        if path.is_file()
    }
    fact = (
        warehouse.adopt_tables(external_path)
        .fact()
        .write(totals(("b", 2, 30)), replace=["b"])
    )

    assert values(
        warehouse.adopt_tables(external_path).fact().read(), *FACT_COLUMNS
    ) == [("a", 1, 10), ("b", 2, 30)]
    assert values(fact.read(["b"]), *FACT_COLUMNS) == [("b", 2, 30)]
    assert original_contents == {
        path: path.read_bytes()
        for path in Path(external_path).rglob("*")
        if path.is_file()
    }


def test_adopt_rejects_missing_path(warehouse, tmp_path):
    with pytest.raises(DaybookError, match="there is nothing at"):
        warehouse.fact().adopt(str(tmp_path / "mistyped"))
    assert not warehouse.fact().exists


def test_arbitrary_string_partition_values_round_trip(warehouse, totals):
    partitions = ["", " ", "50%25", "a/b=c", "{x}[y]*?", "01", "1"]
    fact = warehouse.fact().write(totals(*((value, 1, 1) for value in partitions)))
    assert [values(fact.read([value]), "date_str") for value in partitions] == [
        [value] for value in partitions
    ]


def test_stale_writer_raises_concurrent_commit_error(warehouse, totals):
    first_writer = warehouse.fact()
    stale_writer = warehouse.fact()
    first_writer.write(totals(("a", 1, 10)))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.write(totals(("a", 2, 20)))
    assert values(warehouse.fact().read(), *FACT_COLUMNS) == [("a", 1, 10)]


def test_write_rejects_missing_columns(warehouse, totals):
    with pytest.raises(SchemaMismatchError, match="customer_id"):
        warehouse.fact().write(totals(("a", 1, 10)).drop("customer_id"))


def test_unused_folders_lists_overwritten_and_uncommitted_directories(
    warehouse, totals
):
    fact = warehouse.fact()
    original = fact.draft(totals(("a", 1, 1), ("b", 1, 1)))
    uncommitted = fact.draft(totals(("c", 1, 1)))
    fact.publish(original).write(totals(("b", 2, 2)), replace=["b"])
    expected = [
        Path(fact.path, original.folders["b"]),
        Path(fact.path, uncommitted.folders["c"]).parent,
    ]
    assert fact.unused_folders() == sorted(map(str, expected))


def test_journal_prunes_files_by_batch(warehouse, totals):
    journal = (
        warehouse.journal("log")
        .write(totals(("a", 1, 1), ("b", 2, 2)))
        .write(totals(("c", 3, 3)))
    )
    batch_df = journal.read_alongside(totals(("b", 9, 9)))
    assert (
        values(batch_df, *FACT_COLUMNS) == [("b", 2, 2)]
        and len(batch_df.inputFiles()) == 1
    )
    assert values(warehouse.table("log").read(), "customer_id") == [1, 2, 3]
    assert warehouse.table("log").unused_folders() == []
    with pytest.raises(DaybookError, match="only be appended to"):
        journal.write(totals(), replace=["a"])


def test_ledger_preserves_existing_entries_and_deduplicates_new_batches(
    warehouse, tmp_path
):
    assert warehouse.ledger().batches == [] and warehouse.ledger().read().isEmpty()
    (tmp_path / "processed.json").write_text('{"processed_dates": ["b", "a", "b"]}')
    warehouse.ledger().adopt(str(tmp_path / "processed.json"))
    warehouse.ledger().record(["c", "a", "c"])
    warehouse.ledger().record(["c"])

    latest_file = max(Path(warehouse.path, "ledger").glob("*.json"))
    assert json.loads(latest_file.read_text()) == {
        "processed_dates": ["b", "a", "b", "c"]
    }
    assert warehouse.ledger().version == 2


def test_corrupt_ledger_raises_instead_of_reading_as_empty(warehouse):
    ledger_dir = Path(warehouse.path, "ledger")
    ledger_dir.mkdir(parents=True)
    # The JSON is intentionally truncated.
    (ledger_dir / "00000001.json").write_text('{"processed_dates": ["a"')
    with pytest.raises(DaybookError, match="00000001.json is not readable"):
        warehouse.ledger()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(DaybookError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session())
