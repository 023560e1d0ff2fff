"""Jobs that merge, rebuild and repair the SCD Type 2 customer history, bypassing validation and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import AmbiguousMergeError
from daybook.operators import intervals
from daybook.operators.alerts import build_alert_events
from daybook.operators.scd2 import (
    CLOSE_AND_OPEN,
    CLOSE_ONLY,
    TRACKED_COLUMNS,
    MergeRule,
    find_merge_conflicts,
    filter_mergeable_rows,
)
from daybook.plans.merge_order import get_merge_order
from daybook.plans.table_updates import stage_merge, record_merge_metrics, write_merge
from daybook.schemas import HISTORY_SCHEMA
from daybook.sources.datasets import list_batches, read_table
from daybook.sources.scratch import materialize
from daybook.sources.tables import Table
from daybook.sources.warehouse import OPEN, Warehouse

JOB_NAME = "history_merge"
_MERGED_BATCHES_KEY = "merged_batches"


def _get_unmerged_batches(
    history: Table, customers: DataFrame
) -> tuple[DataFrame, dict]:
    """Return rows from unmerged batches and the metadata marking them as merged (empty if there are none)."""
    merged = [
        *history.notes.get(_MERGED_BATCHES_KEY, []),
        *(entry.batch for entry in get_merge_order(history)),
    ]
    unmerged_rows = customers.filter(~F.col("date_str").isin(merged))
    batches = list_batches(unmerged_rows)
    return unmerged_rows, {_MERGED_BATCHES_KEY: [*merged, *batches]} if batches else {}


def _merge_feed(
    spark: SparkSession, data_dir: str, rule: MergeRule, output_dir: str | None
) -> DataFrame:
    history = Warehouse.at(spark, output_dir).adopt_tables(data_dir).history()
    customers, metadata = _get_unmerged_batches(
        history, read_table(spark, data_dir, "customer_feed")
    )
    if metadata:
        write_merge(history, filter_mergeable_rows(customers), rule, metadata)
    return history.read()


def scd2_close_only_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all customer batches using the daily load's merge rule, and return the history.

    A change closes the open row. The next batch containing the customer inserts the new version.
    """
    return _merge_feed(spark, data_dir, CLOSE_ONLY, output_dir)


def scd2_close_and_open_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all customer batches, inserting a new version immediately on change, and return the history."""
    return _merge_feed(spark, data_dir, CLOSE_AND_OPEN, output_dir)


def scd2_null_safe_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge like ``scd2_close_and_open_merge``, but also detect changes to or from null."""
    return _merge_feed(
        spark, data_dir, MergeRule(reopen=True, null_safe=True), output_dir
    )


def scd2_merge_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge like ``scd2_close_only_merge`` and return the row counts before and after each batch.

    A batch that adds more rows than it contains triggers an alert but doesn't fail the merge.
    """
    warehouse = Warehouse.at(spark, output_dir).adopt_tables(data_dir)
    history = warehouse.history()
    customers, metadata = _get_unmerged_batches(
        history, read_table(spark, data_dir, "customer_feed")
    )
    if metadata or not warehouse.merge_metrics().exists:
        staged = stage_merge(history, filter_mergeable_rows(customers), CLOSE_ONLY)
        record_merge_metrics(warehouse, history.read(), customers, staged, JOB_NAME)
        history.publish(staged, replace=[OPEN], notes=metadata)
    return warehouse.merge_metrics().read().drop("history_version")


def check_for_conflicts(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Run ``find_merge_conflicts`` against the warehouse's history and alert on each failed batch."""
    conflicts = materialize(
        find_merge_conflicts(warehouse.history().read([OPEN]), customers)
    )
    failures = conflicts.filter("status = 'failed'").selectExpr(
        "date_str",
        "detail_type",
        "'Several incoming rows match the open row of ' || ambiguous_customers || ' customers' AS error",
    )
    if not failures.isEmpty():
        warehouse.alerts().write(build_alert_events(failures, JOB_NAME))
    return conflicts


def merge_unless_ambiguous(
    warehouse: Warehouse, customers: DataFrame, rule: MergeRule = CLOSE_ONLY
) -> None:
    """Merge unvalidated batches. If any is ambiguous, alert and raise without modifying the history."""
    failed_batches = list_batches(
        check_for_conflicts(warehouse, customers).filter("status = 'failed'")
    )
    if failed_batches:
        raise AmbiguousMergeError(
            f"several incoming rows match one open row in {', '.join(failed_batches)}"
        )
    write_merge(warehouse.history(), filter_mergeable_rows(customers), rule)


def scd2_merge_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find batches that can't be merged into the stored history, and alert on each.

    Runs the same pre-write check as ``merge_unless_ambiguous`` without modifying the history.
    """
    warehouse = Warehouse.at(spark, output_dir).adopt_tables(data_dir)
    return check_for_conflicts(warehouse, read_table(spark, data_dir, "customer_feed"))


def rebuild_history(customers: DataFrame) -> DataFrame:
    """Rebuild the history from daily rows only, adding ``version`` and ``first_batch`` columns.

    Any change from the customer's previous row, including a change to null, starts a new version.
    """
    mergeable_rows = filter_mergeable_rows(customers.filter("customer_id IS NOT NULL"))
    versions = intervals.build_scd2_versions(
        mergeable_rows, "date_str", TRACKED_COLUMNS
    )
    return versions.selectExpr(
        *HISTORY_SCHEMA.names, "version", "date_str AS first_batch"
    )


def scd2_null_safe_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history from the daily files only, write it to ``rebuilt_history`` and return it."""
    rebuilt = rebuild_history(read_table(spark, data_dir, "customer_feed"))
    return (
        Warehouse.at(spark, output_dir)
        .table("rebuilt_history")
        .overwrite(rebuilt)
        .read()
    )


def scd2_history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the history so it passes the audit, write it to ``repaired_history`` and return it."""
    repaired = intervals.repair_history(read_table(spark, data_dir, "stored_customers"))
    return (
        Warehouse.at(spark, output_dir)
        .table("repaired_history")
        .overwrite(repaired)
        .read()
    )
