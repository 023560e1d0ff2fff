"""Purge customers from the history once they have been inactive for longer than the retention period."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.values import parse_batch_date
from daybook.operators.partitioning import skew_join
from daybook.schemas import DATE, INT, LONG, build_schema
from daybook.sources.datasets import read_feeds
from daybook.sources.scratch import interim_results, materialize
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse

ERASURES_SCHEMA = build_schema(
    customer_id=LONG, erased_rows=LONG, cutoff=DATE, history_version=INT
)


def get_erasures_table(warehouse: Warehouse) -> Table:
    """Return the audit table of IDs and row counts erased by each purge. It holds no personal details."""
    return warehouse.table(
        "erasures",
        schema=ERASURES_SCHEMA,
        partition_by="CAST(history_version AS STRING)",
    )


def find_inactive_customers(
    history: DataFrame, activity_dfs: Sequence[DataFrame], cutoff: date
) -> DataFrame:
    """Return ``customer_id`` and ``erased_rows`` for customers with no new version or activity since the cutoff.

    Each of ``activity_dfs`` needs ``customer_id`` and ``date_str``. A batch whose name isn't a valid date
    counts as recent. Rows with a null ID are evaluated individually; expired ones are counted under a null ID.
    """
    is_recent = F.coalesce(F.col("valid_from") >= cutoff, F.lit(False))
    candidates = (
        history.filter(F.col("customer_id").isNotNull() | ~is_recent)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("erased_rows"),
            F.bool_or(is_recent).alias("has_recent_row"),
        )
        .filter("NOT has_recent_row")
    )
    in_recent_batch = F.coalesce(parse_batch_date("date_str") >= cutoff, F.lit(True))
    recent_id_dfs = [
        df.filter(in_recent_batch).select("customer_id") for df in activity_dfs
    ]
    active_ids = reduce(lambda acc, df: acc.union(df), recent_id_dfs).distinct()
    return candidates.join(active_ids, "customer_id", "left_anti").select(
        "customer_id", "erased_rows"
    )


def purge_inactive_customers(
    warehouse: Warehouse, cutoff: date, feeds: Sequence[DataFrame] = ()
) -> list[str]:
    """Purge inactive customers, based on activity in the fact table and ``feeds``, and record their IDs.

    The history is rewritten and published atomically, so a failed purge leaves it unchanged. Afterwards the
    table references none of its previous files, and earlier batches can no longer be rolled back.

    Obsolete versions written by this run are deleted. Directories from earlier runs are returned instead: the
    library never deletes another run's output, so erasure is complete only once an operator removes them.
    """
    history = warehouse.history()
    history_df = history.read()
    next_version = history.version + 1
    with interim_results():
        inactive_df = materialize(
            find_inactive_customers(
                history_df, [warehouse.fact().read(), *feeds], cutoff
            )
        )
        if not inactive_df.isEmpty():
            audit_df = inactive_df.withColumns(
                {"cutoff": F.lit(cutoff), "history_version": F.lit(next_version)}
            )
            get_erasures_table(warehouse).write(audit_df, replace=[str(next_version)])
            keyed_or_recent_df = history_df.filter(
                F.col("customer_id").isNotNull() | (F.col("valid_from") >= cutoff)
            )
            history.overwrite(
                skew_join(keyed_or_recent_df, inactive_df, ["customer_id"], "left_anti")
            )
            history.remove_own_leftovers()
    return history.unused_folders()


def customer_retention_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Purge customers with no activity since the cutoff and return the remaining history."""
    warehouse = Warehouse.at(spark, output_dir).adopt_tables(data_dir)
    purge_inactive_customers(warehouse, cutoff, read_feeds(spark, data_dir))
    return warehouse.history().read()
