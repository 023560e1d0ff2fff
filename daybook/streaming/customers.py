"""Maintain an SCD Type 2 customer history from batches that may arrive out of order.

The history, its initial snapshot and the micro-batch journal are all bucketed by a hash of the
customer id. Each micro-batch reads and rewrites only the buckets that contain its customers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.partitioning import skew_join
from daybook.operators.scd2 import (
    CLOSE_AND_OPEN,
    IS_OPEN,
    MergeRule,
    merge_history,
    filter_mergeable_rows,
)
from daybook.schemas import HISTORY_SCHEMA
from daybook.session import run_concurrently
from daybook.sources.datasets import read_table, stream_table
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import CLOSED, OPEN, Warehouse
from daybook.streaming.deliveries import StagedMicroBatch, run_with_state_table

NUM_BUCKETS = 16

# Rows with a null id never match, regardless of arrival order, so their bucket is append-only.
_ANONYMOUS = "anonymous"
_LATEST_BATCH_KEY = "newest_batch"


def maintain_history(
    customer_stream: DataFrame,
    initial_df: DataFrame,
    warehouse: Warehouse,
    rule: MergeRule = CLOSE_AND_OPEN,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Update the ``streamed_history`` table as if the batches had arrived in order, and return it.

    The table is initialized from ``initial_df``. Batches newer than all previous ones are merged directly.
    When a late batch arrives, its customers' histories are rebuilt from ``initial_df`` and the journal.
    ``buckets`` is fixed on the first run; allow one bucket per gigabyte of expected history.
    """
    buckets = warehouse.table("streamed_history_start").notes.get("buckets", buckets)
    bucket_expr = f"IF(customer_id IS NULL, '{_ANONYMOUS}', STRING(pmod(xxhash64(customer_id), {buckets})))"
    partition_expr = f"IF({IS_OPEN}, '{OPEN}-', '{CLOSED}-') || {bucket_expr}"
    initial_table = warehouse.table(
        "streamed_history_start", schema=HISTORY_SCHEMA, partition_by=bucket_expr
    )
    history_table = warehouse.table(
        "streamed_history", schema=HISTORY_SCHEMA, partition_by=partition_expr
    )

    def rebalance_by_bucket(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("bucket", F.expr(bucket_expr))
            .hint("rebalance", "bucket")
            .drop("bucket")
        )

    for table in (initial_table, history_table):
        if not table.exists:
            table.write(rebalance_by_bucket(initial_df), notes={"buckets": buckets})

    def merge_batch(batch: StagedMicroBatch) -> None:
        if batch.is_in(history_table):
            return
        affected_buckets = [
            bucket for bucket in batch.partitions if bucket != _ANONYMOUS
        ]
        latest_date = history_table.notes.get(_LATEST_BATCH_KEY)
        min_date, max_date = batch.rows.agg(
            F.min("date_str"), F.max("date_str")
        ).first()
        overwrite_partitions = [f"{OPEN}-{bucket}" for bucket in affected_buckets]
        if latest_date is None or min_date > latest_date:
            merged_df = merge_history(
                history_table.read(overwrite_partitions),
                filter_mergeable_rows(batch.rows),
                rule,
            )
        else:
            overwrite_partitions += [
                f"{CLOSED}-{bucket}" for bucket in affected_buckets
            ]
            merged_df = _merge_late_rows(
                history_table.read(overwrite_partitions),
                initial_table.read(affected_buckets),
                batch.journal.read(affected_buckets),
                batch.rows,
                rule,
            )
        history_table.write(
            rebalance_by_bucket(merged_df),
            overwrite_partitions,
            {**batch.receipt, _LATEST_BATCH_KEY: max(latest_date or "", max_date)},
        )

    run_with_state_table(
        customer_stream,
        warehouse,
        "streamed_history",
        merge_batch,
        rebalance_by_bucket,
        bucket_expr,
        scattered=True,
    )
    return history_table.read()


def _merge_late_rows(
    history_df: DataFrame,
    initial_df: DataFrame,
    journal_df: DataFrame,
    late_df: DataFrame,
    rule: MergeRule,
) -> DataFrame:
    """Return the given history buckets, rebuilding the history of each customer with late-arriving rows."""
    affected_ids_df = materialize(late_df.select("customer_id").distinct())

    def filter_affected(df: DataFrame) -> DataFrame:
        return materialize(skew_join(df, affected_ids_df, ["customer_id"], "left_semi"))

    initial_df, journal_df = run_concurrently(
        history_df.sparkSession,
        partial(filter_affected, initial_df),
        partial(filter_affected, journal_df),
    )
    unaffected_df = skew_join(history_df, affected_ids_df, ["customer_id"], "left_anti")
    return unaffected_df.unionByName(
        merge_history(
            initial_df, filter_mergeable_rows(journal_df.unionByName(late_df)), rule
        )
    )


def stream_history_late_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge streamed customer batches into the stored history, regardless of arrival order."""
    return maintain_history(
        stream_table(spark, data_dir, "customer_feed", delivery_bytes=None),
        read_table(spark, data_dir, "stored_customers"),
        Warehouse.at(spark, output_dir),
        buckets=buckets,
    )
