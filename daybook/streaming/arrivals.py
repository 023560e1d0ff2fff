"""File arrival streams that pair daily files, trigger loads and ingest records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook.operators.batches import (
    MISSING_PAIR,
    READY,
    parse_object_notifications,
    filter_daily_files,
    is_paired,
    pair_landed_files,
    filter_office_files,
    pair_files,
    paired_at,
)
from daybook.operators.csv_records import parse_feed_records
from daybook.operators.partitioning import ensure_min_parallelism
from daybook.plans.daily_load import DailyLoad
from daybook.plans.loads import build_incremental_load
from daybook.plans.merge_order import get_merge_order
from daybook.plans.table_updates import write_upsert
from daybook.schemas import FEEDS, TEXT, Feed, build_schema
from daybook.session import run_concurrently
from daybook.sources.datasets import list_batches, stream_table
from daybook.sources.scratch import materialize
from daybook.sources.tables import AppendOnlyTable
from daybook.sources.warehouse import Warehouse
from daybook.streaming.deliveries import (
    MicroBatch,
    run_until_caught_up,
    start,
    state_stores,
)


def track_pairs(
    objects_df: DataFrame, warehouse: Warehouse, state_partitions: int | None = None
) -> DataFrame:
    """Update the ``file_pairs`` table from a stream of object arrivals and return its rows.

    For each source prefix and batch, the table records when each file first arrived and when the pair
    was complete. Spark keeps that row in the state store, so files can be paired across restarts.
    ``state_partitions`` is fixed on the first run; allow one per million expected pairs. Each
    micro-batch rewrites only the date partitions it touches.
    """
    key_columns = ["prefix", "date_str"]
    pairs_df = pair_files(filter_daily_files(objects_df), key_columns).withColumns(
        {
            "ready_at": paired_at(),
            "status": F.when(is_paired(), READY).otherwise(MISSING_PAIR),
        }
    )
    table = warehouse.table(
        "file_pairs", schema=pairs_df.schema, partition_by="date_str"
    )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        updates_df = materialize(micro_batch.rows)
        write_upsert(table, updates_df, list_batches(updates_df), key_columns)

    with state_stores(warehouse.spark, state_partitions):
        query = start(
            pairs_df, warehouse.checkpoint("file_pairs"), process_micro_batch, "update"
        )
    query.awaitTermination()
    return table.read()


def stream_pair_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Consume object notifications and report when each file pair was complete, per prefix and batch."""
    notifications_df = stream_table(spark, data_dir, "arrival_events")
    return track_pairs(
        parse_object_notifications(notifications_df),
        Warehouse.at(spark, output_dir),
        state_partitions,
    )


def load_when_ready(
    objects_df: DataFrame, job: DailyLoad, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that runs the daily load once per batch, when both of its files have arrived.

    Batches are merged into the history in ready-time order, regardless of notification order. If a late
    event moves a batch ahead of batches that are already loaded, those are merged again after it.
    """

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        state_table = job.warehouse.table(f"{job.job_name}_offers")
        ready_rows = (
            micro_batch.rows.filter(is_paired())
            .select("date_str", paired_at())
            .collect()
        )
        ready_at = state_table.notes.get("ready_at", {}) | {
            batch: ts.isoformat() for batch, ts in ready_rows
        }
        micro_batch_ids = {
            batch: micro_batch.number for batch, _ in ready_rows
        } | state_table.notes.get("offered_in", {})
        if ready_at != state_table.notes.get("ready_at", {}):
            state_table.note(
                {
                    "ready_at": ready_at,
                    "offered_in": micro_batch_ids,
                    **micro_batch.receipt,
                }
            )
        # Only micro-batches that change a ready time write a commit marker. Those must be processed even on replay.
        if not micro_batch.is_in(state_table):
            return
        sort_keys = {batch: (ts, batch) for batch, ts in ready_at.items()}
        merged = {entry.batch for entry in get_merge_order(job.warehouse.history())}
        newly_ready = [
            batch
            for _, batch in sorted(sort_keys.values())
            if micro_batch_ids[batch] == micro_batch.number
        ]
        job.commit(
            job.admit(
                {batch: True for batch in newly_ready if batch not in merged},
                stamps=ready_at,
            ),
            sort_keys,
        )

    with state_stores(job.warehouse.spark):
        return start(
            pair_landed_files(objects_df),
            job.warehouse.checkpoint(job.job_name),
            process_micro_batch,
            "update",
            trigger_interval,
        )


def event_driven_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily load as a stream triggered by object notifications and return the customer history.

    All pending notifications are processed in one micro-batch, so out-of-order events need no extra merge.
    """
    job = build_incremental_load(spark, data_dir, output_dir)
    notifications_df = stream_table(
        spark, data_dir, "arrival_events", delivery_bytes=None
    )
    load_when_ready(
        parse_object_notifications(notifications_df), job
    ).awaitTermination()
    return job.warehouse.history().read()


def get_landing_table(warehouse: Warehouse, feed: Feed) -> AppendOnlyTable:
    """Return the landing table that ``ingest_files`` appends a feed's records to."""
    schema = StructType([*build_schema(object_key=TEXT), *feed.schema])
    return warehouse.journal(f"landed_{feed.name}", schema=schema)


def ingest_files(uploads_df: DataFrame, warehouse: Warehouse) -> None:
    """Parse each new office file in a stream and append its records to the feed's landing table exactly once."""

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        files_df = filter_office_files(ensure_min_parallelism(micro_batch.rows))

        def ingest_feed(feed: Feed) -> None:
            records_df = parse_feed_records(files_df, feed, ["object_key", "date_str"])
            micro_batch.append(get_landing_table(warehouse, feed), records_df)

        run_concurrently(
            warehouse.spark, *(partial(ingest_feed, feed) for feed in FEEDS)
        )

    run_until_caught_up(
        uploads_df, warehouse.checkpoint("csv_landing"), process_micro_batch
    )


def stream_csv_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest office CSV files as they arrive and summarize the landed records per feed and batch."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest_files(stream_table(spark, data_dir, "csv_uploads"), warehouse)
    bookings_df, customers_df = (
        get_landing_table(warehouse, feed).read().withColumn("kind", F.lit(feed.name))
        for feed in FEEDS
    )
    return (
        bookings_df.unionByName(customers_df, allowMissingColumns=True)
        .groupBy("kind", "date_str")
        .agg(
            F.count_distinct("object_key").alias("files"),
            F.count("*").alias("records"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("amount_sum"),
        )
    )
