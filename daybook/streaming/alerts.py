"""Event bus streams that route notifications and sessionize repeated alerts into bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.json_documents import get_json_field, parse_json_once
from daybook.operators.alerts import ALERT_SOURCE, EVENT_WEEK
from daybook.plans.events import get_outbox, enqueue_notifications
from daybook.schemas import LONG, TEXT, TIMESTAMP, build_schema
from daybook.sources.datasets import stream_table
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse
from daybook.streaming.deliveries import (
    StagedMicroBatch,
    run_until_caught_up,
    run_with_state_table,
)

# An inactivity gap longer than this ends a burst.
_SESSION_GAP = "INTERVAL 30 MINUTES"
_ALERT_KEY = ["job_name", "detail_type"]
_BURST_COLUMNS = [*_ALERT_KEY, "first_at", "last_at"]
# Alert counts are stored per batch so that bursts can be merged without double-counting a batch.
_BURST_PART_SCHEMA = build_schema(
    job_name=TEXT,
    detail_type=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    date_str=TEXT,
    alerts=LONG,
)
_BURST_PART_WEEK = EVENT_WEEK.replace("event_time", "first_at")


def stream_alert_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue each failed run and alert from the event bus exactly once, and return the outbox."""
    bus_events = stream_table(spark, data_dir, "bus_events")
    warehouse = Warehouse.at(spark, output_dir)
    outbox = get_outbox(bus_events, warehouse)
    run_until_caught_up(
        bus_events,
        warehouse.checkpoint("alert_routing"),
        lambda micro_batch: enqueue_notifications(micro_batch.rows, outbox),
    )
    return outbox.read()


def job_alerts(bus_events: DataFrame) -> DataFrame:
    """Return the deduplicated alerts raised by jobs, excluding those without a job name."""
    detail_columns = [
        get_json_field("detail", name) for name in ("job_name", "date_str")
    ]
    return (
        bus_events.filter(F.col("source") == ALERT_SOURCE)
        .withColumn("detail", parse_json_once("detail"))
        .select("event_id", "event_time", "detail_type", *detail_columns)
        .filter("job_name IS NOT NULL")
        .distinct()
    )


def merge_burst_parts(parts_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge burst parts that share ``group_keys`` and are within the session gap of each other.

    Parts starting in the same 30-minute bucket always belong to the same burst. The gap detection
    window therefore processes one row per bucket, regardless of how many alerts a job raises.
    """
    bucket_expr = f"(first_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {_SESSION_GAP}"
    bucketed_df = parts_df.withColumn("slot", F.expr(bucket_expr))

    ordered_window = Window.partitionBy(*group_keys).orderBy("slot")
    previous_end = F.max("last_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy(*group_keys, "burst_no")
    bounds_df = (
        bucketed_df.groupBy(*group_keys, "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "after_gap", F.col("first_at") > previous_end + F.expr(_SESSION_GAP)
        )
        .withColumn("burst_no", F.count_if("after_gap").over(ordered_window))
        .withColumns(
            {
                "first_at": F.min("first_at").over(burst_window),
                "last_at": F.max("last_at").over(burst_window),
            }
        )
    )
    return (
        bucketed_df.groupBy(*group_keys, "slot", "date_str")
        .agg(F.sum("alerts").alias("alerts"))
        .join(bounds_df, [*group_keys, "slot"])
        .groupBy(*_BURST_COLUMNS, "date_str")
        .agg(F.sum("alerts").alias("alerts"))
    )


def merge_new_alerts(parts_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Merge new alerts into each week's burst parts, extending, combining or creating bursts."""
    new_parts_df = alerts_df.selectExpr(
        *_ALERT_KEY,
        "event_time AS first_at",
        "event_time AS last_at",
        "date_str",
        "1L AS alerts",
    )
    parts_df, new_parts_df = (
        df.withColumn("week", F.expr(_BURST_PART_WEEK))
        for df in (parts_df, new_parts_df)
    )
    group_keys = [*_ALERT_KEY, "week"]
    time_ranges_df = new_parts_df.groupBy(group_keys).agg(
        F.expr(f"min(first_at) - {_SESSION_GAP} AS since"),
        F.expr(f"max(last_at) + {_SESSION_GAP} AS until"),
    )
    stored_df = parts_df.join(time_ranges_df, group_keys, "left")
    overlaps = "(last_at >= since AND first_at <= until) IS TRUE"
    overlapping_df = stored_df.filter(overlaps).select(parts_df.columns)
    unaffected_df = stored_df.filter(f"NOT ({overlaps})").select(
        _BURST_PART_SCHEMA.names
    )
    return merge_burst_parts(
        overlapping_df.unionByName(new_parts_df), group_keys
    ).unionByName(unaffected_df)


def track_bursts(bus_events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the warehouse's alert bursts from a stream of bus events and return them.

    Bursts are partitioned by week, and each micro-batch rewrites only the weeks that have new alerts.
    A burst that crosses a week boundary is stored as two parts, which are merged on read.
    """
    parts_table = warehouse.table(
        "burst_parts", schema=_BURST_PART_SCHEMA, partition_by=_BURST_PART_WEEK
    )

    def process_micro_batch(micro_batch: StagedMicroBatch) -> None:
        if micro_batch.is_in(parts_table):
            return
        new_df = materialize(
            micro_batch.rows.join(micro_batch.earlier(), "event_id", "left_anti")
        )
        if weeks := [
            week for (week,) in new_df.select(F.expr(EVENT_WEEK)).distinct().collect()
        ]:
            parts_table.write(
                merge_new_alerts(parts_table.read(weeks), new_df),
                replace=weeks,
                notes=micro_batch.receipt,
            )

    run_with_state_table(
        bus_events,
        warehouse,
        "alert_bursts",
        process_micro_batch,
        job_alerts,
        partition_by=EVENT_WEEK,
    )
    grouped_bursts = merge_burst_parts(parts_table.read(), _ALERT_KEY).groupBy(
        _BURST_COLUMNS
    )
    return grouped_bursts.agg(
        F.sum("alerts").alias("alerts"), F.count("date_str").alias("batches")
    )


def stream_alert_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize alerts by job and type, returning one row per burst. A gap over 30 minutes ends a burst."""
    return track_bursts(
        stream_table(spark, data_dir, "bus_events"), Warehouse.at(spark, output_dir)
    )
