"""Event handling for the daily load: file arrival triggers and alert routing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.json_documents import (
    parse_json_once,
    extract_object_key_or_default,
)
from daybook.functions.object_keys import parse_batch_name_column, build_object_key
from daybook.operators.alerts import EVENT_WEEK, route_events
from daybook.operators.batches import pair_landed_files, paired_at
from daybook.operators.partitioning import skew_join
from daybook.schemas import CUSTOMERS
from daybook.sources.datasets import read_table, read_tables
from daybook.sources.tables import AppendOnlyTable
from daybook.sources.warehouse import Warehouse


def evaluate_triggers(arrival_events: DataFrame, listing: DataFrame) -> DataFrame:
    """Return status 200 for each event received once both of its batch's files had landed, otherwise 404.

    ``job_key`` is the object key to pass to the load. For unparseable events, only ``event_id`` is set.
    """
    requests = (
        arrival_events.withColumn("notice", parse_json_once("payload"))
        .select(
            "event_id",
            "received_at",
            extract_object_key_or_default("notice").alias("object_key"),
        )
        .distinct()
        .withColumn("date_str", parse_batch_name_column(F.col("object_key")))
    )
    pairs = pair_landed_files(listing, batch_name=".*").select(
        "date_str", paired_at().alias("paired_at")
    )
    batch = F.col("date_str")
    should_trigger = F.expr("paired_at <= received_at")
    message_prefix = F.when(should_trigger, "Job triggered for ").otherwise(
        "Missing paired file for "
    )
    return skew_join(requests, pairs, ["date_str"], "left").select(
        "event_id",
        "object_key",
        "date_str",
        F.when(should_trigger, 200).when(batch.isNotNull(), 404).alias("status_code"),
        F.concat(message_prefix, batch).alias("message"),
        F.when(should_trigger, build_object_key(CUSTOMERS, batch)).alias("job_key"),
    )


def arrival_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each arrival event triggers the load or reports a missing file."""
    return evaluate_triggers(
        *read_tables(spark, data_dir, "arrival_events", "landing_files")
    )


def get_outbox(bus_events: DataFrame, warehouse: Warehouse) -> AppendOnlyTable:
    """Return the outbox table, from which a relay delivers notifications to subscribers."""
    return warehouse.journal(
        "outbox", EVENT_WEEK, schema=route_events(bus_events).schema
    )


def enqueue_notifications(
    bus_events: DataFrame, outbox: AppendOnlyTable, metadata: Mapping | None = None
) -> None:
    """Append notifications for events not already in the outbox, to avoid duplicate delivery."""
    new_notifications = route_events(bus_events).join(
        outbox.read_alongside(bus_events), "event_id", "left_anti"
    )
    outbox.write(new_notifications, notes=metadata)


def enqueue_warehouse_events(warehouse: Warehouse) -> AppendOnlyTable:
    """Route the warehouse's alerts and failed runs as bus events, and return its outbox."""
    alerts = warehouse.alerts()
    failed_runs = warehouse.failed_runs()
    events = failed_runs.read().unionByName(alerts.read())
    outbox = get_outbox(events, warehouse)
    versions = [alerts.version, failed_runs.version]
    if outbox.notes.get("routed_versions", [0, 0]) != versions:
        enqueue_notifications(
            events.filter("event_id IS NOT NULL"), outbox, {"routed_versions": versions}
        )
    return outbox


def alert_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated job failure events and custom alerts to the outbox, and return its contents."""
    bus_events = read_table(spark, data_dir, "bus_events")
    outbox = get_outbox(bus_events, Warehouse.at(spark, output_dir))
    enqueue_notifications(bus_events, outbox)
    return outbox.read()
