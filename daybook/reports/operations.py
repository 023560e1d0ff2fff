"""Operational reports for the daily job: backlog, file notifications, ledger and run history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.json_documents import (
    parse_processed_batches,
    get_json_field,
    parse_json_once,
)
from daybook.functions.values import all_not_null
from daybook.operators.alerts import JOB_STATE_CHANGE
from daybook.operators.batches import (
    parse_object_notifications,
    filter_daily_files,
    pair_landed_files,
    get_latest_ledger_entries,
    with_status,
)
from daybook.sources.datasets import read_table


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed batch as 'ready', 'missing_pair' or 'already_processed'."""
    pairs = pair_landed_files(read_table(spark, data_dir, "landing_files"))
    ledger = get_latest_ledger_entries(read_table(spark, data_dir, "ledger_versions"))
    return with_status(pairs, ledger, ["date_str"])


def find_files_without_notifications(
    objects: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Find daily files in ``objects`` that are not referenced by the first record of any notification."""
    notified_keys = (
        parse_object_notifications(notifications).select("object_key").distinct()
    )
    unmatched_files = filter_daily_files(objects).join(
        notified_keys, "object_key", "left_anti"
    )
    return unmatched_files.select(
        "object_key", "prefix", "kind", "date_str", "arrived_at"
    )


def unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed and uploaded daily files whose notification was lost, so their trigger never fires."""
    landed = read_table(spark, data_dir, "landing_files")
    uploaded = read_table(spark, data_dir, "csv_uploads").select(landed.columns)
    return find_files_without_notifications(
        landed.union(uploaded), read_table(spark, data_dir, "arrival_events")
    )


def find_lost_entries(versions: DataFrame) -> DataFrame:
    """Find batches dropped between consecutive ledger versions, and the version that restores each."""
    # An unpartitioned window is safe here: the ledger is saved about once a day, and only version IDs
    # and timestamps pass through it.
    version_window = Window.orderBy("version_id")
    next_versions = versions.select(
        "version_id",
        F.lead("version_id").over(version_window).alias("lost_in"),
        F.lead("written_at").over(version_window).alias("lost_at"),
    )
    batch = F.explode(F.array_distinct(parse_processed_batches("body")))
    next_version_with_batch = F.lead("version_id").over(
        Window.partitionBy("date_str").orderBy("version_id")
    )
    return (
        versions.select("version_id", batch.alias("date_str"))
        .withColumn("restored_in", next_version_with_batch)
        .join(next_versions, "version_id")
        .filter("NOT (restored_in <=> lost_in)")
        .select("date_str", "lost_in", "lost_at", "restored_in")
    )


def ledger_lost_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time a batch was dropped from the ledger, which risks a duplicate load."""
    return find_lost_entries(read_table(spark, data_dir, "ledger_versions"))


def compare_with_ledger(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count ledger entries and fact rows for each batch in either table, and classify its ``state``."""
    ledger_counts = ledger.groupBy("date_str").agg(F.count("*").alias("ledger_entries"))
    fact_totals = fact.groupBy("date_str").agg(
        F.count("*").alias("fact_rows"), F.sum("total_amount_sum").alias("total_amount")
    )
    state_sql = """CASE WHEN ledger_entries = 0 THEN 'not_in_ledger' WHEN fact_rows = 0 THEN 'no_facts'
                    WHEN ledger_entries > 1 THEN 'listed_twice' ELSE 'consistent' END"""
    joined = ledger_counts.join(fact_totals, "date_str", "full").fillna(
        0, ["ledger_entries", "fact_rows"]
    )
    return joined.withColumn("state", F.expr(state_sql))


def ledger_fact_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the fact table by batch, to detect partial loads before a restart."""
    ledger = get_latest_ledger_entries(read_table(spark, data_dir, "ledger_versions"))
    return compare_with_ledger(read_table(spark, data_dir, "stored_fact"), ledger)


def summarise_job_runs(bus_events: DataFrame) -> DataFrame:
    """Count each job's runs by outcome and compute the mean duration of successful runs in seconds.

    A run starts at its first RUNNING event and ends at its last event in a terminal state.
    """
    detail_fields = [
        get_json_field("detail", name) for name in ("job_name", "run_id", "state")
    ]
    events = (
        bus_events.filter(F.col("detail_type") == JOB_STATE_CHANGE)
        .withColumn("detail", parse_json_once("detail"))
        .select("event_id", "event_time", *detail_fields)
        .filter(all_not_null("job_name", "run_id"))
    )
    is_terminal = F.col("state").isin("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")
    runs = events.groupBy("job_name", "run_id").agg(
        F.expr("min(event_time) FILTER (WHERE state = 'RUNNING') AS started_at"),
        F.max(F.when(is_terminal, F.struct("event_time", "event_id", "state"))).alias(
            "last"
        ),
    )
    duration_seconds = "CAST(last.event_time - started_at AS DECIMAL(20, 6))"
    duration_filter = "last.state = 'SUCCEEDED' AND started_at <= last.event_time"
    return runs.groupBy("job_name").agg(
        F.count("*").alias("runs"),
        F.expr("count_if(last.state = 'SUCCEEDED') AS succeeded"),
        F.expr("count_if(last.state = 'FAILED') AS failed"),
        F.expr("count_if(last.state IN ('TIMEOUT', 'STOPPED')) AS aborted"),
        F.expr("count_if(last IS NULL) AS unfinished"),
        F.expr(
            f"avg(CAST({duration_seconds} AS DOUBLE)) FILTER (WHERE {duration_filter}) AS mean_seconds"
        ),
    )


def job_run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run outcomes and the mean duration of successful runs for each job on the event bus."""
    return summarise_job_runs(read_table(spark, data_dir, "bus_events"))
