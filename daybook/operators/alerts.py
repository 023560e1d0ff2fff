"""Alert events raised by jobs, and the rules that route bus events to notifications."""

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_documents import get_json_field, parse_json_once
from daybook.schemas import LONG, TEXT, TIMESTAMP, build_schema

# Sources and detail types on the event bus, which subscribers match exactly.
ALERT_SOURCE = "custom.glue"
RUN_SOURCE = "daybook"
FILE_CHECK_FAILURE = "Glue File Check Failure"
LEDGER_FAILURE = "Glue Checkpoint Failure"
QUALITY_FAILURE = "Glue Data Quality Failure"
UPSERT_FAILURE = "Glue Fact Merge Failure"
MERGE_FAILURE = "Glue SCD Merge Failure"
ROW_COUNT_ANOMALY = "Glue Row Count Anomaly"
JOB_STATE_CHANGE = "Glue Job State Change"

# Stored events are partitioned by week. A redelivered event keeps its original timestamp, so
# deduplication only needs to scan the weeks of the incoming events.
EVENT_WEEK = "CAST(trunc(DATE(event_time), 'week') AS STRING)"

DETAIL_SCHEMA = build_schema(
    job_name=TEXT,
    date_str=TEXT,
    error=TEXT,
    row_count_before=LONG,
    row_count_after=LONG,
    expected_max=LONG,
)
ALERTS_SCHEMA = build_schema(
    date_str=TEXT,
    source=TEXT,
    detail_type=TEXT,
    error=TEXT,
    detail=TEXT,
    event_id=LONG,
    event_time=TIMESTAMP,
)


def build_alert_events(
    findings: DataFrame, job_name: str, source: str = ALERT_SOURCE
) -> DataFrame:
    """Build bus events from distinct findings that have ``date_str`` and ``detail_type`` columns.

    Each event gets a new id and the current UTC timestamp. The JSON ``detail`` holds the job name and
    every column of the finding except ``detail_type``.
    """
    detail_columns = [name for name in findings.columns if name != "detail_type"]
    error = F.col("error") if "error" in detail_columns else F.lit(None).cast(TEXT)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return findings.select(
        "date_str",
        F.lit(source).alias("source"),
        "detail_type",
        error.alias("error"),
        F.to_json(F.struct(F.lit(job_name).alias("job_name"), *detail_columns)).alias(
            "detail"
        ),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(uuid4().hex), *findings.columns), 1
        ).alias("event_id"),
        F.lit(now.isoformat()).cast(TIMESTAMP).alias("event_time"),
    )


def build_failed_run_events(findings: DataFrame, job_name: str) -> DataFrame:
    """Build a FAILED job state change event for each finding's batch run, using ``build_alert_events``."""
    failed_runs = findings.withColumns(
        {"detail_type": F.lit(JOB_STATE_CHANGE), "state": F.lit("FAILED")}
    )
    return build_alert_events(failed_runs, job_name, RUN_SOURCE)


def route_events(bus_events: DataFrame) -> DataFrame:
    """Return one notification per failed job run ('job_failed') or job alert ('custom_event')."""
    is_state_change = F.col("detail_type") == JOB_STATE_CHANGE
    is_custom_alert = F.col("source") == ALERT_SOURCE
    is_failed_run = is_state_change & (get_json_field("detail", "state") == "FAILED")
    rule = F.when(is_failed_run, "job_failed").when(is_custom_alert, "custom_event")
    return (
        bus_events.filter(is_state_change | is_custom_alert)
        .withColumn("detail", parse_json_once("detail"))
        .select(
            "event_id",
            "event_time",
            rule.alias("rule"),
            "detail_type",
            *(
                get_json_field("detail", field.name, field.dataType.simpleString())
                for field in DETAIL_SCHEMA
            ),
        )
        .filter("rule IS NOT NULL")
        .distinct()
    )
