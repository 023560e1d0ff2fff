"""Batch tracking: file arrival, completeness and processing status according to the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_documents import (
    extract_object_key,
    parse_processed_batches,
    parse_json_once,
)
from daybook.functions.object_keys import (
    BATCH_NAME_PATTERN,
    parse_daily_file_key,
    extract_office,
)
from daybook.schemas import FEEDS

READY = "ready"
MISSING_PAIR = "missing_pair"
ALREADY_PROCESSED = "already_processed"


def parse_object_notifications(notifications: DataFrame) -> DataFrame:
    """Extract each notification's ``object_key``, if any, and its receipt time as ``arrived_at``."""
    return notifications.withColumn("notice", parse_json_once("payload")).select(
        extract_object_key("notice").alias("object_key"),
        F.col("received_at").alias("arrived_at"),
    )


def filter_daily_files(
    objects: DataFrame, batch_name: str = BATCH_NAME_PATTERN
) -> DataFrame:
    """Keep rows whose ``object_key`` is a daily file, adding ``prefix``, ``kind`` and ``date_str``."""
    is_daily_file, key_parts = parse_daily_file_key(F.col("object_key"), batch_name)
    return objects.filter(is_daily_file).select("*", *key_parts)


def filter_office_files(uploads: DataFrame) -> DataFrame:
    """Keep daily files under ``offices/OFFICE/``, adding an ``office`` column."""
    return (
        filter_daily_files(uploads)
        .withColumn("office", extract_office("prefix"))
        .filter("office IS NOT NULL")
    )


def pair_files(files: DataFrame, batch_key: Sequence[str]) -> DataFrame:
    """Return each batch's first arrival times as ``bookings_at`` and ``customers_at``, null for a missing file."""
    return files.groupBy(*batch_key).agg(
        *(
            F.expr(f"min(IF(kind = '{feed.name}', arrived_at, NULL)) AS {feed.name}_at")
            for feed in FEEDS
        )
    )


def is_paired() -> Column:
    """Check whether a ``pair_files`` row has both files."""
    return F.expr("bookings_at IS NOT NULL AND customers_at IS NOT NULL")


def paired_at() -> Column:
    """Return the arrival time of the second file in a ``pair_files`` row, or null if either is missing."""
    return F.when(is_paired(), F.greatest("bookings_at", "customers_at"))


def pair_version() -> Column:
    """Return a version string for a ``pair_files`` row that changes whenever either file is rewritten."""
    return F.concat_ws(" and ", "bookings_at", "customers_at")


def pair_landed_files(
    listing: DataFrame, batch_name: str = BATCH_NAME_PATTERN
) -> DataFrame:
    """Apply ``pair_files`` to the daily files in a listing's top-level source directories."""
    return pair_files(
        filter_daily_files(listing, batch_name).filter("prefix = ''"), ["date_str"]
    )


def get_latest_ledger_entries(ledger_versions: DataFrame) -> DataFrame:
    """Return one ``date_str`` per entry in the latest ledger version, preserving order and duplicates."""
    latest_version = ledger_versions.orderBy(F.desc("version_id")).limit(1)
    return latest_version.select(
        F.explode(parse_processed_batches("body")).alias("date_str")
    )


def with_status(
    pairs: DataFrame, ledger: DataFrame, batch_key: Sequence[str]
) -> DataFrame:
    """Add ``status``: 'missing_pair' if incomplete, else 'already_processed' if in the ledger, else 'ready'."""
    processed_batches = (
        ledger.select(*batch_key).distinct().withColumn("listed", F.lit(True))
    )
    status = (
        F.when(~is_paired(), MISSING_PAIR)
        .when(F.col("listed"), ALREADY_PROCESSED)
        .otherwise(READY)
    )
    return (
        pairs.join(processed_batches, list(batch_key), "left")
        .withColumn("status", status)
        .drop("listed")
    )
