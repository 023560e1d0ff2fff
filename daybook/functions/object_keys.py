"""Helpers for parsing and building object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import BOOKINGS, CUSTOMERS, Feed

# Batch names are opaque strings, usually dates.
BATCH_NAME_PATTERN = "[^_/]+"


def parse_batch_name(object_key: str) -> str:
    """Extract the batch name from any key: the text after the last underscore, with '.csv' removed."""
    return object_key.rpartition("_")[2].replace(".csv", "")


def parse_batch_name_column(object_key: Column) -> Column:
    """Extract batch names from a column of keys, using the same rules as ``parse_batch_name``."""
    return F.replace(F.substring_index(object_key, "_", -1), F.lit(".csv"), F.lit(""))


def build_object_key(feed: Feed, batch: Column) -> Column:
    """Build the object key of a feed's file for each batch in a column."""
    return F.concat(F.lit(feed.key_start), batch, F.lit(".csv"))


def parse_daily_file_key(
    object_key: Column, batch_pattern: str = BATCH_NAME_PATTERN
) -> tuple[Column, list[Column]]:
    """Return a predicate matching daily file keys, and their ``prefix``, ``kind`` and ``date_str`` columns.

    The prefix is the parent directory of ``source/``. It is either empty or ends with a slash.
    """
    pattern = rf"(?s)\A(|.*/)({BOOKINGS.key_start}|{CUSTOMERS.key_start})({batch_pattern})\.csv\z"
    prefix, feed_prefix, batch = (
        F.regexp_extract(object_key, pattern, group) for group in (1, 2, 3)
    )
    kind = F.when(feed_prefix == BOOKINGS.key_start, BOOKINGS.name).otherwise(
        CUSTOMERS.name
    )
    columns = [prefix.alias("prefix"), kind.alias("kind"), batch.alias("date_str")]
    return object_key.rlike(pattern), columns


def extract_office(prefix: Column | str) -> Column:
    """Extract OFFICE from the prefix ``offices/OFFICE/``, or return null for any other prefix."""
    return F.nullif(F.regexp_extract(prefix, r"\Aoffices/([^/]+)/\z", 1), F.lit(""))
