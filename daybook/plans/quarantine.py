"""Quarantine invalid rows so that a few of them don't cause the whole batch to be rejected."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.partitioning import rebalance_by_batch
from daybook.operators.quarantine import split_valid_invalid
from daybook.schemas import BOOKINGS, CUSTOMERS, Feed
from daybook.session import run_concurrently
from daybook.sources.datasets import read_table
from daybook.sources.landing import BatchSource
from daybook.sources.warehouse import Warehouse


def quarantine(df: DataFrame, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Split a feed into the ``clean_FEED`` and ``quarantined_FEED`` tables; return the quarantined rows."""
    valid_df, invalid_df = split_valid_invalid(df, feed)
    clean_table, quarantine_table = (
        warehouse.table(f"{prefix}_{feed.name}") for prefix in ("clean", "quarantined")
    )
    run_concurrently(
        warehouse.spark,
        lambda: clean_table.overwrite(valid_df),
        lambda: quarantine_table.overwrite(invalid_df),
    )
    return quarantine_table.read()


def booking_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine booking rows that fail validation, and return them with their failure reasons."""
    return quarantine(
        read_table(spark, data_dir, "booking_feed"),
        BOOKINGS,
        Warehouse.at(spark, output_dir),
    )


def customer_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine customer rows that fail validation or have no ID, and return them."""
    customers = read_table(spark, data_dir, "customer_feed")
    return quarantine(customers, CUSTOMERS, Warehouse.at(spark, output_dir))


@dataclass(frozen=True)
class QuarantiningSource:
    """A batch source wrapper that passes only valid rows to the daily load.

    Invalid rows overwrite their batch's partition in ``set_aside_FEED``. The remaining rows can still fail
    batch validation if the batch is empty or name completeness is too low. Quarantining a customer also
    excludes their bookings in that batch from the fact table, as for any customer missing from the feed.
    """

    source: BatchSource
    warehouse: Warehouse

    def listing(self) -> DataFrame:
        """Return the wrapped source's listing."""
        return self.source.listing()

    def records(self, feed: Feed, batches: Collection[str]) -> DataFrame:
        """Quarantine the batches' invalid rows and return the valid ones."""
        valid_df, invalid_df = split_valid_invalid(
            self.source.records(feed, batches), feed
        )
        quarantine_table = self.warehouse.table(
            f"set_aside_{feed.name}", partition_by="date_str"
        )
        quarantine_table.write(rebalance_by_batch(invalid_df), replace=batches)
        return valid_df
