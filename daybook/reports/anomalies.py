"""Detect anomalies that the data quality rules miss: unusual volumes, prices and re-sent bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.bookings import is_sale, booked_product
from daybook.functions.values import is_not_blank, all_not_null
from daybook.operators.order_statistics import (
    compute_max_abs_running_sum,
    compute_median_and_mad,
)
from daybook.schemas import BOOKINGS, MONEY
from daybook.sources.datasets import read_feeds, read_table
from daybook.sources.scratch import materialize

BASELINE_BATCHES = 7
OUTLIER_MIN_GROUP_SIZE = 10
OUTLIER_MAD_THRESHOLD = 10


def detect_volume_anomalies(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Classify each batch's row count, per feed, against the median of the previous seven batches."""
    feeds = bookings.selectExpr("date_str", "true AS is_booking").union(
        customers.selectExpr("date_str", "false")
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("date_str")
        .rowsBetween(-BASELINE_BATCHES, -1)
    )
    verdict_sql = """CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
                      WHEN row_count < baseline / 2 THEN 'low' ELSE 'normal' END"""
    return (
        feeds.groupBy("date_str")
        .agg(
            F.expr("count_if(is_booking) AS bookings"),
            F.expr("count_if(NOT is_booking) AS customers"),
        )
        .unpivot("date_str", ["bookings", "customers"], "feed", "row_count")
        .select("feed", "date_str", "row_count")
        .withColumn("baseline", F.percentile("row_count", 0.5).over(baseline_window))
        .withColumn("verdict", F.expr(verdict_sql))
    )


def batch_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose row count is more than twice, or less than half, the trailing median."""
    return detect_volume_anomalies(*read_feeds(spark, data_dir))


def measure_drift(bookings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between consecutive batches per booking type.

    Each amount is weighted by the other batch's row count, negated for amounts in the previous batch.
    The running sum ordered by amount is then the difference between the two empirical CDFs,
    multiplied by both row counts.
    """
    batch_keys = ["booking_type", "date_str"]
    amounts = bookings.filter(all_not_null("booking_type", "amount")).withColumnRenamed(
        "amount", "value"
    )
    batch_window = Window.partitionBy("booking_type").orderBy("date_str")
    batches = materialize(
        amounts.groupBy(batch_keys)
        .agg(F.count("*").alias("bookings"))
        .withColumn("previous_batch", F.lag("date_str").over(batch_window))
        .withColumn("previous_bookings", F.lag("bookings").over(batch_window))
        .withColumn("comparison", F.monotonically_increasing_id())
    )
    stack_args = (
        "date_str, double(previous_bookings), previous_batch, double(-bookings)"
    )
    weights = batches.filter("previous_batch IS NOT NULL").selectExpr(
        "comparison", "booking_type", f"stack(2, {stack_args}) AS (date_str, weight)"
    )
    scaled_distances = compute_max_abs_running_sum(
        amounts.join(weights, batch_keys), ["comparison"]
    )
    distance_sql = "least(swing / (double(bookings) * previous_bookings), 1)"
    return batches.join(scaled_distances, "comparison", "left").selectExpr(
        *batch_keys,
        "bookings",
        "previous_batch",
        f"IF(swing IS NULL, NULL, {distance_sql}) AS distance",
    )


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch's amount distribution drift from 0 to 1. A unit or currency error scores near 1."""
    return measure_drift(read_table(spark, data_dir, "booking_feed"))


def find_cross_batch_duplicates(bookings: DataFrame) -> DataFrame:
    """Find bookings duplicated across batches, ignoring the ID, with their first and last batch.

    Nearly all bookings are unique. A row hash filters those out first, so only the remaining
    candidates are shuffled in full and compared exactly.
    """
    content_columns = [
        name for name in BOOKINGS.file_schema.names if name != BOOKINGS.id_column
    ]
    hashed = bookings.withColumn("fingerprint", F.xxhash64(*content_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return (
        hashed.join(duplicate_hashes, "fingerprint", "left_semi")
        .groupBy(*content_columns, "date_str")
        .count()
        .groupBy(content_columns)
        .agg(
            F.min("date_str").alias("first_batch"),
            F.max("date_str").alias("last_batch"),
            F.count("*").alias("batches"),
            F.sum("count").alias("row_count"),
        )
        .filter("batches > 1")
    )


def cross_batch_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings duplicated across batches, which the per-file uniqueness rule cannot detect."""
    return find_cross_batch_duplicates(read_table(spark, data_dir, "booking_feed"))


def find_outliers(bookings: DataFrame) -> DataFrame:
    """Find sales priced more than ten median absolute deviations (MAD) from their group's median.

    Sales are grouped by product, booking type and quantity. The median and MAD are both exact.
    Groups with fewer than ten bookings or a MAD of zero have no outliers.
    """
    keys = ["product", "booking_type", "quantity"]
    sales = bookings.withColumn("product", booked_product()).filter(
        is_not_blank("product") & is_sale() & all_not_null("amount")
    )
    group_stats = materialize(
        compute_median_and_mad(
            sales.selectExpr(*keys, "amount AS value"), keys, OUTLIER_MIN_GROUP_SIZE
        ).select(
            *keys,
            F.col("median").alias("median_amount"),
            F.col("deviation").cast(MONEY),
            # A bound that overflows MONEY becomes null and flags nothing; no amount could cross it.
            F.expr(f"median - {OUTLIER_MAD_THRESHOLD} * deviation")
            .try_cast(MONEY)
            .alias("floor"),
            F.expr(f"median + {OUTLIER_MAD_THRESHOLD} * deviation")
            .try_cast(MONEY)
            .alias("ceiling"),
        )
    )
    booking_columns = [
        "date_str",
        "booking_id",
        "booking_type",
        "product",
        "quantity",
        "amount",
    ]
    outliers = sales.join(group_stats, keys).filter(
        "deviation > 0 AND (amount < floor OR amount > ceiling)"
    )
    return outliers.select(*booking_columns, "median_amount", "deviation")


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings whose amount is an outlier for their hotel or flight."""
    return find_outliers(read_table(spark, data_dir, "booking_feed"))
