"""Approximate reports that scan the feed once and shuffle mergeable sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.bookings import booking_month, net_cost, is_sale
from daybook.functions.values import all_not_null
from daybook.sources.datasets import read_table

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
BATCHES_PER_WEEK = 7
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most 1 / 2000 of the group size.
QUANTILE_ACCURACY = 2000
HEAVY_HITTER_COLUMNS = ["customer_id", "hotel_name", "flight_number"]
# With 10,000 counters, the estimation error is under 0.0003 of the row count. A threshold of 0.0015
# therefore reports every value with a share above 0.002 and none below 0.001, and fewer than 1,000
# values can qualify.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTER_CANDIDATES = 1000
# Sketches are first merged in this many groups, so that no task has to merge one per input split.
MERGE_GROUPS = 512


def estimate_customers(bookings: DataFrame) -> DataFrame:
    """Return each batch's exact booking count and estimated distinct customers (batch, week, to date)."""
    batch_sketches = bookings.groupBy("date_str").agg(
        F.count("*").alias("bookings"),
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    cumulative_window = Window.orderBy("date_str")
    week_window = cumulative_window.rowsBetween(1 - BATCHES_PER_WEEK, 0)
    return batch_sketches.select(
        "date_str",
        "bookings",
        F.hll_sketch_estimate("sketch").alias("batch_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_customers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "customers_to_date"
        ),
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per batch, over the last seven batches and to date."""
    return estimate_customers(read_table(spark, data_dir, "booking_feed"))


def estimate_quantiles(bookings: DataFrame) -> DataFrame:
    """Count priced sales exactly and estimate their net cost ``QUANTILES``, per booking type and month."""
    quantiles = F.percentile_approx(
        net_cost(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        bookings.filter(
            is_sale()
            & all_not_null("booking_type", "booking_date", "amount", "discount")
        )
        .groupBy("booking_type", booking_month())
        .agg(
            F.count("*").alias("bookings"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net sale cost, per booking type and month."""
    return estimate_quantiles(read_table(spark, data_dir, "booking_feed"))


def estimate_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the values that occur in more than about 0.15% of each column's non-null rows.

    Values are returned as strings, with their estimated row counts.
    """
    values = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
    )
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(value, {HEAVY_HITTER_COUNTERS}) AS sketch"
    )
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS}) AS sketch"
    )
    return (
        values.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(F.count("*").alias("rows"), partial_sketch)
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch)
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {HEAVY_HITTER_CANDIDATES}))"
        )
        .filter(F.col("count") >= HEAVY_HITTER_MIN_SHARE * F.col("rows"))
        .selectExpr("column_name", "item AS value", "count AS estimated_rows")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers, hotels and flights that account for a large share of all bookings."""
    return estimate_heavy_hitters(
        read_table(spark, data_dir, "booking_feed"), HEAVY_HITTER_COLUMNS
    )
