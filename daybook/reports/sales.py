"""Sales reports by batch, region, product and status.

All window functions run on aggregated data. For the ranking, Spark optimizes the row number
filter by keeping only each task's top N rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.bookings import (
    booking_month,
    net_cost,
    is_cancelled,
    is_sale,
    sum_or_zero,
    booked_product,
)
from daybook.functions.values import normalize_text, is_not_blank, all_not_null
from daybook.operators.intervals import get_latest_value
from daybook.operators.partitioning import skew_join
from daybook.schemas import MONEY_TOTAL
from daybook.sources.datasets import read_table, read_tables
from daybook.sources.scratch import materialize

STATUSES = ("Completed", "Pending", "Cancelled")
# Matches the region and postal code at the end of an address such as "Town, QB 12345".
_REGION_PATTERN = r" ([A-Z]{2}) [0-9]{5}\z"


def roll_up(fact: DataFrame) -> DataFrame:
    """Compute totals and exact customer counts at four levels: 'batch_type', 'batch', 'type' and 'all'."""
    measures = [
        F.count("*").alias("fact_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount_sum").alias("total_amount"),
        F.sum("total_quantity_sum").alias("total_quantity"),
    ]
    grouping_sets = [["date_str", "booking_type"], ["date_str"], ["booking_type"]]
    level_sql = """CASE WHEN date_str IS NULL THEN IF(booking_type IS NULL, 'all', 'type')
                    ELSE IF(booking_type IS NULL, 'batch', 'batch_type') END AS level"""
    # Compute the grand total outside the grouping sets so that empty input still produces that row.
    return (
        fact.groupingSets(grouping_sets, "date_str", "booking_type")
        .agg(*measures)
        .unionByName(fact.agg(*measures), allowMissingColumns=True)
        .selectExpr(level_sql, "*")
    )


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact totals and customer counts by batch and type, with subtotals and a grand total."""
    return roll_up(read_table(spark, data_dir, "stored_fact"))


def aggregate_by_region(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate by booking type and region, using 'unknown' if the latest address is missing or has no region."""
    regions = get_latest_value(history, "customer_address").select(
        "customer_id",
        F.regexp_extract("customer_address", _REGION_PATTERN, 1).alias("region"),
    )
    return (
        fact.groupBy("customer_id", "booking_type")
        .agg(
            F.sum("total_amount_sum").alias("amount"),
            F.sum("total_quantity_sum").alias("quantity"),
        )
        .join(regions, "customer_id", "left")
        .groupBy(
            F.expr("IF(region != '', region, 'unknown') AS region"), "booking_type"
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact totals by booking type and the region of the customer's latest address."""
    return aggregate_by_region(
        *read_tables(spark, data_dir, "stored_fact", "stored_customers")
    )


def get_top_products(bookings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hotels or flights by net amount for each month and booking type.

    Distinct customer counts are expensive, so they are computed after ranking, for the top products only.
    """
    key_columns = ["product", "booking_month", "booking_type"]
    sales = bookings.filter(
        is_sale() & all_not_null("booking_date") & is_not_blank(booked_product())
    ).select("*", booking_month(), normalize_text(booked_product()).alias("product"))
    rank_window = Window.partitionBy("booking_month", "booking_type").orderBy(
        F.desc("net_amount"), "product"
    )
    top_products = materialize(
        sales.groupBy(key_columns)
        .agg(
            F.count("*").alias("bookings"), sum_or_zero(net_cost()).alias("net_amount")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return (
        skew_join(sales, top_products, key_columns, "inner")
        .groupBy(top_products.columns)
        .agg(F.count_distinct("customer_id").alias("customers"))
        .select(
            "booking_month",
            "booking_type",
            "place",
            "product",
            "bookings",
            "customers",
            "net_amount",
        )
    )


def top_hotels_and_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top ten hotels and top ten flights by net amount."""
    return get_top_products(read_table(spark, data_dir, "booking_feed"))


def aggregate_by_status(bookings: DataFrame) -> DataFrame:
    """Compute net sales by status, plus cancellation and discount rates, per month and booking type."""

    def sum_cost_if(condition: Column, label: str) -> Column:
        return sum_or_zero(F.when(condition, net_cost())).alias(f"{label.lower()}_cost")

    status = F.col("booking_status")
    priced_filter = "FILTER (WHERE amount IS NOT NULL AND discount IS NOT NULL)"
    return (
        bookings.filter(is_sale() & all_not_null("booking_date", "booking_type"))
        .groupBy(booking_month(), "booking_type")
        .agg(
            F.count("*").alias("bookings"),
            *(sum_cost_if(status == name, name) for name in STATUSES),
            sum_cost_if(status.isNull() | ~status.isin(*STATUSES), "other"),
            (F.count_if(is_cancelled()) / F.count("*")).alias("cancellation_rate"),
            F.count_if(net_cost() < 0).alias("negative_costs"),
            F.expr(
                f"try_divide(double(sum(discount) {priced_filter}), sum(amount) {priced_filter}) AS discount_rate"
            ),
        )
    )


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue is completed, pending, cancelled or discounted per month and booking type."""
    return aggregate_by_status(read_table(spark, data_dir, "booking_feed"))


def compute_hotel_attach_rate(bookings: DataFrame, days: int = 3) -> DataFrame:
    """Compute the monthly count and share of flights whose customer booked a hotel within ``days`` days.

    The window runs over one row per customer and day, which avoids joining flights to hotels.
    """
    date_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("booking_date"))
        .rangeBetween(-days, days)
    )
    return (
        bookings.filter("booking_type IN ('Flight', 'Hotel')")
        .filter(all_not_null("customer_id", "booking_date"))
        .groupBy("customer_id", "booking_date")
        .agg(
            F.expr("count_if(booking_type = 'Flight') AS flights"),
            F.expr("bool_or(booking_type = 'Hotel') AS has_hotel"),
        )
        .withColumn("attached", F.max("has_hotel").over(date_window))
        .filter("flights > 0")
        .groupBy(booking_month())
        .agg(
            F.sum("flights").alias("flights"),
            F.expr("sum(IF(attached, flights, 0)) AS attached_flights"),
        )
        .withColumn("attach_rate", F.expr("attached_flights / flights"))
    )


def flight_hotel_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of flights whose customer also booked a hotel within three days."""
    return compute_hotel_attach_rate(read_table(spark, data_dir, "booking_feed"))
