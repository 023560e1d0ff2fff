"""Customer value reports: running totals, rankings, RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.bookings import (
    booking_month,
    net_cost,
    is_sale,
    sum_or_zero,
    calendar_months_between,
)
from daybook.functions.values import all_not_null
from daybook.operators.intervals import get_latest_value
from daybook.operators.order_statistics import compute_quantiles
from daybook.operators.partitioning import skew_join
from daybook.schemas import MONEY_TOTAL
from daybook.sources.datasets import read_table, read_tables
from daybook.sources.scratch import materialize


def compute_running_totals(fact: DataFrame) -> DataFrame:
    """Compute each customer's per-batch and cumulative amount and quantity.

    Rows are aggregated first, so each window partition has only one row per batch.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date_str")
    return (
        fact.groupBy("customer_id", "date_str")
        .agg(
            sum_or_zero("total_amount_sum").alias("batch_amount"),
            F.sum("total_quantity_sum").alias("batch_quantity"),
        )
        .select(
            "*",
            F.sum("batch_amount")
            .over(customer_window)
            .cast(MONEY_TOTAL)
            .alias("amount_to_date"),
            F.sum("batch_quantity").over(customer_window).alias("quantity_to_date"),
            F.lag("date_str").over(customer_window).alias("previous_batch"),
        )
    )


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's lifetime amount and quantity as of each batch."""
    return compute_running_totals(read_table(spark, data_dir, "stored_fact"))


def get_top_customers(
    fact: DataFrame, history: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` customers by total amount for each booking type, with their latest names.

    Spark applies the rank limit within each task before shuffling by booking type. Names are looked
    up only for the top customers.
    """
    rank_window = Window.partitionBy("booking_type").orderBy(
        F.desc("total_amount"), "customer_id"
    )
    top_customers = materialize(
        fact.groupBy("booking_type", "customer_id")
        .agg(
            sum_or_zero("total_amount_sum").alias("total_amount"),
            F.sum("total_quantity_sum").alias("total_quantity"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    names = get_latest_value(
        skew_join(history, top_customers, ["customer_id"], "left_semi"), "customer_name"
    )
    return top_customers.join(names, "customer_id", "left").select(
        "booking_type",
        "place",
        "customer_id",
        "customer_name",
        "total_amount",
        "total_quantity",
    )


def top_customers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 customers per booking type, with names from the customer history."""
    return get_top_customers(
        *read_tables(spark, data_dir, "stored_fact", "stored_customers")
    )


def compute_rfm_scores(bookings: DataFrame, max_score: int = 5) -> DataFrame:
    """Compute each customer's last booking date, booking count and net amount, and score each one.

    Scores run from 1 to ``max_score`` and follow the exact fraction of customers with a strictly lower
    value, so ties get the same score. Only the quantile boundaries are computed (twelve by default),
    which avoids a global sort of the customers.
    """
    customers = materialize(
        bookings.filter(is_sale() & all_not_null("customer_id", "booking_date"))
        .groupBy("customer_id")
        .agg(
            F.max("booking_date").alias("last_booking"),
            F.count("*").alias("bookings"),
            sum_or_zero(net_cost()).alias("net_amount"),
        )
    )
    measure_exprs = {
        "recency_score": F.unix_date("last_booking"),
        "frequency_score": F.col("bookings"),
        "monetary_score": F.col("net_amount"),
    }
    measures = customers.withColumns(measure_exprs).unpivot(
        [], list(measure_exprs), "measure", "value"
    )
    boundaries = compute_quantiles(
        measures.withColumn("count", F.lit(1)), ["measure"], max_score
    ).collect()

    def build_score(measure: str) -> Column:
        conditions = (
            measure_exprs[measure] > row.value
            for row in boundaries
            if row.measure == measure
        )
        return sum((condition.cast("int") for condition in conditions), F.lit(1))

    return customers.withColumns(
        {measure: build_score(measure) for measure in measure_exprs}
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, by exact quintiles."""
    return compute_rfm_scores(read_table(spark, data_dir, "booking_feed"))


def compute_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rate, with cohorts defined by first booking month."""
    return (
        bookings.filter(all_not_null("customer_id", "booking_date"))
        .select("customer_id", booking_month())
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("booking_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", "booking_month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            "cohort_month",
            calendar_months_between("booking_month", "cohort_month").alias(
                "months_since"
            ),
            "active_customers",
            F.max("active_customers")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each monthly cohort booked again in each later month."""
    return compute_cohort_retention(read_table(spark, data_dir, "booking_feed"))
