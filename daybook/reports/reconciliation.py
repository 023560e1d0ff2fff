"""Reconcile bookings with the fact table and report changes caused by later batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.bookings import (
    booking_month,
    net_cost,
    is_sale,
    sum_or_zero,
    calendar_months_between,
)
from daybook.functions.values import parse_batch_date, all_not_null
from daybook.operators.facts import build_fact_rows, distinct_batch_customers
from daybook.operators.partitioning import skew_join
from daybook.schemas import FACT_KEY, MONEY_TOTAL
from daybook.sources.datasets import list_batches, read_feeds, read_table


def classify_orphan_bookings(
    bookings: DataFrame, customers: DataFrame, history: DataFrame
) -> DataFrame:
    """Return bookings with no matching customer in their batch; ``reason`` shows where else the ID appears."""
    known_customers = (
        history.selectExpr("customer_id", "true AS in_history")
        .union(customers.selectExpr("customer_id", "false"))
        .groupBy("customer_id")
        .agg(F.bool_or("in_history").alias("in_history"))
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer_id")
        .when(~F.col("date_str").isin(list_batches(customers)), "no_customer_rows")
        .when(F.col("in_history"), "in_history")
        .when(~F.col("in_history"), "in_other_batch")
        .otherwise("unknown")
    )
    return (
        bookings.transform(
            skew_join,
            distinct_batch_customers(customers),
            ["customer_id", "date_str"],
            "left_anti",
        )
        .transform(skew_join, known_customers, ["customer_id"], "left")
        .withColumns({"total_cost": net_cost(), "reason": reason})
        .select(
            "date_str",
            "booking_id",
            "customer_id",
            "booking_type",
            "total_cost",
            "reason",
        )
    )


def orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bookings the load silently drops because their customer is missing from the batch."""
    return classify_orphan_bookings(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "stored_customers")
    )


def reconcile(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate booking counts and totals by batch and ``fate`` ('counted' or the first exclusion reason)."""
    outcome_sql = """CASE WHEN (quantity > 0) IS NOT TRUE THEN 'no_quantity'
                       WHEN booking_type IS NULL THEN 'no_type'
                       WHEN amount IS NULL OR discount IS NULL THEN 'no_cost'
                       ELSE 'counted' END AS fate"""
    money_measures = {
        "amount_sum": "amount",
        "discount_sum": "discount",
        "cost_sum": net_cost(),
    }
    customer_totals = bookings.groupBy(
        "date_str", "customer_id", F.expr(outcome_sql)
    ).agg(
        F.count("*").alias("bookings"),
        *(F.sum(column).alias(name) for name, column in money_measures.items()),
        F.sum("quantity").alias("quantity_sum"),
    )
    batch_customers = distinct_batch_customers(customers).withColumn(
        "is_listed", F.lit(True)
    )
    return (
        customer_totals.join(batch_customers, ["customer_id", "date_str"], "left")
        .groupBy("date_str", F.expr("IF(is_listed, fate, 'no_customer') AS fate"))
        .agg(
            F.sum("bookings").alias("bookings"),
            *(F.sum(name).cast(MONEY_TOTAL).alias(name) for name in money_measures),
            F.sum("quantity_sum").alias("quantity_sum"),
        )
    )


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booking counts and costs between the source files and the fact totals."""
    return reconcile(*read_feeds(spark, data_dir))


def diff_resent_totals(
    bookings: DataFrame, customers: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return keys whose stored and recomputed totals differ, for batches in both ``bookings`` and ``fact``."""
    is_resent = F.col("date_str").isin(
        *set(list_batches(bookings)) & set(list_batches(fact))
    )

    def select_resent_totals(totals: DataFrame, prefix: str) -> DataFrame:
        measures = (
            f"total_amount_sum AS {prefix}_amount",
            f"total_quantity_sum AS {prefix}_quantity",
        )
        return totals.filter(is_resent).selectExpr(*FACT_KEY, *measures)

    change_type_sql = """CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'stale'
                     ELSE 'changed' END AS change"""
    return (
        select_resent_totals(fact, "old")
        .join(
            select_resent_totals(build_fact_rows(bookings, customers), "new"),
            list(FACT_KEY),
            "full",
        )
        .filter("NOT (old_amount <=> new_amount AND old_quantity <=> new_quantity)")
        .selectExpr(
            *FACT_KEY,
            change_type_sql,
            "old_amount",
            "new_amount",
            "old_quantity",
            "new_quantity",
        )
    )


def fact_resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact keys that would be 'added', 'changed' or left 'stale' by loading re-sent batches."""
    return diff_resent_totals(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "stored_fact")
    )


def restate_months(bookings: DataFrame) -> DataFrame:
    """Compute the added cost, the month's running total and ``months_late`` per booking month and batch."""
    cumulative_window = Window.partitionBy("booking_month").orderBy("date_str")
    return (
        bookings.filter(is_sale() & all_not_null("booking_date"))
        .groupBy(booking_month(), "date_str")
        .agg(
            F.count("*").alias("bookings"), sum_or_zero(net_cost()).alias("added_cost")
        )
        .withColumn(
            "cost_to_date",
            F.sum("added_cost").over(cumulative_window).cast(MONEY_TOTAL),
        )
        .withColumn(
            "months_late",
            calendar_months_between(parse_batch_date("date_str"), "booking_month"),
        )
    )


def late_booking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch's late-arriving bookings restate the revenue of earlier months."""
    return restate_months(read_table(spark, data_dir, "booking_feed"))
