"""Reports that audit and query the SCD Type 2 customer history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators import intervals
from daybook.operators.scd2 import IS_OPEN, TRACKED_COLUMNS, exclude_duplicate_ids
from daybook.sources.datasets import read_table, read_tables


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open, empty and reversed intervals, overlaps, gaps and overall validity per customer."""
    return intervals.audit_history(read_table(spark, data_dir, "stored_customers"))


def customer_base_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a valid version on each date when a validity interval starts or ends."""
    return intervals.customers_over_time(
        read_table(spark, data_dir, "stored_customers")
    )


def bookings_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each booking to the customer attributes valid as of its booking date."""
    bookings = read_table(spark, data_dir, "booking_feed")
    return intervals.as_of_join(
        bookings.select(
            "date_str", "booking_id", "customer_id", "booking_date", "amount"
        ),
        read_table(spark, data_dir, "stored_customers"),
        day="booking_date",
        details=["customer_name", "customer_address", "email"],
    )


def build_change_log(customers: DataFrame) -> DataFrame:
    """Return one row per tracked attribute change between a customer's consecutive batches.

    ``overlooked`` flags changes from or to null, which the daily job's merge doesn't detect. Rows
    whose customer ID is null or duplicated within a batch are excluded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date_str")
    unchanged_sql = " AND ".join(
        f"before.{name} <=> {name}" for name in TRACKED_COLUMNS
    )
    stack_args = (
        f"'{name}', CAST(before.{name} AS STRING), CAST({name} AS STRING)"
        for name in TRACKED_COLUMNS
    )
    return (
        exclude_duplicate_ids(customers.filter("customer_id IS NOT NULL"))
        .withColumn(
            "before",
            F.lag(F.struct("date_str", *TRACKED_COLUMNS)).over(customer_window),
        )
        .filter(f"before IS NOT NULL AND NOT ({unchanged_sql})")
        .selectExpr(
            "customer_id",
            "date_str",
            "before.date_str AS previous_batch",
            f"stack({len(TRACKED_COLUMNS)}, {', '.join(stack_args)}) AS (attribute, old_value, new_value)",
        )
        .filter("NOT (old_value <=> new_value)")
        .select(
            "customer_id",
            "date_str",
            "attribute",
            "previous_batch",
            "old_value",
            "new_value",
        )
        .withColumn("overlooked", F.expr("old_value IS NULL OR new_value IS NULL"))
    )


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracked attribute changes between each customer's consecutive batches."""
    return build_change_log(read_table(spark, data_dir, "customer_feed"))


def get_latest_details(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per customer from their latest batch, falling back to the history."""
    flagged_history = history.withColumn("is_open", F.expr(IS_OPEN))
    sort_key = F.struct(
        "date_str",
        "valid_to",
        "valid_from",
        "customer_name",
        "customer_address",
        "email",
        "phone_number",
    )
    return (
        customers.withColumn("is_open", F.lit(False))
        .unionByName(flagged_history, allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(sort_key).alias("latest"), F.bool_or("is_open").alias("has_open_row")
        )
        .selectExpr(
            "customer_id",
            *(f"latest.{name}" for name in TRACKED_COLUMNS),
            "latest.date_str AS last_batch",
            "has_open_row",
        )
    )


def customer_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest attributes of every customer, including those with no open history row."""
    return get_latest_details(
        *read_tables(spark, data_dir, "customer_feed", "stored_customers")
    )
