"""Transformations that build fact table rows from bookings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from daybook.functions.bookings import net_cost, is_sale
from daybook.operators.partitioning import salted_join
from daybook.schemas import BOOKINGS, HISTORY_SCHEMA, MONEY


def enrich_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each booking to its customer rows from the same batch and add an ingestion timestamp."""
    customer_columns = [name for name in HISTORY_SCHEMA.names if name != "customer_id"]
    return salted_join(bookings, customers, ["customer_id", "date_str"]).select(
        *BOOKINGS.file_schema.names,
        F.current_timestamp().alias("ingestion_time"),
        "date_str",
        *customer_columns,
    )


def distinct_batch_customers(
    customers: DataFrame, batch_key: Sequence[str] = ("date_str",)
) -> DataFrame:
    """Return the distinct non-null customer ids in each batch."""
    return (
        customers.filter("customer_id IS NOT NULL")
        .select("customer_id", *batch_key)
        .distinct()
    )


def aggregate_sales(
    bookings: DataFrame,
    batch_key: Sequence[str] = ("date_str",),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Sum the net cost and quantity of sales by booking type, customer and batch, adding any ``measures``."""
    sales = bookings.filter(is_sale()).filter(
        "booking_type IS NOT NULL AND customer_id IS NOT NULL"
    )
    return sales.groupBy("booking_type", "customer_id", *batch_key).agg(
        F.sum(net_cost()).alias("total_amount_sum"),
        F.sum("quantity").alias("total_quantity_sum"),
        *measures,
    )


def as_money(totals: DataFrame) -> DataFrame:
    """Cast decimal columns to the fact table's money type. An overflow fails the job."""
    decimal_columns = [
        field.name for field in totals.schema if isinstance(field.dataType, DecimalType)
    ]
    return totals.withColumns(
        {name: F.col(name).cast(MONEY) for name in decimal_columns}
    )


def filter_to_batch_customers(
    totals: DataFrame, customers: DataFrame, batch_key: Sequence[str] = ("date_str",)
) -> DataFrame:
    """Keep totals whose customer is in the same batch, then apply ``as_money``, so unmatched rows can't overflow."""
    batch_customers = distinct_batch_customers(customers, batch_key)
    return as_money(
        totals.join(batch_customers, ["customer_id", *batch_key]).select(totals.columns)
    )


def build_fact_rows(
    bookings: DataFrame,
    customers: DataFrame,
    batch_key: Sequence[str] = ("date_str",),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``aggregate_sales`` totals for customers present in the same batch.

    The fact table has no customer attributes, so bookings are aggregated before the join. This avoids
    skew: even the largest agency has only one row per booking type in each batch.
    """
    return filter_to_batch_customers(
        aggregate_sales(bookings, batch_key, measures), customers, batch_key
    )
