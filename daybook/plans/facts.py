"""Jobs that build the fact table from the full feed, bypassing validation and the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.bookings import net_cost, is_cancelled, is_sale, sum_or_zero
from daybook.operators.facts import (
    as_money,
    enrich_bookings,
    build_fact_rows,
    aggregate_sales,
)
from daybook.plans.table_updates import stage_upsert, write_upsert
from daybook.schemas import FACT_SCHEMA, FACT_KEY
from daybook.session import run_concurrently
from daybook.sources.datasets import list_batches, read_feeds
from daybook.sources.scratch import materialize
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse


def enriched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bookings with customer attributes from the same batch and an ingestion timestamp."""
    return enrich_bookings(*read_feeds(spark, data_dir))


def fact_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net amount and quantity by booking type, customer and batch to backfill the full feed."""
    return build_fact_rows(*read_feeds(spark, data_dir))


def backfill(
    bookings: DataFrame,
    customers: DataFrame,
    fact: Table,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Upsert booking totals and return the full table with each row's ``action``.

    Additional ``measures`` are added as table columns. Files for other batches are not rewritten,
    so new measures are null in their rows.
    """
    batches = list_batches(bookings)
    totals = build_fact_rows(bookings, customers, measures=measures)
    unchanged = (
        fact.read()
        .filter(~F.col("date_str").isin(batches))
        .withColumn("action", F.lit("kept"))
    )
    staged = stage_upsert(fact, totals, batches)
    fact.publish(staged, replace=batches, add_columns=totals.columns)
    return staged.read().unionByName(unchanged, allowMissingColumns=True)


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into the fact table and return its rows marked 'updated', 'inserted' or 'kept'."""
    fact = Warehouse.at(spark, output_dir).adopt_tables(data_dir).fact()
    return backfill(*read_feeds(spark, data_dir), fact)


def fact_schema_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all batches with a new measure, ``cancelled_amount_sum``, and return the evolved table."""
    cancelled_amount = sum_or_zero(F.when(is_cancelled(), net_cost())).alias(
        "cancelled_amount_sum"
    )
    fact = Warehouse.at(spark, output_dir).adopt_tables(data_dir).fact()
    backfill(*read_feeds(spark, data_dir), fact, measures=[cancelled_amount])
    return fact.read()


def find_unmatched_totals(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales totals that have no matching customer in the same batch.

    ``released_in`` is the next batch containing the customer, if any. The array collected for each
    customer has at most one entry per batch.
    """
    customer_batches = customers.groupBy("customer_id").agg(
        F.collect_set("date_str").alias("listed_in")
    )
    return (
        aggregate_sales(bookings)
        .join(customer_batches, "customer_id", "left")
        .filter("array_contains(listed_in, date_str) IS NOT TRUE")
        .selectExpr(
            *FACT_SCHEMA.names,
            "array_min(filter(listed_in, batch -> batch > date_str)) AS released_in"
        )
        .transform(as_money)
    )


def recover_unmatched_totals(
    bookings: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert totals for late-arriving customers into their original batch.

    Overwrite ``waiting_bookings`` with the bookings that remain unmatched, and return all
    originally unmatched totals, whether recovered or not.
    """
    unmatched = materialize(find_unmatched_totals(bookings, customers))
    recovered = unmatched.filter("released_in IS NOT NULL").select(FACT_SCHEMA.names)
    pending = bookings.filter(is_sale()).join(
        unmatched.filter("released_in IS NULL"), list(FACT_KEY), "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_upsert(warehouse.fact(), recovered, list_batches(recovered)),
        lambda: warehouse.table("waiting_bookings").overwrite(
            pending.select(bookings.columns)
        ),
    )
    return unmatched


def fact_late_customer_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Defer sales with no matching customer in their batch until the customer arrives in a later batch."""
    return recover_unmatched_totals(
        *read_feeds(spark, data_dir), Warehouse.at(spark, output_dir)
    )
