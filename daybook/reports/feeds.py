"""Data quality reports for both feeds: rule results, failing rows, column profiles and samples."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField

from daybook.functions.bookings import booked_product
from daybook.functions.values import is_not_blank
from daybook.operators.partitioning import skew_join
from daybook.operators.quality import (
    FLIGHT_NUMBER_RULE,
    HOTEL_NAME_RULE,
    QualityValidator,
)
from daybook.operators.quarantine import find_duplicate_ids
from daybook.operators.sampling import sample_per_group
from daybook.schemas import BOOKINGS, CUSTOMERS, TEXT, Feed
from daybook.session import run_concurrently
from daybook.sources.datasets import read_feeds, read_table
from daybook.sources.scratch import materialize


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    def build_report(rows: DataFrame, feed: Feed) -> DataFrame:
        return report_fn(rows, feed).select(F.lit(feed.name).alias("feed"), "*")

    bookings, customers = read_feeds(spark, data_dir)
    booking_report, customer_report = run_concurrently(
        spark,
        lambda: build_report(bookings, BOOKINGS),
        lambda: build_report(customers, CUSTOMERS),
    )
    return booking_report.unionByName(customer_report)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measured value and pass/fail result of all nineteen data quality rules per batch."""
    return QualityValidator().report(*read_feeds(spark, data_dir))


def repeated_id_variants(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each ID duplicated within a batch, with its total and distinct row counts.

    Duplicate IDs are found first, so that only their rows are shuffled in full.
    """
    return (
        skew_join(
            rows,
            find_duplicate_ids(rows, feed.id_column),
            [feed.id_column, "date_str"],
            "inner",
        )
        .distinct()
        .groupBy("date_str", F.col(feed.id_column).alias("key_value"), "row_count")
        .agg(F.count("*").alias("variants"))
    )


def duplicate_key_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs that violate a uniqueness rule.

    One variant means exact duplicates; more than one means conflicting records.
    """
    return _union_feed_reports(spark, data_dir, repeated_id_variants)


def find_unnamed_bookings(bookings: DataFrame) -> DataFrame:
    """Find hotel and flight bookings whose hotel name or flight number is null or blank.

    ``column_name`` identifies the missing field, and ``rule_passed`` indicates whether the batch still
    passes that column's completeness rule.
    """
    rules = {"Hotel": HOTEL_NAME_RULE, "Flight": FLIGHT_NUMBER_RULE}
    predicates = {
        name: predicate
        for rule in rules.values()
        for name, predicate in rule.counts.items()
    }
    stack_args = ", ".join(
        f"'{kind}', '{rule.column}', {rule.passed}" for kind, rule in rules.items()
    )
    rule_results = materialize(
        bookings.groupBy("date_str")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            )
        )
        .selectExpr(
            "date_str",
            f"stack(2, {stack_args}) AS (booking_type, column_name, rule_passed)",
        )
    )
    return (
        bookings.filter(booked_product().isNull() | ~is_not_blank(booked_product()))
        .join(rule_results, ["date_str", "booking_type"])
        .select(
            "date_str",
            "booking_id",
            "customer_id",
            "booking_type",
            "column_name",
            "rule_passed",
        )
    )


def unnamed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings that count against a completeness rule, so the sender can correct them."""
    return find_unnamed_bookings(read_table(spark, data_dir, "booking_feed"))


def _to_bigint(field: StructField) -> Column:
    match field.dataType:
        case DateType():
            number = F.unix_date(field.name)
        case DecimalType(scale=scale):
            number = F.col(field.name) * 10**scale
        case _:
            number = F.col(field.name)
    return number.cast("bigint").alias(field.name)


def profile_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Compute row, null, blank, exact distinct and most frequent value counts per batch and column.

    String and numeric columns are profiled separately, so each column is read once and no number is
    cast to a string.
    """

    def build_profile(
        columns: Sequence[Column | str], blank_predicate: str
    ) -> DataFrame:
        values = rows.select("date_str", *columns).unpivot(
            "date_str", None, "column_name", "value"
        )
        return (
            values.groupBy(values.columns)
            .count()
            .groupBy("date_str", "column_name")
            .agg(
                F.expr("sum(count) AS row_count"),
                F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
                F.expr(f"sum(IF({blank_predicate}, count, 0)) AS blank_count"),
                F.expr("count(value) AS distinct_count"),
                F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
            )
        )

    string_columns = [
        field.name for field in feed.file_schema if field.dataType == TEXT
    ]
    numeric_columns = [
        _to_bigint(field) for field in feed.file_schema if field.dataType != TEXT
    ]
    return build_profile(string_columns, "trim(value) = ''").unionByName(
        build_profile(numeric_columns, "false")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank, distinct and most frequent value counts for every column and batch."""
    return _union_feed_reports(spark, data_dir, profile_columns)


def batch_inspection_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each batch and booking type for manual inspection."""
    bookings = read_table(spark, data_dir, "booking_feed")
    sample = sample_per_group(bookings, ["date_str", "booking_type"], size, seed)
    return sample.select(
        "date_str", "sample_no", "group_rows", *BOOKINGS.file_schema.names
    )
