"""Audit, repair and as-of join operators for the validity intervals of an SCD2 customer history.

A corrupt history may contain any number of rows for one customer. Each operator first reduces them
to one row per customer and day, so window partition size is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.partitioning import skew_join
from daybook.operators.scd2 import ATTRIBUTE_COLUMNS, IS_OPEN
from daybook.schemas import HISTORY_SCHEMA, OPEN_END_DATE
from daybook.sources.scratch import materialize

# In an as-of join, customers with more history rows than this are bucketed into periods of this many days.
PERIOD_DAYS = 32


def _count_interval_boundaries(history: DataFrame) -> DataFrame:
    """Count ``starts``, ``ends`` and ``covering`` per customer and interval boundary date.

    These counts include only rows with valid_from < valid_to; ``covering`` is the number in effect
    on that date. The remaining counts include all rows and are attributed to their start date.
    """
    events = history.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "stack(2, true, valid_from, false, valid_to) AS (is_start, day)",
    )
    count_conditions = {
        "starts": "is_start AND valid_from < valid_to",
        "ends": "NOT is_start AND valid_from < valid_to",
        "versions": "is_start",
        "open_rows": f"is_start AND {IS_OPEN}",
        "empty_rows": "is_start AND valid_to = valid_from",
        "reversed_rows": "is_start AND valid_to < valid_from",
    }
    daily_counts = events.groupBy("customer_id", "day").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    return daily_counts.withColumn(
        "covering", F.sum(F.col("starts") - F.col("ends")).over(window)
    )


def audit_history(history: DataFrame) -> DataFrame:
    """Count interval integrity violations per customer and flag consistent histories as ``sound``.

    Overlapping pairs are counted without a self-join: a row overlaps those in effect on its start date.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    boundaries = _count_interval_boundaries(history).withColumn(
        "length", F.datediff(F.lead("day").over(window), "day")
    )
    span = "datediff(max(IF(ends > 0, day, NULL)), min(IF(starts > 0, day, NULL)))"
    return (
        boundaries.groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("versions", "open_rows", "empty_rows", "reversed_rows")
            ),
            F.expr(
                "sum(starts * (covering - starts) + starts * (starts - 1) DIV 2)"
            ).alias("overlapping_pairs"),
            F.expr(
                f"coalesce({span} - sum(IF(covering > 0, length, 0)), 0) AS gap_days"
            ),
        )
        .withColumn(
            "sound",
            F.expr(
                "open_rows = 1 AND empty_rows + reversed_rows + overlapping_pairs + gap_days = 0"
            ),
        )
    )


def customers_over_time(history: DataFrame) -> DataFrame:
    """Count the active, gained and lost customers on each interval boundary date."""
    was_active = "covering - starts + ends > 0"
    changes = (
        _count_interval_boundaries(history.filter("valid_from < valid_to"))
        .filter(F.col("day") != F.lit(OPEN_END_DATE))
        .groupBy(F.col("day").alias("change_date"))
        .agg(
            F.expr(f"count_if(covering > 0 AND NOT {was_active}) AS gained"),
            F.expr(f"count_if(covering = 0 AND {was_active}) AS lost"),
        )
    )
    # The unpartitioned window is safe because there is at most one row per calendar day.
    active_count = F.sum(F.col("gained") - F.col("lost")).over(
        Window.orderBy("change_date")
    )
    return changes.select(
        "change_date", active_count.alias("valid_customers"), "gained", "lost"
    )


def get_latest_value(history: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each customer's version with the latest valid_to, whether open or closed."""
    latest = F.max(F.struct("valid_to", "valid_from", column))[column]
    return history.groupBy("customer_id").agg(latest.alias(column))


def build_scd2_versions(
    df: DataFrame, order_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD2 versions by dropping consecutive duplicates and ending each row where the next starts.

    ``df`` must have one row per customer and ``order_column`` value. Comparisons are null-safe. Each
    customer's last version is open, and ``version`` numbers them from 1.
    """
    window = Window.partitionBy("customer_id").orderBy(order_column)
    tracked_values = F.struct(*tracked_columns)
    return (
        df.withColumn(
            "_repeats", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("NOT _repeats")
        .drop("_repeats")
        .withColumns(
            {
                "valid_to": F.coalesce(
                    F.lead("valid_from").over(window), F.lit(OPEN_END_DATE)
                ),
                "version": F.row_number().over(window),
            }
        )
    )


def _deduplicate_by_start_date(
    history: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    """Keep the row with the latest valid_to for each customer and start date."""
    return (
        history.groupBy("customer_id", "valid_from")
        .agg(F.max(F.struct("valid_to", *tie_breakers)).alias("row"))
        .select("customer_id", "valid_from", "row.*")
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Rebuild the history with no gaps, overlaps or redundant versions, and one open row per customer."""
    usable_df = history.filter(
        F.col("customer_id").isNotNull() & (F.col("valid_from") < F.lit(OPEN_END_DATE))
    )
    deduped_df = _deduplicate_by_start_date(
        usable_df, ["customer_name", "customer_address", "email", "phone_number"]
    )
    return build_scd2_versions(deduped_df, "valid_from", ATTRIBUTE_COLUMNS).select(
        HISTORY_SCHEMA.names
    )


def _period_start(day: Column | str) -> Column:
    """Return the start date of the period containing ``day``."""
    return F.date_sub(day, F.pmod(F.unix_date(day), PERIOD_DAYS))


def as_of_join(
    df: DataFrame, history: DataFrame, day: str, details: Sequence[str]
) -> DataFrame:
    """Enrich each row with the ``details``, valid_from and valid_to in effect on its ``day``.

    Overlapping versions are resolved by latest start, then latest end, then greatest details.
    The added columns are null when no version matches.

    Each row is joined to one small array of versions, which for most customers is the full history.
    Long histories are first bucketed into periods, so a hot key such as an agency with many
    bookings does not have every booking compared with every version.
    """
    valid_history = history.filter("customer_id IS NOT NULL AND valid_from < valid_to")
    version = F.struct("valid_from", "valid_to", *details)
    customer_key = ["customer_id"]

    def join_effective_version(
        left_df: DataFrame, versions: DataFrame, join_key: Sequence[str]
    ) -> DataFrame:
        version_arrays = versions.groupBy(*join_key).agg(
            F.collect_list("version").alias("versions")
        )
        matching_versions = F.filter(
            "versions",
            lambda v: (v.valid_from <= F.col(day)) & (F.col(day) < v.valid_to),
        )
        return (
            skew_join(left_df, version_arrays, join_key, "left")
            .withColumn("in_force", F.array_max(matching_versions))
            .select(
                *df.columns,
                *(f"in_force.{name}" for name in (*details, "valid_from", "valid_to")),
            )
        )

    all_versions = valid_history.withColumn("version", version)
    hot_keys = materialize(
        valid_history.groupBy(customer_key).count().filter(F.col("count") > PERIOD_DAYS)
    )
    if hot_keys.isEmpty():
        return join_effective_version(df, all_versions, customer_key)

    hot_history = materialize(
        _deduplicate_by_start_date(
            skew_join(valid_history, hot_keys, customer_key, "left_semi"), details
        )
    )
    boundary_periods = F.array_union(
        F.collect_set(_period_start("valid_from")),
        F.collect_set(_period_start("valid_to")),
    )
    periods = materialize(
        hot_history.groupBy(customer_key).agg(boundary_periods.alias("periods"))
    )
    latest_period = F.array_max(
        F.filter("periods", lambda period: period <= F.col(day))
    )
    hot_result = join_effective_version(
        df.join(periods, customer_key).withColumn("period", latest_period),
        _versions_by_period(hot_history.join(periods, customer_key), version),
        [*customer_key, "period"],
    )
    regular_result = join_effective_version(
        *(
            side.join(hot_keys, customer_key, "left_anti")
            for side in (df, all_versions)
        ),
        customer_key,
    )
    return regular_result.unionByName(hot_result)


def _versions_by_period(versions: DataFrame, version: Column) -> DataFrame:
    """Explode each version into the ``periods`` it spans, which are those with an interval boundary.

    Versions covering the same days of a period are reduced to the highest-precedence one, leaving at
    most two per day in the period. Each period also represents the boundary-free periods that follow it.
    """
    first_period = _period_start("valid_from")
    last_period = _period_start("valid_to")
    start_in_period = F.when(first_period == F.col("period"), F.col("valid_from"))
    end_in_period = F.when(last_period == F.col("period"), F.col("valid_to"))
    return (
        versions.withColumn(
            "period",
            F.explode(
                F.filter("periods", lambda p: p.between(first_period, last_period))
            ),
        )
        .groupBy("customer_id", "period", start_in_period, end_in_period)
        .agg(F.max(version).alias("version"))
        .select("customer_id", "period", "version")
    )
