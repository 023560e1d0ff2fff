"""Exact ranks, quantiles and running sums over groups of any size.

A window or ``percentile`` shuffles an entire group into one task. These operators instead split each
group into range buckets (the ``band`` column). A task holds at most the distinct values of one bucket,
or one total per bucket. The grouping columns and the numeric ``value`` column must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize

# For monetary values, a bucket holds at most 10,000 distinct amounts.
BUCKET_WIDTH = 100
# Groups with up to this many values are collected into an array and sorted directly.
SMALL_GROUP_THRESHOLD = 50_000


def _with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", F.floor(F.col("value").cast("double") / BUCKET_WIDTH))


def _sum_before(column: str, group: Sequence[str], order: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def _locate_position(
    counts: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row whose cumulative count range contains ``place``, and make ``place`` relative to it."""
    relative_position = F.col("place") - _sum_before("count", [*group, "index"], order)
    return (
        counts.withColumn("place", relative_position)
        .filter("place BETWEEN 1 AND count")
        .drop("count")
    )


def select_rows_at_positions(
    df: DataFrame, group: Sequence[str], order: Sequence[str], positions: Column
) -> DataFrame:
    """Select the rows at the given positions of each group, ordered by ``band`` and then ``order``.

    Each input row represents ``count`` identical rows. ``positions`` is a small array of 1-based positions
    and may reference ``group_rows``, the group size. The result contains the group and order columns,
    ``group_rows``, and the position's ``index`` in that array.

    The first pass only counts rows per bucket. The second shuffles only buckets with a requested position.
    """
    total_count = F.sum("count").alias("count")
    target_buckets = materialize(
        df.groupBy(*group, "band")
        .agg(total_count)
        .withColumn("group_rows", F.sum("count").over(Window.partitionBy(*group)))
        .select("*", F.posexplode(positions).alias("index", "place"))
        .transform(_locate_position, group, ["band"])
    )
    return (
        df.join(target_buckets, [*group, "band"])
        .groupBy(*group, "group_rows", "index", "place", *order)
        .agg(total_count)
        .transform(_locate_position, group, order)
        .drop("place")
    )


def compute_quantiles(
    histogram: DataFrame, group: Sequence[str], parts: int
) -> DataFrame:
    """Compute the ``parts - 1`` quantile cut points of each group; ``parts=2`` gives the lower median.

    The i-th is the lowest ``value`` with at least i / parts of the group's ``count`` at or below it.
    """
    positions = F.array(
        *(
            F.expr(f"({i} * group_rows + {parts - 1}) DIV {parts}")
            for i in range(1, parts)
        )
    )
    return select_rows_at_positions(
        _with_band(histogram), group, ["value"], positions
    ).select(*group, "value")


def compute_median_and_mad(
    df: DataFrame,
    group: Sequence[str],
    min_rows: int = 1,
    small_group: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute the ``median`` and median absolute ``deviation`` of groups with at least ``min_rows`` rows.

    Both use the lower median when the row count is even.
    """
    group_sizes = df.groupBy(*group).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > max(small_group, min_rows)).select(*group)
    )
    if large_groups.isEmpty():
        return _compute_small_group_medians(df, group, min_rows)
    small_group_stats = _compute_small_group_medians(
        skew_join(df, large_groups, group, "left_anti"), group, min_rows
    )
    return small_group_stats.unionByName(
        _compute_large_group_medians(
            skew_join(df, large_groups, group, "left_semi"), group
        )
    )


def _compute_small_group_medians(
    df: DataFrame, group: Sequence[str], min_rows: int
) -> DataFrame:
    def get_lower_median(values: Column) -> Column:
        return F.get(
            F.sort_array(values), F.expr("CAST((size(values) - 1) DIV 2 AS INT)")
        )

    # Keep the median outside the lambda, or Spark may inline it and sort once per element.
    medians = F.array_repeat("median", F.size("values"))
    deviations = F.zip_with(
        "values", medians, lambda value, median: F.abs(value - median)
    )
    return (
        df.groupBy(*group)
        .agg(F.collect_list("value").alias("values"))
        .filter(F.size("values") >= min_rows)
        .withColumn("median", get_lower_median(F.col("values")))
        .select(*group, "median", get_lower_median(deviations).alias("deviation"))
    )


def _compute_large_group_medians(df: DataFrame, group: Sequence[str]) -> DataFrame:
    histogram = materialize(df.groupBy(*group, "value").count())
    medians = materialize(
        compute_quantiles(histogram, group, 2).withColumnRenamed("value", "median")
    )
    deviations = skew_join(histogram, medians, group, "inner").withColumn(
        "value", F.expr("abs(value - median)")
    )
    return compute_quantiles(deviations, [*group, "median"], 2).withColumnRenamed(
        "value", "deviation"
    )


def compute_max_abs_running_sum(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each group's maximum absolute running sum of ``weight``, ordered by ``value``, as ``swing``."""
    total_weight = F.sum("weight").alias("weight")
    return (
        _with_band(df.groupBy(*group, "value").agg(total_weight))
        .withColumn(
            "level",
            _sum_before("weight", [*group, "band"], ["value"]) + F.col("weight"),
        )
        .groupBy(*group, "band")
        .agg(total_weight, F.min("level").alias("low"), F.max("level").alias("high"))
        .withColumn("start", _sum_before("weight", group, ["band"]))
        .groupBy(*group)
        .agg(F.expr("max(greatest(abs(start + low), abs(start + high))) AS swing"))
    )


def with_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based ``rank`` column. ``order`` must not have ties.

    Rows are numbered within each partition of a distributed sort; only the per-partition counts go
    through a single task.
    """
    indexed_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_task": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_offsets = (
        indexed_df.groupBy("_task")
        .agg(F.count("*").alias("count"), F.min("_serial").alias("first"))
        .select(
            "_task",
            (_sum_before("count", [], ["_task"]) + 1 - F.col("first")).alias("_shift"),
        )
    )
    return indexed_df.join(partition_offsets, "_task").selectExpr(
        *df.columns, "_serial + _shift AS rank"
    )
