"""Uniform per-group sampling that is deterministic for a given input and seed, regardless of row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.order_statistics import select_rows_at_positions
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, group: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding ``sample_no`` and ``group_rows``.

    Positions are sampled from a deterministic ordering of each group, so every copy of a duplicate row
    has its own chance of selection. The ordering hashes n rows into sqrt(n) buckets, and only buckets
    containing a sampled position are shuffled. Rows with a null in any ``group`` column are excluded.
    """
    if sample_size < 1:
        raise ValueError("a sample needs at least one row")
    columns = df.columns
    bucket_counts = materialize(
        df.groupBy(*group).agg(F.ceil(F.sqrt(F.count("*"))).alias("bands"))
    )
    bucketed_df = skew_join(df, bucket_counts, group, "inner").select(
        *columns,
        F.pmod(F.xxhash64(*columns), "bands").alias("band"),
        F.lit(1).alias("count"),
    )
    order_columns = [name for name in columns if name not in group]
    sampled_df = select_rows_at_positions(
        bucketed_df,
        group,
        order_columns,
        _sample_distinct_positions(group, sample_size, seed),
    )
    return sampled_df.select(
        (F.col("index") + 1).alias("sample_no"), "group_rows", *columns
    )


def _sample_distinct_positions(
    group: Sequence[str], sample_size: int, seed: int
) -> Column:
    """Sample positions with Floyd's algorithm: draw from a growing range, using its upper bound on collision."""

    def append_position(acc: Column, upper_bound: Column) -> Column:
        position = F.pmod(F.xxhash64(F.lit(seed), *group, upper_bound), upper_bound) + 1
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, position), upper_bound).otherwise(position),
        )

    upper_bounds = F.expr(
        f"sequence(greatest(group_rows - {sample_size - 1}, 1), group_rows)"
    )
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), append_position)
