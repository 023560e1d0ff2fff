"""Join and repartitioning helpers for data that is skewed by key or by batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import materialize

# Approximate maximum number of matches for each replicated row in a salted join.
ROWS_PER_SALT = 200


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run ``rows.join(other, key, how)`` so that a hot key can be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. That rules out the most
    common case: an aggregation by the join key just before or after the join. Adding a join column
    derived from the key forces the join to use its own shuffles. Spark still converts it to a
    broadcast join when runtime statistics show that one side is small.
    """
    key_hash = F.hash(F.col(key[0]).cast("string"))
    joined_df = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), [*key, "_route"], how
    )
    return joined_df.drop("_route")


def salted_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an inner join, using salting to handle keys that may be hot on both sides.

    AQE detects skew by input size, so it misses keys whose join output is far larger. For these
    keys, each row of ``other`` is assigned a salt and ``rows`` is replicated across all salt values.
    """
    key = list(key)
    salt_counts = (
        other.dropna(subset=key)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_of"))
    )
    hot_keys = materialize(salt_counts.filter("_of > 1"))
    if hot_keys.isEmpty():
        return rows.join(other, key)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna(1, "_of")
            .withColumn("_share", F.expr(salt_expr))
            .drop("_of")
        )

    # Materialize because the salt is nondeterministic: a retried task could assign different values.
    salted_df = materialize(
        add_salt(other, "pmod(xxhash64(monotonically_increasing_id()), _of)")
    )
    replicated_df = add_salt(rows, "explode(sequence(0, _of - 1))")
    # Force a sort-merge join. A broadcast would leave a hot key's rows in the few tasks that read them.
    return replicated_df.join(salted_df.hint("merge"), [*key, "_share"]).drop("_share")


def rebalance_by_batch(rows: DataFrame) -> DataFrame:
    """Rebalance rows by batch into evenly sized partitions to avoid writing small files.

    Spark splits any batch that is too large for one partition.
    """
    return rows.hint("rebalance", "date_str")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism. Input that has enough partitions is not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
