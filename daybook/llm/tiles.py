"""Tiled all-pairs comparison within buckets, keeping task size bounded regardless of bucket size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import run_bounds
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize


def partition_into_tiles(df: DataFrame, share_rows: int) -> DataFrame:
    """Partition rows with ``bucket`` and ``node`` columns into tiles, sorted by bucket, ``tile`` and ``side``.

    A bucket of up to ``share_rows`` rows is one tile. A larger bucket is split into blocks of about that
    size, with one tile per block (side 0) and one per pair of blocks (sides -1 and 1). Any two rows of a
    bucket are therefore paired exactly once, in the tile where their sides sum to zero.
    """
    block_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / share_rows).alias("shares")
    )
    large_buckets = materialize(block_counts.filter("shares > 1"))
    with_block_counts = skew_join(df, large_buckets, ["bucket"], "left").fillna(
        1, "shares"
    )
    replicated = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), shares) AS share",
        "explode(sequence(0, shares - 1)) AS partner",
    )
    tiled = replicated.selectExpr(
        *df.columns,
        "least(share, partner) * shares + greatest(share, partner) AS tile",
        "CAST(sign(share - partner) AS TINYINT) AS side",
    )
    return tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a partition from ``partition_into_tiles`` as batches of whole tiles, each with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = run_bounds(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[:-1]
        pending = [rows.slice(bounds[-1])]
        if bounds[-1]:
            yield rows.slice(0, bounds[-1]), bounds
    for rows in pending:
        yield rows, np.array([0, len(rows)])


class UnionFind:
    """Union-find over the rows of a batch, so that a task emits one edge per row instead of all pairs."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` rows."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
