"""Near-duplicate detection with SimHash fingerprints, compared 64 at a time using bit planes.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance r must agree on one
of r + 1 bit blocks, so comparing only those that share a block produces no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daybook.llm.arrays import slice_by_budget, concat_ranges, run_bounds
from daybook.llm.columns import row_key, batched_text_udf, text_column
from daybook.llm.tiles import UnionFind, partition_into_tiles, rebatch_by_tile
from daybook.operators.components import find_connected_components
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize

SEED = 42
ROWS_PER_SPLIT = 4096
BLOCKS_PER_BATCH = 1 << 14
ALL_LANES_MASK = np.uint64(2**64 - 1)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a long, by strict bitwise majority of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and a
    text with no words hashes to 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), np.int64
            )
        )

    return batched_text_udf(hash_batch, "long")(text)


def cluster_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the lowest id in
    the connected component. Null and empty texts have fingerprint 0 and are clustered like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    members_df, representatives_df = _cluster_fingerprints(
        fingerprints_df, radius, rows_per_split
    )
    clusters_df = skew_join(members_df, representatives_df, ["root"], "left")
    return skew_join(fingerprints_df, clusters_df, ["node"], "left").selectExpr(
        "key.doc_id", "node AS fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the lowest-id document in each ``cluster_by_simhash`` cluster, with all its columns."""
    _, representatives_df = _cluster_fingerprints(
        _compute_fingerprints(docs_df, shingle_words), radius, ROWS_PER_SPLIT
    )
    keyed_df = docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))
    matched_df = keyed_df.join(
        representatives_df.selectExpr("keeper AS key"), "key", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return matched_df.withColumn("place", row_num).filter("place = 1").select("row.*")


def build_fingerprint_edges(
    nodes_df: DataFrame, radius: int, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be 0 to 63 bits")
    block_bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    buckets = [
        F.xxhash64(
            F.lit(low),
            F.shiftrightunsigned(F.shiftleft("node", 64 - high), 64 - high + low),
        )
        for low, high in pairwise(block_bounds)
    ]
    tiles_df = partition_into_tiles(
        nodes_df.select("node", F.explode(F.array(*buckets)).alias("bucket")),
        rows_per_split,
    )
    return tiles_df.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "node long, other long"
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    node = fingerprint(text_column(), shingle_words).alias("node")
    return materialize(docs_df.select(row_key().alias("key"), node))


def _cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int, rows_per_split: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's cluster ``root`` and each root's representative key (``keeper``)."""
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    nodes_df = materialize(fingerprints_df.groupBy("node").agg(min_key.alias("key")))
    roots_df = find_connected_components(
        build_fingerprint_edges(nodes_df, radius, rows_per_split)
    )
    members_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return members_df.drop("key"), members_df.groupBy("root").agg(
        min_key.alias("keeper")
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, tile_bounds in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        side = batch["side"].to_numpy()
        tile_ends = np.repeat(tile_bounds[1:], np.diff(tile_bounds))
        side_bounds = run_bounds(tile_ends, side)
        starts = np.where(
            side == 0,
            np.arange(len(nodes)) + 1,
            np.repeat(side_bounds[1:], np.diff(side_bounds)),
        )
        union_find = UnionFind(len(nodes))
        for left, right in find_pairs_within_radius(nodes, starts, tile_ends, radius):
            union_find.link(left, right)
        is_non_root = nodes != nodes[union_find.roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[union_find.roots[is_non_root]]}
        )


def find_pairs_within_radius(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) whose 64-bit values are within Hamming distance ``radius``.

    Only pairs with ``starts[i] <= j < ends[i]`` are considered.
    """
    planes = _to_bit_planes(values)
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    for batch_slice in slice_by_budget(block_counts, BLOCKS_PER_BATCH):
        rows = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), block_counts[batch_slice]
        )
        blocks = concat_ranges(starts[batch_slice] // 64, block_counts[batch_slice])
        skip_low = np.maximum(starts[rows] - 64 * blocks, 0).view(np.uint64)
        skip_high = np.maximum(64 * blocks + 64 - ends[rows], 0).view(np.uint64)
        lane_masks = (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high)
        probe_idx, match_masks = _find_lanes_within_radius(
            values[rows], planes, blocks, lane_masks, radius
        )
        hit, lane = np.nonzero(
            np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(-1, 64)
        )
        yield rows[probe_idx[hit]], 64 * blocks[probe_idx[hit]] + lane


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values to bit planes: lane k of ``planes[b, block]`` is bit b of value ``64 * block + k``."""
    padded = np.pad(values, (0, -len(values) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return the matching probe indices and lane masks.

    Each lane has a bit-sliced counter, initialized to overflow at Hamming distance ``radius + 1``.
    A carry-save adder processes two planes at a time, and a block is pruned as soon as all its lanes
    have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES_MASK * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    probe_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b, blocks] ^ (-(probes >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        partial_sum = diff_lo ^ diff_hi
        counter[0], carry = counter[0] ^ partial_sum, (diff_lo & diff_hi) | (
            counter[0] & partial_sum
        )
        for i in range(1, counter_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probe_idx, probes, blocks, lane_masks = (
                probe_idx[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter = [counter_plane[active] for counter_plane in counter]
            if not len(active):
                break
    return probe_idx, lane_masks
