"""Near-duplicate detection for embeddings using E8 lattice LSH, verified by cosine similarity.

Identical vectors are deduplicated first. Each vector then probes its own cell and the nearest neighbouring
cells in several hash tables. Most probes collide only with dissimilar vectors, so the search has two stages:

1. Screening shuffles a 32-byte sketch instead of the vector and keeps probes that collide with a similar sketch.
2. Verification repeats those probes with the full vector. A pair is counted only at its first collision, so
   tasks emit link counts and a spanning forest, and the full list of pairs is never materialized.

Both stages run in passes, each of which cleans up its shuffle files before the next begins, so disk usage
doesn't grow with the number of tables.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import id_column
from daybook.llm.lattice import LatticeHash, shared_cell_mask
from daybook.llm.sign_sketch import unpack_signs, sign_cosine_lower_bound, sketches
from daybook.llm.tiles import UnionFind, partition_into_tiles, rebatch_by_tile
from daybook.operators.components import find_connected_components
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize, materialize_with_shuffle_cleanup

ROWS_PER_SPLIT = 768
COSINES_PER_BATCH = 1 << 17

# Shuffle volume per pass: the sketches for this many tables, or about this many copies of the vectors.
TABLES_PER_PASS = 3
COPIES_PER_PASS = 2

# Fraction of the false negative budget (1 - recall) allocated to screening.
SCREENING_FALSE_NEGATIVE_RATE = 0.01


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    share_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` (the connected component's minimum id) per input row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``; identical vectors are
    always found. Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Duplicate rows are linked to each other. A component's id
    is null only if all its ids are null. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    vector = F.col("embedding")
    rows = embeddings.select(
        id_column("vec_id"),
        vector,
        F.when(_is_finite_nonzero(vector), _hash_vector(vector)).alias("node"),
    )
    grouped = rows.dropna(subset="node").groupBy("node", "embedding")
    nodes = materialize(
        grouped.agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
    )

    num_nodes = max(nodes.count(), 1)
    search = _SimilaritySearch(
        LatticeHash.design(num_nodes, threshold, recall), threshold, recall, share_rows
    )
    candidates = search.screen(nodes)
    edges = search.verify(
        nodes,
        candidates,
        passes=math.ceil(candidates.count() / (COPIES_PER_PASS * num_nodes)) or 1,
    )

    members = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(edges.select("node", "other")), "node", "left")
        .selectExpr(
            "node",
            "lowest",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    components = members.groupBy("root").agg(F.min("lowest").alias("component_id"))
    node_components = skew_join(members, components, ["root"], "left")
    return skew_join(
        rows.drop("embedding"), node_components, ["node"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit content hash of the vector, independent of row ids."""
    halves = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*halves))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search over ``nodes``: distinct vectors with a ``node`` key and a ``copies`` count."""

    hashing: LatticeHash
    threshold: float
    recall: float
    share_rows: int

    def screen(self, nodes: DataFrame) -> DataFrame:
        """Return the ``node``, ``table`` and ``bucket`` of each probe that collides with a similar sketch."""
        tables = range(self.hashing.tables)
        table_groups = [
            tables[start : start + TABLES_PER_PASS]
            for start in tables[::TABLES_PER_PASS]
        ]
        return reduce(
            DataFrame.union,
            [self._screen_tables(nodes, group) for group in table_groups],
        )

    def verify(self, nodes: DataFrame, candidates: DataFrame, passes: int) -> DataFrame:
        """Return the ``node``, link count (including duplicates) and union-find root of each probe with links."""

        def verify_pass(pass_idx: int) -> DataFrame:
            pass_candidates = candidates.filter(
                F.pmod("bucket", F.lit(passes)) == pass_idx
            )
            tiles = partition_into_tiles(
                pass_candidates.join(nodes.drop("lowest"), "node"), self.share_rows
            )
            return tiles.mapInArrow(
                self._count_links, "node binary, other binary, links long"
            )

        return reduce(
            DataFrame.union,
            [materialize_with_shuffle_cleanup(verify_pass(i)) for i in range(passes)],
        )

    def _screen_tables(self, nodes: DataFrame, tables: range) -> DataFrame:
        @F.arrow_udf("binary")
        def sketch_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, _map_unit_vectors(sketches, vectors)), pa.binary()
            )

        def compute_cell_ids(unit_vectors: np.ndarray) -> np.ndarray:
            return np.hstack(
                [self.hashing.cells(unit_vectors, table) for table in tables]
            )

        @F.arrow_udf("array<long>")
        def cells_udf(vectors: pa.Array) -> pa.Array:
            ids = _map_unit_vectors(compute_cell_ids, vectors)
            return pa.FixedSizeListArray.from_arrays(ids.ravel(), ids.shape[1]).cast(
                pa.list_(pa.int64())
            )

        hashed = nodes.select(
            "node",
            sketch_udf("embedding").alias("sketch"),
            cells_udf("embedding").alias("cells"),
        )
        probes = hashed.selectExpr(
            "node", "sketch", "posexplode(cells) AS (visit, bucket)"
        ).selectExpr(
            "node",
            "sketch",
            f"{tables.start} + visit DIV {self.hashing.probes} AS table",
            "bucket",
        )
        tiles = partition_into_tiles(probes, self.share_rows)
        candidates = tiles.mapInArrow(
            self._with_company, "node binary, table long, bucket long"
        )
        return materialize_with_shuffle_cleanup(candidates.distinct())

    def _with_company(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        threshold = sign_cosine_lower_bound(
            self.threshold, SCREENING_FALSE_NEGATIVE_RATE * (1 - self.recall)
        )
        for batch, bounds in rebatch_by_tile(batches):
            side = batch["side"].to_numpy()
            is_candidate = np.zeros(len(batch), bool)
            signs = unpack_signs(b"".join(batch["sketch"].to_pylist()))
            for start, end in _multi_row_tiles(bounds):
                for pairs in _find_similar_pairs(
                    signs[start:end], side[start:end], threshold
                ):
                    is_candidate[start + pairs] = True
            yield batch.select(["node", "table", "bucket"]).filter(is_candidate)

    def _count_links(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_tile(batches):
            tables = batch["table"].to_numpy()
            cells = batch["bucket"].to_numpy()
            side = batch["side"].to_numpy()
            copies = batch["copies"].to_numpy()
            forest = UnionFind(len(batch))
            link_counts = np.zeros(len(batch), np.int64)
            for start, end in _multi_row_tiles(bounds):
                vectors = _to_scaled_matrix(batch["embedding"][start:end])
                for pairs in _find_similar_pairs(
                    vectors, side[start:end], self.threshold
                ):
                    src, dst = start + self._first_meetings(
                        pairs, vectors, tables[start], cells[start]
                    )
                    np.add.at(link_counts, src, copies[dst])
                    np.add.at(link_counts, dst, copies[src])
                    forest.link(src, dst)
            linked_idx = np.flatnonzero(link_counts)
            nodes = batch["node"]
            roots = nodes.take(forest.roots[linked_idx])
            yield pa.record_batch(
                {
                    "node": nodes.take(linked_idx),
                    "other": roots,
                    "links": link_counts[linked_idx],
                }
            )

    def _first_meetings(
        self, pairs: np.ndarray, vectors: np.ndarray, table: int, cell: int
    ) -> np.ndarray:
        """Return the pairs that don't also collide in an earlier table or in a lower-id cell of this table."""
        cells = np.zeros((len(vectors), self.hashing.probes), np.int64)
        for table_idx in range(table + 1):
            active_idx = np.flatnonzero(np.bincount(pairs.ravel()))
            cells[active_idx] = self.hashing.cells(
                _l2_normalize(vectors[active_idx]), table_idx
            )
            src_cells, dst_cells = cells[pairs]
            is_earlier = (src_cells < cell) | (table_idx < table)
            pairs = pairs[
                :, ~(shared_cell_mask(src_cells, dst_cells) & is_earlier).any(axis=1)
            ]
            if not pairs.size:
                break
        return pairs


def _multi_row_tiles(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    return ((start, end) for start, end in pairwise(bounds.tolist()) if end - start > 1)


def _find_similar_pairs(
    vectors: np.ndarray, side: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield each similar pair in a tile once, batched into (2, n) index arrays of bounded size."""
    norms = np.linalg.norm(vectors, axis=1)
    left_end = np.count_nonzero(side <= 0)
    right_start = np.count_nonzero(side < 0)
    step = max(COSINES_PER_BATCH // len(vectors), 1)
    for start in range(0, left_end, step):
        left = slice(start, min(start + step, left_end))
        right = slice(max(start + 1, right_start), None)
        is_similar = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        pairs = (np.argwhere(is_similar) + (left.start, right.start)).T
        if (is_ascending := pairs[0] < pairs[1]).any():
            yield pairs[:, is_ascending]


def _map_unit_vectors(
    func: Callable[[np.ndarray], np.ndarray], vectors: pa.Array
) -> np.ndarray:
    """Apply ``func`` to the normalized vectors, grouped by dimension, and return one row each in input order."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    index_groups = [
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ]
    rows = np.concatenate(
        [
            func(_l2_normalize(_to_scaled_matrix(vectors.take(indices))))
            for indices in index_groups
        ]
    )
    return rows[np.argsort(np.concatenate(index_groups))]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares can't overflow."""
    values = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
