"""Test lattice hashing against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.embeddings import cluster_embeddings
from daybook.llm.lattice import E8_ROOTS, LatticeHash, shared_cell_mask, nearest_points
from daybook.llm.queries import embedding_duplicates
from daybook.llm.sign_sketch import unpack_signs, sign_cosine_lower_bound, sketches
from tests.llm.corpus import find_components, read_sample_columns, table
from tests.support import to_multiset, values


def make_embeddings_df(spark, rows, element_type=pa.float64()):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(row.sum()), min(components[vec_id]))
        for vec_id, row in enumerate(adjacency)
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize("corpus_size", [1000, 10**6, 10**8])
def test_hash_tables_meet_recall_at_threshold(corpus_size):
    rng = np.random.default_rng(1)
    lattice_hash = LatticeHash.design(corpus_size, threshold=0.9, recall=0.99)
    vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    neighbours = make_vectors_at_cosine(vectors, 0.9, rng)
    collisions = [
        shared_cell_mask(
            lattice_hash.cells(vectors, table_idx),
            lattice_hash.cells(neighbours, table_idx),
        ).any(axis=1)
        for table_idx in range(lattice_hash.tables)
    ]
    assert np.any(collisions, axis=0).mean() > 0.975


@pytest.mark.parametrize("dimension", [2, 64, 768])
def test_sketch_filter_keeps_similar_pairs_and_rejects_dissimilar_pairs(dimension):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.standard_normal((5000, dimension)))

    def compute_pass_rate(cosine):
        sides = vectors, make_vectors_at_cosine(vectors, cosine, rng)
        left_signs, right_signs = (
            unpack_signs(sketches(side).tobytes()) for side in sides
        )
        return (
            (left_signs * right_signs).mean(axis=1)
            >= sign_cosine_lower_bound(0.9, risk=1e-5)
        ).mean()

    assert (compute_pass_rate(0.9), compute_pass_rate(0.2)) == (1, 0)


@pytest.mark.parametrize("share_rows", [768, 25])
def test_counts_each_edge_once_in_dense_clusters_chains_and_duplicates(
    spark, share_rows
):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((300, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 200, axis=0), 0.99, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:20],
                cluster[:5],
                3 * base_vectors[2:9],
                *chain,
            ]
        )
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        share_rows=share_rows,
    )
    assert values(
        result_df, "vec_id", "n_links", "component_id"
    ) == reference_duplicate_groups(vectors)


def test_oversized_cluster_keeps_all_edges(spark):
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(
        np.repeat(normalize_vectors(rng.standard_normal((1, 64))), 1500, axis=0),
        0.995,
        rng,
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(cluster.tolist())))
    )
    assert values(result_df, "vec_id", "n_links", "component_id") == [
        (vec_id, 1499, 0) for vec_id in range(1500)
    ]


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    neighbours = np.vstack(
        [
            make_vectors_at_cosine(vectors[:500], 0.900001, rng),
            make_vectors_at_cosine(vectors[500:], 0.899999, rng),
        ]
    )
    result_df = cluster_embeddings(
        make_embeddings_df(
            spark, list(enumerate(np.vstack([vectors, neighbours]).tolist()))
        )
    )
    edge_counts = np.array(
        [count for _, count in values(result_df, "vec_id", "n_links")]
    )
    assert edge_counts[:500].mean() >= 0.99 and not edge_counts[500:1000].any()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e290]),
        (21, [1e-310, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [-1.0, 0.0]), (23, [0.5] * 5000), (24, [0.25] * 5000)]
    expected = [(vec_id, 0, vec_id) for vec_id in range(12)]
    expected += [
        (20, 3, 20),
        (20, 3, 20),
        (None, 3, 20),
        (21, 3, 20),
        (22, 0, 22),
        (None, 0, None),
        (23, 1, 23),
        (24, 1, 23),
    ]
    assert to_multiset(cluster_embeddings(make_embeddings_df(spark, rows))) == Counter(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [], pa.float32())).isEmpty()


def test_sample_embeddings_match_reference(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_columns(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert to_multiset(embedding_duplicates(spark, sample_dir)) == Counter(
        (*row, row[0] == row[2]) for row in reference_duplicate_groups(vectors)
    )
