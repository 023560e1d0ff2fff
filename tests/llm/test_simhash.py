"""Test SimHash clustering against brute-force pairwise fingerprint comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from daybook.llm.queries import simhash_duplicates
from daybook.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    find_components,
    min_non_null_id,
    random_words,
    read_sample_columns,
    words_of,
)
from tests.support import to_multiset, values


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    components = find_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ),
    )
    return [
        (
            rows[i][0],
            fingerprints[i],
            min_non_null_id(rows[j][0] for j in components[i]),
        )
        for i in indices
    ]


def generate_clustered_fingerprints(count):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


def hamming_distance(left, right):
    return (int(left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = np.tile(generate_clustered_fingerprints(150), 2)
    starts, ends = np.sort(np.random.default_rng(0).integers(0, 301, (2, 300)), axis=0)
    actual = [
        pair
        for left, right in find_pairs_within_radius(fingerprints, starts, ends, radius)
        for pair in zip(left, right)
    ]
    assert actual == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize(("radius", "share_rows"), [(2, 4096), (2, 7), (3, 7)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, radius, share_rows
):
    fingerprints = generate_clustered_fingerprints(500).tolist()
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": fingerprints})), radius, share_rows
    ).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def test_clusters_and_deduplicates_edge_cases_and_long_near_duplicates(spark):
    long_doc_words = random_words(random.Random(2), 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (2, " ".join(long_doc_words)),
        (1, " ".join(long_doc_words[1:])),
        (3, "Two ÉÉ"),
        (4, "tWO\nÉÉ"),
        (5, "two éé"),
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in cluster_by_simhash(documents(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(reference_duplicate_groups(rows))

    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 1, 3, 5, 900, 903, 904, 905, 905]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()


def test_simhash_duplicates_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_sample_columns(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(simhash_duplicates(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
