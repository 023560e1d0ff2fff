"""Test the word splitting and hashing kernels, and the tiling of skewed buckets."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.tiles import partition_into_tiles, rebatch_by_tile
from daybook.llm.words import (
    split_normalized_words,
    split_on_whitespace,
    text_slices,
    rolling_hashes,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text("aab \t\n\x00\x1c é\U0001f334", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [words_of(text) for text in texts]
    assert actual.joined(np.ones(actual.bounds[-1], bool)).to_pylist() == list(
        map(" ".join, expected)
    )
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(
        set(split_on_whitespace(pa.array([" ".join(words)])).hashes().tolist())
    ) == len(words)


def test_normalized_words_ignore_case_and_punctuation():
    actual = split_normalized_words(pa.array(["“Été”—DON'T stop¡ 2b。x_y"]))
    assert actual.joined(np.ones(actual.bounds[-1], bool)).to_pylist() == [
        "été don t stop 2b x y"
    ]


def test_rolling_hash_is_position_independent():
    hashes = rolling_hashes(
        split_on_whitespace(pa.array(["a b c x a b c c b a"])).hashes(), 3
    ).tolist()
    assert len(hashes) == 8 and hashes[0] == hashes[4] and len(set(hashes)) == 7
    assert len(rolling_hashes(np.ones(2, np.uint64), 5)) == 0


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "x" * 50, "y", "z" * 7, ""])
    assert [texts[text_slice].to_pylist() for text_slice in text_slices(texts, 20)] == [
        ["", "x" * 50],
        ["y", "z" * 7],
        [""],
    ]


def test_skewed_bucket_tiles_are_bounded_and_cover_each_pair_once(spark):
    nodes_df = spark.range(150).selectExpr(
        "id AS node", "IF(id < 120, -1, id DIV 3) AS bucket"
    )
    tiles = defaultdict(list)
    for row in partition_into_tiles(nodes_df, share_rows=20).collect():
        tiles[row.bucket, row.tile].append((row.node, row.side))
    pair_counts = Counter(
        (node_a, node_b)
        for tile in tiles.values()
        for (node_a, side_a), (node_b, side_b) in combinations(sorted(tile), 2)
        if side_a + side_b == 0
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(150), 2) if b < 120 or a // 3 == b // 3
    )
    assert max(map(len, tiles.values())) < 60


def test_batches_are_split_only_at_tile_boundaries():
    batches = [
        pa.record_batch({"bucket": buckets, "tile": [0] * len(buckets)})
        for buckets in ([1, 1], [1, 2, 3], [3], [4])
    ]
    actual = [
        (batch["bucket"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_tile(batches)
    ]
    assert actual == [([1, 1, 1, 2], [0, 3, 4]), ([3, 3], [0, 2]), ([4], [0, 1])]
