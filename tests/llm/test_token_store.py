"""Test that token store round trips exactly match the output of the tokenizers library."""

import os
import random
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daybook.errors import DaybookError
from daybook.llm import tokenizing
from daybook.llm.perfect_hash import PerfectHash
from daybook.llm.queries import TOKENIZER_FILE, token_ids
from daybook.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_columns,
    table,
)
from tests.support import settings, values


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r.,.'!7é\x00\x1c\x85  　\U0001f334",
        "word",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = tokenizing.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2 - 7, np.arange(count) % 2])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 3.5 * count + 2000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1, 0], [2, 0], [1, 0]]))


@pytest.mark.parametrize("flooding_id", [None, 50])
def test_skewed_doc_id_is_split_across_shards_with_consecutive_copy_numbers(
    spark, tmp_path, flooding_id
):
    rng = random.Random(2)
    hot_key_texts = sorted(" ".join(random_words(rng, 9)) for _ in range(700))
    rows = [(doc_id, "calm") for doc_id in range(1, 100, 2)] + [
        (flooding_id, text) for text in hot_key_texts
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_store(
            documents(spark, rows), str(tmp_path), get_tokenizer_path(), end_id=2
        )

    shard_sizes = [shard.stat().st_size for shard in tmp_path.glob("ids-*.bin")]
    assert max(shard_sizes) < sum(shard_sizes) / 4
    stored_rows = store.read(store.keys(spark)).collect()
    actual = {
        row.copy: np.frombuffer(row.ids, "<u4").tolist()
        for row in stored_rows
        if row.doc_id == flooding_id
    }
    assert len(stored_rows) == len(rows) and actual == {
        copy: [*ids, 2] for copy, ids in enumerate(reference_token_ids(hot_key_texts))
    }


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_cases_round_trip_in_order_via_bulk_reads_and_point_lookups(
    spark, tmp_path, end_id, id_type
):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(random_words(rng, 9)))
        for doc_id in (*range(-40, 40), 2**63 - 1, -(2**63))
    ]
    rows += [*EDGE_CASE_ROWS, (77, " ".join(random_words(rng, 500) * 400))]
    store_dir = tmp_path / "a store 100%"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, rows), str(store_dir), get_tokenizer_path(), end_id
        )

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    expected_ids = [
        [*tokens, end_id] for tokens in reference_token_ids(text for _, text in rows)
    ]
    keys = [
        (doc_id, [row[0] for row in rows[:i]].count(doc_id))
        for i, (doc_id, _) in enumerate(rows)
    ]
    shards = sorted(store_dir.glob("ids-*.bin"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, id_type) for shard in shards]
    ).tolist() == sum(expected_ids, [])

    # Simulate an orphaned shard from a task attempt whose executor was lost.
    (store_dir / "ids-000000-lost.bin").write_bytes(b"\xff" * 99)
    store = TokenStore.open(str(store_dir))
    actual = values(
        store.read(store.keys(spark)), "start", "doc_id", "copy", "n_tokens", "ids"
    )
    starts = accumulate(map(len, expected_ids), initial=0)
    assert actual == [
        (start, *key, len(tokens), np.array(tokens, "<u4").tobytes())
        for start, key, tokens in zip(starts, keys, expected_ids)
    ]
    assert [store.get(*key).tolist() for key in keys] == expected_ids
    assert (
        not any(store.get(doc_id) is not None for doc_id in range(1000, 1300))
        and store.get(904, 2) is None
    )

    lookup_keys_df = table(
        spark,
        [(5, 0), (5, 0), (7, 0), (7, 1), (555, 0), (8, None)],
        doc_id=pa.int64(),
        copy=pa.int32(),
    )
    assert values(store.read(lookup_keys_df), "doc_id", "ids") == [
        (doc_id, store.get(doc_id).astype("<u4").tobytes()) for doc_id in (5, 5, 7)
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), 2
    )
    assert store.read(store.keys(spark)).isEmpty() and store.get(1) is None
    with pytest.raises(DaybookError, match="not empty"):
        write_token_store(
            documents(spark, EDGE_CASE_ROWS), str(tmp_path), get_tokenizer_path(), 2
        )


def test_token_ids_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = sorted(read_sample_columns(sample_dir, "documents", "doc_id", "text"))
    expected_ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (row[0], start, len(tokens), crc32(tokens))
        for row, start, tokens in zip(rows, starts, expected_ids)
    ]
    assert (
        values(token_ids(spark, sample_dir), "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
