"""Test benchmark contamination detection against a dynamic-programming edit distance reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.cgk import ItemIndex, min_substring_edit_distance
from daybook.llm.decontamination import drop_contaminated, find_benchmark_items
from daybook.llm.queries import benchmark_leaks
from daybook.llm.words import split_normalized_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_columns,
    table,
)
from tests.support import to_multiset, values


def reference_edit_distance(item, text):
    text, offsets = np.array(text, object), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for word in item:
        row = np.minimum(
            row + 1, np.concatenate([[row[0] + 1], row[:-1] + (text != word)])
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], random_words(rng, 1), [words[pos], *random_words(rng, 1)]]
        )
    return words


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        assert min_substring_edit_distance(
            np.array(item), np.array(text, int)
        ) == reference_edit_distance(item, text)


def test_search_for_edited_items_meets_recall_without_false_positives():
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (5, 8, 14, 20, 33, 59, 120)]
    cases = [
        (item_idx, rng.randint(0, len(item) // 4 + 1))
        for item_idx, item in enumerate(items)
        for _ in range(120)
    ]
    texts = [
        random_words(rng, rng.randrange(3) * 9)
        + apply_random_edits(items[i], edits, rng)
        + random_words(rng, rng.randrange(3) * 9)
        for i, edits in cases
    ]
    index = ItemIndex(
        split_normalized_words(pa.array(map(" ".join, items))),
        edit_share=0.2,
        recall=0.99,
    )
    matches = index.search(split_normalized_words(pa.array(map(" ".join, texts))))

    distances = {
        (text_idx, item_idx): reference_edit_distance(items[item_idx], texts[text_idx])
        for text_idx, (item_idx, _) in enumerate(cases)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 5
    }
    assert matches.items() <= expected.items() and len(expected) < len(distances)
    assert len(matches) >= 0.99 * len(expected) and all(
        pair in matches for pair, edits in expected.items() if not edits
    )


def test_long_item_is_verified_in_full():
    rng = random.Random(4)
    item = random_words(rng, 10_000)
    index = ItemIndex(
        split_normalized_words(pa.array([" ".join(item)])), edit_share=0.2, recall=0.99
    )
    texts = [
        item,
        ["zz"] * 2000 + item[2000:],
        item[:7999],
        [word for word in item if rng.random() > 0.1],
    ]
    matches = index.search(split_normalized_words(pa.array(map(" ".join, texts))))
    assert matches == {(0, 0): 0, (1, 0): 2000, (3, 0): len(item) - len(texts[3])}


def test_item_split_across_texts_does_not_match():
    item = random_words(random.Random(2), 30)
    index = ItemIndex(
        split_normalized_words(pa.array([" ".join(item)])), edit_share=0.2, recall=0.99
    )
    assert (
        index.search(
            split_normalized_words(pa.array([" ".join(item[:15]), " ".join(item[15:])]))
        )
        == {}
    )


@pytest.mark.parametrize("block_characters", [10**6, 100])
def test_handles_edge_case_inputs_and_long_text(spark, block_characters):
    rng = random.Random(3)
    first_item, second_item = (" ".join(random_words(rng, 20)) for _ in range(2))
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (2, None),
            (3, "?!"),
            (4, "Xylophone"),
        ],
    )
    contaminated_rows = [
        (1, f"{' '.join(random_words(rng, 200_000))} {first_item}"),
        (2, f"“{second_item.upper().replace(' ', ', ')}” {first_item}"),
        (3, "a xylophone!"),
    ]
    docs_df = documents(spark, [*contaminated_rows, *EDGE_CASE_ROWS])

    results = find_benchmark_items(
        docs_df, benchmark_df, block_characters=block_characters
    ).collect()
    assert len(results) == len(contaminated_rows) + len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.matches for row in results if row.matches} == {
        1: [(1, 0)],
        2: [(None, 0), (1, 0)],
        3: [(4, 0)],
    }
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_multi_block_benchmark_stays_on_executors_and_scans_once(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    items = [(item_id, " ".join(random_words(rng, 20))) for item_id in range(30)]
    docs_path = str(tmp_path / "docs")
    documents(
        spark, [(item_id, f"before {text} after") for item_id, text in items]
    ).write.parquet(docs_path)
    docs_df = spark.read.parquet(docs_path)
    with monkeypatch.context() as patch:
        for method_name in ("toLocalIterator", "toArrow"):
            patch.setattr(
                type(docs_df),
                method_name,
                lambda *_: pytest.fail("the items left the tasks"),
            )
        result_df = find_benchmark_items(
            docs_df, make_benchmark_df(spark, items), block_characters=500
        )
    assert sorted(result_df.inputFiles()) == sorted(docs_df.inputFiles())
    assert dict(result_df.collect()) == {
        item_id: [(item_id, 0)] for item_id, _ in items
    }


def test_empty_tables(spark):
    assert find_benchmark_items(
        documents(spark, []), make_benchmark_df(spark, [(1, "an item")])
    ).isEmpty()
    for items in ([], [(1, None)]):
        assert drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, items)
        ).count() == len(EDGE_CASE_ROWS)


def test_sample_corpus_matches_reference(spark, sample_dir):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    items = {
        item_id: tokenize(text)
        for item_id, text in read_sample_columns(
            sample_dir, "benchmark", "item_id", "text"
        )
    }
    expected = []
    for doc_id, text in sorted(
        read_sample_columns(sample_dir, "documents", "doc_id", "text")
    ):
        words = tokenize(text)
        vocabulary = set(words)
        candidates = {
            candidate_id: item
            for candidate_id, item in items.items()
            if sum(word not in vocabulary for word in item) <= len(item) // 5
        }
        matched_ids = sorted(
            candidate_id
            for candidate_id, item in candidates.items()
            if reference_edit_distance(item, words) <= len(item) // 5
        )
        expected.append((doc_id, bool(matched_ids), ",".join(map(str, matched_ids))))
    assert (
        values(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "items")
        == expected
    )
    assert any(row[1] for row in expected)
