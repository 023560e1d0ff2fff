"""Test repeated passage removal against a brute-force count of all sliding windows."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from daybook.llm.queries import repeated_passages
from daybook.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_columns,
    words_of,
)
from tests.support import to_multiset


def reference_substring_removal(rows, window):
    doc_words = [tuple(words_of(text)) for _, text in rows]
    window_counts = Counter(
        words[i : i + window]
        for words in doc_words
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, doc_words):
        removed_positions = {
            i + offset
            for i in range(len(words))
            if window_counts[words[i : i + window]] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), tuple(sorted(removed_positions))


def assert_matches_reference_removal(spark, rows, window):
    actual = Counter()
    for row in remove_repeated_passages(documents(spark, rows), window).collect():
        removed_positions = tuple(i for span in row.removed for i in range(*span))
        assert row.n_removed == len(removed_positions)
        actual[row.doc_id, row.text, row.n_words, removed_positions] += 1
    assert actual == Counter(reference_substring_removal(rows, window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_passage_at_every_offset_pair_unless_shorter_than_window(spark):
    rng, texts = random.Random(0), []
    for offset_a in range(21):
        for offset_b in range(21):
            for length in (34, 35):
                passage = random_words(rng, length)
                texts += [
                    random_words(rng, offset_a)
                    + passage
                    + random_words(rng, offset_b % 3),
                    random_words(rng, offset_b) + passage,
                ]
    assert_matches_reference_removal(spark, list(enumerate(map(" ".join, texts))), 35)


@pytest.mark.parametrize("window", [1, 5, 12, 14])
def test_removes_overlapping_repeats_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert_matches_reference_removal(spark, rows + EDGE_CASE_ROWS, window)


def test_handles_frequent_passage_repeated_word_duplicate_rows_and_long_document(spark):
    rng = random.Random(1)
    frequent_passage = random_words(rng, 50)
    long_doc_words = random_words(rng, 150_000)
    duplicate_text = " ".join(random_words(rng, 40))
    rows = [
        (
            doc_id,
            " ".join(
                random_words(rng, doc_id % 30) + frequent_passage + random_words(rng, 5)
            ),
        )
        for doc_id in range(300)
    ]
    rows += [
        (400, "no " * 36),
        (401, "so " * 35),
        (402, "\n".join(long_doc_words + long_doc_words[70_000:70_040])),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    assert_matches_reference_removal(spark, rows + EDGE_CASE_ROWS, 35)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_matches_reference_removal(spark, rows, 35)


def test_repeated_passages_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_substring_removal(
        read_sample_columns(sample_dir, "documents", "doc_id", "text"), 35
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == Counter(
        (doc_id, word_count, len(removed_positions), sha256(text.encode()).hexdigest())
        for doc_id, text, word_count, removed_positions in expected
    )
