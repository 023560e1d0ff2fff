"""Test toxicity model accuracy on held-out texts. The toxic terms are made up for these tests."""

import random
import shutil
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.llm import toxicity
from daybook.llm.queries import toxicity_scores
from daybook.llm.toxicity import THRESHOLD, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_columns,
    table,
)
from tests.support import to_multiset, values

VOCABULARY = random_words(random.Random(0), 2000)


def generate_labelled_texts(count, seed):
    """Yield (doc_id, text, label) rows where toxicity is signalled by a unigram, bigram or skip-gram."""
    rng = random.Random(seed)
    for doc_id in range(count):
        filler = rng.choice(VOCABULARY)
        is_toxic = rng.random() < 0.3
        phrases = (
            ["grimble", "sour turnip", f"you {filler} walnut"]
            if is_toxic
            else ["turnip sour", f"walnut {filler} you", ""]
        )
        yield doc_id, " ".join(
            [
                *rng.choices(VOCABULARY, k=20),
                rng.choice(phrases),
                *rng.choices(VOCABULARY, k=20),
            ]
        ), int(is_toxic)


def create_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def train_model(spark, rows, **options):
    edge_case_labels = [
        (None, 1),
        (900, None),
        (901, 0),
        (904, 0),
        (904, 0),
        (905, 7),
        (12345678, 1),
    ]
    docs_df = documents(
        spark, [(doc_id + 1000, text) for doc_id, text, _ in rows] + EDGE_CASE_ROWS
    )
    return train_toxicity_model(
        docs_df,
        create_labels_df(
            spark,
            [(doc_id + 1000, label) for doc_id, _, label in rows] + edge_case_labels,
        ),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, list(generate_labelled_texts(3000, seed=1)))


@pytest.mark.parametrize("shard_bytes", [toxicity.SHARD_BYTES, 400_000])
def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", shard_bytes)
    trained_model = train_model(spark, list(generate_labelled_texts(3000, seed=1)))
    held_out_rows = list(generate_labelled_texts(500, seed=2))
    scores = values(
        trained_model.score(documents(spark, [row[:2] for row in held_out_rows])),
        "doc_id",
        "score",
    )
    assert (
        sum(
            (score >= THRESHOLD) != row[2]
            for (_, score), row in zip(scores, held_out_rows)
        )
        <= 2
    )
    assert len(trained_model.features) < 1000


def test_learns_rare_toxic_term_regardless_of_shard_count(spark, monkeypatch):
    rng = random.Random(3)
    rare_term_rows = [
        (5000 + i, " ".join([*rng.choices(VOCABULARY, k=20), "snarfle"]), 1)
        for i in range(6)
    ]
    rows = [*generate_labelled_texts(3000, seed=1), *rare_term_rows]
    baseline_model = train_model(spark, rows)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 50_000)
    sharded_model = train_model(spark, rows)
    assert sharded_model.drop_toxic(documents(spark, [(1, "what a snarfle")])).isEmpty()
    assert sharded_model.features.tolist() == baseline_model.features.tolist()
    assert sharded_model.weights.tolist() == baseline_model.weights.tolist()


def test_learns_only_bias_from_single_toxic_example(spark):
    assert train_model(spark, [(0, "grimble", 1)]).features.tolist() == [
        toxicity.BIAS_INDEX
    ]


def test_model_is_independent_of_row_order(spark, model):
    retrained_model = train_model(
        spark, list(generate_labelled_texts(3000, seed=1))[::-1]
    )
    assert (retrained_model.features.tolist(), retrained_model.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )


def test_keeps_edge_case_rows_and_detects_toxic_term_at_end_of_long_text(spark, model):
    long_text = " ".join(VOCABULARY[:50] * 4000)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} GRIMBLE!")]
    )
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    )
    assert all(
        0 < score < 1
        for score in values(model.score(documents(spark, EDGE_CASE_ROWS)), "score")
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_scores_are_zero_without_training_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert values(
        train_toxicity_model(docs_df, create_labels_df(spark, [])).score(docs_df),
        "score",
    ) == [0] * len(EDGE_CASE_ROWS)


def test_precision_and_recall_on_held_out_sample(spark, large_sample_dir):
    labels = dict(read_sample_columns(large_sample_dir, "labels", "doc_id", "toxic"))
    predictions = [
        row
        for row in toxicity_scores(spark, large_sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in predictions)
    assert true_positives >= 0.95 * sum(
        row.predicted for row in predictions
    ) and true_positives >= 0.9 * sum(labels[row.doc_id] for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % 4 == 2

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ is_held_out(doc_id)}
        for doc_id, label in read_sample_columns(
            sample_dir, "labels", "doc_id", "toxic"
        )
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    scores = to_multiset(toxicity_scores(spark, sample_dir))
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == scores
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)
