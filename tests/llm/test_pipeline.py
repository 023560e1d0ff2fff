"""Test the corpus pipeline per stage and end to end, using synthetic toxic, duplicate and contaminated rows."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daybook.llm.token_store import TokenStore
from daybook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tests.support import values

RNG = random.Random(0)
VOCABULARY = random_words(RNG, 3000)
ITEM = " ".join(random_words(RNG, 25))
CLEAN_ROWS = [
    (doc_id, " ".join(RNG.choices(VOCABULARY, k=60)), "abcd"[doc_id % 4])
    for doc_id in range(300)
]
# "grimble" is a made-up toxic term.
TOXIC_ROWS = [
    (doc_id, " ".join([*RNG.choices(VOCABULARY, k=60), "grimble"]), "a")
    for doc_id in range(300, 360)
]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[0][1].replace(" ", "\n"), "b"),
    (401, CLEAN_ROWS[0][1], None),
]
CONTAMINATED_ROW = (500, f"{' '.join(random_words(RNG, 30))} {ITEM}", "c")
CORPUS_ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *DUPLICATE_ROWS,
    CONTAMINATED_ROW,
    (600, " ".join(random_words(RNG, 1000) * 100), "d"),
    *((*row, None) for row in EDGE_CASE_ROWS),
]


def write_data_dir(data_dir, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    labels = {
        "doc_id": range(100, 340),
        "toxic": [int(doc_id >= 300) for doc_id in range(100, 340)],
    }
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        data_dir / "documents.parquet",
    )
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, CORPUS_ROWS)
    docs_df = documents(spark, CORPUS_ROWS)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append(Counter(values(docs_df, "doc_id")))

    non_toxic, deduplicated, decontaminated, mixed, tokenized = ids_by_stage
    assert Counter(row[0] for row in CORPUS_ROWS) - non_toxic == Counter(
        range(300, 360)
    )
    assert non_toxic - deduplicated == Counter([400, 401, 901, 902, 904, None])
    assert deduplicated - decontaminated == Counter([500])
    assert mixed <= decontaminated + decontaminated and max(mixed.values()) >= 2
    assert (
        tokenized
        == mixed
        == Counter(
            values(corpus_pipeline.run(spark, data_dir, f"{data_dir}/ids"), "doc_id")
        )
    )
    assert TokenStore.open(f"{data_dir}/ids").keys(spark).count() == mixed.total()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_words_produces_empty_store(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, rows)).isEmpty()
