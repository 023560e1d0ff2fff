"""End-to-end Parquet tests for each CLI command. The texts, insult and email address are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from daybook.llm.cli import main
from tests.llm.corpus import random_words
from tests.support import values

STORY, OTHER_STORY = (
    " ".join(random_words(random.Random(seed), 30)) for seed in range(2)
)


def make_docs(*texts):
    return {"doc_id": list(range(len(texts))), "text": texts}


@pytest.fixture
def saved(tmp_path):
    def write_parquet(name, columns):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write_parquet


@pytest.fixture
def run(spark, saved, tmp_path):
    def run_command(command, columns, *options):
        main([command, saved("input", columns), str(tmp_path / "output"), *options])
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


def test_extract(run):
    page = {
        "page_id": [1],
        "url": ["//a.example"],
        "html": ["<nav>Home</nav><p>Tides &amp; winds"],
    }
    assert values(run("extract", page), "text") == ["Tides & winds"]


def test_licences_with_custom_catalogue(run, tmp_path):
    (tmp_path / "Pier-1.txt").write_text(STORY, encoding="utf-8")
    result_df = run("licences", make_docs(STORY.upper()), "--catalogue", str(tmp_path))
    assert [match.licence for match in result_df.first().matches] == ["Pier-1"]


def test_mask_redacts_pii_and_does_not_overwrite_output(run):
    (row,) = run("mask", make_docs("write to ada@pier.example today")).collect()
    assert "write to" in str(row) and "ada@" not in str(row)
    with pytest.raises(AnalysisException, match="already exists"):
        run("mask", make_docs(""))


def test_drop_toxic(run, saved):
    labels_path = saved("labels", {"doc_id": list(range(60)), "toxic": [1, 0, 0] * 20})
    result_df = run(
        "drop-toxic",
        make_docs(*["you grimble", "you sailor", "fair winds"] * 20),
        "--labels",
        labels_path,
    )
    assert set(values(result_df, "text")) == {"you sailor", "fair winds"}


def test_drop_copies(run):
    assert values(
        run("drop-copies", make_docs(STORY, STORY, OTHER_STORY), "--radius", "0"),
        "doc_id",
    ) == [0, 2]


def test_drop_leaks_requires_benchmark(run, saved):
    with pytest.raises(SystemExit):
        run("drop-leaks", make_docs(STORY))
    benchmark_path = saved("benchmark", {"item_id": [1], "text": [STORY]})
    assert values(
        run("drop-leaks", make_docs(STORY, OTHER_STORY), "--benchmark", benchmark_path),
        "doc_id",
    ) == [1]


def test_cut_repeats(run):
    assert values(
        run("cut-repeats", make_docs("a b c d", "b c d e"), "--window", "3"), "text"
    ) == ["a", "e"]


def test_group_vectors(run):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [1.0, 0.1], [1.0, 0.5]]}
    assert values(
        run("group-vectors", vectors, "--threshold", "0.99"), "component_id"
    ) == [1, 1, 3]
