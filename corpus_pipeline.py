"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and
benchmark tables, and processes the full output of the previous stage. All stages except the last
preserve the document schema. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA STORE``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.mixing import mix_sources
from daybook.llm.queries import (
    fit_toxicity,
    read_corpus_table,
    store_and_verify,
    training_mix_config,
)
from daybook.llm.simhash import drop_near_duplicates
from daybook.session import session_builder
from daybook.sources.datasets import table_path
from daybook.sources.scratch import interim_results, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty; without labels, all rows are kept."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Duplicate rows share a cluster, as do all blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet its source's target weight. Blank texts are excluded."""
    return mix_sources(docs, training_mix_config())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write a token store and read back one row per stored copy. Null text encodes to just the end token."""
    return store_and_verify(docs, store)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage.

    ``store`` is a new directory for the token IDs. If omitted, they last only until the application exits.
    """
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, tokenize) = STAGES
    with interim_results():
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        stored_df = (
            tokenize(spark, docs, sf_dir, store)
            if store
            else tokenize(spark, docs, sf_dir)
        )
    return materialize(stored_df)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("store", help="a new folder for the token ids")
    options = parser.parse_args()
    stored = run(
        session_builder("corpus-pipeline").getOrCreate(), options.data, options.store
    )
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
