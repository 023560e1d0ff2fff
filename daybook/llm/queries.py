"""Queries that run each operator with its production parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import find_benchmark_items
from daybook.llm.embeddings import cluster_embeddings
from daybook.llm.licences import scan_licences
from daybook.llm.mixing import MixConfig, allocate_copies, cycling_weights
from daybook.llm.pii import BASE_RECOGNIZERS, detect_pii
from daybook.llm.simhash import cluster_by_simhash
from daybook.llm.style_tree import extract_main_text
from daybook.llm.substrings import remove_repeated_passages
from daybook.llm.token_store import write_token_store
from daybook.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from daybook.operators.partitioning import ensure_min_parallelism
from daybook.sources.datasets import table_path
from daybook.sources.files import Folder
from daybook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with enough partitions to use all cores."""
    return ensure_min_parallelism(spark.read.parquet(table_path(data_dir, table_name)))


def training_mix_config() -> MixConfig:
    """Return the mix config: cyclic source weights 5, 2, 1; 1.5x the corpus; up to 2 copies per document."""
    return MixConfig(cycling_weights(5, 2, 1), volume=1.5, max_copies=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its source's target."""
    allocations_df = allocate_copies(
        read_corpus_table(spark, data_dir), training_mix_config()
    )
    return allocations_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences matching all or part of each document, their lines, and its canonical digest."""
    return scan_licences(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(array_sort(array_distinct(matches.licence)), ',') AS licences",
        "size(matches) > 0 AS has_licence",
        "array_contains(matches.unit, 'text') AS is_licence_text",
        "array_join(array_distinct(matches.first_line), ',') AS lines",
        "lower(hex(digest)) AS digest",
    )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set used to evaluate the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels_df = docs_df.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity_model(docs_df, labels_df.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = read_corpus_table(spark, data_dir)
    scores_df = fit_toxicity(docs_df, data_dir).score(docs_df)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, and whether deduplication keeps it."""
    clusters_df = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return clusters_df.withColumn("kept", F.expr("vec_id <=> component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word edit distance."""
    benchmark_df = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_benchmark_items(
        read_corpus_table(spark, data_dir), benchmark_df
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS LONG) AS n_items",
        "array_join(matches.item_id, ',') AS items",
        "array_min(matches.edits) AS fewest_edits",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's removed word count and remaining text digest."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_by_simhash(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and span offsets for each document."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return detect_pii(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""
    return store_and_verify(
        spark.read.parquet(table_path(data_dir, "documents")), output_path
    )


def store_and_verify(
    docs_df: DataFrame, output_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read every document back through its index.

    Without ``output_path``, the store is written to the shared scratch directory and removed when the
    application exits. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = docs_df.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    scratch_path = new_scratch_path(spark, "tokens")
    store = write_token_store(
        docs_df, output_path or scratch_path, tokenizer_path, EOS_TOKEN_ID
    )
    if not output_path:
        Folder(spark, scratch_path).remove_at_exit()
    stored_df = store.read(store.keys(spark))
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )
