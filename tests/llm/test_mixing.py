"""Test target sizes against iterative redistribution, and sample sizes against their targets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm.mixing import MixConfig, allocate_copies, mix_sources
from daybook.llm.queries import source_mix, training_mix_config
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_columns, words_of
from tests.support import values


def reference_target_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped


def assert_meets_targets(allocations, rows):
    sizes, targets = reference_target_sizes(rows)
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies == 0
            if row.size == 0
            else row.target // row.source_size <= row.copies <= 2
        )
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Zed", "a", "é", "￿", "\U0001f334", None]
    generated = [
        (doc_id, "word " * rng.randint(1, 200), rng.choice(sources))
        for doc_id in range(800)
    ]
    return [
        *generated,
        *((*row, "a") for row in EDGE_CASE_ROWS),
        (801, None, "silent"),
        (802, "long " * 30_000, "é"),
    ]


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    assert_meets_targets(
        allocate_copies(documents(spark, rows), training_mix_config()).collect(), rows
    )


def test_mix_matches_allocation_regardless_of_row_order_and_partitioning(spark, rows):
    docs_df = documents(spark, rows[::-1]).repartition(7)
    mixed_df = mix_sources(docs_df, training_mix_config())
    allocations = allocate_copies(
        documents(spark, rows), training_mix_config()
    ).collect()
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )


def test_inclusion_probability_is_proportional_to_grade_and_capped_at_one(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'only' AS source"
    )
    config = MixConfig(
        F.lit(1), volume=0.6, grade=F.lit([1, 3, 50])[F.col("doc_id") % 3]
    )
    copies_by_grade_df = (
        allocate_copies(docs_df, config)
        .groupBy(F.expr("doc_id % 3 AS grade"))
        .agg(F.sum("copies").alias("copies"))
    )
    counts = [copies for _, copies in values(copies_by_grade_df, "grade", "copies")]
    assert sum(counts) == 18_000 and counts[2] == 10_000
    assert counts[:2] == pytest.approx([2000, 6000], abs=150)


def test_excludes_zero_and_null_weight_sources_even_when_others_are_exhausted(spark):
    docs_df = documents(
        spark, [(1, "a b", "wanted"), (2, "c " * 50, "unwanted"), (3, "d", None)]
    )
    config = MixConfig(
        F.expr("CASE source WHEN 'wanted' THEN 1 WHEN 'unwanted' THEN 0 END")
    )
    assert values(allocate_copies(docs_df, config), "doc_id", "target", "copies") == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_allocations(spark):
    assert allocate_copies(documents(spark, []), training_mix_config()).isEmpty()


def test_source_mix_meets_targets_on_sample_corpus(spark, sample_dir):
    allocations = source_mix(spark, sample_dir).collect()
    assert_meets_targets(
        allocations,
        read_sample_columns(sample_dir, "documents", "doc_id", "text", "source"),
    )
    assert all(row.taken == row.size * row.copies for row in allocations)
