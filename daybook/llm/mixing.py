"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source has a target word count. Its documents first receive their guaranteed whole copies, and the
remaining word budget is spread over them as unequal inclusion probabilities. Documents are then ranked by
random odds divided by inclusion odds and selected in that order until the budget is filled, so each source
ends up within half a document of its target.

The sample is defined by a cutoff rank per source, computed from histograms of the ranks. No source is fully
sorted, and unpartitioned windows only process one row per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The cutoff search narrows the ranks to one histogram band, then to one sub-band, and sorts only those ranks.
BANDS, NARROWINGS = 256, 2


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is an expression over ``source`` and ``source_size``, evaluated on one row per source; null
    and negative weights are treated as 0. The total budget is ``volume`` times the corpus word count. Each
    source is capped at ``max_copies`` times its own word count, and the excess is redistributed by weight.

    ``grade`` is an expression over a document's columns that returns a small integer, such as a quality
    class. Within a source, inclusion probabilities are proportional to it; nulls and values below 1 are
    treated as 1. It defaults to the bit length of the word count, which slightly favours long documents.
    """

    weight: Column
    volume: float = 1.0
    max_copies: int = 2
    grade: Column | None = None
    seed: int = 0


def cycling_weights(*weights: float) -> Column:
    """Return a ``MixConfig.weight`` that assigns weights round-robin to sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[source_idx % len(weights)]


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per input row.

    Sizes are word counts. Null is treated as a separate source. Null and empty texts have size 0 and get no
    copies. Duplicate rows are all counted and get the same number of copies. Random draws depend only on seed,
    id and text, so results are deterministic regardless of partitioning. Other columns are ignored.
    """
    doc_stats = materialize(_measure_documents(docs, F.col("doc_id"), config))
    allocated = _with_copies(doc_stats, _build_sampling_plan(doc_stats, config))
    return allocated.selectExpr(
        "row AS doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document by its copy count from ``allocate_copies``, preserving all columns."""
    doc_stats = _measure_documents(docs, F.struct("*"), config)
    allocated = _with_copies(
        doc_stats, _build_sampling_plan(materialize(doc_stats.drop("row")), config)
    )
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _measure_documents(
    docs: DataFrame, payload: Column, config: MixConfig
) -> DataFrame:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    doc_stats = docs.select(
        payload.alias("row"),
        F.struct("source").alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        ((random_bits + 0.5) / 2.0**52).alias("draw"),
        F.lit(config.grade).alias("grade"),
    )
    grade = F.length(F.bin("size")) if config.grade is None else F.col("grade")
    return doc_stats.withColumn("grade", F.greatest(grade.cast("int"), F.lit(1)))


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Build a sampling plan with one row per source and grade.

    ``certain`` is the guaranteed copy count, ``chance`` the probability of one more and ``cutoff`` the rank cutoff.
    """
    grade_totals = doc_stats.groupBy("origin", "grade").agg(
        F.sum("size").alias("words")
    )
    source_totals = (
        grade_totals.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "origin.source")
    )
    targets = _allocate_budget(
        source_totals,
        group=[],
        budget=F.sum("source_size").over(Window.partitionBy()) * config.volume,
        weight=F.greatest(config.weight, F.lit(0)),
        cap=F.col("source_size") * config.max_copies,
    ).selectExpr(
        "origin",
        "source_size",
        "share AS target",
        "coalesce(floor(try_divide(share, source_size)), 0) AS whole",
    )
    allocations = _allocate_budget(
        grade_totals.join(targets, "origin"),
        group=["origin"],
        budget=F.expr("target - whole * source_size"),
        weight=F.expr("words * grade"),
        cap=F.col("words"),
    )
    inclusion_probs = materialize(
        allocations.selectExpr(
            "origin",
            "grade",
            "source_size",
            "target",
            "whole + IF(share >= words, 1, 0) AS certain",
            "IF(share >= words, 0, share / words) AS chance",
            "sum(IF(share >= words, 0, share)) OVER (PARTITION BY origin) AS sample_size",
        )
    )
    return materialize(
        inclusion_probs.join(
            _compute_rank_cutoffs(doc_stats, inclusion_probs), "origin", "left"
        )
    )


def _allocate_budget(
    df: DataFrame, group: list[str], budget: Column, weight: Column, cap: Column
) -> DataFrame:
    """Add ``share`` by water-filling: split each group's budget by weight and redistribute any excess over a cap.

    Rows reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as capped gives a
    candidate level (share per unit of weight) for the remaining rows, and the true level is the maximum.
    """
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last()
    )

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(col_name)

    inputs = df.withColumns(
        {"budget": budget.cast("double"), "weight": weight, "cap": cap}
    )
    level = F.try_divide(
        F.col("budget") - sum_preceding("cap"),
        F.sum("weight").over(group_window) - sum_preceding("weight"),
    )
    uncapped_share = F.coalesce(
        F.max("level").over(group_window) * F.col("weight"), F.lit(0.0)
    )
    with_level = inputs.withColumn("level", F.when(F.col("weight") > 0, level))
    return with_level.withColumn("share", F.least("cap", uncapped_share))


def _with_pareto_rank(doc_stats: DataFrame, inclusion_probs: DataFrame) -> DataFrame:
    """Add ``rank`` as Q / (1 + Q), where the Pareto ranking variable Q is the odds ratio of ``draw`` to ``chance``."""
    rank_expr = "draw * (1 - chance) / (draw * (1 - chance) + (1 - draw) * chance)"
    joined = skew_join(doc_stats, inclusion_probs, ["origin", "grade"], "left")
    return joined.withColumn("rank", F.expr(f"IF(chance > 0, {rank_expr}, NULL)"))


def _compute_rank_cutoffs(
    doc_stats: DataFrame, inclusion_probs: DataFrame
) -> DataFrame:
    """Compute the rank cutoff per source that brings the selected word count closest to the sample size."""
    ranked = _with_pareto_rank(doc_stats, inclusion_probs).filter("chance > 0")
    candidates = ranked.selectExpr("origin", "rank", "size", "sample_size AS missing")
    cumulative_words = "sum(words) OVER (PARTITION BY origin ORDER BY band)"
    for level in range(1, NARROWINGS + 1):
        banded = candidates.withColumn("band", F.floor(F.col("rank") * BANDS**level))
        cutoff_bands = materialize(
            banded.groupBy("origin", "missing", "band")
            .agg(F.sum("size").alias("words"))
            .withColumn("missing", F.expr(f"missing + words - {cumulative_words}"))
            .filter("missing >= 0 AND missing < words")
        )
        candidates = banded.drop("missing").join(
            cutoff_bands.drop("words"), ["origin", "band"]
        )

    ranks = candidates.groupBy("origin", "band", "missing", "rank").agg(
        F.sum("size").alias("words")
    )
    exceeds_target = (
        "sum(words) OVER (PARTITION BY origin ORDER BY rank) - words / 2 > missing"
    )
    cutoffs = ranks.selectExpr(
        "origin",
        f"IF({exceeds_target}, rank, (band + 1) / {BANDS**NARROWINGS}) AS cutoff",
    )
    return cutoffs.groupBy("origin").agg(F.min("cutoff").alias("cutoff"))


def _with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    copies_expr = "IF(size = 0, 0, certain + IF(rank < coalesce(cutoff, 1), 1, 0))"
    return _with_pareto_rank(doc_stats, plan).withColumn(
        "copies", F.expr(copies_expr).cast("int")
    )
