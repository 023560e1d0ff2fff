"""Edit-distance similarity join that avoids an all-pairs comparison.

Candidate pairs come from three filters, none of which produces false negatives:

* Segment filter: if a text is split into k + 1 segments, k edits leave one intact near its original
  position (Li et al., "Pass-Join", 2011). This is cheap, but a common first name creates a hot segment.
* Deletion neighbourhood: texts k edits apart become equal after deleting up to k characters from each
  (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). This needs more signatures, but
  each covers almost the whole text, so only near matches share one. Used for short texts with a hot segment.
* Q-gram prefix filter: k edits change at most k * q of a text's q-grams, so similar texts share one of
  their k * q + 1 rarest (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). The cost is
  linear in text length, and widely shared q-grams are never rare. Used for long texts with a hot segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.partitioning import ensure_min_parallelism, skew_join
from daybook.sources.scratch import materialize

# A segment is hot if more than this many texts share it.
CROWD = 32
# The q-gram length. A text counts as long if each of its segments is at least three times this length.
GRAM = 5
# Ids with the same text are salted into buckets of about this size before being paired.
HOLDERS_PER_SHARE = 1000
_TEXT_COLUMNS = ["block", "text", "size", "shares"]


def find_similar_id_pairs(rows: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs ``id`` < ``other_id`` with texts in the same block at most ``max_edits`` apart.

    ``rows`` must have non-null ``id``, ``block`` and ``text``; an id may have several texts. ``edits`` is the
    minimum edit distance across the pair's texts. Texts are deduplicated first, so each is compared
    once regardless of how many ids share it.
    """
    text_ids = rows.select("block", "text", "id").distinct()
    salt_count = F.ceil(F.count("*") / HOLDERS_PER_SHARE).cast("int").alias("shares")
    texts = materialize(
        text_ids.groupBy("block", "text").agg(salt_count, F.count("*").alias("holders"))
    )

    exact_matches = texts.filter("holders > 1").selectExpr(
        "block",
        "text",
        "shares",
        "text AS other_text",
        "shares AS other_shares",
        "0 AS edits",
    )
    matches = (
        _find_similar_text_pairs(
            texts.withColumn("size", F.length("text")).select(_TEXT_COLUMNS), max_edits
        )
        .unionByName(exact_matches)
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .withColumn("other_share", F.expr("explode(sequence(0, other_shares - 1))"))
    )
    hot_texts = texts.filter("shares > 1").select("block", "text", "shares")
    salted_ids = skew_join(text_ids, hot_texts, ["block", "text"], "left").selectExpr(
        "block", "text", "pmod(hash(id), coalesce(shares, 1)) AS share", "id"
    )
    other_salted_ids = salted_ids.toDF("block", "other_text", "other_share", "other_id")
    return (
        matches.join(salted_ids, ["block", "text", "share"])
        .join(other_salted_ids, ["block", "other_text", "other_share"])
        .filter("id != other_id")
        .selectExpr(
            "least(id, other_id) AS id", "greatest(id, other_id) AS other_id", "edits"
        )
        .groupBy("id", "other_id")
        .agg(F.min("edits").alias("edits"))
    )


def _find_similar_text_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find the unique pairs of distinct texts in the same block that are at most ``max_edits`` apart."""
    segment_indices = range(max_edits + 1)
    index_positions = [(0, segment_idx, 0) for segment_idx in segment_indices]
    # On each side of the intact segment, the number of edits is at most the number of segments.
    probe_positions = [
        (length_diff, segment_idx, shift)
        for length_diff in segment_indices
        for segment_idx in segment_indices
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]
    texts = ensure_min_parallelism(texts)
    index_df = _segment_signatures(texts, index_positions, max_edits)
    probe_df = _segment_signatures(texts, probe_positions, max_edits)
    hot_segments = materialize(
        index_df.groupBy("signature").count().filter(F.col("count") > CROWD)
    )
    if hot_segments.isEmpty():
        return _verify_candidates(probe_df, index_df, max_edits).distinct()

    hot_segment_texts = (
        probe_df.join(hot_segments, "signature", "left_semi")
        .drop("signature")
        .distinct()
    )
    numbered_texts = materialize(
        hot_segment_texts.withColumn("number", F.monotonically_increasing_id())
    )
    # The short and long length ranges overlap by max_edits, so both texts of any match fall in the same range.
    excess_length = F.col("size") - 3 * GRAM * (max_edits + 1)
    deletion_signatures = _shared_deletion_signatures(
        ensure_min_parallelism(numbered_texts.filter(excess_length < max_edits)),
        max_edits,
    )
    qgram_signatures = _rare_gram_signatures(
        ensure_min_parallelism(numbered_texts.filter(excess_length >= 0)), max_edits
    )
    # Materialize, or Spark would estimate the size from the input texts and might broadcast far more data.
    fallback_signatures = materialize(deletion_signatures.unionByName(qgram_signatures))
    segment_matches = _verify_candidates(
        probe_df, index_df.join(hot_segments, "signature", "left_anti"), max_edits
    )
    return segment_matches.unionByName(
        _verify_candidates(fallback_signatures, fallback_signatures, max_edits)
    ).distinct()


def _segment_signatures(
    texts: DataFrame, places: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Generate a segment signature for each ``(length_diff, segment_idx, shift)`` in ``places``.

    Segment bounds are computed for a text ``length_diff`` characters shorter, then offset by ``shift``.
    """
    signatures = []
    for length_diff, segment_idx, shift in places:
        target_length = f"(size - {length_diff})"
        start, end = (
            f"CAST({target_length} * {i} DIV {max_edits + 1} AS INT)"
            for i in (segment_idx, segment_idx + 1)
        )
        segment = f"substring(text, {start} + {shift + 1}, {end} - {start})"
        signatures.append(f"xxhash64(block, {target_length}, {segment_idx}, {segment})")
    return texts.selectExpr(
        "*", f"explode(array({', '.join(signatures)})) AS signature"
    )


def _shared_deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for variants with up to ``max_edits`` deletions that are shared by multiple texts.

    A name has hundreds of variants and few are shared, so the first pass shuffles only hashes and numeric ids.
    """
    variants = texts.selectExpr("*", "text AS rest", "size + 1 AS place")
    for _ in range(max_edits):
        # Each deletion is to the left of the previous one; position 0 means no deletion.
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(0, greatest(place - 1, 0)))")
        )
        variants = variants.withColumn(
            "rest", F.expr("IF(place = 0, rest, overlay(rest, '', place, 1))")
        )
    hashed_variants = variants.withColumn("signature", F.xxhash64("block", "rest"))
    signature_flags = hashed_variants.groupBy("signature").agg(
        F.expr("min(number) < max(number) AS several")
    )
    shared_signatures = materialize(
        signature_flags.filter("several").select("signature")
    )
    shared_variants = hashed_variants.join(shared_signatures, "signature", "left_semi")
    return shared_variants.select(*_TEXT_COLUMNS, "signature").distinct()


def _rare_gram_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate one signature per pair of texts sharing any of their rarest q-grams, so each pair is compared once."""
    qgram_hashes = f"transform(sequence(1, size - {GRAM - 1}), at -> xxhash64(block, substring(text, at, {GRAM})))"
    qgrams = texts.selectExpr(
        "number", f"explode(array_distinct({qgram_hashes})) AS signature"
    )
    qgram_counts = skew_join(
        qgrams, qgrams.groupBy("signature").count(), ["signature"], "inner"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("number").orderBy("count", "signature")
    )
    rare_qgrams = qgram_counts.withColumn("rarity", rarity_rank).filter(
        f"rarity <= {max_edits * GRAM + 1} AND count > 1"
    )
    candidate_pairs = rare_qgrams.join(
        rare_qgrams.selectExpr("signature", "number AS other"), "signature"
    )
    pair_signatures = candidate_pairs.filter("number < other").selectExpr(
        "xxhash64(number, other) AS signature",
        "explode(array(number, other)) AS number",
    )
    return (
        pair_signatures.distinct()
        .join(texts, "number")
        .select(*_TEXT_COLUMNS, "signature")
    )


def _verify_candidates(
    longer_texts: DataFrame, shorter_texts: DataFrame, max_edits: int
) -> DataFrame:
    """Join texts on signature and keep the pairs with a Levenshtein distance of at most ``max_edits``."""
    other_texts = shorter_texts.withColumnsRenamed(
        {name: f"other_{name}" for name in _TEXT_COLUMNS}
    )
    return (
        longer_texts.join(other_texts, "signature")
        .filter(
            "block = other_block AND (size > other_size OR size = other_size AND text > other_text)"
        )
        .withColumn("edits", F.levenshtein("text", "other_text", max_edits))
        .filter("edits >= 0")
        .select("block", "text", "shares", "other_text", "other_shares", "edits")
    )
