"""Toxicity scoring with FTRL-Proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Per-feature learning rates let the model learn a rare
insult from a few examples, and L1 regularisation keeps nearly all other weights at exactly zero. Weights are
non-negative, so no amount of non-toxic text can mask an insult. During training, each feature is scaled by
its association with the toxic class (after Wang and Manning, 2012). Otherwise common words would pick up
small weights, which add up to a false positive in a long text.

Shards of a bounded sample are hashed and counted in parallel, and feature scales come from the whole sample.
A single learner then trains on the features with a positive scale, so the model doesn't depend on the number
of shards: averaging several learners would dilute the weights of insults that are rare in each shard.
Scoring is a single pass with the non-zero weights broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import GOLDEN_GAMMA, run_bounds, mix64
from daybook.llm.columns import batched_text_udf, text_column
from daybook.llm.words import split_normalized_words, rebatch_by_text_size
from daybook.sources.scratch import materialize

# Unigrams hash to the first range of 2^21 features; stems, bigrams and skip-grams to the second. The bias is last.
HASH_BITS = 21
BIAS_INDEX = 2 << HASH_BITS
PAIR_DISTANCES = (1, 2)

# Each word also emits a stem feature, so that inflections of an insult share their few training examples.
STEM_BYTES = 5

# Each word contributes to one stem and four pair features, which would outweigh its unigram if left unscaled.
SECOND_RANGE_VALUE = 0.4

# Smoothing pseudo-count: feature toxicity is computed as if this many average texts also contained the feature.
PRIOR_EXAMPLES = 10

SAMPLE_ROWS = 50_000
SHARD_BYTES = 32 << 20
THRESHOLD = 0.3


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_scales: np.ndarray
    ) -> np.ndarray:
        """Fit and return all feature weights, given each example's distinct feature indices and binary label."""
        neg_z, grad_sq_sums = np.zeros((2, BIAS_INDEX + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features = np.append(examples[i], BIAS_INDEX)
                values = feature_scales[features]
                old_neg_z = neg_z[features]
                old_sq = grad_sq_sums[features]
                weights = self._weights(old_neg_z, old_sq)
                gradient = (_sigmoid(weights @ values) - int(labels[i])) * values
                new_sq = old_sq + gradient**2
                neg_z[features] = (
                    old_neg_z
                    - gradient
                    + (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.alpha * weights
                )
                grad_sq_sums[features] = new_sq
        return self._weights(neg_z, grad_sq_sums) * feature_scales

    def _weights(self, neg_z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Minimise the proximal objective in closed form. The bias (last entry) is exempt from L1 and clipping."""
        thresholded = np.maximum(neg_z - self.l1, 0)
        thresholded[-1] = neg_z[-1]
        return thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse model of non-zero weights sorted by feature index. Holds at most 2^22 + 1 for any corpus size."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its full text.

        Null and empty texts get the bias-only score. Ids may be null or duplicated. Other columns are ignored.
        """
        return docs.select("doc_id", self._score_of(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below the threshold, keeping all columns."""
        return docs.filter(self._score_of(docs) < threshold)

    def _score_of(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = np.zeros(BIAS_INDEX + 1, np.float32)
            np.put(weights, *broadcast_model.value)
            text_indices, features = extract_hashed_features(texts)
            margins = np.bincount(text_indices, weights[features], len(texts))
            return pa.array(_sigmoid(margins + float(weights[BIAS_INDEX])))

        return batched_text_udf(score_batch, "double")(text_column())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from at most ``sample_rows`` labels, sampled by id hash.

    Labels without an id, a matching document or a value of 0 or 1 are ignored. Rows are not deduplicated.
    With no training examples, the model scores every text 0. Training is deterministic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        sample_rows
    )
    sample = materialize(
        docs.select("doc_id", text_column().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
    )
    n_bytes, n_texts, n_toxic = sample.agg(
        F.sum(F.octet_length("text") + 1), F.count("*"), F.sum("toxic")
    ).first()
    if not n_bytes:
        return ToxicityModel(np.array([BIAS_INDEX]), np.array([-np.inf]))

    shards = sample.coalesce(n_bytes // SHARD_BYTES + 1)
    broadcast_scales = docs.sparkSession.sparkContext.broadcast(
        _compute_feature_toxicity(shards, n_toxic / max(n_texts - n_toxic, 1))
    )

    def extract_toxic_features(texts: pa.Array) -> pa.Array:
        text_indices, features = extract_hashed_features(texts)
        is_toxic_feature = broadcast_scales.value[features] > 0
        offsets = np.searchsorted(
            text_indices[is_toxic_feature], np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(offsets, features[is_toxic_feature])

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = learner.fit(*_spill_features_to_disk(batches), broadcast_scales.value)
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    examples = sample.withColumn(
        "features",
        batched_text_udf(extract_toxic_features, "array<int>")(F.col("text")),
    )
    sorted_examples = (
        examples.drop("text")
        .repartition(1)
        .sortWithinPartitions("doc_id", "toxic", "features")
    )
    fitted_weights = sorted_examples.mapInArrow(
        fit_partition, "feature long, weight float"
    )
    return ToxicityModel(
        *(column.to_numpy() for column in fitted_weights.toArrow().columns)
    )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text index and feature index, sorted by both."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    stems = (words.stems(STEM_BYTES).hashes() >> 64 - HASH_BITS) + (1 << HASH_BITS)
    keys = [
        text_indices * BIAS_INDEX + features.view(np.int64)
        for features in (hashes >> 64 - HASH_BITS, stems)
    ]
    for distance in PAIR_DISTANCES:
        pairs = (
            mix64(hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + distance)
            >> 64 - HASH_BITS
        )
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        keys.append(
            (
                text_indices[distance:] * BIAS_INDEX
                + (1 << HASH_BITS)
                + pairs.view(np.int64)
            )[in_same_text]
        )
    keys = np.sort(np.concatenate(keys))
    distinct_keys = keys[run_bounds(keys)[:-1]]
    return distinct_keys >> HASH_BITS + 1, (distinct_keys & BIAS_INDEX - 1).astype(
        np.int32
    )


def _compute_feature_toxicity(shards: DataFrame, prior_odds: float) -> np.ndarray:
    """Compute each feature's scale, from 0 if its texts are no more often toxic than average up to 1 if all are."""
    counts = shards.mapInArrow(
        _count_features_by_label, "feature long, harmless int, toxic int"
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("harmless", "toxic"))
    )
    # A single toxic text is not enough evidence, and every non-toxic occurrence lowers the feature's scale.
    features, *label_counts = (
        column.to_numpy() for column in totals.filter("toxic > 1").toArrow().columns
    )
    harmless, toxic = np.array(label_counts, np.float32)
    feature_scales = np.zeros(BIAS_INDEX + 1, np.float32)
    feature_scales[features] = np.maximum(toxic - prior_odds * harmless, 0) / (
        toxic + harmless + PRIOR_EXAMPLES
    )
    feature_scales[features] *= toxic / (toxic + harmless)
    feature_scales[1 << HASH_BITS :] *= SECOND_RANGE_VALUE
    feature_scales[BIAS_INDEX] = 1
    return feature_scales


def _count_features_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per label within one shard."""
    harmless, toxic = counts = np.zeros((2, BIAS_INDEX), np.int32)
    for batch in rebatch_by_text_size(batches):
        text_indices, features = extract_hashed_features(batch["text"])
        np.add.at(
            counts.ravel(),
            batch["toxic"].to_numpy()[text_indices] * BIAS_INDEX + features,
            np.int32(1),
        )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "harmless": harmless[seen], "toxic": toxic[seen]}
    )


def _spill_features_to_disk(
    batches: Iterable[pa.RecordBatch],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each row's ``features`` and label. Features are memory-mapped, so they need not fit in memory."""
    lengths, labels = [], []
    with TemporaryFile() as spill_file:
        for batch in batches:
            spill_file.write(batch["features"].flatten().to_numpy())
            lengths += batch["features"].value_lengths().to_pylist()
            labels += batch["toxic"].to_pylist()
        spill_file.flush()
        features = np.asarray(
            np.memmap(spill_file, np.int32, "r") if any(lengths) else [], np.int32
        )
    return np.split(features, np.cumsum(lengths)[:-1]), np.array(labels)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
