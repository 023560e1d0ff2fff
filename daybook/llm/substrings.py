"""Exact substring deduplication: remove long repeated word sequences using difference-cover anchors.

A difference cover is a set of residues whose differences produce every residue modulo a period. For any
two positions, some common shift smaller than the period moves both onto cover positions. Identical windows
therefore contain identical anchors: shorter windows that start at cover positions (a quarter of all positions).

1. Hash and shuffle only the anchors to find the duplicated ones.
2. Extend each duplicated anchor to the full windows containing it, and compare those by 128-bit hash.
3. Remove the words of every duplicated window.

Occurrences are counted rather than compared pairwise, so a passage that appears in a third of all documents
costs no more than any other text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import MIX_MULTIPLIERS, interval_mask, run_bounds, mix64
from daybook.llm.columns import row_key, text_column
from daybook.llm.words import (
    Words,
    rebatch_by_text_size,
    split_on_whitespace,
    rolling_hashes,
)
from daybook.sources.scratch import materialize_with_shuffle_cleanup

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_LOCATION_SCHEMA = "position int, doc_id long, variant int"
_RANGES_TYPE = "array<struct<start:long, end:long>>"
_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, removed {_RANGES_TYPE}"
)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed`` (word ranges, end exclusive). All occurrences are removed, so
    no copy of a duplicated row keeps its text. Null texts have no words, and texts shorter than the window
    keep all their words. IDs may be null or duplicated. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    cover = _DifferenceCover(window)
    texts = docs.select(row_key().alias("key"), text_column().alias("text"))

    anchors = texts.mapInArrow(
        cover.anchors, f"anchor long, {_LOCATION_SCHEMA}, has_twin boolean"
    )
    is_duplicate = F.col("has_twin") | (
        F.count("*").over(Window.partitionBy("anchor")) > 1
    )
    duplicate_anchors = anchors.withColumn("has_twin", is_duplicate).filter("has_twin")
    doc_anchors = materialize_with_shuffle_cleanup(
        _group_positions_by_document(duplicate_anchors, "anchors")
    )

    # Most candidate windows are duplicates. Joining back the few unique ones avoids a join on a hot window hash.
    candidates = texts.join(doc_anchors, "key").mapInArrow(
        cover.extensions, f"high long, low long, {_LOCATION_SCHEMA}"
    )
    location_aggs = [
        F.min(name).alias(name) for name in ("position", "doc_id", "variant")
    ]
    window_counts = candidates.groupBy("high", "low").agg(
        *location_aggs, F.count("*").alias("occurrences")
    )
    unique_windows = _group_positions_by_document(
        window_counts.filter("occurrences = 1"), "lone"
    )

    return (
        texts.join(doc_anchors, "key", "left")
        .join(unique_windows, "key", "left")
        .mapInArrow(cover.cut, _RESULT_SCHEMA)
    )


def _group_positions_by_document(locations: DataFrame, output_col: str) -> DataFrame:
    key = F.struct("doc_id", "variant").alias("key")
    return (
        locations.groupBy("doc_id", "variant")
        .agg(F.collect_set("position").alias(output_col))
        .select(key, output_col)
    )


class _DifferenceCover:
    """The three ``mapInArrow`` passes of substring deduplication for a given window length."""

    def __init__(self, window: int):
        self.window = window
        # A longer period gives fewer but shorter anchors, which produce more false positives.
        self.period = max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 5 * period <= 3 * window
        )
        self.anchor_words = window - self.period + 1
        self.is_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and location of every anchor."""
        for batch in batches:
            yield _salt_duplicate_anchors(
                pa.concat_batches(
                    [self._anchors_of(chunk) for chunk in rebatch_by_text_size([batch])]
                )
            )

    def extensions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and location of every full window that contains a duplicated anchor."""
        for batch in rebatch_by_text_size(batches):
            words = split_on_whitespace(batch["text"])
            starts, hashes = (
                np.flatnonzero(self._around_anchors(batch, words)),
                words.hashes(),
            )
            high, low = (
                rolling_hashes(hashes, self.window, base)[starts].view(np.int64)
                for base in MIX_MULTIPLIERS
            )
            yield pa.record_batch(
                {
                    "high": high,
                    "low": low,
                    **_build_location_columns(batch, words, starts),
                }
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text with its duplicated windows removed."""
        for batch in rebatch_by_text_size(batches):
            words = split_on_whitespace(batch["text"])
            is_duplicate_start = self._around_anchors(batch, words)
            is_duplicate_start[_to_global_positions(batch["lone"], words)[0]] = False
            starts = np.flatnonzero(is_duplicate_start)
            is_removed = interval_mask(
                starts, starts + self.window, len(is_duplicate_start)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "text": words.joined(~is_removed),
                    "n_words": words.counts(),
                    "n_removed": np.diff(
                        np.searchsorted(np.flatnonzero(is_removed), words.bounds)
                    ),
                    "removed": _mask_to_word_ranges(words, is_removed),
                }
            )

    def _anchors_of(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_on_whitespace(batch["text"])
        row_indices = words.owners()
        position = np.arange(len(row_indices)) - words.bounds[row_indices]
        doc_length = words.counts()[row_indices]
        in_bounds = (position + self.anchor_words <= doc_length) & (
            doc_length >= self.window
        )
        starts = np.flatnonzero(in_bounds & self.is_cover[position % self.period])
        hashes = rolling_hashes(words.hashes(), self.anchor_words)[starts]
        return pa.record_batch(
            {"anchor": hashes, **_build_location_columns(batch, words, starts)}
        )

    def _around_anchors(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the words that start a window containing one of the row's ``anchors``."""
        anchors, row_indices = _to_global_positions(batch["anchors"], words)
        first_start = np.maximum(anchors - self.period + 1, words.bounds[row_indices])
        last_start = np.minimum(anchors, words.bounds[row_indices + 1] - self.window)
        return interval_mask(first_start, last_start + 1, words.bounds[-1])


def _salt_duplicate_anchors(anchors: pa.RecordBatch) -> pa.RecordBatch:
    """Flag anchors duplicated within this batch, and salt the hash of all but the first occurrence.

    Flagged rows no longer need to be co-located, so even a hot anchor sends one row per batch to its task.
    """
    hashes = anchors["anchor"].to_numpy().copy()
    order = np.argsort(hashes, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(hashes[order]) == 0) + 1
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    hashes[order[repeat_indices]] += mix64(repeat_indices.view(np.uint64))
    salted = anchors.set_column(0, "anchor", pa.array(hashes.view(np.int64)))
    return salted.append_column("has_twin", pa.array(is_duplicate))


def _build_location_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, pa.Array]:
    row_indices = words.owners()[starts]
    doc_id, variant = batch["key"].take(row_indices).flatten()
    position = pa.array(starts - words.bounds[row_indices], pa.int32())
    return {"position": position, "doc_id": doc_id, "variant": variant}


def _to_global_positions(
    positions: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document word positions to batch-wide positions, and return the row index of each."""
    row_indices = np.repeat(
        np.arange(len(positions)),
        pc.list_value_length(positions).fill_null(0).to_numpy(),
    )
    return words.bounds[row_indices] + positions.flatten().to_numpy(), row_indices


def _mask_to_word_ranges(words: Words, mask: np.ndarray) -> pa.ListArray:
    row_indices = words.owners()
    runs = run_bounds(row_indices, mask)
    is_masked_run = mask[runs[:-1]]
    starts = runs[:-1][is_masked_run]
    ends = runs[1:][is_masked_run]
    doc_offsets = words.bounds[row_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )
