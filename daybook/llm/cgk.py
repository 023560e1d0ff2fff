"""Approximate substring search for short items using the CGK embedding (Chakraborty et al., 2016).

Symbols are word hashes. A random walk emits the current word, then stays or advances based on a random bit
derived from the step and that word. Two walks misaligned by an edit quickly realign, so a small edit
distance maps to a small Hamming distance. LSH keys are built from a few sampled steps of each of many
walks, and candidates that share a key are verified by exact edit distance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from daybook.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_budget,
    concat_ranges,
    run_bounds,
    mix64,
)
from daybook.llm.words import Words

SAMPLED_STEPS = 3
MAX_SEGMENT_WORDS = 64
TRIAL_ITEMS, TRIAL_WALKS = 48, 64
WORDS_PER_BATCH = 1 << 18
SLOTS_PER_PAIR = 32


@dataclass(frozen=True, eq=False)
class Walks:
    """Random walks over windows of ``length`` words, defined by per-step hash multipliers and sample masks."""

    length: int
    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: int, rng: np.random.Generator) -> "Walks":
        """Generate walks with two steps per word, the expected number needed to traverse the window."""
        num_steps = 2 * length
        sampled = rng.permuted(
            np.tile(np.arange(num_steps)[:, None] < SAMPLED_STEPS, repetitions), axis=0
        )
        return cls(
            length,
            rng.integers(0, 2**64, (num_steps, repetitions, 1), np.uint64) | 1,
            sampled,
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, seed: int
    ) -> "Walks":
        """Generate enough walks to find an item with probability ``recall`` after ``num_edits`` random edits.

        The collision probability of a single walk is estimated on random items with that many edits.
        """
        rng = np.random.default_rng([seed, length])
        items = rng.integers(0, 2**64, (TRIAL_ITEMS, length), np.uint64)
        edited_items = np.array(
            [_apply_random_edits(item, num_edits, rng) for item in items]
        )
        trial_walks = cls.draw(length, TRIAL_WALKS, rng)
        collision_counts = (
            trial_walks.keys(items) == trial_walks.keys(edited_items)
        ).sum(axis=0)
        miss_probs = 1 - (collision_counts[:, None] + 0.5) / (TRIAL_WALKS + 1)
        max_repetitions = math.ceil(math.log(1 - recall, miss_probs.max()))
        false_negative_rates = (miss_probs ** np.arange(1, max_repetitions + 1)).mean(
            axis=0
        )
        return cls.draw(
            length, 1 + np.count_nonzero(false_negative_rates > 1 - recall), rng
        )

    @property
    def repetitions(self) -> int:
        """The number of walks."""
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys, indexed by walk and window. A walk emits padding past the end of a window."""
        padded = np.hstack([windows, np.zeros_like(windows)])
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.repetitions, 1)
        )
        keys = np.repeat(self.coins[0], len(padded), axis=1)
        for multipliers, sample_mask in zip(self.coins, self.sampled):
            emitted = padded.take(positions)
            keys[sample_mask] = keys[sample_mask] * GOLDEN_GAMMA + emitted[sample_mask]
            positions += (emitted * multipliers >> 63).view(np.int64)
        return keys


class _LshTable:
    """LSH table for items of the same length, allowing up to ``max_edits`` edits."""

    def __init__(
        self, walks: Walks, max_edits: int, item_ids: np.ndarray, item_words: np.ndarray
    ):
        keys = walks.keys(item_words).ravel()
        order = np.argsort(keys)
        self.walks = walks
        self._keys = keys[order]
        self._items = item_ids[order % len(item_ids)]
        self._intact_pairs = walks.length - 1 - 2 * max_edits
        self._intact_kinds = (
            min(len(set(pairwise(words))) for words in item_words.tolist())
            - 2 * max_edits
        )

    def screen(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows with enough matching bigrams, given those bigrams' positions."""
        if self._intact_pairs < 1:
            return np.arange(len(symbols))
        min_starts = np.maximum(
            positions[self._intact_pairs - 1 :] - self.walks.length + 2, 0
        )
        max_starts = positions[: len(min_starts)]
        # Both arrays are sorted, so starting each range after the previous one avoids duplicate offsets.
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        non_empty = min_starts <= max_starts
        starts = concat_ranges(
            min_starts[non_empty], (max_starts - min_starts + 1)[non_empty]
        )
        # A run of one repeated word has only one distinct bigram, which may first occur before the window.
        run_starts = positions[
            (symbols[positions - 1] != symbols[positions])
            | (symbols[positions] != symbols[positions + 1])
        ]
        max_distinct = (
            np.searchsorted(run_starts, starts + self.walks.length - 1)
            - np.searchsorted(run_starts, starts)
            + 1
        )
        return starts[max_distinct >= self._intact_kinds]

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item IDs and window starts that share a key, sorted. Duplicate windows are embedded once."""
        windows = _extract_windows(symbols, starts, self.walks.length)
        digests = windows @ self.walks.coins[: self.walks.length, 0, 0]
        digest_order = np.argsort(digests)
        group_bounds = run_bounds(digests[digest_order])
        keys = self.walks.keys(windows[digest_order[group_bounds[:-1]]])
        low, high = (
            np.searchsorted(self._keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        num_distinct = keys.shape[1]
        probe_ids = np.repeat(np.arange(keys.size) % num_distinct, high - low)
        hits = np.unique(
            self._items[concat_ranges(low, high - low)] * num_distinct + probe_ids
        )
        item_ids, window_ids = np.divmod(hits, num_distinct)
        counts = np.diff(group_bounds)[window_ids]
        item_ids = np.repeat(item_ids, counts)
        hit_starts = starts[
            digest_order[concat_ranges(group_bounds[window_ids], counts)]
        ]
        order = np.lexsort([hit_starts, item_ids])
        return item_ids[order], hit_starts[order]


class ItemIndex:
    """LSH index over a set of items, with one table per segment length.

    Items longer than ``MAX_SEGMENT_WORDS`` are split evenly into segments. If an item matches, at least one
    segment has no more than its proportional share of the edits. That segment locates the candidate
    passage, which is then verified against the whole item.

    An edit changes at most two bigrams, so a window with too few of the items' bigrams can't start a match
    and is not embedded. This prefilter has no false negatives and skips nearly all walks.
    """

    def __init__(self, items: Words, edit_share: float, recall: float, seed: int = 0):
        self._symbols = items.hashes()
        self._bounds = items.bounds
        self._edit_share = edit_share
        self._piece_items, self._piece_starts, lengths = _pieces(items)
        self._slot_bits = (SLOTS_PER_PAIR * len(self._symbols) + 1).bit_length()
        # Bit n - 1 is set if a segment of n words may contain the bigram.
        self._pairs = np.zeros(1 << self._slot_bits, np.uint64)
        self._tables = []
        slots = self._pair_slots(self._symbols)
        for length in np.unique(lengths).tolist():
            segment_ids = np.flatnonzero(lengths == length)
            max_edits = self._most_edits(length)
            self._pairs[
                _extract_windows(slots, self._piece_starts[segment_ids], length - 1)
            ] |= _length_bitmask(length)
            words = _extract_windows(
                self._symbols, self._piece_starts[segment_ids], length
            )
            self._tables.append(
                _LshTable(
                    Walks.for_recall(length, max_edits, recall, seed),
                    max_edits,
                    segment_ids,
                    words,
                )
            )

    def search(self, texts: Words) -> dict[tuple[int, int], int]:
        """Map (text, item) indices to the word edit distance of the closest passage, if within the threshold."""
        symbols, text_ids = texts.hashes(), texts.owners()
        candidate_spans = defaultdict(list)
        for segment_id, first_start, last_start in self._candidates(symbols, text_ids):
            item_id = int(self._piece_items[segment_id])
            text_id = int(text_ids[first_start])
            rel_start, rel_end = (
                self._bounds[item_id : item_id + 2] - self._piece_starts[segment_id]
            )
            margin = MAX_SEGMENT_WORDS + self._most_edits(rel_end - rel_start)
            span = np.clip(
                [first_start + rel_start - margin, last_start + rel_end + margin],
                *texts.bounds[text_id : text_id + 2]
            )
            candidate_spans[text_id, item_id].append(span.tolist())

        matches = {}
        for (text_id, item_id), spans in candidate_spans.items():
            pattern = self._symbols[self._bounds[item_id] : self._bounds[item_id + 1]]
            distance = min(
                min_substring_edit_distance(pattern, symbols[interval])
                for interval in _merge_intervals(spans)
            )
            if distance <= self._most_edits(len(pattern)):
                matches[text_id, item_id] = distance
        return matches

    def _candidates(
        self, symbols: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (segment ID, first start, last start) for each run of nearby colliding windows in one text."""
        length_masks = self._pairs[self._pair_slots(symbols)]
        bigram_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[bigram_positions]
        padded = np.pad(symbols, (0, MAX_SEGMENT_WORDS))
        for table in self._tables:
            length = table.walks.length
            starts = table.screen(
                bigram_positions[length_masks & _length_bitmask(length) != 0], symbols
            )
            for batch in slice_by_budget(
                np.full(len(starts), table.walks.repetitions + length), WORDS_PER_BATCH
            ):
                segment_ids, hit_starts = table.collisions(padded, starts[batch])
                runs = run_bounds(
                    segment_ids,
                    text_ids[hit_starts],
                    np.cumsum(np.diff(hit_starts, prepend=0) > length),
                )
                yield from np.column_stack(
                    [
                        segment_ids[runs[:-1]],
                        hit_starts[runs[:-1]],
                        hit_starts[runs[1:] - 1],
                    ]
                ).tolist()

    def _most_edits(self, length: int) -> int:
        return math.floor(self._edit_share * length + 1e-9)

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return (
            (symbols[:-1] * GOLDEN_GAMMA + symbols[1:]) >> 64 - self._slot_bits
        ).view(np.int64)


def min_substring_edit_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of a text (Myers, 1999).

    Each column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    if text.tobytes().find(pattern.tobytes()) % pattern.itemsize == 0:
        return 0
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern.tolist()):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text.tolist():
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _pieces(items: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into segments and return each segment's item ID, start offset and length."""
    counts = -(-items.counts() // MAX_SEGMENT_WORDS)
    item_ids = np.repeat(np.arange(len(counts)), counts)
    segment_indices = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        (segment_indices + step) * items.counts()[item_ids] // counts[item_ids]
        for step in (0, 1)
    )
    return item_ids, items.bounds[item_ids] + starts, ends - starts


def _merge_intervals(intervals: list[list[int]]) -> Iterator[slice]:
    """Merge overlapping or adjacent intervals and yield the results as slices."""
    (merged_start, merged_end), *remaining = sorted(intervals)
    for start, end in remaining:
        if start > merged_end:
            yield slice(merged_start, merged_end)
            merged_start = start
        merged_end = max(merged_end, end)
    yield slice(merged_start, merged_end)


def _length_bitmask(length: int) -> np.uint64:
    return np.uint64(1 << length - 1)


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return symbols[starts[:, None] + np.arange(length)]


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad or truncate to the original length."""
    words = item.tolist()
    noise_words = mix64(item).tolist()
    for position in sorted(
        rng.choice(len(item), num_edits, replace=False), reverse=True
    ):
        replacements = (
            [noise_words[position]],
            [words[position], noise_words[position]],
            [],
        )
        words[position : position + 1] = replacements[rng.integers(3)]
    return np.array((words + noise_words)[: len(item)], np.uint64)
