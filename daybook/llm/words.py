"""Vectorised tokenisation and word hashing over the byte buffers of Arrow string arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    slice_by_budget,
    concat_ranges,
    mix64,
)

# Intermediate arrays are about 20 times the size of the input text, so this bounds per-task memory.
SLICE_BYTES = 1 << 20

# UTF-8 prefixes of Latin-1, general and CJK punctuation: (first byte, maximum second byte, length in bytes).
PUNCTUATION_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class Words(NamedTuple):
    """Tokenised texts with a flat word index: text ``i`` spans words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (8 * np.maximum(8 - ends + starts, 0)).view(
                np.uint64
            )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(read_chunks(starts, ends))
                + (ends - starts).view(np.uint64) * GOLDEN_GAMMA
            )

        starts, ends = self.edges[::2], self.edges[1::2]
        result = hash_chunks(starts, ends)
        long_words = np.flatnonzero(ends - starts > 8)
        tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
        tail_starts = np.repeat(starts[long_words], tail_counts) + 8 * concat_ranges(
            np.ones_like(tail_counts), tail_counts
        )
        result[long_words] += np.add.reduceat(
            hash_chunks(tail_starts, np.repeat(ends[long_words], tail_counts)),
            counts_to_offsets(tail_counts)[:-1],
        )
        return result

    def stems(self, max_bytes: int) -> "Words":
        """Return the words truncated to at most ``max_bytes`` each."""
        edges = self.edges.copy()
        edges[1::2] = np.minimum(edges[1::2], edges[::2] + max_bytes)
        return self._replace(edges=edges)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, separated by single spaces."""
        word_indices = np.flatnonzero(keep_mask)
        words = strings_from_offsets(
            self.data, np.append(self.edges, len(self.data))
        ).take(2 * word_indices)
        word_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(word_indices, self.bounds), words
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace, without normalisation."""
    data, offsets = _space_terminated_bytes(texts)
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase words, treating punctuation as whitespace."""
    data, offsets = _space_terminated_bytes(pc.utf8_lower(texts))
    is_word_byte = is_ascii_alphanumeric(data) | (data >= 0x80)
    for first_byte, max_second_byte, length in PUNCTUATION_BLOCKS:
        positions = np.flatnonzero(data == first_byte)
        is_word_byte[
            positions[data[positions + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    return _words_from_mask(data, offsets, is_word_byte)


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes in A-Z, a-z or 0-9."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


def rolling_hashes(
    hashes: np.ndarray, window_size: int, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a polynomial hash of each window of word hashes, indexed by start position. ``base`` must be odd."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(int(base), -1, 1 << 64), np.uint64)
    )
    return (prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``utf8_bytes`` with a space appended to each text, so that no word spans two texts."""
    empty, space = pa.array(["", " "], texts.type)
    return utf8_bytes(pc.binary_join_element_wise(texts, empty, space))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return Words(data, edges, np.searchsorted(edges, offsets) // 2)
