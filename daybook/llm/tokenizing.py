"""Turning texts into token ids with the tokenizers library, asking it only once about each word."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybook.llm.arrays import counts_to_offsets
from daybook.llm.words import (
    is_ascii_alphanumeric,
    strings_from_offsets,
    text_slices,
    utf8_bytes,
)

REMEMBERED_BYTES = 24 << 20
BYTES_PER_CALL = 128 << 10

# The bytes above ASCII with which the UTF-8 of a white space character can start.
WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    A byte-level BPE tokenizer splits a text by a fixed pattern and merges nothing across the splits. So a
    text can be cut wherever that pattern is sure to split it, and the ids of each distinct piece looked
    up. Any other kind of tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._may_cut = _splits_by_pattern(settings)
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[WHITESPACE_LEAD_BYTES] = False
        self._opens_word[
            [token["content"].encode()[0] for token in settings["added_tokens"]]
        ] = False
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts laid end to end, and the offsets that bound each text's ids."""
        if self._pieces.nbytes > REMEMBERED_BYTES:
            # The pieces that came first are mostly the frequent ones.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        data, offsets = utf8_bytes(texts)
        cuts = self._cuts(data, offsets) if self._may_cut else offsets
        known = len(self._pieces)
        coded = pc.dictionary_encode(
            pa.concat_arrays([self._pieces, strings_from_offsets(data, cuts)])
        )
        new = coded.dictionary[known:]
        learnt = [self._ask(new[part]) for part in text_slices(new, BYTES_PER_CALL)]
        self._pieces, self._ids = coded.dictionary, pa.concat_arrays(
            [self._ids, *learnt]
        )
        ids = self._ids.take(coded.indices[known:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _ask(self, pieces: pa.Array) -> pa.Array:
        encoded = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encoded]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(np.fromiter(map(len, ids), np.int64)), flat
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Around texts; before the space and around the line feed that precede a word; before its . or ,"""
        opens_word = np.append(self._opens_word[data], False)
        opens_word[offsets] = False
        line_feed = (data == ord("\n")) & opens_word[1:]
        cut = np.append(line_feed | ((data == ord(" ")) & opens_word[1:]), False)
        cut[1:] |= line_feed
        cut[1:-1] |= is_ascii_alphanumeric(data[:-1]) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        cut[offsets] = True
        return np.flatnonzero(cut)


def _splits_by_pattern(settings: dict) -> bool:
    """Whether the byte-level pattern is applied to the text as it is, and no added token spans a cut."""
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not settings["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in settings["added_tokens"]
        )
    )
