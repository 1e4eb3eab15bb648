"""Encode text to token ids with a `tokenizers` file, caching the ids of each distinct word within a task.

A byte-level BPE tokenizer pre-tokenizes text into words, numbers, punctuation and whitespace, and never merges
across those boundaries. Most boundaries can be detected from individual bytes. Splitting there and looking up
the pieces in a cache produces exactly the tokenizer's ids, several times faster.
"""

import json
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotledger.llm.words import (
    lengths_to_offsets,
    is_ascii_letter,
    is_ascii_space,
    concat_ranges,
    iter_text_batches,
    utf8_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# The cache is cleared once its text pieces exceed this many bytes.
MEMORY_BYTES = 2**24
_BATCH_BYTES = 2**21
_PARTS_PER_CALL = 256
# Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed pre-tokenizer boundaries: after a word, and around the last character of a whitespace run."""
    is_letter = is_ascii_letter(data)
    is_visible = data > 0x20
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    # The first byte of the next text must not affect how trailing whitespace is split.
    is_visible[offsets[offsets < len(data)]] = False
    is_last_space = is_ascii_space(data[:-1]) & is_visible[1:]

    is_split = np.zeros(len(data) + 1, bool)
    # A space attaches to the following word; other whitespace forms a separate piece.
    is_split[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_last_space & (data[:-1] != 0x20)
    )
    is_split[:-2] |= is_last_space
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class TokenEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, with no truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        self._can_cut = self._tokenizer.normalizer is None and (
            settings.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
        )
        self._markers = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.int64)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `pieces`, encoding and caching any that are missing."""
        cache_indices = pc.index_in(pieces, self._parts).fill_null(-1).to_numpy().copy()
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._parts) + np.arange(is_miss.sum())
        uncached = pieces.filter(is_miss)
        ids, lengths = [], [self._lengths]
        for batch in batched(uncached.to_pylist(), _PARTS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._parts = pa.concat_arrays([self._parts, uncached])
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)]
        )
        self._lengths = np.concatenate(lengths)
        return cache_indices

    def _by_parts(self, texts: pa.Array) -> list[np.ndarray]:
        if self._parts.nbytes > MEMORY_BYTES:
            self._forget()
        data, offsets = utf8_bytes(texts)
        splits = _find_split_points(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return [
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)]
            )
        ]

    def _whole(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
            TOKEN_ID_DTYPE,
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text.

        Falls back to encoding the whole text for other tokenizer types and for texts that contain a special token.
        """
        for batch in iter_text_batches(texts, _BATCH_BYTES):
            if not self._can_cut:
                yield from map(self._whole, batch)
                continue
            ids = self._by_parts(batch)
            for added_token in self._markers:
                for row in pc.indices_nonzero(
                    pc.match_substring(batch, added_token)
                ).to_pylist():
                    ids[row] = self._whole(batch[row])
            yield from ids
