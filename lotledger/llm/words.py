"""Vectorized tokenization and word hashing on the byte buffers of Arrow string arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in batches of about this size to bound the size of intermediate arrays.
BATCH_BYTES = 2**19

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word offsets: word i is `data[starts[i]:ends[i]]`, and text j contains words `bounds[j]:bounds[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes, reading in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of whole texts in order, with nulls as empty strings. A text over `max_bytes` gets its own batch."""
    texts = pc.fill_null(texts, "")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield texts[start:end]
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and the offsets of each text in it. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def _build_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.concatenate([[False], word_mask[1:] & word_mask[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def spaced_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return _build_word_spans(data, offsets, ~is_ascii_space(data))


def tokenize_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase sequences of letters and digits in any script."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    word_mask = (
        is_ascii_letter(data)
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )
    # Exclude by UTF-8 lead byte: Latin-1 symbols and spaces, general punctuation and symbols, and emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        word_mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return _build_word_spans(data, offsets, word_mask)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(spaced_words(batch).bounds)
                    for batch in iter_text_batches(texts)
                ]
            )
        )

    return count_words(text)
