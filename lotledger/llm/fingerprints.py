"""TLSH-style fuzzy hashes: short fingerprints that are similar for similar texts (based on Oliver et al., 2013).

Each byte forms six triplets with pairs of the four preceding bytes. These are hashed into 128 buckets,
and each bucket is encoded in two bits as the quartile of its count. A digest is 70 hex digits: a checksum
byte, the logarithm of the length, the ratios of the lower quartiles to the third, and the buckets.
"""

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    conv,
    greatest,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from lotledger.llm.frames import named
from lotledger.llm.words import lengths_to_offsets, iter_text_batches, utf8_bytes

WINDOW_SIZE = 5
BUCKET_BITS = 7
NUM_BUCKETS = 2**BUCKET_BITS
# Unrelated texts score about this distance, so larger values carry no information.
MAX_DISTANCE = 300

# Logarithm base used to encode the text length.
_LENGTH_STEP = 1.3
# Penalty per step when length codes or quartile ratios differ by more than one.
_HEADER_PENALTY = 12
_HEADER_DIGITS = 6
_STRIDE_BYTES = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of bucket counts per text. Texts are left-padded with zeros so even one byte yields triplets."""
    num_texts = len(offsets) - 1
    pad_width = WINDOW_SIZE - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    # The buffer alternates between padding and text. Padding is counted in an extra row that is discarded.
    segment_offsets = lengths_to_offsets(
        np.column_stack([np.full(num_texts, pad_width), np.diff(offsets)]).ravel()
    )
    row_offsets = (
        np.column_stack([np.full(num_texts, num_texts), np.arange(num_texts)]).ravel()
        * NUM_BUCKETS
    )

    counts = np.zeros((num_texts + 1) * NUM_BUCKETS, np.int64)
    for start in range(pad_width, len(padded), _STRIDE_BYTES):
        chunk = padded[start - pad_width : start + _STRIDE_BYTES].astype(np.uint32)
        lagged = [
            chunk[pad_width - lag : len(chunk) - lag] for lag in range(WINDOW_SIZE)
        ]
        byte_row_offsets = np.repeat(
            row_offsets, np.diff(segment_offsets.clip(start, start + _STRIDE_BYTES))
        )
        for salt, (near_bytes, far_bytes) in enumerate(
            combinations(lagged[1:], 2), start=1
        ):
            mixed = (
                lagged[0] | near_bytes << 8 | far_bytes << 16 | salt << 24
            ) * _HASH_MULTIPLIER
            bucket = ((mixed ^ mixed >> 15) * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)
            counts += np.bincount(byte_row_offsets + bucket, minlength=len(counts))
    return counts.reshape(-1, NUM_BUCKETS)[:-1]


def _compute_digests(texts: pa.Array) -> list[str]:
    data, offsets = utf8_bytes(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts)[
        :, [NUM_BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
    ]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    parts = [
        [zlib.crc32(data[start:end]) & 0xFF for start, end in pairwise(offsets)],
        np.ceil(np.log1p(np.diff(offsets)) / np.log(_LENGTH_STEP)),
        ratios @ [16, 1],
        codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
    ]
    return [
        digest.tobytes().hex() for digest in np.column_stack(parts).astype(np.uint8)
    ]


def fingerprint(text: Column) -> Column:
    """Compute a deterministic digest of a whole text of any length. Null is treated as the empty string."""

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                digest
                for batch in iter_text_batches(texts)
                for digest in _compute_digests(batch)
            ],
            pa.string(),
        )

    return quartile_digest(text)


def with_fingerprints(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `fingerprint` to every row, including duplicates. It depends only on the text."""
    return docs.withColumn("fingerprint", fingerprint(named(text_column)))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests: 0 only if equal, capped at `MAX_DISTANCE`, and null if either is null.

    Each bucket contributes the difference between its quartile codes, doubled for opposite extremes. Texts
    under about 50 bytes fill too few buckets for the score to be reliable.
    """

    def parse_hex_fields(start: int, digits: int) -> list[Column]:
        return [
            conv(substring(digest, start + 1, digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def header_distance(start: int, digits: int) -> Column:
        left_value, right_value = parse_hex_fields(start, digits)
        diff = F.abs(left_value - right_value)
        return greatest(diff, (diff - 1) * _HEADER_PENALTY)

    def bucket_distance(start: int) -> Column:
        """Score 16 buckets at once, using one bitmask per quartile of the buckets that exceed it in only one digest."""
        bit_planes = [
            (shiftright(codes, 1), codes) for codes in parse_hex_fields(start, 8)
        ]
        quartile_masks = [
            (high.bitwiseOR(low), high, high.bitwiseAND(low))
            for high, low in bit_planes
        ]
        q1_diff, q2_diff, q3_diff = (
            left_mask.bitwiseXOR(right_mask).bitwiseAND(0x55555555)
            for left_mask, right_mask in zip(*quartile_masks)
        )
        return (
            bit_count(q1_diff)
            + bit_count(q2_diff)
            + bit_count(q3_diff)
            + 3 * bit_count(q1_diff.bitwiseAND(q3_diff))
        )

    checksum_distance = (substring(left, 1, 2) != substring(right, 1, 2)).cast("int")
    header_total = (
        checksum_distance
        + header_distance(2, 2)
        + header_distance(4, 1)
        + header_distance(5, 1)
    )
    total = sum(
        (
            bucket_distance(start)
            for start in range(_HEADER_DIGITS, _HEADER_DIGITS + NUM_BUCKETS // 2, 8)
        ),
        header_total,
    )
    return when(
        left.isNotNull() & right.isNotNull(), least(total, lit(MAX_DISTANCE))
    ).cast("int")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE
