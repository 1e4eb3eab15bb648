"""Word shingle sets, and multiple global shingle orderings that all sort rare shingles first.

Corpus-wide frequencies are estimated with a fixed-size count-min sketch. Each sketch row defines one
ordering: by the count in the shingle's cell, then by hash. Rows have independent hashes and noise, so they
agree only on which shingles are frequent. Noise makes an ordering less selective but never affects correctness.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.llm.frames import limit_arrow_batch_size
from lotledger.llm.words import GOLDEN_RATIO_64, iter_text_batches, mix64, spaced_words

# The sketch is shuffled in this many strips so that multiple tasks can merge it in parallel.
_NUM_STRIPS = 64
_COUNT_BITS = 16


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `words` produces a single shingle.
    """
    tokenized = spaced_words(texts)
    # Pad each text with zeros so that shingles do not cross into the next text.
    hashes = np.insert(
        tokenized.hashes(), np.repeat(tokenized.bounds[1:], words - 1), 0
    )
    count = len(hashes) - words + 1
    shingles = hashes[:count]
    for offset in range(1, words):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[offset : count + offset]

    shingle_sets = []
    for text_index, (first, end) in enumerate(pairwise(tokenized.bounds.tolist())):
        start = first + text_index * (words - 1)
        size = max(end - first - words + 1, min(end - first, 1))
        ordered = np.sort(shingles[start : start + size])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _hash_to_cells(
    shingles: np.ndarray, order: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash for the given ordering and its cell index in that sketch row."""
    hashes = mix64(shingles + np.uint64(order))
    return hashes, (hashes & np.uint64(num_cells - 1)).view(np.int64)


def compute_sort_keys(
    shingles: np.ndarray, levels: np.ndarray, order: int
) -> np.ndarray:
    """Return keys that both sort and identify shingles in one of the orderings from `build_frequency_sketch`."""
    hashes, cells = _hash_to_cells(shingles, order, levels.shape[1])
    return (
        levels[order][cells].astype(np.uint64) << (64 - _COUNT_BITS)
        | hashes >> _COUNT_BITS
    )


def _compress_counts(strips: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Compress each strip's counts in byte-plane order, since the high-order bytes are mostly zero."""
    planes = (
        counts.view(np.uint8).reshape(len(counts), -1).T.tobytes()
        for counts in strips.values()
    )
    blobs = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    widths = [counts.itemsize for counts in strips.values()]
    schema = pa.schema(
        {"strip": pa.int32(), "width": pa.int32(), "counts": pa.binary()}
    )
    return pa.record_batch([list(strips), widths, blobs], schema=schema)


def _decompress_counts(blob: bytes, width: int, num_cells: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(blob, width * num_cells, "zstd"), np.uint8
    ).reshape(width, num_cells)
    return planes.T.copy().view(f"<u{width}").ravel().astype(np.uint64)


def build_frequency_sketch(
    texts: DataFrame, words: int, orders: int, sketch_bits: int
) -> np.ndarray:
    """Estimate shingle document frequencies in the `text` column, as one row of 16-bit log counts per ordering."""
    num_cells = 2**sketch_bits
    cells_per_strip = orders * num_cells // _NUM_STRIPS
    schema = "strip int, width int, counts binary"

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((orders, num_cells), np.uint32)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        ):
            shingles = np.concatenate(compute_shingle_sets(chunk, words))
            for order in range(orders):
                np.add.at(
                    counts[order],
                    _hash_to_cells(shingles, order, num_cells)[1],
                    np.uint32(1),
                )
        yield _compress_counts(
            {
                strip: part
                for strip, part in enumerate(counts.reshape(_NUM_STRIPS, -1))
                if part.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["strip"]] = sums.get(row["strip"], 0) + _decompress_counts(
                row["counts"], row["width"], cells_per_strip
            )
        yield _compress_counts(sums)

    partial_counts = (
        limit_arrow_batch_size(texts).select("text").mapInArrow(count_shingles, schema)
    )
    strips = (
        partial_counts.repartition("strip").mapInArrow(merge_counts, schema).collect()
    )
    # In a large corpus every cell has a high count, so subtract the minimum to keep cells distinguishable.
    min_count = min(
        (
            _decompress_counts(blob, width, cells_per_strip).min()
            for _, width, blob in strips
        ),
        default=0,
    )
    log_counts = np.zeros((_NUM_STRIPS, cells_per_strip), np.uint16)
    for strip, width, blob in strips:
        log_counts[strip] = np.log2(
            1 + _decompress_counts(blob, width, cells_per_strip) - min_count
        ) * (2**_COUNT_BITS // 64)
    return log_counts.reshape(orders, num_cells)
