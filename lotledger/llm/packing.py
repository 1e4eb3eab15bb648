"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that
class holds exactly k chunks. Each task therefore keeps one open sequence per class, never searches for a
fit, and runs independently of other tasks, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.frames import limit_arrow_batch_size, named
from lotledger.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder

_CHUNK_COLUMNS = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
# Low bits of a sequence id that hold its index within the partition. The high bits hold the partition id.
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 2**20


class Chunk(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def compute_chunk_lengths(num_tokens: int, capacity: int, slack: int) -> Iterator[int]:
    """Yield a document's chunk lengths so that no chunk leaves more than `slack` tokens of its slot unused.

    A remainder that would waste more is split to fill a slot of the next size class exactly, which leaves a
    much shorter remainder.
    """
    while num_tokens:
        size_class = capacity // num_tokens
        fits = size_class > 0 and capacity // size_class - num_tokens <= slack
        length = num_tokens if fits else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def pack_harmonic_bins(chunks: Iterable[Chunk], capacity: int) -> Iterator[list[Chunk]]:
    """Pack chunks into bins by size class, then repack the partially filled bins using first-fit decreasing."""
    open_bins: dict[int, list[Chunk]] = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_bins[size_class].append(chunk)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    merged_bins: list[list[Chunk]] = []
    free_space: list[int] = []
    for chunk in sorted(
        (chunk for open_bin in open_bins.values() for chunk in open_bin),
        key=lambda chunk: -chunk.length,
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= chunk.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            merged_bins.append([])
            free_space.append(capacity)
        merged_bins[bin_index].append(chunk)
        free_space[bin_index] -= chunk.length
    yield from merged_bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    slack: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each and pack them into sequences, returning one row per chunk.

    Every token belongs to exactly one chunk. Each row has the document's id and `doc_tokens`, the chunk's
    `start` in the document, its `length`, its `ids` as little-endian uint32 values, its `sequence_id` and its
    `offset` in that sequence. Offsets are contiguous; sequence ids are not. A larger `slack` means fewer splits
    and more padding: when it equals `capacity`, only documents longer than a sequence are split.

    Null or empty text encodes to just `end_id`. Duplicate rows and null ids are packed like any others. Rows
    are sorted within each partition so that task retries produce the same packing. The tokenizer file is read
    on the driver and broadcast, so executors need no local copy.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be at least 1, and slack at least 0")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        named(id_column).alias("id"), make_valid_utf8(named(text_column)).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_CHUNK_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        encoder = TokenEncoder(tokenizer_json.value)
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        itemsize = TOKEN_ID_DTYPE.itemsize
        for batch in batches:
            for doc_id, ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                token_bytes = ids.tobytes() + end_bytes
                num_tokens = len(ids) + 1
                start = 0
                for length in compute_chunk_lengths(num_tokens, capacity, slack):
                    yield Chunk(
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        token_bytes[itemsize * start : itemsize * (start + length)],
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        first_sequence_id = first_batch["partition"][0].as_py() << _SEQUENCE_BITS
        bins = enumerate(
            pack_harmonic_bins(
                tokenize_and_chunk(chain([first_batch], batches)), capacity
            ),
            first_sequence_id,
        )
        for bin_batch in batched(bins, _TOKENS_PER_BATCH // capacity + 1):
            rows = []
            for sequence_id, chunks in bin_batch:
                offset = 0
                for chunk in chunks:
                    rows.append((*chunk, sequence_id, offset))
                    offset += chunk.length
            yield pa.record_batch(
                [list(values) for values in zip(*rows)], schema=arrow_schema
            )

    sorted_texts = limit_arrow_batch_size(texts).sortWithinPartitions("id", "text")
    packed = sorted_texts.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
    return packed.withColumnRenamed("id", id_column)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, token count (`tokens`) and chunk start `offsets`.

    Sequences are padded to `capacity`, except those whose length is a power of two, which can be batched as is.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        col("pieces.offset").alias("offsets"),
    )
