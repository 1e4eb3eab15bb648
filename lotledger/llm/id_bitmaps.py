"""A size-bounded bitmap filter that prunes most non-matching rows before a join shuffles them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    floor,
    lit,
    pmod,
    xxhash64,
)

from lotledger.operators.relational import join_on

BITS_PER_ID = 32
# 128 MB. Once the bitmap reaches this size, additional ids raise the false positive rate.
MAX_BITS = 2**30

# Size in bits of the bitmap returned by `bitmap_construct_agg`.
_PAGE_BITS = 2**15


def build_bitmap_filter(
    ids_df: DataFrame, key_column: str, max_bits: int = MAX_BITS
) -> Column:
    """Build a predicate matching every `key_column` value in the materialized `ids_df`, with few false positives."""
    num_pages = min(ids_df.count() * BITS_PER_ID, max_bits - 1) // _PAGE_BITS + 1
    bit_index = pmod(xxhash64(key_column), lit(num_pages * _PAGE_BITS))
    bitmap = np.zeros((num_pages, _PAGE_BITS // 8), np.uint8)
    for page, bits in (
        ids_df.groupBy(floor(bit_index / _PAGE_BITS))
        .agg(bitmap_construct_agg(bit_index % _PAGE_BITS))
        .collect()
    ):
        bitmap[page] = np.frombuffer(bits, np.uint8)

    @arrow_udf("boolean")
    def is_set(bit_indices: pa.Array) -> pa.Array:
        byte_index, bit_offset = np.divmod(bit_indices.to_numpy(), 8)
        return pa.array(bitmap.ravel()[byte_index] >> bit_offset & 1 == 1)

    return is_set(bit_index)


def bitmap_anti_join(
    df: DataFrame, excluded_df: DataFrame, key_column: str, *extra_keys: str
) -> DataFrame:
    """Run an exact anti join against a materialized table. Scans `df` twice, but shuffles only rows that may match."""
    may_match = build_bitmap_filter(excluded_df, key_column)
    return df.filter(~may_match).union(
        join_on(
            df.filter(may_match), excluded_df, [key_column, *extra_keys], "left_anti"
        )
    )
