"""Near-duplicate text detection with MinHash LSH. Oversized buckets are prefix-filtered, never truncated."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    reduce,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lotledger.functions.text import jaccard_similarity, trigrams
from lotledger.operators.relational import join_on, spread
from lotledger.workspace import materialize, materialize_as_table

# Prevents floating-point error from dropping a pair that is exactly at a threshold.
ROUNDING_TOLERANCE = 1e-9


def _compute_lsh_buckets(gram_hashes: Column, bands: int, rows_per_band: int) -> Column:
    """Compute one bucket ID per MinHash band. `gram_hashes` must be a non-empty array."""
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(bands, rows_per_band), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def buckets(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bucket_ids = np.zeros((len(hashes), bands), np.uint64)
        for band, row in np.ndindex(multipliers.shape):
            bucket_ids[:, band] ^= np.minimum.reduceat(
                values * multipliers[band, row], starts
            )
        return pa.FixedSizeListArray.from_arrays(
            bucket_ids.view(np.int64).ravel(), bands
        ).cast(pa.list_(pa.int64()))

    return buckets(gram_hashes)


def _build_signature_struct(gram_hashes: Column) -> Column:
    """Build a struct of a text's trigram count, `id` and a 128-bit XOR bitmap in which each trigram flips one bit."""

    def build_bitmap(parity: int) -> Column:
        matching_hashes = F.filter(
            gram_hashes, lambda value: value.bitwiseAND(1) == parity
        )
        one = lit(1).cast("bigint")
        bits = transform(
            matching_hashes,
            lambda value: call_function(
                "shiftleft", one, shiftright(value, 58).cast("int")
            ),
        )
        return reduce(bits, one - 1, lambda acc, bit: acc.bitwiseXOR(bit))

    return struct(
        array_size(gram_hashes).alias("size"),
        "id",
        build_bitmap(0).alias("even"),
        build_bitmap(1).alias("odd"),
    )


def _plausible(met: DataFrame, threshold: float) -> DataFrame:
    """Return the `smaller`, `larger` IDs of candidate pairs whose bitmaps do not rule out reaching `threshold`."""
    smaller = col("smaller")
    larger = col("larger")
    hamming_distance = sum(
        bit_count(smaller[word].bitwiseXOR(larger[word])) for word in ("even", "odd")
    )
    max_distance = (smaller["size"] + larger["size"]) * (
        (1 - threshold) / (1 + threshold)
    ) + ROUNDING_TOLERANCE
    candidates = met.filter((hamming_distance <= max_distance) & (smaller < larger))
    return candidates.select(
        smaller["id"].alias("smaller"), larger["id"].alias("larger")
    )


def _prefix_filter_join(
    entries: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Pair items in a `bucket` whose rarest-first trigram prefixes overlap. No pair that meets `threshold` is lost.

    This is the prefix filter of Xiao, Wang, Lin and Yu (PPJoin, 2008). The boilerplate trigrams that cause
    an oversized bucket are frequent there, so they sort after the prefix and are not used as join keys.
    """
    size = col("item.size")
    items = entries.groupBy("item").agg(collect_list("bucket").alias("buckets"))
    items = materialize(items.join(texts.hint("merge"), col("item.id") == col("id")))
    grams = items.select("id", explode(trigrams("text")).alias("gram"))
    gram_counts = materialize_as_table(grams.groupBy("gram").count())
    sorted_grams = (
        join_on(grams, gram_counts, ["gram"], "left")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"))
    )
    items_with_grams = materialize(
        items.drop("text").join(sorted_grams.hint("merge"), "id")
    )

    def explode_prefixes(min_overlap_ratio: float, alias: str) -> DataFrame:
        prefix_length = (
            size - ceil(size * min_overlap_ratio - ROUNDING_TOLERANCE).cast("int") + 1
        )
        prefix_grams = items_with_grams.select(
            "item", "buckets", explode(F.slice("grams", 1, prefix_length)).alias("gram")
        )
        return prefix_grams.select(
            explode("buckets").alias("bucket"), "gram", col("item").alias(alias)
        )

    larger = explode_prefixes(threshold, "larger")
    smaller = explode_prefixes(2 * threshold / (1 + threshold), "smaller")
    return join_on(larger, smaller.hint("merge"), ["bucket", "gram"])


def find_near_duplicate_texts(
    texts: DataFrame,
    threshold: float = 0.7,
    bands: int = 32,
    rows_per_band: int = 6,
    bucket_size: int = 256,
) -> DataFrame:
    """Return pairs `text_a` < `text_b` of distinct `text` values with trigram Jaccard `similarity` >= `threshold`.

    MinHash banding generates candidate pairs, which are then verified exactly. A pair with similarity s
    is found with probability 1 - (1 - s ** rows_per_band) ** bands: by default 98% at 0.7, and higher above it.
    Buckets hold a fixed-size signature regardless of text length; the text is joined back for verification.
    """
    distinct_texts = spread(
        texts.select("text").filter(length("text") >= 3), "text"
    ).distinct()
    hashed = distinct_texts.withColumn(
        "hashes", transform(trigrams("text"), lambda gram: xxhash64(gram))
    )
    buckets = _compute_lsh_buckets(col("hashes"), bands, rows_per_band)
    with_ids = hashed.withColumn("id", monotonically_increasing_id())
    items = materialize(
        with_ids.select(
            "id",
            "text",
            _build_signature_struct(col("hashes")).alias("item"),
            buckets.alias("buckets"),
        )
    )
    texts_by_id = items.select("id", "text")
    entries = items.select("item", explode("buckets").alias("bucket"))
    oversized_buckets = materialize_as_table(
        entries.groupBy("bucket")
        .count()
        .filter(col("count") > bucket_size)
        .drop("count")
    )

    # Both sides of the self-join are the same rows, so Spark reuses one shuffle.
    small_bucket_entries = join_on(entries, oversized_buckets, ["bucket"], "left_anti")
    candidates = small_bucket_entries.toDF("smaller", "bucket").join(
        small_bucket_entries.toDF("larger", "bucket").hint("merge"), "bucket"
    )
    pairs = _plausible(candidates, threshold)
    if not oversized_buckets.isEmpty():
        candidates = _prefix_filter_join(
            join_on(entries, oversized_buckets, ["bucket"], "left_semi"),
            texts_by_id,
            threshold,
        )
        pairs = pairs.union(_plausible(candidates, threshold))
    pairs = materialize_as_table(pairs.distinct())
    for side in ("smaller", "larger"):
        pairs = join_on(pairs, texts_by_id.toDF(side, f"{side}_text"), [side])
    text_columns = "smaller_text", "larger_text"
    similarity = jaccard_similarity(*map(trigrams, text_columns)).alias("similarity")
    # Without the checkpoint, Spark would recompute the similarity for the filter.
    scored_pairs = materialize(
        pairs.select(
            least(*text_columns).alias("text_a"),
            greatest(*text_columns).alias("text_b"),
            similarity,
        )
    )
    return scored_pairs.filter(col("similarity") >= threshold)
