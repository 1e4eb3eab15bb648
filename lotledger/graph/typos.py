"""Find text pairs within edit distance two. Oversized buckets are split further, never truncated."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substring,
    xxhash64,
    zip_with,
)

from lotledger.operators.relational import fan_out, join_on, spread, union_all
from lotledger.workspace import materialize, materialize_as_table

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 4
BUCKET_SIZE = 64


def _refine_buckets(items: DataFrame, stored_only: bool = False) -> DataFrame:
    """Remove each possible pair of segments from each `text`, and hash the remainder into a finer `bucket`.

    `size` is the length of the texts stored in the bucket, which determines the segment boundaries. An item
    that is longer, or whose middle is shifted by an insertion, only probes its bucket. The two removed
    segments become the item's new text.

    Non-adjacent segments only need to cover one edit each, since adjacent pairs cover two edits in one
    segment. The first edit is never treated as a deletion, because that is an insertion in the other text.
    """
    split_specs = [
        f"named_struct('first', {first}, 'second', {second}, 'shift', {shift})"
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for shift in ((0,) if stored_only or second == first + 1 else (0, 1))
    ]
    text = col("text")
    size = col("size")
    shift = col("shift")
    length_diff = col("extra")

    def segment_start(segment: Column) -> Column:
        return (size * segment / NUM_SEGMENTS).cast("int")

    def slice_text(start: Column | int, end: Column) -> Column:
        return substring(text, start + 1, end - start)

    first, second = col("first"), col("second")
    head_end = segment_start(first)
    middle_start = segment_start(first + 1) + shift
    middle_end = segment_start(second) + shift
    tail_start = segment_start(second + 1) + length_diff
    remaining_parts = (
        slice_text(0, head_end),
        slice_text(middle_start, middle_end),
        slice_text(tail_start, size + length_diff),
    )
    removed_text = concat(
        slice_text(head_end, middle_start), slice_text(middle_end, tail_start)
    )

    splits = items.withColumn("extra", F.length(text) - size).select(
        "*", inline(expr(f"array({', '.join(split_specs)})"))
    )
    is_within_edit_limit = (second == first + 1) | (F.abs(length_diff - shift) <= 1)
    return splits.filter(is_within_edit_limit & (middle_end <= tail_start)).select(
        "key",
        (col("is_stored") & (shift == 0)).alias("is_stored"),
        xxhash64("bucket", size, first, second, *remaining_parts).alias("bucket"),
        removed_text.alias("text"),
        (middle_start - head_end + tail_start - middle_end - length_diff).alias("size"),
    )


def _common_prefix_length(text: Column) -> Column:
    """Aggregate equal-length texts to their common prefix length. Comparing the minimum and maximum is sufficient."""
    min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
    char_matches = zip_with(min_chars, max_chars, lambda left, right: left == right)
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _trim(items: DataFrame) -> DataFrame:
    """Strip the common prefix and suffix of each bucket's stored texts, then merge buckets with identical stored items.

    Removing the same number of characters from the same end of two texts never increases their edit distance,
    so probes are trimmed the same way.
    """
    text = col("text")
    size = col("size")
    is_stored = col("is_stored")
    prefix_length = least(_common_prefix_length(text), F.max(size))
    suffix_length = least(
        _common_prefix_length(reverse(text)), F.max(size) - prefix_length
    )
    trim_lengths = (
        items.filter(is_stored)
        .groupBy("bucket")
        .agg(prefix_length.alias("start"), (prefix_length + suffix_length).alias("cut"))
    )
    trimmed_text = substring(text, col("start") + 1, F.length(text) - col("cut"))
    trimmed = materialize(
        join_on(items, trim_lengths, ["bucket"]).withColumns(
            {"text": trimmed_text, "size": size - col("cut")}
        )
    )
    merged_buckets = (
        trimmed.filter(is_stored)
        .groupBy("bucket")
        .agg(bit_xor(xxhash64("key", text)).alias("merged"))
    )
    return (
        join_on(trimmed, merged_buckets, ["bucket"])
        .withColumn("bucket", col("merged"))
        .select(*items.columns)
        .distinct()
    )


def _pair_within_buckets(probes: DataFrame, stored: DataFrame) -> list[DataFrame]:
    """Pair each `key` with the `other` keys stored in its bucket. Each bucket must store only a few keys.

    Stored keys are paired with a window instead of probing, so the window and the join reuse the same shuffle.
    """
    stored_keys = stored.select(col("key").alias("other"), "bucket")
    preceding_window = (
        Window.partitionBy("bucket")
        .orderBy("other")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_preceding_keys = stored_keys.withColumn(
        "keys", collect_list("other").over(preceding_window)
    )
    # Spark's size estimates ignore the explode, so without the hint it might broadcast a large side.
    probe_matches = probes.filter(~col("is_stored")).join(
        stored_keys.hint("merge"), "bucket"
    )
    return [
        with_preceding_keys.select(explode("keys").alias("key"), "other"),
        probe_matches.select("key", "other"),
    ]


def find_typo_pairs(keys: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Return every pair `key_a` < `key_b` of distinct `key` values within edit `distance` two. The result is exact.

    Two edits affect at most two of a text's four segments, so such a pair matches on the other two
    (based on Li, Deng, Wang and Feng, PassJoin, 2011). Common suffixes like 'managementllc' still produce
    oversized buckets. In those, the removed segments must themselves be within two edits, so the step
    is repeated on the part that varies, until every bucket is small or all its texts are within two edits.
    """
    key = col("key")
    sizes = sequence(greatest(F.length(key) - MAX_EDIT_DISTANCE, lit(0)), F.length(key))
    partitioned_keys = materialize(spread(keys.select(key), "key"))
    key_lengths = [
        length
        for (length,) in partitioned_keys.select(F.length(key)).distinct().collect()
    ]
    items = partitioned_keys.withColumn("size", explode(sizes)).filter(
        col("size").isin(key_lengths)
    )
    items = items.withColumns(
        {"text": key, "bucket": lit(0), "is_stored": col("size") == F.length(key)}
    )

    candidates = []
    while True:
        probes = _refine_buckets(items)
        stored = _refine_buckets(items.filter("is_stored"), stored_only=True)
        bucket_counts = stored.groupBy("bucket").count()
        oversized_buckets = materialize_as_table(
            bucket_counts.filter(col("count") > bucket_size).select("bucket")
        )
        candidates += _pair_within_buckets(
            probes, join_on(stored, oversized_buckets, ["bucket"], "left_anti")
        )
        if oversized_buckets.isEmpty():
            break
        items = materialize_as_table(
            _trim(
                materialize(join_on(probes, oversized_buckets, ["bucket"], "left_semi"))
            )
        )
        # Stored texts this short are all within two edits of each other, so they need no further refinement.
        is_short = col("size") <= MAX_EDIT_DISTANCE
        short_items = items.filter(is_short)
        items = spread(items.filter(~is_short), "key")
        if not short_items.isEmpty():
            stored_keys = short_items.filter("is_stored").select(
                "bucket", key.alias("other")
            )
            candidates.append(
                fan_out(short_items, stored_keys, ["bucket"]).select(key, "other")
            )

    pairs = union_all(candidates).select(
        least(key, "other").alias("key_a"), greatest(key, "other").alias("key_b")
    )
    distance = levenshtein("key_a", "key_b", MAX_EDIT_DISTANCE)
    return pairs.filter(distance > 0).distinct().withColumn("distance", distance)
