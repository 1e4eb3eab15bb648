"""Skew-resistant joins, deduplication, ranking and percentiles."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.session import shuffle_partitions
from lotledger.workspace import materialize, materialize_as_table

# Number of low bits in which `monotonically_increasing_id` stores a row's index within its partition.
_INDEX_BITS = 33


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow embeds them in the query plan with a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of `left`.

    Also use this for skewed keys. Adaptive query execution (AQE) splits a skewed partition only if
    both sides come directly from a shuffle and no later step relies on the join's partitioning.
    Neither holds next to a `groupBy` on the same key. A null-safe join partitions by different
    expressions than the `groupBy`, so both conditions are met.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def fan_out(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = 500,
) -> DataFrame:
    """Perform an inner or left `join_on` for keys that may have many distinct rows on both sides.

    AQE detects skew from join input sizes, so it misses keys with small inputs but a large output.
    Keys with many rows in `right`, the smaller side, are therefore salted: both sides are split into
    buckets, and each pair of buckets is joined separately. Other keys use a regular join.
    `right` is read more than once, so it should be materialized.
    """
    num_buckets = ceil(count("*") / slice_rows)
    hot_keys = (
        right.groupBy(*keys).agg(num_buckets.alias("_right")).where(col("_right") > 1)
    )
    if hot_keys.isEmpty():
        return join_on(left, right, keys, how)
    left = materialize(left)
    hot_keys = materialize_as_table(
        join_on(left, hot_keys, keys)
        .groupBy(*keys, "_right")
        .agg(num_buckets.alias("_left"))
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = join_on(df, hot_keys, keys).withColumn(
            salt_col, pmod(xxhash64("*"), salt_col)
        )
        replicated = salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        salted_key = to_json(struct(*keys, "_left", "_right"))
        return spread(
            replicated.withColumn("_pair", salted_key).drop(salt_col, other_salt_col),
            "_pair",
        )

    hot_joined = (
        add_salt(left, "_left", "_right")
        .hint("merge")
        .join(add_salt(right, "_right", "_left").drop(*keys), "_pair")
    )
    return join_on(
        join_on(left, hot_keys, keys, "left_anti"), right, keys, how
    ).unionByName(hot_joined.drop("_pair"))


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's summary. Without `by`, the single row of `summary` is added to every row."""
    if by:
        return join_on(df, summary, by, "left")
    summary_row = summary.first()
    return df.withColumns(
        {
            field.name: lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def unordered_digest(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent 128-bit hash of a group. Its rows must be distinct."""
    row_json = to_json(struct(*columns))
    return struct(*(bit_xor(xxhash64(lit(seed), row_json)) for seed in (1, 2)))


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row according to `order_by`. Nulls sort first.

    Uses an aggregate instead of a window because partial aggregation reduces hot keys before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which must have no ties.

    `row_number` would sort each group in a single task. Instead, all rows are range-partitioned and
    sorted, and a row's position is its index within its partition plus the sizes of the preceding
    partitions. Without `by`, the result is sorted by rank.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _INDEX_BITS).cast("int")
    row_index = col(name) % 2**_INDEX_BITS

    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        expr(f"array({', '.join(f'{position}L' for position in offsets)})"),
        partition_id,
    )
    ranked = indexed.withColumn(name, offset + row_index)
    if not by:
        return ranked
    group_offsets = ranked.groupBy(*by).agg(F.min(name).alias("_first"))
    return (
        join_on(ranked, group_offsets, by)
        .withColumn(name, col(name) - col("_first") + 1)
        .drop("_first")
    )


def exact_percentile(
    df: DataFrame,
    value: Column,
    quantile: float,
    name: str,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact, linearly interpolated percentile of each group as column `name`.

    Spark's `percentile` collects a group's distinct values in a single task. To limit their number,
    values are first clamped to approximate bounds around the result. Values near the result are
    unchanged, and at most about 8 / `accuracy` of a large group's values remain distinct.
    """
    values = df.select(*by, value.alias("_value")).where(col("_value").isNotNull())
    # For groups this large, the margin covers both the approximation error and the step to the next value.
    is_large = count("*") >= accuracy
    margin = 3 / accuracy
    approx_bounds = percentile_approx(
        "_value", [max(quantile - margin, 0.0), min(quantile + margin, 1.0)], accuracy
    )
    group_bounds = values.groupBy(*by).agg(
        when(is_large, approx_bounds[0]).alias("_low"),
        when(is_large, approx_bounds[1]).alias("_high"),
    )
    clamped = least(greatest("_value", "_low"), "_high")
    return (
        join_group_summary(values, group_bounds, by)
        .groupBy(*by)
        .agg(percentile(clamped, quantile).alias(name))
    )
