import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from lotledger.operators.relational import (
    exact_percentile,
    fan_out,
    join_on,
    keep_latest,
    create_literal_df,
    with_rank,
)
from tests.support import MANY_PARTITIONS_CONF, normalize_rows, get_final_plan


@pytest.fixture
def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, "a", "b"]
    rows = [
        (rng.choice(groups), rng.choice([0.0, rng.expovariate(1)]), row_id)
        for row_id in range(3000)
    ]
    return [*rows, ("single", 2.5, 3000), ("pair", 1.0, 3001), ("pair", 9.0, 3002)]


@pytest.mark.parametrize("by", [[], ["market"]])
def test_ranks_are_consecutive_across_partitions(spark, configure, skewed_rows, by):
    configure(MANY_PARTITIONS_CONF)
    df = create_literal_df(spark, skewed_rows, "market string, value double, id int")
    ranked = (
        with_rank(df, [desc("value"), "id"], by)
        .withColumn("partition", spark_partition_id())
        .collect()
    )

    groups = {}
    for row in sorted(ranked, key=lambda row: (-row.value, row.id)):
        groups.setdefault(row.market if by else "hot", []).append(row)
    assert len(ranked) == len(skewed_rows)
    assert all(
        [row.rank_no for row in rows] == list(range(1, len(rows) + 1))
        for rows in groups.values()
    )
    assert len({row.partition for row in groups["hot"]}) > 1


@pytest.mark.parametrize(
    ("fraction", "accuracy"),
    [(0.75, 10_000), (0.75, 20), (0.5, 100), (0.0, 50), (0.999, 50)],
)
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, skewed_rows, fraction, accuracy
):
    df = create_literal_df(spark, skewed_rows, "market string, value double, id int")
    actual = dict(
        exact_percentile(
            df, col("value"), fraction, "cut", ["market"], accuracy
        ).collect()
    )
    expected = {
        market: np.quantile(
            [row[1] for row in skewed_rows if row[0] == market], fraction
        )
        for market in actual
    }
    assert len(actual) == 6 and actual == pytest.approx(expected, rel=1e-12)
    overall = (
        exact_percentile(df, col("value"), fraction, "cut", accuracy=accuracy)
        .first()
        .cut
    )
    assert overall == pytest.approx(
        np.quantile([row[1] for row in skewed_rows], fraction), rel=1e-12
    )


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    df = create_literal_df(
        spark,
        [(1, None, 9, "a"), (1, 5, 1, None), (2, None, 1, "b")],
        "id int, at int, no int, v string",
    )
    assert normalize_rows(keep_latest(df, ["id"], ["at", "no"])) == normalize_rows(
        [(1, 5, 1, None), (2, None, 1, "b")]
    )


def test_skew_join_optimization_applies_when_joining_to_own_aggregate(spark, configure):
    configure(
        {**MANY_PARTITIONS_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    )
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts = df.groupBy("key").count()
    assert "skew=true" in get_final_plan(join_on(df, counts, ["key"]))
    assert "skew=true" not in get_final_plan(df.join(counts, "key"))


@pytest.mark.parametrize(
    ("how", "slice_rows"), [("inner", 10_000), ("inner", 20), ("left", 20)]
)
def test_fanout_join_matches_plain_join_and_distributes_hot_key(
    spark, skewed_rows, how, slice_rows
):
    market_days = [
        (market, day)
        for market in ("hot", None, "pair", "unknown")
        for day in range(25)
    ]
    left = create_literal_df(spark, market_days, "market string, day int")
    right = create_literal_df(
        spark, skewed_rows[-600:], "market string, value double, id int"
    )
    joined = fan_out(left, right, ["market"], how, slice_rows)
    assert normalize_rows(joined) == normalize_rows(
        join_on(left, right, ["market"], how)
    )
    if slice_rows == 20:
        assert (
            joined.select("market", spark_partition_id())
            .filter("market = 'hot'")
            .distinct()
            .count()
            > 4
        )
