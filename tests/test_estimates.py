"""Test that estimates stay within their error bounds, even on inputs too large for a sketch to represent exactly."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from lotledger.operators import sketches
from lotledger.operators.relational import create_literal_df
from tests.support import get_sample_dir


@pytest.fixture(params=["dirty", "sample"])
def folder(request, dirty_dir) -> str:
    return dirty_dir if request.param == "dirty" else get_sample_dir("sf0.01")


def assert_close_in_rank(rows, rates: list[float]) -> None:
    count = len(rates)
    assert [
        row.percent for row in sorted(rows, key=lambda row: (row.rate, row.percent))
    ] == [50, 75, 90, 99]
    for row in rows:
        min_rank = bisect_left(rates, row.rate) + 1
        max_rank = bisect_right(rates, row.rate)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= count * row.percent / 100
            <= max_rank + tolerance
        )
        assert (row.managers, row.at_or_above) == (count, count - min_rank + 1)


def test_sketches_stay_within_error_bounds_for_one_million_keys(spark):
    row_id = col("id")
    df = spark.range(1_000_000).withColumns(
        {
            "bbl": row_id.cast("string"),
            "manager": (row_id % 300_001).cast("string"),
            "zipcode": (row_id % 4).cast("string"),
        }
    )
    overlap = sketches.estimate_key_overlap(
        {"a": df.filter(row_id < 600_000), "b": df.filter(row_id >= 200_000)}
    ).first()
    assert overlap[2:] == pytest.approx((600_000, 800_000, 400_000), rel=0.03)

    neighborhoods_df = create_literal_df(
        spark, [(1, ["0", "1", "2"])], "neighborhood_id bigint, zips array<string>"
    )
    market_size = sketches.estimate_market_sizes(
        neighborhoods_df, sketches.build_zip_sketches(df)
    ).first()
    assert market_size[2:] == pytest.approx((300_001, 750_000), rel=0.05)

    managers_df = df.select(
        row_id.alias("violation_total"), lit(4).alias("building_count")
    )
    assert_close_in_rank(
        sketches.estimate_rate_percentiles(managers_df).collect(),
        [total / 4 for total in range(1_000_000)],
    )
