"""Approximate aggregations using fixed-size sketches, for when exact results are not worth the cost."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode_outer,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from lotledger.functions.rules import violation_rate
from lotledger.operators.relational import join_group_summary, join_on, union_all
from lotledger.workspace import materialize

# Log2 sketch sizes, giving standard errors of about 0.8% and 0.4%.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 16


def estimate_rate_percentiles(
    managers: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate violation rate percentiles (rank error <= 1 / `accuracy`) and count the managers `at_or_above` each."""
    rates = materialize(managers.select(violation_rate().alias("own_rate")))
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = rates.agg(
        percentile_approx("own_rate", quantiles, accuracy).alias("rate")
    )
    percentile_rates = inline(
        arrays_zip(lit(list(percentiles)).alias("percent"), "rate")
    )
    counts = (
        join_group_summary(rates, estimates)
        .select("own_rate", percentile_rates)
        .groupBy("percent", "rate")
        .agg(
            count("*").alias("managers"),
            count_if(col("own_rate") >= col("rate")).alias("at_or_above"),
        )
    )
    return counts.select("percent", "managers", "rate", "at_or_above")


def build_zip_sketches(portfolios: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the `managers` and `lots` in each ZIP."""
    return portfolios.groupBy("zipcode").agg(
        hll_sketch_agg("manager", HLL_LOG_SIZE).alias("managers"),
        hll_sketch_agg("bbl", HLL_LOG_SIZE).alias("lots"),
    )


def estimate_market_sizes(neighborhoods: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate distinct managers and lots per neighborhood using only the sketches from `build_zip_sketches`."""
    neighborhood_zips = neighborhoods.select(
        "neighborhood_id", explode_outer(array_distinct("zips")).alias("zipcode")
    )
    return (
        join_on(neighborhood_zips, sketches, ["zipcode"], "left")
        .groupBy("neighborhood_id")
        .agg(
            count("zipcode").cast("int").alias("zip_count"),
            hll_sketch_estimate(hll_union_agg("managers")).alias("managers_estimate"),
            hll_sketch_estimate(hll_union_agg("lots")).alias("lots_estimate"),
        )
    )


def estimate_key_overlap(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct and shared lot keys for each pair of feeds using Theta sketches, without shuffling keys."""
    sketch_agg = theta_sketch_agg("bbl", THETA_LOG_SIZE)
    sketches = union_all([df.agg(sketch_agg.alias(name)) for name, df in feeds.items()])
    pivoted = sketches.agg(
        *(first(name, ignorenulls=True).alias(name) for name in feeds)
    )
    key_counts = {name: theta_sketch_estimate(name) for name in feeds}
    pairs = [
        struct(
            lit(a).alias("feed_a"),
            lit(b).alias("feed_b"),
            key_counts[a].alias("keys_a"),
            key_counts[b].alias("keys_b"),
            least(
                theta_sketch_estimate(theta_intersection(a, b)),
                key_counts[a],
                key_counts[b],
            ).alias("shared_keys"),
        )
        for a, b in combinations(sorted(feeds), 2)
    ]
    return pivoted.select(inline(array(*pairs)))


def find_frequent_lots(violations: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the lots that each account for at least `min_share` of all violation rows.

    Counting per lot aggregates before the shuffle and needs a single scan, whereas a frequent-items
    sketch needs a second scan to verify its candidates. As a result, `count_estimate` is exact.
    """
    counts = materialize(
        violations.groupBy("bbl").agg(count("*").alias("count_estimate"))
    )
    totals = join_group_summary(
        counts, counts.agg(F.sum("count_estimate").alias("total_rows"))
    )
    return totals.filter(col("count_estimate") / col("total_rows") >= min_share)
