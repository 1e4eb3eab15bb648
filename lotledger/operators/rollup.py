"""Aggregate holdings to one row per manager."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from lotledger.functions import rules
from lotledger.functions.numbers import round_to_tenth
from lotledger.operators.holdings import SUM_COLUMNS, Holdings
from lotledger.operators.relational import with_rank
from lotledger.policy import DEFAULT_POLICY, Policy

MANAGER_COLUMNS = (
    "manager",
    "mailing_address",
    "phone",
    "neighborhoods",
    "zip_codes",
    "building_count",
    "total_units",
    "avg_units",
    "violation_total",
    "mixed_use_count",
    "density_flag",
    "portfolio_flag",
    "multi_zip_flag",
    "notes",
)

# Methodology note included in every row of the manager reports.
METHOD_NOTE = (
    "UnitsRes filtered {0.unit_min}-{0.unit_max}; "
    "Density flag uses same-ZIP heuristic (>={0.dense_buildings} buildings/ZIP). "
    "Mixed-use inferred from PLUTO LandUse=='{0.mixed_use_code}'."
)


def _aggregate_holdings(
    holdings: Holdings, manager_keys: list[str], detail_aggs: list[Column]
) -> DataFrame:
    """Aggregate `SUM_COLUMNS`, `detail_aggs`, `zips` and distinct lot counts per manager.

    The lot counts are the total and the maximum per name variant and ZIP. Grouping sets compute both in one
    pass, unless the latter is precomputed. Each step aggregates before shuffling, so large portfolios cause no skew.
    """
    partial_aggs = [*(F.sum(name).alias(name) for name in SUM_COLUMNS), *detail_aggs]
    zips = sort_array(collect_set("zipcode")).alias("zips")
    if holdings.has_zip_buildings:
        lot_aggs = count_distinct("bbl").alias("building_count"), F.max(
            "zip_buildings"
        ).alias("zip_buildings")
        return holdings.rows.groupBy(*manager_keys).agg(*partial_aggs, *lot_aggs, zips)

    zip_keys = [*manager_keys, "managing_agent", "zipcode"]
    is_total = col("managing_agent").isNull()
    if holdings.is_pooled:
        lot_keys = ["pool", "bbl"]
        pool_size = F.max("pool_lots")
        per_lot = holdings.rows.groupingSets(
            [manager_keys + lot_keys, zip_keys + lot_keys], *zip_keys, *lot_keys
        )
        per_pool = per_lot.agg(pool_size.alias("pool_lots"), *partial_aggs).groupBy(
            *zip_keys, "pool"
        )
        pool_counts = per_pool.agg(
            coalesce(pool_size, count("*")).alias("lots"), *partial_aggs
        )
        counts = pool_counts.groupBy(*zip_keys).agg(
            F.sum("lots").alias("lots"), *partial_aggs
        )
    else:
        per_lot = holdings.rows.groupingSets(
            [[*manager_keys, "bbl"], [*zip_keys, "bbl"]], *zip_keys, "bbl"
        ).agg(*partial_aggs)
        counts = per_lot.groupBy(*zip_keys).agg(count("*").alias("lots"), *partial_aggs)
    return counts.groupBy(*manager_keys).agg(
        *(F.sum(when(is_total, col(name))).alias(name) for name in SUM_COLUMNS),
        *detail_aggs,
        F.max(when(is_total, col("lots"))).alias("building_count"),
        F.max(when(~is_total, col("lots"))).alias("zip_buildings"),
        zips,
    )


def roll_up(
    holdings: Holdings, by: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return `MANAGER_COLUMNS`, `building_rows`, `mean_units` and max `zip_buildings` per market and manager."""
    detail_cols = {f"first_{name}": name for name in holdings.details}
    totals = _aggregate_holdings(
        holdings,
        [*by, "manager"],
        [F.min(first_col).alias(first_col) for first_col in detail_cols],
    )
    neighborhoods = transform(
        "zips", lambda zipcode: rules.lookup_neighborhood(zipcode, policy)
    )
    enriched = totals.withColumn(
        "mean_units", col("total_units") / col("building_rows")
    ).withColumns(
        {
            **{
                name: coalesce(f"{first_col}.value", lit(""))
                for first_col, name in detail_cols.items()
            },
            "neighborhoods": array_join(
                sort_array(array_distinct(neighborhoods)), ", "
            ),
            "zip_codes": array_join("zips", ", "),
            "avg_units": round_to_tenth(col("mean_units")),
            "density_flag": rules.is_dense(col("zip_buildings"), policy),
            "portfolio_flag": col("building_count") >= policy.portfolio_buildings,
            "multi_zip_flag": size("zips") >= 2,
            "notes": lit(METHOD_NOTE.format(policy)),
        }
    )
    return enriched.drop("zips", *detail_cols)


def portfolio_order() -> list[Column]:
    return [desc("building_count"), desc("total_units"), asc("manager")]


def rank_by_portfolio(managers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank_no`, ordering by building count and total units (both descending), then by name."""
    return with_rank(managers, portfolio_order(), by)
