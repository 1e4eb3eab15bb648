"""Alternative market segmentations and reports for sales teams."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    md5,
    min_by,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    year,
)

from lotledger.functions import rules
from lotledger.functions.numbers import is_finite
from lotledger.functions.text import normalize_contact_role, is_blank
from lotledger.operators.buildings import LOT_COLUMNS, with_violation_count
from lotledger.operators.holdings import compute_weighted_sums, aggregate_lot_weights
from lotledger.operators.relational import (
    join_on,
    keep_latest,
    create_literal_df,
    union_all,
)
from lotledger.policy import DEFAULT_POLICY, Policy

# Label for the rolled-up columns of a subtotal row.
TOTAL_LABEL = "ALL"
RANGE_COLUMNS = ["unit_min", "unit_max"]


def build_zip_lookup(neighborhoods: DataFrame) -> DataFrame:
    """Map each configured ZIP to the first neighborhood that lists it and the number of neighborhoods that do."""
    exploded = neighborhoods.withColumn(
        "zipcode", explode(array_distinct(array_compact("zips")))
    )
    return exploded.groupBy("zipcode").agg(
        F.min("neighborhood_id").alias("neighborhood_id"),
        min_by("neighborhood", "neighborhood_id").alias("neighborhood"),
        count("*").alias("listed_by"),
    )


def count_lots_per_listed_zip(
    zip_lookup: DataFrame, lots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add lot row counts, overall and within the unit range, to each ZIP from `build_zip_lookup`."""
    counts = lots.groupBy("zipcode").agg(
        count("*").alias("lot_rows"),
        count_if(rules.in_unit_range(col("unitsres"), policy)).alias("in_range_rows"),
    )
    return join_on(zip_lookup, counts, ["zipcode"], "left").fillna(
        {"lot_rows": 0, "in_range_rows": 0}
    )


def get_target_lots_by_neighborhood(
    zip_lookup: DataFrame, lots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the lot rows within the unit range, joined to their neighborhood by ZIP."""
    in_range = lots.select(*LOT_COLUMNS).filter(
        rules.in_unit_range(col("unitsres"), policy)
    )
    return join_on(in_range, zip_lookup, ["zipcode"])


def zip_partition_value(zipcode: Column) -> Column:
    """Return a unique partition value per ZIP: the ZIP itself, or a hash if it is not path-safe."""
    return when(zipcode.rlike(r"\A[0-9-]{1,20}\z"), zipcode).otherwise(
        concat(lit("x"), md5(zipcode))
    )


def with_role(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn(
        "role",
        coalesce(
            nullif(normalize_contact_role("contact_type"), lit("")), lit("unknown")
        ),
    )


def get_target_lots_by_range(
    lots: DataFrame, ranges: Sequence[tuple[int, int]], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the lot rows in the target ZIPs, once per matching unit range."""
    bounds = array(
        *(
            struct(lit(low).alias("unit_min"), lit(high).alias("unit_max"))
            for low, high in ranges
        )
    )
    exploded = lots.filter(rules.in_target_zips(col("zipcode"), policy)).select(
        *LOT_COLUMNS, inline(bounds)
    )
    return exploded.filter(col("unitsres").between(col("unit_min"), col("unit_max")))


def summarize_ranges(
    matched_lots: DataFrame, scored: DataFrame, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Summarize market size, cutoff and managers per tier for each unit range, including empty ranges."""
    tier_conditions = {f"tier_{tier.lower()}": col("tier") == tier for tier in "ABC"}
    lot_counts = matched_lots.groupBy(*RANGE_COLUMNS).agg(
        count_distinct("bbl").alias("lots")
    )
    manager_stats = scored.groupBy(*RANGE_COLUMNS).agg(
        F.sum("building_rows").alias("building_rows"),
        count("*").alias("managers"),
        F.max("cutoff").alias("cutoff"),
        *(
            count_if(condition).alias(name)
            for name, condition in tier_conditions.items()
        ),
    )
    all_ranges = create_literal_df(
        scored.sparkSession, ranges, "unit_min int, unit_max int"
    )
    summary = all_ranges.join(
        lot_counts.join(manager_stats, RANGE_COLUMNS), RANGE_COLUMNS, "left"
    ).fillna(0)
    return summary.select(
        *RANGE_COLUMNS, "building_rows", "lots", "managers", "cutoff", *tier_conditions
    )


def compute_weights_as_of(
    as_of_dates: Sequence[date],
    registrations: DataFrame,
    targets: DataFrame,
    violations: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Like `compute_registration_weights`, but per `as_of` date, using active registrations and violations to date.

    Per-date counts are stored in arrays, so the tables are joined once and only matching rows are exploded.
    """

    def count_per_day(predicate: Callable[[Column], Column]) -> Column:
        return array(*(count_if(predicate(lit(day))) for day in as_of_dates))

    violation_counts = count_per_day(
        lambda day: col("received_at").cast("date") <= day
    ).alias("violation_count")
    active_counts = count_per_day(
        lambda day: day.between(col("registered_on"), coalesce("expires_on", day))
    )
    lot_weights = aggregate_lot_weights(targets, policy=policy).join(
        violations.groupBy("bbl").agg(violation_counts), "bbl", "left"
    )
    matched = join_on(
        registrations.select("registrationid", "bbl", "registered_on", "expires_on"),
        lot_weights,
        ["bbl"],
    )
    aggregated = matched.groupBy("registrationid", *lot_weights.columns).agg(
        active_counts.alias("count")
    )

    exploded = aggregated.select(
        "*", posexplode(lit(list(as_of_dates))).alias("day_no", "as_of")
    )
    daily_counts = exploded.withColumns(
        {name: get(name, "day_no") for name in ("count", "violation_count")}
    ).drop("day_no")
    return compute_weighted_sums(daily_counts.filter(col("count") > 0))


def with_previous_tier(yearly_scores: DataFrame) -> DataFrame:
    """Add the tier that each manager had exactly one year before `as_of`."""
    previous_year_window = (
        Window.partitionBy("manager").orderBy(year("as_of")).rangeBetween(-1, -1)
    )
    return yearly_scores.withColumn(
        "previous_tier", F.max("tier").over(previous_year_window)
    )


def build_call_lists(
    holdings: DataFrame, scored: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top-scoring managers with buildings in each ZIP, requiring a name and an address or phone."""
    contactable = scored.filter(
        ~is_blank("manager") & ~(is_blank("mailing_address") & is_blank("phone"))
    )
    building_counts = holdings.groupBy("zipcode", "manager").agg(
        count_distinct("bbl").alias("local_buildings")
    )
    # The rank filter lets Spark apply a window group limit, keeping only the top rows per ZIP before the shuffle.
    rank_window = Window.partitionBy("zipcode").orderBy(
        desc("priority_score"), desc("local_buildings"), "manager"
    )
    ranked = building_counts.join(contactable, "manager").withColumn(
        "rank_no", row_number().over(rank_window)
    )
    return ranked.filter(col("rank_no") <= top_n).select(
        "zipcode",
        "rank_no",
        "manager",
        "local_buildings",
        "priority_score",
        "tier",
        "mailing_address",
        "phone",
    )


def summarize_tiers(
    holdings: DataFrame, scored: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct managers, lots and units by neighborhood and tier, deduplicating within each subtotal."""
    with_neighborhood = holdings.withColumn(
        "neighborhood", rules.lookup_neighborhood(col("zipcode"), policy)
    )
    joined = join_on(
        with_neighborhood,
        scored.select("manager", "tier", "priority_score"),
        ["manager"],
    )
    grouping_sets = (["neighborhood", "tier"], ["neighborhood"], ["tier"], [])
    entities = joined.groupingSets(
        [
            [*group_keys, entity_key]
            for group_keys in grouping_sets
            for entity_key in ("manager", "bbl")
        ],
        "neighborhood",
        "tier",
        "manager",
        "bbl",
    ).agg(F.max("most_units").alias("units"), F.max("priority_score").alias("score"))
    return (
        entities.fillna(TOTAL_LABEL, grouping_sets[0])
        .groupBy(*grouping_sets[0])
        .agg(
            count("manager").alias("managers"),
            count("bbl").alias("lots"),
            F.sum(when(col("bbl").isNotNull(), col("units"))).alias("units"),
            avg(when(col("manager").isNotNull(), col("score"))).alias("mean_score"),
        )
    )


def compute_concentration(agent_lots: DataFrame) -> DataFrame:
    """Compute the top agent, top-five market share and Herfindahl-Hirschman index for each ZIP."""
    lot_count = col("count")
    lots_per_agent = agent_lots.groupBy("zipcode", "manager").count()
    totals = lots_per_agent.groupBy("zipcode").agg(
        count("*").alias("agents"),
        F.sum(lot_count).alias("total"),
        F.sum(F.pow(lot_count, 2)).alias("squares"),
    )
    rank = row_number().over(
        Window.partitionBy("zipcode").orderBy(lot_count.desc(), "manager")
    )
    top_agents = (
        lots_per_agent.withColumn("place", rank)
        .filter(col("place") <= 5)
        .groupBy("zipcode")
        .agg(
            min_by("manager", "place").alias("top_agent"),
            F.sum(lot_count).alias("top_five"),
        )
    )
    lots_per_zip = agent_lots.groupBy("zipcode").agg(
        count_distinct("bbl").alias("lots")
    )
    return (
        totals.join(top_agents, "zipcode")
        .join(lots_per_zip, "zipcode")
        .select(
            *("zipcode", "agents", "lots", "top_agent"),
            (col("top_five") / col("total")).alias("top_five_share"),
            (col("squares") / F.pow("total", 2)).alias("hhi"),
        )
    )


def summarize_housing_stock(
    current_lots: DataFrame,
    registrations: DataFrame,
    violations: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize all lots, units, registrations and violations by borough, ZIP and size band, with subtotals."""
    lot_flags = union_all(
        [
            registrations.select("bbl", lit(1).alias("registered")),
            violations.select("bbl", lit(1).alias("cited")),
        ]
    )
    lot_stats = lot_flags.groupBy("bbl").agg(
        F.max("registered").alias("registered"), count("cited").alias("cited")
    )
    units = col("unitsres")
    size_band = (
        when(units.isNull(), "unknown")
        .when(units < policy.unit_min, "small")
        .when(units <= policy.unit_max, "mid")
        .otherwise("large")
    )
    dimensions = ["borough", "zipcode", "size_band"]
    lots = current_lots.join(lot_stats, "bbl", "left").withColumns(
        {"borough": substring("bbl", 1, 1), "size_band": size_band}
    )
    totals = lots.rollup(*dimensions).agg(
        count("*").alias("lots"),
        F.sum(when((units > 0) & is_finite(units), units).otherwise(0.0)).alias(
            "units"
        ),
        count_if("mixed_use_flag").alias("mixed_use_lots"),
        count("registered").alias("registered_lots"),
        F.sum(coalesce("cited", lit(0))).alias("violation_rows"),
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    measures = totals.columns[len(dimensions) :]
    zero_row = current_lots.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in measures)
    )
    totals = (
        union_all([totals, zero_row])
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    depth = array_size(array_compact(array(*dimensions)))
    return totals.select(depth.alias("depth"), "*").fillna(TOTAL_LABEL, dimensions)


def _collect_sorted_list(*fields: Column | str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def build_manager_profiles(
    holdings_by_phone: DataFrame,
    scored: DataFrame,
    targets: DataFrame,
    violation_counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one nested record per named tier A or B manager, with all of its phones and buildings.

    Both lists are deduplicated before they are collected, so a task holds no more data per
    manager than the record it writes.
    """
    top_managers = scored.filter(col("tier").isin("A", "B") & ~is_blank("manager"))
    top_holdings = join_on(
        holdings_by_phone, top_managers.select("manager"), ["manager"], "left_semi"
    )
    phone_counts = (
        top_holdings.filter(~is_blank("phone"))
        .groupBy("manager", "phone")
        .agg(F.sum("building_rows").alias("uses"))
    )
    phones = phone_counts.groupBy("manager").agg(
        _collect_sorted_list(-col("uses"), "phone")["phone"].alias("phones")
    )

    mixed_use = rules.is_mixed_use("landuse", policy).alias("mixed_use_flag")
    lots = keep_latest(
        targets.select("bbl", "row_no", "zipcode", "unitsres", mixed_use),
        ["bbl"],
        ["row_no"],
    )
    manager_lots = with_violation_count(
        join_on(top_holdings.select("manager", "bbl").distinct(), lots, ["bbl"]),
        violation_counts,
    )
    buildings = manager_lots.groupBy("manager").agg(
        _collect_sorted_list(
            "bbl", "zipcode", "unitsres", "violation_count", "mixed_use_flag"
        ).alias("buildings")
    )
    return (
        top_managers.join(buildings, "manager")
        .join(phones, "manager", "left")
        .select(
            *("manager", "tier", "priority_score", "mailing_address"),
            coalesce("phones", array()).alias("phones"),
            "buildings",
        )
    )
