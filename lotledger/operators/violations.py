"""Latest violation states, and violation metrics per lot and manager.

Violations are always aggregated per lot before being joined to managers, so the join produces only
a few rows per manager and lot, regardless of how many violations the lot has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    quarter,
    sequence,
    stack,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from lotledger.functions.keys import lot_key
from lotledger.functions.text import normalize_code
from lotledger.operators.relational import fan_out, join_on, keep_latest
from lotledger.workspace import materialize_as_table

# Ordered by increasing severity.
VIOLATION_CLASSES = ("A", "B", "C")
# Sort columns that determine a violation's latest state.
STATE_ORDER = ("status_on", "received_at")


def clean_states(states: DataFrame) -> DataFrame:
    """Normalize the class, status and lot key of raw violation rows. Invalid keys become null."""
    codes = {
        name: normalize_code(name) for name in ("violation_class", "violation_status")
    }
    return states.withColumns({"bbl": lot_key("bbl"), **codes})


def get_latest_states(raw_states: DataFrame) -> DataFrame:
    """Return the latest state of each violation, cleaned. A late-arriving older state never replaces a newer one."""
    return clean_states(keep_latest(raw_states, ["violationid"], STATE_ORDER))


def join_lot_managers(per_lot: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Join each lot's rows to all of its managers (many-to-many)."""
    return fan_out(
        per_lot, materialize_as_table(portfolios.select("manager", "bbl")), ["bbl"]
    )


def summarize_open_backlog(
    portfolios: DataFrame, latest_states: DataFrame
) -> DataFrame:
    """Summarize open violations per manager: counts by class, oldest inspection date and rate per 100 units."""
    violation_class = col("violation_class")
    class_filters = {
        f"open_{name.lower()}": violation_class == name for name in VIOLATION_CLASSES
    }
    class_filters["open_other"] = violation_class.isNull() | ~violation_class.isin(
        *VIOLATION_CLASSES
    )
    per_lot = (
        latest_states.filter(col("violation_status") == "OPEN")
        .groupBy("bbl")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in class_filters.items()
            ),
            F.min("inspected_on").alias("oldest"),
        )
    )
    backlog = (
        join_on(portfolios, per_lot, ["bbl"], "left")
        .groupBy("manager")
        .agg(
            F.count("*").alias("lots"),
            F.sum("unitsres").alias("units"),
            *(F.sum(coalesce(name, lit(0))).alias(name) for name in class_filters),
            F.min("oldest").alias("oldest_open_on"),
        )
    )
    return backlog.withColumn(
        "open_per_100_units", try_divide(100 * sum(map(col, class_filters)), "units")
    )


def compute_quarterly_trend(
    portfolios: DataFrame, latest_states: DataFrame
) -> DataFrame:
    """Count new violations per manager and quarter, with prior-period counts. Quarters with none are omitted."""
    dated = latest_states.filter(col("inspected_on").isNotNull())
    per_lot = dated.groupBy(
        "bbl", trunc("inspected_on", "quarter").alias("quarter_start")
    ).count()
    counts = (
        join_lot_managers(per_lot, portfolios)
        .groupBy("manager", "quarter_start")
        .agg(F.sum("count").alias("new_violations"))
    )
    quarter_window = Window.partitionBy("manager").orderBy(
        year("quarter_start") * 4 + quarter("quarter_start")
    )
    frames = {
        "previous_quarter": (-1, -1),
        "year_before": (-4, -4),
        "trailing_year": (-3, 0),
    }
    return counts.withColumns(
        {
            name: coalesce(
                F.sum("new_violations").over(quarter_window.rangeBetween(*frame)),
                lit(0),
            )
            for name, frame in frames.items()
        }
    )


def get_observations(violations: DataFrame) -> DataFrame:
    """Return distinct (`bbl`, `inspected_on`, `violationid`) rows from prepared violations, excluding null dates."""
    return (
        violations.filter(col("inspected_on").isNotNull())
        .select("bbl", "inspected_on", "violationid")
        .distinct()
    )


def _week_index(day: Column) -> Column:
    return floor(unix_date(day) / 7)


def join_observations_after(
    events: DataFrame, observations: DataFrame, window_days: int
) -> DataFrame:
    """Join each event to its lot's observations 1 to `window_days` days after `changed_on`, adding `days_after`.

    `events` is read more than once, so it should be materialized.
    """
    weeks = sequence(
        _week_index(date_add("changed_on", 1)),
        _week_index(date_add("changed_on", window_days)),
    )
    binned_dfs = observations.withColumn(
        "week", _week_index(col("inspected_on"))
    ), events.withColumn("week", explode(weeks))
    joined = fan_out(*binned_dfs, ["bbl", "week"]).withColumn(
        "days_after", datediff("inspected_on", "changed_on")
    )
    return joined.filter(col("days_after").between(1, window_days)).drop("week")


def _count_daily_observations(observations: DataFrame) -> DataFrame:
    """Count observations by lot, inspection date and the violation's next observation date (`seen_again`), if any.

    A period's distinct violation count equals the number of its observations with no later repeat in
    that period. It can therefore be summed from these rows, whose number per lot is bounded by the date range.
    """
    next_observed_on = lead("inspected_on").over(
        Window.partitionBy("bbl", "violationid").orderBy("inspected_on")
    )
    return (
        observations.withColumn("seen_again", next_observed_on)
        .groupBy("bbl", "inspected_on", "seen_again")
        .count()
    )


def episodes(observations: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each lot's observations into episodes with at most `max_gap_days` between consecutive inspections."""
    day = col("inspected_on")
    lot_window = Window.partitionBy("bbl").orderBy("inspected_on")
    is_same_episode = datediff(day, lag(day).over(lot_window)) <= max_gap_days
    sessionized = (
        _count_daily_observations(observations)
        .withColumn("first_day", when(is_same_episode, None).otherwise(day))
        .withColumn("first_day", F.max("first_day").over(lot_window))
        .withColumn("last_day", F.max(day).over(Window.partitionBy("bbl", "first_day")))
    )
    return sessionized.groupBy("bbl", "first_day", "last_day").agg(
        count_distinct(day).alias("inspection_days"),
        F.sum(
            when(col("seen_again") <= col("last_day"), 0).otherwise(col("count"))
        ).alias("violation_count"),
    )


def compute_rolling_counts(observations: DataFrame, window_days: int = 30) -> DataFrame:
    """Count each lot's distinct `violations` in the trailing window ending on each inspection date.

    An observation counts from its date until it leaves the window or the same violation is observed again.
    A running sum over these start and end deltas avoids a self-join of each date to all earlier dates.
    """
    day, count = col("inspected_on"), col("count")
    expires_on = least(date_add(day, window_days), "seen_again")
    deltas = _count_daily_observations(observations).select(
        "bbl", stack(lit(2), day, count, expires_on, -count).alias("day", "step")
    )
    running_totals = deltas.withColumn(
        "violations", F.sum("step").over(Window.partitionBy("bbl").orderBy("day"))
    )
    return (
        running_totals.filter(col("step") > 0)
        .select("bbl", col("day").alias("inspected_on"), "violations")
        .distinct()
    )
