"""Registration history: as-of joins, coverage gaps and agent turnover.

Rows are reduced to distinct days per lot before any window or range condition is applied, so the work
per lot is bounded by the number of dates, regardless of how many registrations or violations it has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from lotledger.functions.text import name_key
from lotledger.operators.relational import fan_out, join_on, union_all
from lotledger.workspace import materialize, materialize_as_table


def _get_valid_periods(registrations: DataFrame) -> DataFrame:
    """Return registrations that cover at least one day, with `last_day` set to `date.max` if they never expire."""
    periods = registrations.withColumn(
        "last_day", coalesce("expires_on", lit(date.max))
    )
    return periods.filter(col("registered_on") <= col("last_day"))


def _count_active_registrations(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Count active registrations (`candidates`) per `bbl` and `day` as periods started minus periods ended."""
    deltas = union_all(
        [
            periods.select(
                "bbl", col("registered_on").alias("day"), col("rows").alias("begun")
            ),
            periods.select(
                "bbl", col("last_day").alias("day"), col("rows").alias("ending")
            ),
            days.select("bbl", "day", lit(True).alias("asked")),
        ]
    )
    daily_deltas = (
        deltas.fillna(0)
        .groupBy("bbl", "day")
        .agg(
            F.sum("begun").alias("begun"),
            F.sum("ending").alias("ending"),
            F.max("asked").alias("asked"),
        )
    )
    active_after_day = F.sum(col("begun") - col("ending")).over(
        Window.partitionBy("bbl").orderBy("day")
    )
    active_counts = daily_deltas.withColumn(
        "candidates", active_after_day + col("ending")
    )
    return active_counts.filter("asked").select("bbl", "day", "candidates")


def join_registration_as_of(
    events: DataFrame, day_column: str, registrations: DataFrame
) -> DataFrame:
    """Join each event to the registration active on its lot and day, and add the number of `candidates`.

    If several are active, the most recently registered is used, with ties broken by the highest row number.
    """
    day = col("day")
    start_date = col("registered_on")
    end_date = col("last_day")
    periods = materialize(
        _get_valid_periods(registrations)
        .groupBy("bbl", start_date, end_date)
        .agg(
            count("*").alias("rows"),
            F.max(struct("row_no", "registrationid")).alias("chosen"),
        )
    )
    dated_events = materialize(events).withColumn("day", col(day_column))

    longest_periods = periods.groupBy("bbl", start_date).agg(
        F.max(end_date).alias("last_day")
    )
    covered_days = join_on(
        _count_active_registrations(dated_events, periods), longest_periods, ["bbl"]
    ).filter(day.between(start_date, end_date))
    latest_starts = covered_days.groupBy("bbl", "day", "candidates").agg(
        F.max(start_date).alias("registered_on")
    )
    tied_periods = join_on(latest_starts, periods, ["bbl", "registered_on"]).filter(
        day <= end_date
    )
    best_matches = tied_periods.groupBy("bbl", "day", "candidates").agg(
        F.max("chosen").alias("chosen")
    )
    return join_on(dated_events, best_matches, ["bbl", "day"], "left").select(
        *events.columns,
        col("chosen.row_no").alias("registration_row_no"),
        "chosen.registrationid",
        coalesce("candidates", lit(0)).alias("candidates"),
    )


def find_coverage_gaps(registrations: DataFrame, as_of: date) -> DataFrame:
    """Find date ranges up to `as_of` in which a previously registered lot had no active registration."""
    as_of_col = lit(as_of)
    started_periods = _get_valid_periods(registrations).filter(
        col("registered_on") <= as_of_col
    )
    longest_periods = started_periods.groupBy("bbl", "registered_on").agg(
        least(F.max("last_day"), as_of_col).alias("last_day")
    )
    lot_window = Window.partitionBy("bbl").orderBy("registered_on")
    gap_bounds = longest_periods.select(
        "bbl",
        date_add(F.max("last_day").over(lot_window), 1).alias("gap_start"),
        coalesce(date_sub(lead("registered_on").over(lot_window), 1), as_of_col).alias(
            "gap_end"
        ),
    )
    gaps = gap_bounds.withColumns(
        {
            "gap_days": datediff("gap_end", "gap_start") + 1,
            "lapsed": col("gap_end") == as_of_col,
        }
    )
    return gaps.filter(col("gap_days") > 0)


def compute_agent_turnover(
    named_agents: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return the registration dates on which a lot's agents changed, with the agents `gained` and `lost`.

    Each agent contributes +1 on its registration date and -1 on the lot's next one. Unchanged agents
    net to zero, so only the changes are collected into lists.
    """
    agents = named_agents.filter(col("registrationid").isNotNull())
    distinct_agents = agents.select(
        "registrationid", name_key("manager").alias("agent")
    ).distinct()
    dated_registrations = registrations.filter(col("registered_on").isNotNull()).select(
        "registrationid", "bbl", "registered_on"
    )
    agent_lots = fan_out(
        distinct_agents,
        materialize_as_table(dated_registrations.distinct()),
        ["registrationid"],
    )
    agent_history = materialize(agent_lots.drop("registrationid").distinct())

    day = col("registered_on")
    lot_window = Window.partitionBy("bbl").orderBy("registered_on")
    adjacent_dates = (
        agent_history.select("bbl", day)
        .distinct()
        .withColumns(
            {"before": lag(day).over(lot_window), "after": lead(day).over(lot_window)}
        )
    )
    delta_expr = stack(lit(2), day, col("before"), lit(1), col("after"), day, lit(-1))
    deltas = join_on(agent_history, adjacent_dates, ["bbl", "registered_on"]).select(
        "bbl", "agent", delta_expr.alias("changed_on", "previous_on", "sign")
    )
    change_keys = ["bbl", "changed_on", "previous_on"]
    net_changes = (
        deltas.dropna()
        .groupBy(*change_keys, "agent")
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )

    def collect_agents(sign: int) -> Column:
        return sort_array(collect_list(when(col("sign") == sign, col("agent"))))

    return net_changes.groupBy(*change_keys).agg(
        collect_agents(1).alias("gained"), collect_agents(-1).alias("lost")
    )
