"""Tables updated incrementally from the raw violation stream. Each job returns the contents of its stored table."""

from collections.abc import Callable
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    trunc,
    unix_date,
)

from lotledger.functions.keys import lot_key
from lotledger.functions.text import normalize_code
from lotledger.operators import violations
from lotledger.operators.conform import prepare_violations
from lotledger.operators.relational import join_on
from lotledger.stores.tables import KeyedTable, StoredTable
from lotledger.streaming.runner import for_each_batch
from lotledger.workspace import materialize, run_concurrently

_STATE_FIELDS = (
    "violation_class string, violation_status string, inspected_on date, status_on date"
)
STATE_SCHEMA = (
    f"violationid bigint, bbl string, {_STATE_FIELDS}, received_at timestamp_ntz"
)
CLEAN_SCHEMA = f"violationid bigint, received_at timestamp_ntz, bbl string, zipcode string, is_target boolean, {_STATE_FIELDS}"
WEEK_SCHEMA = "zipcode string, week_start date, states bigint, opened bigint, ended bigint, late bigint"
OBSERVATION_SCHEMA = "bbl string, inspected_on date, violationid bigint"
EPISODE_SCHEMA = "bbl string, first_day date, last_day date, inspection_days bigint, violation_count bigint"
ALERT_SCHEMA = "bbl string, alert_on date, zipcode string, severe_count bigint"

# Rows with equal values in these columns are duplicates.
DEDUP_KEYS = ["violationid", "received_at"]

# Maximum number of date ranges in a scan filter. Beyond this, ranges are merged across the shortest gaps.
MAX_RANGES = 32
_DAY = ("inspected_on", "inspected_on")
_EPISODE = ("first_day", "last_day")


def upsert_latest_states(
    stream: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each batch into a table holding the latest state of each violation."""
    path = f"{state_dir}/states"
    table = KeyedTable(
        stream.sparkSession,
        path,
        STATE_SCHEMA,
        ["violationid"],
        newest=violations.STATE_ORDER,
    )
    for_each_batch(
        violations.clean_states(stream.drop("description")),
        table.upsert,
        state_dir,
        every,
    )
    return table.read()


def ingest_clean_rows(
    stream: DataFrame, current_lots: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate rows and append them with their lot's ZIP code, quarantining those with an invalid lot key."""
    spark = stream.sparkSession
    table = StoredTable(spark, f"{state_dir}/clean", CLEAN_SCHEMA)
    quarantine = StoredTable(spark, f"{state_dir}/quarantine", STATE_SCHEMA)
    lots = materialize(current_lots.select("bbl", "zipcode", "is_target"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = materialize(batch_df.withColumn("key", lot_key("bbl")))
        key = col("key")
        valid_df = keyed_df.filter(key.isNotNull()).withColumn("bbl", key)
        enriched_df = join_on(valid_df, lots, ["bbl"], "left").fillna(
            {"is_target": False}
        )
        invalid_df = keyed_df.filter(key.isNull())
        run_concurrently(
            spark,
            [
                lambda: table.append(enriched_df, batch_id),
                lambda: quarantine.append(invalid_df, batch_id),
            ],
        )

    for_each_batch(
        stream.drop("description").dropDuplicates(DEDUP_KEYS),
        process_batch,
        state_dir,
        every,
    )
    return table.read()


def maintain_weekly_counts(
    stream: DataFrame,
    current_lots: DataFrame,
    state_dir: str,
    every: str | None = None,
    late_days: int = 7,
) -> DataFrame:
    """Maintain counts of distinct violation states by ZIP code and status week. Late rows update past weeks."""
    key = ["zipcode", "week_start"]
    table = KeyedTable(stream.sparkSession, f"{state_dir}/weeks", WEEK_SCHEMA, key)
    lots = materialize(current_lots.select("bbl", "zipcode"))
    status = normalize_code("violation_status")
    conditions = {
        "states": lit(True),
        "opened": status == "OPEN",
        "ended": status.isin("CLOSED", "DISMISSED"),
        "late": datediff(col("received_at").cast("date"), "status_on") > late_days,
    }
    sum_exprs = [F.sum(name).alias(name) for name in conditions]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lot_counts = batch_df.groupBy("bbl", "week_start").agg(
            *(count_if(name).alias(name) for name in conditions)
        )
        deltas = materialize(
            join_on(lot_counts, lots, ["bbl"]).groupBy(*key).agg(*sum_exprs)
        )
        combined = deltas.unionByName(
            table.read(before=batch_id, only=deltas.select(*key))
        )
        table.upsert(combined.groupBy(*key).agg(*sum_exprs), batch_id)

    dated_rows = stream.filter(col("status_on").isNotNull()).select(
        *DEDUP_KEYS, "bbl", "violation_status", "status_on"
    )
    states = prepare_violations(dated_rows.dropDuplicates(DEDUP_KEYS))
    for_each_batch(
        states.withColumns({"week_start": trunc("status_on", "week"), **conditions}),
        process_batch,
        state_dir,
        every,
    )
    return table.read()


def get_observation_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the observation table, sorted by inspection date so each batch reads only the dates it affects."""
    return StoredTable(
        spark,
        f"{state_dir}/sightings",
        OBSERVATION_SCHEMA,
        sort_by=["inspected_on", "bbl"],
    )


def _get_affected_ranges(new_observations: DataFrame, padding_days: int) -> DataFrame:
    """Return the date ranges (`since`, `until`) of new observations, extended by `padding_days` on each side.

    Ranges are computed per lot and month, so a late row gets its own range instead of widening another.
    """
    since = date_sub(F.min("inspected_on"), padding_days)
    until = date_add(F.max("inspected_on"), padding_days)
    by_lot_month = new_observations.groupBy(
        "bbl", trunc("inspected_on", "month").alias("month")
    )
    return by_lot_month.agg(since.alias("since"), until.alias("until")).drop("month")


def _overlaps(period_cols: tuple[str, str], since: Column, until: Column) -> Column:
    return (col(period_cols[1]) >= since) & (col(period_cols[0]) <= until)


def _build_overlap_filter(ranges: DataFrame, period_cols: tuple[str, str]) -> Column:
    """Build a pushdown filter that keeps at least every row whose period overlaps a date range of any lot."""
    bounds = unix_date(F.min("since")), unix_date(F.max("until"))
    if not (
        monthly_ranges := sorted(
            ranges.groupBy(unix_date(trunc("since", "month"))).agg(*bounds).collect()
        )
    ):
        return lit(False)
    _, starts, ends = zip(*monthly_ranges)
    gaps = [
        (end, next_start)
        for end, next_start in zip(accumulate(ends, max), starts[1:])
        if end < next_start
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    endpoints = [
        date_from_unix_date(lit(day))
        for day in sorted(sum(widest_gaps, (starts[0], max(ends))))
    ]
    return reduce(
        or_,
        (
            _overlaps(period_cols, since, until)
            for since, until in zip(endpoints[::2], endpoints[1::2])
        ),
    )


def _filter_overlapping(
    rows: DataFrame, ranges: DataFrame, period_cols: tuple[str, str] = _DAY
) -> DataFrame:
    """Return the rows whose period overlaps a date range for the same lot."""
    join_condition = col("bbl").eqNullSafe(col("lot")) & _overlaps(
        period_cols, col("since"), col("until")
    )
    return rows.join(
        ranges.select(col("bbl").alias("lot"), "since", "until"),
        join_condition,
        "left_semi",
    )


def _filter_observations_in_ranges(
    observations: DataFrame, ranges: DataFrame
) -> DataFrame:
    return _filter_overlapping(
        observations.filter(_build_overlap_filter(ranges, _DAY)), ranges
    )


def _process_observation_stream(
    prepared_stream: DataFrame,
    handler: Callable[[DataFrame, DataFrame | None, int], None],
    state_dir: str,
    every: str | None,
) -> None:
    """Store each batch's new observations and pass them to `handler` with the prior ones (None for the first batch)."""
    table = get_observation_table(prepared_stream.sparkSession, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch is not written again, but must still be computed for the stream's state to advance.
        table.append(materialize(batch_df), batch_id)
        handler(
            table.read(since=batch_id),
            table.read(before=batch_id) if batch_id else None,
            batch_id,
        )

    for_each_batch(
        violations.get_observations(prepared_stream), process_batch, state_dir, every
    )


def track_episodes(
    stream: DataFrame, state_dir: str, every: str | None = None, max_gap_days: int = 30
) -> DataFrame:
    """Maintain each lot's inspection episodes, recomputing only those near a batch's inspection dates."""
    key = ["last_day", "bbl", "first_day"]
    table = KeyedTable(
        stream.sparkSession, f"{state_dir}/episodes", EPISODE_SCHEMA, key, sort_by=key
    )

    def update_episodes(
        observations: DataFrame, history: DataFrame | None, batch_id: int
    ) -> None:
        affected_episodes = None
        if history is not None:
            ranges = _get_affected_ranges(observations, max_gap_days)
            stored_episodes = table.read(
                before=batch_id, where=_build_overlap_filter(ranges, _EPISODE)
            )
            affected_episodes = materialize(
                _filter_overlapping(stored_episodes, ranges, _EPISODE)
            )
            episode_ranges = affected_episodes.select("bbl", *_EPISODE).toDF(
                "bbl", "since", "until"
            )
            observations = observations.unionByName(
                _filter_observations_in_ranges(history, episode_ranges)
            )
        table.upsert(
            violations.episodes(observations, max_gap_days),
            batch_id,
            replacing=affected_episodes,
        )

    _process_observation_stream(
        prepare_violations(stream), update_episodes, state_dir, every
    )
    return table.read()


def raise_alerts(
    stream: DataFrame,
    current_lots: DataFrame,
    state_dir: str,
    every: str | None = None,
    min_violations: int = 3,
    window_days: int = 30,
) -> DataFrame:
    """Maintain one alert per target lot and inspection date whose trailing window has enough severe violations.

    Counts never decrease, so each batch upserts the windows it affects without reading existing alerts.
    """
    table = KeyedTable(
        stream.sparkSession, f"{state_dir}/alerts", ALERT_SCHEMA, ["bbl", "alert_on"]
    )
    target_lots = materialize(current_lots.filter("is_target").select("bbl", "zipcode"))

    def update_alerts(
        observations: DataFrame, history: DataFrame | None, batch_id: int
    ) -> None:
        if history is None:
            affected_counts = violations.compute_rolling_counts(
                observations, window_days
            )
        else:
            ranges = _get_affected_ranges(observations, window_days)
            counts = violations.compute_rolling_counts(
                observations.unionByName(
                    _filter_observations_in_ranges(history, ranges)
                ),
                window_days,
            )
            affected_counts = _filter_overlapping(
                counts, ranges.withColumn("since", date_add("since", window_days))
            )
        alerts = affected_counts.filter(col("violations") >= min_violations).join(
            target_lots, "bbl"
        )
        table.upsert(
            alerts.withColumnsRenamed(
                {"inspected_on": "alert_on", "violations": "severe_count"}
            ),
            batch_id,
        )

    severe_violations = stream.filter(
        normalize_code("violation_class") == violations.VIOLATION_CLASSES[-1]
    )
    _process_observation_stream(
        prepare_violations(severe_violations), update_alerts, state_dir, every
    )
    return table.read()
