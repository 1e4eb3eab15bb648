"""Manager scores and portfolios, updated incrementally from the violation and contact change streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, sequence

from lotledger.functions.text import normalize_name
from lotledger.operators import changes, portfolios, scoring
from lotledger.operators.buildings import count_violations
from lotledger.operators.conform import prepare_contacts, prepare_violations
from lotledger.operators.holdings import from_contacts_pooled
from lotledger.operators.relational import fan_out, join_on, union_all
from lotledger.operators.rollup import roll_up
from lotledger.operators.violations import join_observations_after, get_observations
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.stores.contacts import ContactStore
from lotledger.stores.ranking import SCORES_SCHEMA
from lotledger.stores.tables import KeyedTable, StoredTable, build_pushdown_filter
from lotledger.streaming.runner import for_each_batch
from lotledger.streaming.violations import get_observation_table
from lotledger.workspace import materialize, materialize_as_table

PORTFOLIO_SCHEMA = (
    "manager string, lots bigint, target_lots bigint, target_units double"
)
CHANGE_SCHEMA = "update_id bigint, contact_id bigint, bbl string, changed_on date"
MATCH_SCHEMA = "update_id bigint, bbl string, violationid bigint, days_after int, contact_id bigint"


def maintain_scores(
    violation_stream: DataFrame,
    contacts: DataFrame,
    weights: DataFrame,
    state_dir: str,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add each batch to the managers' violation totals, initialized from `weights`, and recompute their scores.

    Each batch is aggregated by lot, then registration ID, then manager. The stored table holds the
    running totals, so earlier violations are never reread.
    """
    table = StoredTable(
        violation_stream.sparkSession, f"{state_dir}/scores", SCORES_SCHEMA
    )
    baseline_measures = roll_up(
        from_contacts_pooled(contacts, weights), policy=policy
    ).select(*scoring.SCORING_INPUTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = (
            table.read(before=batch_id)
            if table.commits(before=batch_id)
            else baseline_measures
        )
        registration_deltas = (
            join_on(weights, count_violations(batch_df), ["bbl"])
            .groupBy("registrationid")
            .agg(F.sum(col("building_rows") * col("violation_count")).alias("added"))
        )
        contact_deltas = join_on(
            contacts, registration_deltas, ["registrationid"]
        ).withColumn("manager", normalize_name("managing_agent"))
        manager_deltas = contact_deltas.groupBy("manager").agg(
            F.sum("added").alias("added")
        )
        updated = previous.join(manager_deltas, "manager", "left").withColumn(
            "violation_total", col("violation_total") + coalesce("added", lit(0))
        )
        table.replace(
            scoring.score(updated.select(*scoring.SCORING_INPUTS), policy=policy),
            batch_id,
        )

    for_each_batch(
        prepare_violations(violation_stream).select("bbl"),
        process_batch,
        state_dir,
        every,
    )
    return (
        table.read()
        if table.commits()
        else scoring.score(baseline_measures, policy=policy).drop("portfolio_score")
    )


def maintain_portfolios(
    update_stream: DataFrame,
    raw_contacts: DataFrame,
    registered_lots: DataFrame,
    current_lots: DataFrame,
    state_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Merge each batch into the contacts and recompute portfolio sizes for the affected managers."""
    spark = update_stream.sparkSession
    table = KeyedTable(spark, f"{state_dir}/portfolios", PORTFOLIO_SCHEMA, ["manager"])
    contact_store = ContactStore(spark, f"{state_dir}/contacts")
    contact_store.load(raw_contacts)
    registrations = materialize(registered_lots)
    lots = materialize(current_lots.select("bbl", "unitsres", "is_target"))

    def compute_sizes(contacts_df: DataFrame) -> DataFrame:
        return portfolios.portfolio_sizes(
            portfolios.manager_lots(prepare_contacts(contacts_df), registrations, lots)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        contact_store.merge(batch_df, batch_id)
        if table.next_commit() == 0:
            table.upsert(compute_sizes(contact_store.read()), batch_id)
            return
        valid_updates = batch_df.filter(changes.is_valid_update())
        prior_updates = contact_store.winners.read(
            before=batch_id, only=valid_updates.select("contact_id").distinct()
        )
        affected_managers = materialize(
            changes.get_affected_managers(
                contact_store.loaded.read(), valid_updates.unionByName(prior_updates)
            )
        )
        updated_sizes = compute_sizes(
            changes.filter_contacts_by_manager(contact_store.read(), affected_managers)
        )
        table.upsert(
            updated_sizes,
            batch_id,
            replacing=table.read(before=batch_id, only=affected_managers),
        )

    for_each_batch(update_stream, process_batch, state_dir, every)
    return table.read() if table.next_commit() else compute_sizes(contact_store.read())


def match_violations_to_changes(
    update_stream: DataFrame,
    violation_stream: DataFrame,
    registered_lots: DataFrame,
    state_dir: str,
    every: str | None = None,
    window_days: int = 30,
) -> DataFrame:
    """Match agent record changes to violations inspected on the same lot up to `window_days` later.

    Each match is appended once. Spark's stream-stream join cannot split a skewed lot key, so both
    streams are deduplicated and stored sorted by date, and each batch joins the new rows on either
    side to the relevant dates on the other. The join key is lot and week, salted where still skewed.
    """
    spark = update_stream.sparkSession
    registrations = materialize_as_table(registered_lots)
    observation_table = get_observation_table(spark, state_dir)
    change_table = StoredTable(
        spark, f"{state_dir}/changes", CHANGE_SCHEMA, sort_by=["changed_on", "bbl"]
    )
    match_table = StoredTable(spark, f"{state_dir}/matches", MATCH_SCHEMA)

    def prune_by_date(
        stored_df: DataFrame,
        date_col: str,
        new_df: DataFrame,
        new_date_col: str,
        direction: int,
    ) -> DataFrame:
        offsets = explode(sequence(lit(direction), lit(direction * window_days))).alias(
            "step"
        )
        dates = (
            new_df.select(new_date_col)
            .distinct()
            .select("*", offsets)
            .select(date_add(new_date_col, "step").alias(date_col))
        )
        return stored_df.filter(build_pushdown_filter(dates, date_col))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df)
        is_change = col("changed_on").isNotNull()
        observation_table.append(batch_events.filter(~is_change), batch_id)
        change_table.append(
            fan_out(
                batch_events.filter(is_change).drop("bbl"),
                registrations,
                ["registrationid"],
            ),
            batch_id,
        )
        new_observations = observation_table.read(since=batch_id)
        new_changes = change_table.read(since=batch_id)
        join_pairs = [
            (
                new_changes,
                prune_by_date(
                    observation_table.read(),
                    "inspected_on",
                    new_changes,
                    "changed_on",
                    1,
                ),
            )
        ]
        if batch_id:
            join_pairs.append(
                (
                    prune_by_date(
                        change_table.read(before=batch_id),
                        "changed_on",
                        new_observations,
                        "inspected_on",
                        -1,
                    ),
                    new_observations,
                )
            )
        match_table.append(
            union_all(
                [join_observations_after(*pair, window_days) for pair in join_pairs]
            ),
            batch_id,
        )

    upserts = update_stream.filter(
        changes.is_valid_update() & (col("change_kind") == changes.UPSERT)
    )
    agent_changes = portfolios.agents(upserts).select(
        "update_id",
        "contact_id",
        "registrationid",
        col("changed_at").cast("date").alias("changed_on"),
    )
    events = union_all(
        [
            agent_changes.distinct(),
            get_observations(prepare_violations(violation_stream)),
        ]
    )
    for_each_batch(events, process_batch, state_dir, every)
    return match_table.read()
