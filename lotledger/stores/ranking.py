"""A persisted ranking that is refreshed incrementally from contact updates, without rejoining all contacts."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import changes, holdings, scoring
from lotledger.operators.conform import prepare_contacts
from lotledger.operators.relational import create_literal_df
from lotledger.operators.rollup import roll_up
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.stores.tables import StoredTable
from lotledger.workspace import materialize_as_table

WEIGHTS_SCHEMA = (
    "registrationid string, bbl string, zipcode string, "
    "building_rows bigint, total_units double, violation_total bigint, mixed_use_count bigint"
)
MEASURES_SCHEMA = (
    "manager string, building_count bigint, total_units double, avg_units double, violation_total bigint, "
    "mixed_use_count bigint, zip_buildings bigint"
)
SCORES_SCHEMA = (
    f"{MEASURES_SCHEMA}, cutoff double, violation_score int, revenue_score int, density_score int, "
    "priority_score int, tier string"
)


class RankingStore:
    """Stores the ranking with its weights and baseline measures, so a refresh does not read lots or violations."""

    def __init__(self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY):
        self.weights = StoredTable(spark, f"{path}/weights", WEIGHTS_SCHEMA)
        self.start = StoredTable(spark, f"{path}/start", MEASURES_SCHEMA)
        self.ranking = StoredTable(
            spark, f"{path}/ranking", f"{SCORES_SCHEMA}, rank_no bigint"
        )
        self.origin = StoredTable(
            spark, f"{path}/origin", "version string, policy string"
        )
        self.policy = policy

    def is_loaded(self, version: str) -> bool:
        """Return whether the store was loaded from this input version with the same policy."""
        return self.origin.read().collect() == [(version, repr(self.policy))]

    def load(self, raw_contacts: DataFrame, weights: DataFrame, version: str) -> None:
        """Build the initial ranking from the contacts and the output of `compute_registration_weights`.

        An interrupted load leaves the store marked as not loaded.
        """
        origin_df = create_literal_df(
            raw_contacts.sparkSession,
            [(version, repr(self.policy))],
            self.origin.schema,
        )
        if self.origin.commits():
            self.origin.replace(origin_df.limit(0))
        self.weights.replace(weights)
        self.start.replace(self._measures(raw_contacts))
        self._store(self.start.read())
        self.origin.replace(origin_df)

    def refresh(self, raw_contacts: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply all `updates` to the baseline contacts, store the new ranking, and return the ranking diff.

        Only affected managers are re-aggregated. All managers are rescored because the cutoff can change.
        """
        previous_ranking = self.ranking.read()
        valid_updates = updates.filter(changes.is_valid_update())
        affected = materialize_as_table(
            changes.get_affected_managers(raw_contacts, valid_updates)
        )
        merged = changes.apply_latest_updates(
            raw_contacts, changes.get_latest_updates(valid_updates)
        )
        unaffected = self.start.read().join(affected, "manager", "left_anti")
        self._store(
            unaffected.unionByName(
                self._measures(changes.filter_contacts_by_manager(merged, affected))
            )
        )
        return changes.diff_rankings(previous_ranking, self.ranking.read())

    def _measures(self, raw_contacts: DataFrame) -> DataFrame:
        holdings_df = holdings.from_contacts_pooled(
            prepare_contacts(raw_contacts), self.weights.read()
        )
        return roll_up(holdings_df, policy=self.policy).select(*scoring.SCORING_INPUTS)

    def _store(self, measures: DataFrame) -> None:
        self.ranking.replace(
            scoring.rank_by_score(scoring.score(measures, policy=self.policy))
        )
