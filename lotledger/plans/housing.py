"""Source tables in a data directory and the derived tables shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger.layouts import FEEDS
from lotledger.operators import conform, holdings, rollup, scoring
from lotledger.operators.buildings import (
    building_table,
    count_violations,
    join_building_rows,
    filter_target_lots,
)
from lotledger.operators.deliveries import Deliveries
from lotledger.operators.holdings import SINGLE_MARKET, Holdings, MarketKeys
from lotledger.operators.portfolios import (
    agents,
    current_lots,
    manager_lots,
    named_contacts,
    registered_lots,
    count_violations_per_lot,
)
from lotledger.operators.relational import create_literal_df
from lotledger.operators.violations import get_latest_states
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.digests import compute_input_version
from lotledger.sources.feeds import get_feed_file_name, read_feed
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize_as_table


class HousingDataset:
    """Tables for one data directory and policy. Each DataFrame is built lazily on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.policy = policy
        self._tables: dict[str, DataFrame] = {}

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def raw(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def raw_tables(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.raw(table) for table in tables}

    def feed_version(self) -> str:
        """Return a fingerprint that changes whenever any file in the four feeds changes."""
        return compute_input_version(
            self.spark,
            [
                f"{self.data_dir}/{get_feed_file_name(feed, 'parquet')}"
                for feed in FEEDS
            ],
        )

    @cached_property
    def contacts(self) -> DataFrame:
        return conform.prepare_contacts(self.raw("contacts"))

    @cached_property
    def registrations(self) -> DataFrame:
        return conform.prepare_registrations(self.raw("registrations"))

    @cached_property
    def lots(self) -> DataFrame:
        return conform.prepare_lots(self.raw("tax_lots"))

    @cached_property
    def violations(self) -> DataFrame:
        return conform.prepare_violations(self.raw("violations"))

    @property
    def keyed_feeds(self) -> dict[str, DataFrame]:
        """The prepared feeds that have a lot key, by table name."""
        return {
            "registrations": self.registrations,
            "tax_lots": self.lots,
            "violations": self.violations,
        }

    @cached_property
    def targets(self) -> DataFrame:
        return filter_target_lots(self.lots, self.policy)

    @cached_property
    def violation_counts(self) -> DataFrame:
        return count_violations(self.violations)

    @property
    def no_violation_counts(self) -> DataFrame:
        return create_literal_df(self.spark, [], "bbl string, violation_count bigint")

    @cached_property
    def distinct_violation_counts(self) -> DataFrame:
        counts = count_violations_per_lot(self.violations)
        return counts.select("bbl", col("distinct_violations").alias("violation_count"))

    @cached_property
    def buildings(self) -> DataFrame:
        feeds = self.contacts, self.registrations, self.lots
        return building_table(
            join_building_rows(*feeds, self.violation_counts, self.policy), self.policy
        )

    def weights(
        self, markets: MarketKeys = SINGLE_MARKET, **overrides: DataFrame
    ) -> DataFrame:
        """Materialize `compute_registration_weights` for this dataset, with `overrides` replacing inputs by name."""
        input_names = ("registrations", "targets", "violation_counts")
        defaults = {
            name: getattr(self, name) for name in input_names if name not in overrides
        }
        weights = holdings.compute_registration_weights(
            **defaults, **overrides, markets=markets, policy=self.policy
        )
        return materialize_as_table(weights)

    def holdings(self, markets: MarketKeys = SINGLE_MARKET) -> Holdings:
        return holdings.from_contacts(self.contacts, self.weights(markets), markets)

    def managers(
        self,
        markets: MarketKeys = SINGLE_MARKET,
        contacts: DataFrame | None = None,
        **overrides: DataFrame,
    ) -> DataFrame:
        """Return the manager rollup per market, optionally overriding the prepared `contacts` or `weights` inputs."""
        contacts = self.contacts if contacts is None else contacts
        pooled_holdings = holdings.from_contacts_pooled(
            contacts, self.weights(markets, **overrides), markets
        )
        return rollup.roll_up(pooled_holdings, markets.names, self.policy)

    @cached_property
    def scored(self) -> DataFrame:
        """The report's managers with their measures and scores, but without contact details or rank."""
        return scoring.score(
            self.managers().select(*scoring.SCORING_INPUTS), policy=self.policy
        )

    @cached_property
    def current_lots(self) -> DataFrame:
        return current_lots(self.lots, self.policy)

    @cached_property
    def current_violations(self) -> DataFrame:
        return get_latest_states(self.raw("violations").drop("description"))

    @cached_property
    def named_contacts(self) -> DataFrame:
        return named_contacts(self.contacts)

    @cached_property
    def registered_lots(self) -> DataFrame:
        return registered_lots(self.registrations)

    def portfolios(self, *lot_cols: str) -> DataFrame:
        """Return one row per named manager and lot, citywide, with the given columns of `current_lots`."""
        return manager_lots(
            self.contacts,
            self.registered_lots,
            self.current_lots.select("bbl", *lot_cols),
        )

    def target_portfolios(self, *lot_cols: str) -> DataFrame:
        return (
            self.portfolios(*lot_cols, "is_target")
            .filter("is_target")
            .drop("is_target", "roles")
        )

    def agent_portfolios(self, *lot_cols: str) -> DataFrame:
        lots = self.current_lots.select("bbl", *lot_cols)
        return manager_lots(agents(self.contacts), self.registered_lots, lots).drop(
            "roles"
        )

    @cached_property
    def deliveries(self) -> Deliveries:
        return Deliveries(self.raw("feed_files"))


class FeedFolder(HousingDataset):
    """A report input directory with only the four feeds, as 'csv' or 'parquet'. The violations feed is optional."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        file_format: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, data_dir, policy)
        self.file_format = file_format

    def _read(self, table: str) -> DataFrame:
        feed = next(feed for feed in FEEDS if feed.table == table)
        return read_feed(self.spark, self.data_dir, feed, self.file_format)
