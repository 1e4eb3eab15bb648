"""Holdings: pre-aggregated input that the manager rollup reads instead of the building table.

A holding represents `building_rows` rows of that table with the same contact, lot and ZIP, and stores
their `SUM_COLUMNS`. Duplicate registrations and lots fan out the table's rows; here they only increase
the weights. Only known columns are selected from each input, so extra feed columns have no effect.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from lotledger.functions.rules import is_mixed_use
from lotledger.functions.text import is_placeholder, normalize_name
from lotledger.operators.relational import fan_out, join_on, unordered_digest, union_all
from lotledger.policy import DEFAULT_POLICY, Policy

SUM_COLUMNS = ("building_rows", "total_units", "violation_total", "mixed_use_count")
CONTACT_DETAIL_COLUMNS = ("mailing_address", "phone")
# A registration id with more target lots than this is high-fanout. The null id often exceeds it.
HIGH_FANOUT_LOT_THRESHOLD = 100


class MarketKeys(NamedTuple):
    """The columns that segment each input into markets. A column shared by two inputs becomes a join key.

    The violation count keys must be a subset of the target keys.
    """

    contacts: Sequence[str] = ()
    registrations: Sequence[str] = ()
    targets: Sequence[str] = ()
    violation_counts: Sequence[str] = ()

    @property
    def of_weights(self) -> list[str]:
        return list(dict.fromkeys([*self.registrations, *self.targets]))

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([*self.contacts, *self.of_weights]))


SINGLE_MARKET = MarketKeys()


class Holdings(NamedTuple):
    rows: DataFrame
    # Contact details, each stored in a `first_<name>` column. Omitting them makes the rollup cheaper.
    details: Sequence[str] = CONTACT_DETAIL_COLUMNS
    is_pooled: bool = False
    # Whether `rows` includes the building table's `zip_buildings`, so the rollup can skip recomputing it.
    has_zip_buildings: bool = False

    def with_details(self, *details: str) -> "Holdings":
        columns_to_drop = (
            f"first_{name}" for name in self.details if name not in details
        )
        return self._replace(rows=self.rows.drop(*columns_to_drop), details=details)


def _common_columns(
    left_columns: Sequence[str], right_columns: Sequence[str]
) -> list[str]:
    return [name for name in left_columns if name in right_columns]


def _contact_details(row_no_column: str) -> list[Column]:
    """Pair address and phone with their row number so `min` returns the first of each. Placeholders become null."""
    structs = {
        name: struct(col(row_no_column).alias("row_no"), col(name).alias("value"))
        for name in CONTACT_DETAIL_COLUMNS
    }
    return [
        when(~is_placeholder(name), value).alias(f"first_{name}")
        for name, value in structs.items()
    ]


def aggregate_lot_weights(
    targets: DataFrame, group_keys: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate target rows by lot and ZIP into totals and the maximum unit count, `most_units`."""
    return targets.groupBy(*group_keys, "bbl", "zipcode").agg(
        count("*").alias("building_rows"),
        F.sum("unitsres").alias("total_units"),
        count_if(is_mixed_use("landuse", policy)).alias("mixed_use_count"),
        F.max("unitsres").alias("most_units"),
    )


def compute_weighted_sums(lot_weights: DataFrame) -> DataFrame:
    """Compute `SUM_COLUMNS` for `aggregate_lot_weights` rows with a `violation_count` and a registration row `count`."""
    with_violations = lot_weights.withColumn(
        "violation_total", col("building_rows") * coalesce("violation_count", lit(0))
    )
    return with_violations.withColumns(
        {name: col(name) * col("count") for name in SUM_COLUMNS}
    ).drop("count", "violation_count")


def compute_registration_weights(
    registrations: DataFrame,
    targets: DataFrame,
    violation_counts: DataFrame,
    markets: MarketKeys = SINGLE_MARKET,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the `SUM_COLUMNS` for a single contact row per market, `registrationid`, target lot and ZIP.

    Registrations are shuffled once; only those on target lots are shuffled again to count duplicates.
    """
    violation_keys = [*markets.violation_counts, "bbl"]
    counts = violation_counts.select(*violation_keys, "violation_count")
    lot_weights = aggregate_lot_weights(targets, markets.targets, policy).join(
        counts, violation_keys, "left"
    )
    registration_lots = registrations.select(
        *markets.registrations, "registrationid", "bbl"
    )
    matched = join_on(
        registration_lots,
        lot_weights,
        [*_common_columns(markets.registrations, markets.targets), "bbl"],
    )
    return compute_weighted_sums(matched.groupBy(*matched.columns).count())


def _prepare_contact_join(
    contacts: DataFrame, markets: MarketKeys
) -> tuple[DataFrame, list[str]]:
    """Return the contact columns needed for holdings and the keys for joining them to the weights."""
    contact_rows = contacts.select(
        *markets.contacts,
        "registrationid",
        "managing_agent",
        *_contact_details("row_no"),
    )
    return contact_rows, [
        *_common_columns(markets.contacts, markets.of_weights),
        "registrationid",
    ]


def _named(joined: DataFrame) -> DataFrame:
    return joined.drop("registrationid").withColumn(
        "manager", normalize_name("managing_agent")
    )


def from_contacts(
    contacts: DataFrame, weights: DataFrame, markets: MarketKeys = SINGLE_MARKET
) -> Holdings:
    """Build one holding per prepared contact and `compute_registration_weights` row with the same id."""
    contact_rows, join_keys = _prepare_contact_join(contacts, markets)
    return Holdings(_named(fan_out(contact_rows, weights, join_keys)))


def from_contacts_pooled(
    contacts: DataFrame,
    weights: DataFrame,
    markets: MarketKeys = SINGLE_MARKET,
    wide_lots: int = HIGH_FANOUT_LOT_THRESHOLD,
) -> Holdings:
    """Build holdings like `from_contacts`, without joining the contacts of a high-fanout id to each of its lots.

    Lots with the same high-fanout ids and ZIPs form a `pool`. A contact with such an id gets one
    holding for the whole pool, with the pool size in `pool_lots` and a null `bbl`. Single-lot holdings
    also reference their pool, so the rollup can still count every lot exactly once. `weights` is
    read more than once, so it should be materialized.
    """
    registration_keys = [*markets.of_weights, "registrationid"]
    lot_keys = [*markets.of_weights, "bbl"]
    high_fanout_ids = (
        weights.groupBy(*registration_keys).count().filter(col("count") > wide_lots)
    )
    if is_pooled := not high_fanout_ids.isEmpty():
        high_fanout, low_fanout = (
            join_on(weights, high_fanout_ids, registration_keys, how)
            for how in ("left_semi", "left_anti")
        )
        pools = high_fanout.groupBy(*lot_keys).agg(
            unordered_digest("registrationid", "zipcode").alias("pool")
        )
        pool_weights = (
            join_on(high_fanout, pools, lot_keys)
            .groupBy(*registration_keys, "pool", "zipcode")
            .agg(
                count("*").alias("pool_lots"),
                *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            )
        )
        weights = union_all(
            [join_on(low_fanout, pools, lot_keys, "left"), pool_weights]
        )
    contact_rows, join_keys = _prepare_contact_join(contacts, markets)
    return Holdings(
        _named(join_on(contact_rows, weights, join_keys)), is_pooled=is_pooled
    )


def _to_holding_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    values = (
        lit(1),
        col("unitsres"),
        col("violation_count"),
        col("mixed_use_flag").cast("int"),
    )
    return df.select(
        "manager",
        "bbl",
        "zipcode",
        *(value.alias(name) for name, value in zip(SUM_COLUMNS, values)),
        *extra_columns,
    )


def from_buildings(buildings: DataFrame) -> Holdings:
    """Build holdings from an existing building table."""
    rows = _to_holding_rows(
        buildings, "zip_buildings", *_contact_details("contact_row_no")
    )
    return Holdings(rows, has_zip_buildings=True)


def from_portfolios(manager_lots: DataFrame) -> Holdings:
    """Build holdings that count each lot once per manager."""
    return Holdings(
        _to_holding_rows(manager_lots, col("manager").alias("managing_agent")),
        details=(),
    )
