"""Create the building table by joining contacts to target lots through their registrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from lotledger.functions import rules
from lotledger.functions.text import normalize_name
from lotledger.operators.audit import require_matches
from lotledger.operators.conform import column
from lotledger.operators.relational import fan_out, join_on
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize, materialize_as_table

ROW_NUMBER_COLUMNS = ("contact_row_no", "registration_row_no", "lot_row_no")
LOT_COLUMNS = ("bbl", "zipcode", "unitsres", "yearbuilt", "landuse")
ADDED_COLUMNS = (
    *LOT_COLUMNS,
    "neighborhood",
    "violation_count",
    "mixed_use_flag",
    "zip_buildings",
    "density_flag",
    "manager",
)


def filter_target_lots(lots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter prepared lots to the policy's ZIP codes and unit range, and add `neighborhood`."""
    zipcode = col("zipcode")
    target_lots = lots.filter(rules.is_target(zipcode, col("unitsres"), policy))
    return target_lots.withColumn(
        "neighborhood", rules.lookup_neighborhood(zipcode, policy)
    )


def count_violations(
    violations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count violation rows per lot, including duplicates, regardless of class, status or date."""
    return violations.groupBy(*group_cols, "bbl").agg(
        count("*").alias("violation_count")
    )


def with_violation_count(df: DataFrame, violation_counts: DataFrame) -> DataFrame:
    return join_on(df, violation_counts, ["bbl"], "left").fillna({"violation_count": 0})


def join_registrations(
    contacts: DataFrame, registrations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the raw `registrationid`. The join is null-safe, and duplicate IDs fan out."""
    reserved = {*ROW_NUMBER_COLUMNS, *ADDED_COLUMNS, *registrations.columns} - {
        "registrationid",
        "row_no",
    }
    renames = {name: f"contact_{name}" for name in contacts.columns if name in reserved}
    return fan_out(
        contacts.withColumnsRenamed({**renames, "row_no": "contact_row_no"}),
        materialize_as_table(
            registrations.withColumnRenamed("row_no", "registration_row_no")
        ),
        ["registrationid"],
        how,
    )


def join_lots(registrations: DataFrame, lots: DataFrame) -> DataFrame:
    """Join each registration row to every lot row with the same `bbl`."""
    registration_keys = registrations.select("row_no", "registrationid", "bbl")
    return join_on(
        registration_keys, lots.withColumnRenamed("row_no", "lot_row_no"), ["bbl"]
    )


def with_density(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `zip_buildings` (the distinct lot count per `managing_agent` and ZIP code) and `density_flag`."""
    group_cols = ["managing_agent", "zipcode"]
    lot_counts = df.groupBy(*group_cols).agg(
        count_distinct("bbl").alias("zip_buildings")
    )
    return join_on(df, lot_counts, group_cols).withColumn(
        "density_flag", rules.is_dense(col("zip_buildings"), policy)
    )


def join_building_rows(
    contacts: DataFrame,
    registrations: DataFrame,
    lots: DataFrame,
    violation_counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join contacts, registrations and target lots, add `manager`, and materialize one row per match.

    Lots are filtered before the join, and the wide contact rows are joined last. Contact columns
    that collide with building table columns are prefixed with 'contact_'. Raises
    `KeyMismatchError` if no contact joins to any lot, including non-target lots.
    """
    target_lots = filter_target_lots(lots.select("row_no", *LOT_COLUMNS), policy)
    flagged_lots = target_lots.withColumn(
        "mixed_use_flag", rules.is_mixed_use("landuse", policy)
    )
    registered_lots = with_violation_count(
        join_lots(registrations, flagged_lots), violation_counts
    )
    joined = join_registrations(contacts, registered_lots)
    building_rows = materialize(
        joined.withColumn("manager", normalize_name("managing_agent"))
    )
    if building_rows.isEmpty():
        require_matches(contacts, registrations, lots)
    return building_rows


def building_table(
    building_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the density columns to the output of `join_building_rows`."""
    contact_cols = [
        column(name)
        for name in building_rows.columns
        if name not in (*ROW_NUMBER_COLUMNS, *ADDED_COLUMNS)
    ]
    return with_density(building_rows, policy).select(
        *ROW_NUMBER_COLUMNS, *contact_cols, *ADDED_COLUMNS
    )
