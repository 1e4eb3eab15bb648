"""Change data capture (CDC) for contacts: apply updates, build version history and diff rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from lotledger.functions.text import clean_text, normalize_name
from lotledger.operators.relational import join_on, keep_latest, union_all
from lotledger.schemas import CONTACT_FIELDS
from lotledger.workspace import materialize

UPSERT, DELETE = "upsert", "delete"
# Sort order that determines a contact's latest update, regardless of arrival order.
UPDATE_ORDER = ("changed_at", "update_id")


def is_valid_update() -> Column:
    has_keys = col("contact_id").isNotNull() & col("changed_at").isNotNull()
    return has_keys & coalesce(col("change_kind").isin(UPSERT, DELETE), lit(False))


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the latest update for each changed contact."""
    return keep_latest(valid_updates, ["contact_id"], UPDATE_ORDER)


def apply_latest_updates(
    raw_contacts: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Apply upserts and deletes, returning the contacts with no update plus one row per upsert."""
    unchanged = join_on(
        raw_contacts, latest_updates.select("contact_id"), ["contact_id"], "left_anti"
    )
    merged = union_all([unchanged, latest_updates.filter(col("change_kind") == UPSERT)])
    return merged.select("row_no", "update_id", "contact_id", *CONTACT_FIELDS)


def _manager_column() -> Column:
    return normalize_name(clean_text("agent_name")).alias("manager")


def get_affected_managers(raw_contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each `manager` whose portfolio the given valid updates could change, covering old and new names."""
    overwritten = join_on(
        raw_contacts,
        updates.select("contact_id").distinct(),
        ["contact_id"],
        "left_semi",
    )
    upserts = updates.filter(col("change_kind") == UPSERT)
    return (
        overwritten.select(_manager_column())
        .union(upserts.select(_manager_column()))
        .distinct()
    )


def filter_contacts_by_manager(
    raw_contacts: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return the raw contact rows whose normalized agent name is in `managers`."""
    return join_on(
        raw_contacts.select("*", _manager_column()), managers, ["manager"], "left_semi"
    ).drop("manager")


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the managers who entered or left the ranking, or whose building count or score changed."""
    col_labels = {
        "building_count": "buildings",
        "priority_score": "score",
        "tier": "tier",
    }
    old, new = (
        ranking.select(
            "manager",
            *(col(name).alias(f"{side}_{label}") for name, label in col_labels.items()),
        )
        for side, ranking in (("old", old), ("new", new))
    )
    movement = (
        when(col("old_score").isNull(), "entered")
        .when(col("new_score").isNull(), "left")
        .when(col("old_score") != col("new_score"), "changed")
        .when(col("old_buildings") != col("new_buildings"), "changed")
    )
    diff_cols = (
        f"{side}_{label}" for label in col_labels.values() for side in ("old", "new")
    )
    joined = old.join(new, "manager", "full").select(
        "manager", movement.alias("movement"), *diff_cols
    )
    return joined.filter(col("movement").isNotNull())


def build_contact_history(raw_contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each contact. `events` must be valid updates, unique by contact and time.

    A window partitioned by contact alone would send all of a contact's changes to one task. To avoid this skew,
    events are range-partitioned into even slices and numbered within each, then linked by a window over the slices.
    """
    initial_versions = keep_latest(
        raw_contacts.filter(col("contact_id").isNotNull()), ["contact_id"], ["row_no"]
    )
    changed_at = col("changed_at")
    is_version = ~col("change_kind").eqNullSafe(DELETE)
    df = union_all([initial_versions, events]).select(
        "contact_id", changed_at, *CONTACT_FIELDS, is_version.alias("is_version")
    )
    timeline = materialize(
        df.repartitionByRange("contact_id", changed_at).withColumn(
            "slice", spark_partition_id()
        )
    )

    contact_window = Window.partitionBy("contact_id").orderBy("slice")
    slice_stats = timeline.groupBy("contact_id", "slice").agg(
        count_if("is_version").alias("versions"),
        F.min(changed_at).alias("first_change"),
    )
    slice_boundaries = slice_stats.select(
        *("contact_id", "slice"),
        F.sum("versions")
        .over(contact_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("versions_before"),
        lead("first_change").over(contact_window).alias("next_change"),
    ).dropna(how="all", subset=["versions_before", "next_change"])

    slice_window = Window.partitionBy("contact_id", "slice").orderBy(changed_at)
    periods = timeline.join(
        slice_boundaries, ["contact_id", "slice"], "left"
    ).withColumns(
        {
            "version_no": (
                zeroifnull("versions_before")
                + count_if("is_version").over(slice_window)
            ).cast("int"),
            "valid_to": coalesce(lead(changed_at).over(slice_window), "next_change"),
        }
    )
    return periods.filter("is_version").select(
        *("contact_id", "version_no", changed_at.alias("valid_from"), "valid_to"),
        col("valid_to").isNull().alias("is_current"),
        *CONTACT_FIELDS,
    )
