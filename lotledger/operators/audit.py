"""Audit the report's joins: row counts per stage, dropped rows and join fan-out.

All metrics are derived from per-key counts, so the audited joins are never executed in full.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from lotledger.functions import rules
from lotledger.functions.text import normalize_name
from lotledger.operators.relational import join_on, union_all
from lotledger.policy import DEFAULT_POLICY, Policy

SAMPLE_KEY_COUNT = 5

# Run log metrics, in output order. The first four are row counts of the raw feeds.
INPUT_METRICS = {
    "contacts": "contacts_rows",
    "registrations": "registrations_rows",
    "tax_lots": "pluto_rows",
    "violations": "violations_rows",
}
STAGE_METRICS = (
    "merged_contacts_regs_rows",
    "merged_all_rows",
    "filtered_rows",
    "managers_rows",
)


class KeyMismatchError(ValueError):
    """Raised when no contact joins to a lot, which suggests inconsistent lot key formats."""


def _sum_or_zero(amount: Column) -> Column:
    return coalesce(F.sum(amount), lit(0))


def count_registration_matches(
    registrations: DataFrame, lots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the rows that a single contact row would join to, per `registrationid`.

    `keyed_rows` counts the ID's prepared registration rows and `matched_rows` those that match a lot.
    `lots` counts the distinct matched lots and `lot_rows` the registration-lot row pairs, of which
    `zip_rows` are in a target ZIP and `target_rows` pass all target filters.
    """
    zipcode = col("zipcode")
    registration_count = col("count")
    lot_counts = lots.groupBy("bbl").agg(
        F.count("*").alias("lot_rows"),
        count_if(rules.in_target_zips(zipcode, policy)).alias("zip_rows"),
        count_if(rules.is_target(zipcode, col("unitsres"), policy)).alias(
            "target_rows"
        ),
    )
    joined = join_on(
        registrations.groupBy("registrationid", "bbl").count(),
        lot_counts,
        ["bbl"],
        "left",
    )
    return joined.groupBy("registrationid").agg(
        F.sum(registration_count).alias("keyed_rows"),
        _sum_or_zero(when(col("lot_rows").isNotNull(), registration_count)).alias(
            "matched_rows"
        ),
        F.count("lot_rows").alias("lots"),
        *(
            _sum_or_zero(registration_count * col(name)).alias(name)
            for name in ("lot_rows", "zip_rows", "target_rows")
        ),
    )


def stage_counts(
    contacts: DataFrame,
    registrations: DataFrame,
    lots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    known_manager_count: int | None = None,
) -> DataFrame:
    """Return a `row_count` for each of `STAGE_METRICS`: rows after each join, rows after filtering, and managers.

    If `known_manager_count` is given, manager names are not needed and only per-ID contact counts are shuffled.
    """
    match_counts = count_registration_matches(registrations, lots, policy)
    contact_count = col("contact_rows")
    contact_rows = contacts.select(
        "registrationid", "managing_agent", lit(1).alias("contact_rows")
    )
    if known_manager_count is None:
        combined = join_on(contact_rows, match_counts, ["registrationid"], "left")
        manager_count = count_distinct(
            when(col("target_rows") > 0, normalize_name("managing_agent"))
        )
    else:
        sums = (
            F.sum(name).alias(name)
            for name in ("contact_rows", "keyed_rows", "lot_rows", "target_rows")
        )
        combined = (
            union_all([contact_rows, match_counts]).groupBy("registrationid").agg(*sums)
        )
        manager_count = lit(known_manager_count).cast("bigint")
    counts = (
        _sum_or_zero(contact_count * coalesce("keyed_rows", lit(1))),
        _sum_or_zero(contact_count * col("lot_rows")),
        _sum_or_zero(contact_count * col("target_rows")),
        manager_count,
    )
    totals = combined.agg(
        *(count.alias(name) for count, name in zip(counts, STAGE_METRICS))
    )
    return totals.unpivot([], list(STAGE_METRICS), "metric", "row_count")


def input_counts(feeds: Mapping[str, DataFrame], **count_cols: str) -> DataFrame:
    """Return the total `row_count` of each feed in `feeds`, which is keyed by table name.

    For a pre-aggregated feed, `count_cols` maps the table name to the count column to sum.
    """
    counts = {
        table: (
            _sum_or_zero(col(count_cols[table]))
            if table in count_cols
            else F.count("*")
        )
        for table in INPUT_METRICS
    }
    return union_all(
        [
            feeds[table].agg(
                lit(metric).alias("metric"), counts[table].alias("row_count")
            )
            for table, metric in INPUT_METRICS.items()
        ]
    )


def sample_keys(prepared: DataFrame) -> DataFrame:
    """Return a single row whose `keys` array holds a feed's first few lot keys, in file order."""
    first_rows = (
        prepared.select("row_no", "bbl").orderBy("row_no").limit(SAMPLE_KEY_COUNT)
    )
    return first_rows.agg(
        sort_array(collect_list(struct("row_no", "bbl")))["bbl"].alias("keys")
    )


def _count_contacts_per_id(
    contacts: DataFrame, registrations: DataFrame, lots: DataFrame
) -> DataFrame:
    contact_counts = contacts.groupBy("registrationid").agg(
        F.count("*").alias("contact_rows")
    )
    joined = join_on(
        contact_counts,
        count_registration_matches(registrations, lots),
        ["registrationid"],
    )
    return joined.withColumn("joined_rows", col("contact_rows") * col("lot_rows"))


def check_matches(
    contacts: DataFrame, registrations: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return a single row with the unfiltered join's row count, whether it is nonzero, and sample keys per side."""
    joined = _count_contacts_per_id(contacts, registrations, lots).agg(
        _sum_or_zero(col("joined_rows")).alias("joined_rows")
    )
    return joined.select(
        "joined_rows",
        (col("joined_rows") > 0).alias("passed"),
        sample_keys(registrations).scalar().alias("registration_keys"),
        sample_keys(lots).scalar().alias("lot_keys"),
    )


def require_matches(
    contacts: DataFrame, registrations: DataFrame, lots: DataFrame
) -> None:
    """Run `check_matches` and raise `KeyMismatchError` if it fails."""
    result = check_matches(contacts, registrations, lots).first()
    if not result.passed:
        raise KeyMismatchError(
            "No contact reaches a tax lot, so the feeds probably write lot keys differently. "
            f"Registrations start with {result.registration_keys}, lots with {result.lot_keys}."
        )


def classify_contact_outcomes(
    contacts: DataFrame,
    raw_ids: DataFrame,
    registrations: DataFrame,
    lots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the stage that dropped each contact row, if any, and the number of building rows it produced.

    `raw_ids` holds the `registrationid` of all registration rows, including those with an invalid lot key.
    """
    combined = union_all(
        [
            raw_ids.select("registrationid"),
            count_registration_matches(registrations, lots, policy),
        ]
    )
    match_counts = combined.groupBy("registrationid").agg(
        lit(True).alias("registered"),
        *(
            F.max(name).alias(name)
            for name in ("keyed_rows", "lot_rows", "zip_rows", "target_rows")
        ),
    )
    outcome = (
        when(col("registered").isNull(), "no_registration")
        .when(col("keyed_rows").isNull(), "invalid_lot_key")
        .when(col("lot_rows") == 0, "no_lot")
        .when(col("zip_rows") == 0, "outside_zips")
        .when(col("target_rows") == 0, "outside_units")
        .otherwise("kept")
    )
    return join_on(contacts, match_counts, ["registrationid"], "left").select(
        "row_no",
        outcome.alias("outcome"),
        coalesce("target_rows", lit(0)).alias("building_rows"),
    )


def find_join_fanout(
    contacts: DataFrame, registrations: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return the registration IDs whose joined row count exceeds their contact rows times distinct lots."""
    surplus = col("joined_rows") - col("contact_rows") * col("lots")
    return (
        _count_contacts_per_id(contacts, registrations, lots)
        .withColumns(
            {"registration_rows": col("matched_rows"), "surplus_rows": surplus}
        )
        .filter(col("surplus_rows") > 0)
        .select(
            "registrationid",
            "contact_rows",
            "registration_rows",
            "lots",
            "joined_rows",
            "surplus_rows",
        )
    )
