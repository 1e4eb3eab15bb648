"""Deduplicated citywide datasets: one row per lot, per name, and per manager and lot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from lotledger.functions import rules
from lotledger.functions.text import (
    normalize_contact_role,
    is_blank,
    name_key,
    normalize_name,
)
from lotledger.operators.relational import fan_out, join_on
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize_as_table

LOT_ATTRIBUTE_COLUMNS = (
    "zipcode",
    "unitsres",
    "yearbuilt",
    "landuse",
    "address",
    "numfloors",
    "bldgarea",
    "comarea",
    "assesstot",
    "xcoord",
    "ycoord",
)


def current_lots(lots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the latest prepared row per lot, with its flags, its number of `versions` and whether they conflict."""
    compared_fields = struct(
        "zipcode", "unitsres", rules.is_mixed_use("landuse", policy)
    )
    # One aggregate per column lets Spark prune the columns that a job does not use.
    latest = lots.groupBy("bbl").agg(
        F.max("row_no").alias("row_no"),
        *(
            max_by(name, "row_no").alias(name)
            for name in LOT_ATTRIBUTE_COLUMNS
            if name in lots.columns
        ),
        count("*").alias("versions"),
        (F.min(compared_fields) != F.max(compared_fields)).alias("conflicting"),
    )
    return latest.select(
        *latest.columns[:-2],
        rules.is_mixed_use("landuse", policy).alias("mixed_use_flag"),
        rules.is_target(col("zipcode"), col("unitsres"), policy).alias("is_target"),
        "versions",
        "conflicting",
    )


def count_violations_per_lot(violations: DataFrame) -> DataFrame:
    """Count prepared violation rows and distinct violations per lot."""
    return violations.groupBy("bbl").agg(
        count("*").alias("violation_count"),
        count_distinct("violationid").alias("distinct_violations"),
    )


def named_contacts(contacts: DataFrame) -> DataFrame:
    """Return prepared contacts with a non-blank name, adding the normalized name as `manager`."""
    return contacts.filter(~is_blank("managing_agent")).withColumn(
        "manager", normalize_name("managing_agent")
    )


def spellings(manager_contacts: DataFrame) -> DataFrame:
    """Return each distinct `manager` with its `name_key` and its number of `contact_rows`."""
    counts = manager_contacts.groupBy("manager").agg(count("*").alias("contact_rows"))
    return counts.select(
        "manager", name_key("manager").alias("name_key"), "contact_rows"
    )


def find_name_variants(manager_contacts: DataFrame) -> DataFrame:
    """Return `spellings` with the most frequent spelling per `name_key` added as `preferred`."""
    variants = spellings(manager_contacts)
    preferred_names = variants.groupBy("name_key").agg(
        count("*").alias("spellings"),
        min_by("manager", struct(-col("contact_rows"), "manager")).alias("preferred"),
    )
    return join_on(variants, preferred_names, ["name_key"])


def registered_lots(registrations: DataFrame) -> DataFrame:
    """Return the distinct (`registrationid`, `bbl`) pairs with a non-null `registrationid`."""
    return (
        registrations.filter(col("registrationid").isNotNull())
        .select("registrationid", "bbl")
        .distinct()
    )


def agents(contacts: DataFrame) -> DataFrame:
    """Filter contacts or contact updates to managing agents."""
    return contacts.filter(normalize_contact_role("contact_type") == "agent")


def manager_lots(
    contacts: DataFrame, registration_lots: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return one row per named manager and lot, with its `roles` and all columns of `lots` (must be unique by lot)."""
    role = normalize_contact_role("contact_type")
    manager_roles = named_contacts(contacts).select(
        "registrationid", "manager", when(~is_blank(role), role).alias("role")
    )
    joined = fan_out(
        manager_roles.distinct(),
        materialize_as_table(join_on(registration_lots, lots, ["bbl"])),
        ["registrationid"],
    )
    return joined.groupBy("manager", *lots.columns).agg(
        sort_array(collect_set("role")).alias("roles")
    )


def portfolio_sizes(portfolios: DataFrame) -> DataFrame:
    """Aggregate `manager_lots` output into total lots, target lots and target units per manager."""
    return portfolios.groupBy("manager").agg(
        count("*").alias("lots"),
        count_if("is_target").alias("target_lots"),
        F.sum(when(col("is_target"), col("unitsres")).otherwise(0.0)).alias(
            "target_units"
        ),
    )
