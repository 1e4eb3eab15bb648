"""Data quality: profile the feeds, measure the impact of bad data on reports, and repair it where possible."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    map_from_arrays,
    mode,
    struct,
    substring,
    to_json,
    when,
)

from lotledger.functions import keys, rules
from lotledger.functions.csv_text import NULL_TOKENS
from lotledger.functions.text import is_blank, normalize_name, trim
from lotledger.layouts import LOT_KEY
from lotledger.operators import conform
from lotledger.operators.buildings import with_violation_count
from lotledger.operators.relational import join_on, create_literal_df, union_all
from lotledger.policy import DEFAULT_POLICY, Policy

KEYED_FEEDS = ("registrations", "tax_lots", "violations")


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column for nulls, null tokens, untrimmed whitespace, cardinality and maximum length.

    Each table is scanned once. Rows are grouped by value first, so each distinct value is checked only once.
    """
    string_columns = {
        feed: [name for name, dtype in df.dtypes if dtype == "string"]
        for feed, df in tables.items()
    }
    unpivoted_dfs = [
        df.unpivot(
            [],
            [conform.column(name) for name in string_columns[feed]],
            "column_name",
            "value",
        ).withColumns({"feed": lit(feed), "rows": lit(1)})
        for feed, df in tables.items()
    ]
    # Add zero-count rows so the columns of an empty table still appear in the profile.
    zero_rows = [
        (feed, name, 0) for feed, names in string_columns.items() for name in names
    ]
    unpivoted_dfs.append(
        create_literal_df(
            unpivoted_dfs[0].sparkSession,
            zero_rows,
            "feed string, column_name string, rows int",
        )
    )

    value = col("value")
    metric_conditions = {
        "row_count": lit(True),
        "null_rows": value.isNull(),
        "token_rows": value.isin(*NULL_TOKENS),
        "untrimmed_rows": value != trim(value),
    }
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("feed", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return value_counts.groupBy("feed", "column_name").agg(
        *(
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def union_keyed_feeds(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw feeds into rows of `feed`, `raw_key` values, a nullable `bbl` and the source row as JSON."""
    feed_dfs = []
    for feed, raw_df in raw_feeds.items():
        df = conform.normalize_headers(raw_df)
        key_headers = conform.resolve_headers(LOT_KEY, df.columns)
        key_values = array(
            *(conform.column(header).cast("string") for header in key_headers)
        )
        keyed_df = conform.clean_keys(
            df.withColumn("_key", conform.get_field_value(df, LOT_KEY)), "_key"
        )
        feed_dfs.append(
            keyed_df.select(
                lit(feed).alias("feed"),
                map_from_arrays(lit(key_headers), key_values).alias("raw_key"),
                col("_key").alias("bbl"),
                to_json(struct(*map(conform.column, df.columns))).alias("raw_row"),
            )
        )
    return union_all(feed_dfs)


def count_key_usage(keyed_df: DataFrame) -> DataFrame:
    """Count `union_keyed_feeds` rows per `bbl`, with one count column per feed."""
    return keyed_df.groupBy("bbl").agg(
        *(count_if(col("feed") == feed).alias(feed) for feed in KEYED_FEEDS)
    )


def audit_keys(key_usage: DataFrame) -> DataFrame:
    """Count rows and distinct keys per feed and outcome: rejected, suspect, unknown lot or good."""
    bbl = col("bbl")
    outcome = (
        when(bbl.isNull(), "rejected")
        .when(~bbl.rlike(keys.VALID_KEY_PATTERN), "suspect")
        .when(col("tax_lots") == 0, "unknown_lot")
        .otherwise("good")
    )
    usage_by_feed = key_usage.withColumn("outcome", outcome).unpivot(
        ["bbl", "outcome"], None, "feed", "rows"
    )
    totals = (
        usage_by_feed.filter(col("rows") > 0)
        .groupBy("feed", "outcome")
        .agg(F.sum("rows").alias("row_count"), count("bbl").alias("distinct_keys"))
    )
    return totals.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy("feed"))
    )


def find_orphan_keys(key_usage: DataFrame, lots: DataFrame) -> DataFrame:
    """Find valid keys with no matching lot, adding the number of known lots on their block to help spot typos."""
    block = keys.extract_block_key("bbl").alias("block")
    lots_per_block = lots.groupBy(block).agg(count_distinct("bbl").alias("block_lots"))
    orphans = key_usage.filter(
        when(col("tax_lots") == 0, col("bbl")).isNotNull()
    ).select("*", block)
    return join_on(orphans, lots_per_block, ["block"], "left").select(
        "bbl",
        col("registrations").alias("registration_rows"),
        col("violations").alias("violation_rows"),
        coalesce("block_lots", lit(0)).alias("block_lots"),
    )


def repair_keys(raw_registrations: DataFrame, lots: DataFrame) -> DataFrame:
    """Derive a strictly validated key for each registration row from its key parts, falling back to its key column."""
    key_from_parts = col("from_pieces")
    key_from_column = col("from_column")
    candidates = raw_registrations.select(
        "row_no",
        keys.lot_key(keys.concat_key_parts("boro", "block", "lot")).alias("plain_bbl"),
        keys.build_validated_key("boro", "block", "lot").alias("from_pieces"),
        keys.strict_key("bbl").alias("from_column"),
    )
    repaired = candidates.select(
        "row_no",
        "plain_bbl",
        coalesce(key_from_parts, key_from_column).alias("repaired_bbl"),
        when(key_from_parts.isNotNull(), "pieces")
        .when(key_from_column.isNotNull(), "column")
        .otherwise("none")
        .alias("key_source"),
        coalesce(key_from_parts != key_from_column, lit(False)).alias("conflict"),
    )
    known_keys = lots.select(
        col("bbl").alias("repaired_bbl"), lit(True).alias("lot_found")
    ).distinct()
    return join_on(repaired, known_keys, ["repaired_bbl"], "left").fillna(
        {"lot_found": False}
    )


def propose_zips(current_lots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Propose a replacement for each invalid lot ZIP: its first five characters if valid, else the block's mode."""
    zipcode = col("zipcode")
    block = keys.extract_block_key("bbl").alias("block")
    block_zips = (
        current_lots.filter(keys.is_valid_zip(zipcode))
        .groupBy(block)
        .agg(mode(zipcode, deterministic=True).alias("block_zip"))
    )
    prefix = substring(zipcode, 1, keys.ZIP_WIDTH)
    valid_prefix = when(keys.is_valid_zip(prefix), prefix)
    proposed_zip = coalesce(valid_prefix, "block_zip")
    invalid_zip_lots = current_lots.filter(~keys.is_valid_zip(zipcode)).select(
        "*", block
    )
    return join_on(invalid_zip_lots, block_zips, ["block"], "left").select(
        "bbl",
        "zipcode",
        proposed_zip.alias("proposed_zip"),
        when(valid_prefix.isNotNull(), "own")
        .when(proposed_zip.isNotNull(), "block")
        .otherwise("none")
        .alias("basis"),
        rules.is_target(proposed_zip, col("unitsres"), policy).alias("becomes_target"),
    )


def find_unmanaged_target_lots(
    contacts: DataFrame,
    registrations: DataFrame,
    current_lots: DataFrame,
    violation_counts: DataFrame,
) -> DataFrame:
    """Find target lots that have no named contact, with the `reason` and their violation count."""
    contact_flags = (
        contacts.filter(col("registrationid").isNotNull())
        .groupBy("registrationid")
        .agg(bool_or(~is_blank("managing_agent")).alias("named"))
    )
    lot_stats = (
        join_on(registrations, contact_flags, ["registrationid"], "left")
        .groupBy("bbl")
        .agg(count("*").alias("registration_rows"), bool_or("named").alias("named"))
    )
    reason = (
        when(col("registration_rows").isNull(), "unregistered")
        .when(col("named").isNull(), "no_contacts")
        .when(~col("named"), "unnamed")
    )
    targets = current_lots.filter("is_target").join(lot_stats, "bbl", "left")
    unmanaged = targets.select(
        "bbl", "zipcode", "unitsres", "address", reason.alias("reason")
    ).dropna(subset="reason")
    return with_violation_count(unmanaged, violation_counts)


def with_repaired_keys(raw_registrations: DataFrame) -> DataFrame:
    """Prepare registrations using the same key as `repair_keys`, falling back to the concatenated key parts."""
    key_parts = ("boro", "block", "lot")
    key = coalesce(
        keys.build_validated_key(*key_parts),
        keys.strict_key("bbl"),
        keys.concat_key_parts(*key_parts),
    )
    return conform.prepare_registrations(
        raw_registrations.withColumn("bbl", key).drop(*key_parts)
    )


def with_proposed_zips(lots: DataFrame, proposals: DataFrame) -> DataFrame:
    """Replace invalid ZIPs in prepared lot rows with the `propose_zips` proposal, where one exists."""
    joined = join_on(
        lots,
        proposals.select("bbl", "zipcode", "proposed_zip"),
        ["bbl", "zipcode"],
        "left",
    )
    return joined.withColumn("zipcode", coalesce("proposed_zip", "zipcode")).drop(
        "proposed_zip"
    )


def with_preferred_names(contacts: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each prepared contact's name with its preferred spelling from `find_name_variants`."""
    normalized = contacts.withColumn("manager", normalize_name("managing_agent"))
    joined = join_on(
        normalized, variants.select("manager", "preferred"), ["manager"], "left"
    )
    return joined.withColumn(
        "managing_agent", coalesce("preferred", "managing_agent")
    ).drop("manager", "preferred")
