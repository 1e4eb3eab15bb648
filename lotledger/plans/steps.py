"""Jobs that expose the inputs and output of each ranking step, for tracing report values to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    nullifzero,
    when,
)

from lotledger import layouts
from lotledger.functions import keys, numbers, rules, text
from lotledger.operators import audit, buildings, rollup, scoring
from lotledger.operators.deliveries import missing_files
from lotledger.operators.relational import join_on, union_all
from lotledger.plans.housing import HousingDataset
from lotledger.workspace import materialize

# Reading delivered files


def required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's missing required files and the record count of the required files present."""
    archive = HousingDataset(spark, data_dir).deliveries
    file_name = col("file_name")
    is_required = file_name.isin(layouts.REQUIRED_FILE_NAMES)
    files_df = archive.feed_files.join(
        archive.records().groupBy("file_id").count(), "file_id", "left"
    )
    return files_df.groupBy("delivery_id").agg(
        missing_files(collect_set(when(is_required, file_name))).alias("missing_files"),
        coalesce(F.sum(when(is_required, col("count"))), lit(0)).alias("records"),
    )


def optional_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid violation rows per delivery, returning 0 if the file is missing, empty or has no lot key."""
    archive = HousingDataset(spark, data_dir).deliveries
    df = union_all([archive.feed_files.select("delivery_id"), archive.violations])
    return df.groupBy("delivery_id").agg(count("bbl").alias("violation_rows"))


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased, trimmed headers of each readable file."""
    return HousingDataset(spark, data_dir).deliveries.readable_files.select(
        "file_id", "headers"
    )


def _find_field_headers(
    spark: SparkSession, data_dir: str, role: layouts.ColumnSpec
) -> DataFrame:
    headers_df = (
        HousingDataset(spark, data_dir)
        .deliveries.role_headers()
        .filter(col("role") == role.name)
    )
    alias_no = nullifzero(array_position(lit(list(role.aliases)), col("header")))
    return headers_df.select(
        "file_id", "header", alias_no.cast("int").alias("alias_no")
    )


def registration_id_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's registration ID header and its position among the accepted aliases."""
    return _find_field_headers(spark, data_dir, layouts.REGISTRATION_ID)


def units_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot file's units header. A null `alias_no` means it matched by containing both keywords."""
    return _find_field_headers(spark, data_dir, layouts.UNITS)


def name_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact file's name header. A null `alias_no` means it matched by containing any keyword."""
    return _find_field_headers(spark, data_dir, layouts.AGENT)


def renamed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered contacts with canonical column names. Missing address or phone columns are empty."""
    df = HousingDataset(spark, data_dir).deliveries.raw_feed(layouts.CONTACTS)
    return df.select(
        "file_id", "row_no", *(spec.name for spec in layouts.CONTACTS.roles)
    )


def defaulted_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional columns of all delivered lot records, defaulting missing columns to null."""
    df = HousingDataset(spark, data_dir).deliveries.raw_feed(layouts.LOTS)
    return df.select(
        "file_id", "row_no", *(spec.name for spec in layouts.LOTS.optional_roles)
    )


def key_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered registration's valid lot key with its one or three source headers."""
    archive = HousingDataset(spark, data_dir).deliveries
    key_headers_df = archive.role_headers().filter(col("role") == layouts.LOT_KEY.name)
    return join_on(archive.registrations, key_headers_df, ["file_id"]).select(
        "file_id", "row_no", "header", "bbl"
    )


# Cleaning values


def blocks_without_float_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip one trailing '.0' from each registration's block."""
    df = HousingDataset(spark, data_dir).raw("registrations")
    return df.select(
        "row_no", "block", keys.strip_float_suffix("block").alias("stripped")
    )


def padded_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each lot's raw ZIP to five characters without truncating longer values."""
    df = HousingDataset(spark, data_dir).raw("tax_lots")
    return df.select(
        "row_no",
        "zipcode",
        keys.zero_pad(col("zipcode"), keys.ZIP_WIDTH).alias("padded"),
    )


def cleaned_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each contact's address, replacing missing values with 'nan'."""
    df = HousingDataset(spark, data_dir).raw("contacts")
    return df.select(
        "row_no",
        "business_address",
        text.clean_text("business_address").alias("cleaned"),
    )


def normalized_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each lot's ZIP to the form used by the market filter."""
    df = HousingDataset(spark, data_dir).raw("tax_lots")
    return df.select(
        "row_no", "zipcode", keys.normalize_zip(col("zipcode")).alias("normalized")
    )


def canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's raw key and its canonical ten-digit form (null if invalid)."""
    df = HousingDataset(spark, data_dir).raw("tax_lots")
    return df.select(
        "row_no", col("bbl").alias("raw_key"), keys.lot_key("bbl").alias("bbl")
    )


def keys_from_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's borough, block and lot with the derived lot key (null if invalid)."""
    df = HousingDataset(spark, data_dir).raw("registrations")
    key_cols = ("boro", "block", "lot")
    return df.select(
        "row_no", *key_cols, keys.lot_key(keys.concat_key_parts(*key_cols)).alias("bbl")
    )


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lot's units and year as numbers, returning null for invalid values."""
    df = HousingDataset(spark, data_dir).raw("tax_lots")
    return df.select(
        "row_no",
        *(
            numbers.to_number(col(name)).alias(name)
            for name in ("unitsres", "yearbuilt")
        )
    )


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's trimmed name and the normalized manager name used for grouping."""
    contacts_df = HousingDataset(spark, data_dir).contacts
    return contacts_df.select(
        "row_no",
        "managing_agent",
        text.normalize_name("managing_agent").alias("manager"),
    )


# Filtering and joining lots


def valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot key of every valid row in the three keyed feeds."""
    feeds = HousingDataset(spark, data_dir).keyed_feeds
    return union_all(
        [df.select(lit(feed).alias("feed"), "bbl") for feed, df in feeds.items()]
    )


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid keys from each of the registration and tax lot feeds."""
    feeds = HousingDataset(spark, data_dir).keyed_feeds
    feed_names = ("registrations", "tax_lots")
    return union_all(
        [
            audit.sample_keys(feeds[feed]).select(lit(feed).alias("feed"), "keys")
            for feed in feed_names
        ]
    )


def lots_in_target_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lot rows to the target ZIPs."""
    lots_df = HousingDataset(spark, data_dir).lots
    return lots_df.filter(rules.in_target_zips(col("zipcode"))).select(
        "row_no", "bbl", "zipcode"
    )


def lots_in_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lot rows to the target unit range."""
    lots_df = HousingDataset(spark, data_dir).lots
    return lots_df.filter(rules.in_unit_range(col("unitsres"))).select(
        "row_no", "bbl", "unitsres"
    )


def lot_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each lot row's neighborhood, returning null outside the target market."""
    lots_df = HousingDataset(spark, data_dir).lots
    return lots_df.select(
        "row_no",
        "zipcode",
        rules.lookup_neighborhood(col("zipcode")).alias("neighborhood"),
    )


def lots_with_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot rows with a non-null neighborhood."""
    return lot_neighborhoods(spark, data_dir).dropna(subset="neighborhood")


def mixed_use_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot row's land use and mixed-use flag."""
    lots_df = HousingDataset(spark, data_dir).lots
    return lots_df.select(
        "row_no", "landuse", rules.is_mixed_use("landuse").alias("mixed_use_flag")
    )


def contacts_with_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join contacts to registrations. Unmatched contacts appear once with a null lot key."""
    dataset = HousingDataset(spark, data_dir)
    registrations_df = dataset.registrations.select("row_no", "registrationid", "bbl")
    joined_df = buildings.join_registrations(dataset.contacts, registrations_df, "left")
    return joined_df.select(
        "contact_row_no", "registrationid", "registration_row_no", "bbl"
    )


def registrations_with_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join registrations to lots, keeping only the columns passed on to the contacts join."""
    dataset = HousingDataset(spark, data_dir)
    return buildings.join_lots(
        dataset.registrations, dataset.lots.select("row_no", *buildings.LOT_COLUMNS)
    )


def contacts_with_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contacts, registrations and lots without applying the market filters."""
    joined_df = buildings.join_registrations(
        HousingDataset(spark, data_dir).contacts,
        registrations_with_lots(spark, data_dir),
    )
    return joined_df.select(*buildings.ROW_NUMBER_COLUMNS, *buildings.LOT_COLUMNS)


def lots_with_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot row with its violation row count, defaulting to 0."""
    dataset = HousingDataset(spark, data_dir)
    return buildings.with_violation_count(
        dataset.lots.select("row_no", "bbl"), dataset.violation_counts
    )


def buildings_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building row with the distinct lot count for its agent name and ZIP."""
    df = HousingDataset(spark, data_dir).buildings
    return df.select(
        *buildings.ROW_NUMBER_COLUMNS, "managing_agent", "zipcode", "zip_buildings"
    )


def density_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag building rows where the lot count for the agent name and ZIP meets the density threshold."""
    return HousingDataset(spark, data_dir).buildings.select(
        *buildings.ROW_NUMBER_COLUMNS, "zip_buildings", "density_flag"
    )


# Aggregating by manager


def _select_manager_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return HousingDataset(spark, data_dir).managers().select("manager", *columns)


def manager_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count building rows per manager."""
    return _select_manager_columns(spark, data_dir, "building_rows")


def building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buildings per manager."""
    return _select_manager_columns(spark, data_dir, "building_count")


def unit_and_violation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and violations over each manager's building rows."""
    return _select_manager_columns(spark, data_dir, "total_units", "violation_total")


def mean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's mean units per building row, before rounding."""
    return _select_manager_columns(spark, data_dir, "mean_units")


def rounded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's mean units before and after the half-to-even rounding used in reports and scores."""
    return _select_manager_columns(spark, data_dir, "mean_units", "avg_units")


def mixed_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mixed-use building rows per manager."""
    return _select_manager_columns(spark, data_dir, "mixed_use_count")


def dense_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag managers with at least one building row that meets the density threshold."""
    return _select_manager_columns(spark, data_dir, "density_flag")


def first_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's first non-missing address and first non-missing phone, in contact file order."""
    return _select_manager_columns(spark, data_dir, "mailing_address", "phone")


def manager_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's neighborhoods and ZIPs as sorted lists."""
    return _select_manager_columns(spark, data_dir, "neighborhoods", "zip_codes")


def portfolio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag managers with enough buildings to qualify as portfolio operators."""
    return _select_manager_columns(spark, data_dir, "building_count", "portfolio_flag")


def multi_zip_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag managers that are active in more than one ZIP."""
    return _select_manager_columns(spark, data_dir, "zip_codes", "multi_zip_flag")


def manager_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the methodology note for each manager's report row."""
    return _select_manager_columns(spark, data_dir, "notes")


def portfolio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by building count, then total units."""
    return rollup.rank_by_portfolio(
        _select_manager_columns(spark, data_dir, "building_count", "total_units")
    )


# Scoring


def _select_score_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return HousingDataset(spark, data_dir).scored.select("manager", *columns)


def violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's violations per building."""
    return (
        HousingDataset(spark, data_dir)
        .managers()
        .select("manager", rules.violation_rate().alias("rate"))
    )


def violation_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 75th percentile of manager violation rates."""
    return scoring.compute_violation_cutoff(
        materialize(
            _select_manager_columns(
                spark, data_dir, "violation_total", "building_count"
            )
        )
    )


def portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for building and unit counts, which contributes to the total but is not reported."""
    return _select_score_columns(
        spark, data_dir, "building_count", "total_units", "portfolio_score"
    )


def violation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for a violation rate at or above the cutoff."""
    return _select_score_columns(
        spark,
        data_dir,
        "violation_total",
        "building_count",
        "cutoff",
        "violation_score",
    )


def revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for building size and mixed use."""
    return _select_score_columns(
        spark, data_dir, "avg_units", "mixed_use_count", "revenue_score"
    )


def density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for having multiple buildings in one ZIP."""
    return _select_score_columns(spark, data_dir, "zip_buildings", "density_score")


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's four score components and their total."""
    component_cols = (
        "portfolio_score",
        "violation_score",
        "revenue_score",
        "density_score",
    )
    return _select_score_columns(spark, data_dir, *component_cols, "priority_score")


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's priority score and tier."""
    return _select_score_columns(spark, data_dir, "priority_score", "tier")


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by priority score, then building count, then total units."""
    return scoring.rank_by_score(
        _select_score_columns(
            spark, data_dir, "priority_score", "building_count", "total_units"
        )
    )
