"""Writers for the two manager reports and other exports. A report is a directory with one subdirectory per table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.operators.buildings import ROW_NUMBER_COLUMNS
from lotledger.policy import Policy
from lotledger.sources.csv_files import QUOTE_OPTIONS, write_csv
from lotledger.sources.files import get_partition_dir_name
from lotledger.workspace import run_concurrently

UNSCORED_REPORT = "unscored"
SCORED_REPORT = "scored"
RANKED_MANAGERS = f"{UNSCORED_REPORT}/Ranked_Managers"
SCORED_MANAGERS = f"{SCORED_REPORT}/Ranked_Managers_Scored"

# Display headers for the reports, in column order.
MANAGER_HEADERS = {
    "manager": "Managing Agent Name",
    "mailing_address": "Mailing Address",
    "phone": "Phone",
    "neighborhoods": "Neighborhood",
    "zip_codes": "ZIP Code(s)",
    "building_count": "# Buildings Managed",
    "total_units": "Total Units",
    "avg_units": "Avg Units per Building",
    "violation_total": "Violation Count (Total)",
    "mixed_use_count": "Mixed-use Buildings Count",
    "density_flag": "Density Flag",
    "portfolio_flag": "Portfolio Operator Flag (5+)",
    "multi_zip_flag": "Multi-ZIP Flag",
    "notes": "Notes",
    "violation_score": "Violation Score",
    "revenue_score": "Revenue Potential Score",
    "density_score": "Density Score",
    "priority_score": "Total Priority Score (0-100)",
    "tier": "Recommended Tier (A/B/C)",
    "rank_no": "Rank",
}
BUILDING_HEADERS = {
    "zip_buildings": "_zip_buildings_for_manager",
    "manager": "managing_agent_norm",
}


def build_method_notes(
    input_names: Sequence[str], policy: Policy
) -> list[tuple[str, str]]:
    """Build the methodology notes shown at the start of each report."""
    neighborhood_zips = (
        f"{neighborhood.name}: {', '.join(sorted(neighborhood.zips))}"
        for neighborhood in policy.neighborhoods
    )
    quantile_label = (
        "quartile"
        if policy.violation_quantile == 0.75
        else f"{1 - policy.violation_quantile:.0%}"
    )
    return [
        ("Inputs", ", ".join(input_names)),
        ("Neighborhood ZIPs", "; ".join(neighborhood_zips)),
        ("Units Filter", f"{policy.unit_min}-{policy.unit_max} UnitsRes inclusive"),
        (
            "Join Method",
            "Contacts to registrations on registrationid, then to tax lots on the 10-digit BBL",
        ),
        (
            "BBL Canonicalization",
            "Digits only, padded with zeros to 10; longer or all-zero keys are dropped",
        ),
        (
            "Density Flag",
            f"At least {policy.dense_buildings} distinct buildings of one manager in one ZIP",
        ),
        (
            "Mixed-use Flag",
            f"Land use code '{policy.mixed_use_code}' is taken as mixed residential and commercial",
        ),
        (
            "Compliance Risk",
            f"{policy.violation_points} points for the top {quantile_label} of violations per building",
        ),
    ]


def _format_manager_table(ranked: DataFrame) -> DataFrame:
    """Select the report columns with their display headers. The input is already sorted, so the output files are too."""
    aliased_columns = (
        col(name).alias(header)
        for name, header in MANAGER_HEADERS.items()
        if name in ranked.columns
    )
    return ranked.select(*aliased_columns)


def build_report_tables(
    notes: DataFrame,
    run_log: DataFrame,
    ranked: DataFrame,
    scored: DataFrame,
    buildings: DataFrame,
) -> dict[str, DataFrame]:
    """Build the eight tables of the two reports with display headers, keyed by relative output path."""
    notes = notes.toDF("Key", "Value").coalesce(1)
    run_log = run_log.toDF("Metric", "Value").coalesce(1)
    # Keep row numbers supplied by the feed; generated file positions are not useful in a report.
    position_columns = [
        name
        for name, dtype in buildings.dtypes
        if name in ROW_NUMBER_COLUMNS and dtype.startswith("struct")
    ]
    buildings = buildings.drop(*position_columns).withColumnsRenamed(BUILDING_HEADERS)
    return {
        f"{UNSCORED_REPORT}/Data_Notes": notes,
        f"{UNSCORED_REPORT}/Run_Log": run_log,
        RANKED_MANAGERS: _format_manager_table(ranked),
        f"{UNSCORED_REPORT}/Raw_Buildings": buildings,
        f"{SCORED_REPORT}/Data_Notes": notes,
        f"{SCORED_REPORT}/Run_Log": run_log,
        SCORED_MANAGERS: _format_manager_table(scored),
        f"{SCORED_REPORT}/Raw_Buildings_Scored": buildings,
    }


def replace_table(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite `path` with `rows` as 'parquet' or 'csv', then read the table back."""
    reader = rows.sparkSession.read.schema(rows.schema)
    if file_format == "csv":
        write_csv(rows, path)
        csv_df = reader.csv(
            path, header=True, multiLine=True, lineSep="\n", **QUOTE_OPTIONS
        )
        return csv_df.fillna("")
    rows.write.format(file_format).mode("overwrite").save(path)
    return reader.format(file_format).load(path)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Run `replace_table` on all tables concurrently, writing each to the subdirectory named by its key."""
    spark = next(iter(tables.values())).sparkSession
    writers = [
        partial(replace_table, df, f"{folder}/{name}", file_format)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writers)))


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    only: Sequence[object] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write `rows` partitioned by `column`, then read the full table back.

    If `only` is set, overwrite just the partitions for those values. This includes partitions that are
    now empty, whose stale data a dynamic partition overwrite would leave in place.
    """
    spark = rows.sparkSession
    if only is None:
        rows.write.format(file_format).mode("overwrite").partitionBy(column).save(path)
    for value in only or ():
        partition_df = rows.filter(col(column) == value).drop(column)
        partition_df.write.format(file_format).mode("overwrite").save(
            f"{path}/{get_partition_dir_name(spark, column, value)}"
        )
    return (
        spark.read.schema(rows.schema)
        .format(file_format)
        .load(path)
        .select(*rows.columns)
    )
