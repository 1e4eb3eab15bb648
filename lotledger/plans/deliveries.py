"""Jobs that process the archive of input deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger.layouts import LOTS
from lotledger.operators import scoring
from lotledger.operators.buildings import LOT_COLUMNS
from lotledger.operators.deliveries import Deliveries, compute_fingerprints
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.reports import replace_table
from lotledger.sources.tables import read_table
from lotledger.stores.tables import KeyedTable
from lotledger.workspace import resolve_job_dir, run_concurrently

_FILE = "file_id bigint, delivery_id bigint, received_at timestamp_ntz"
LOT_SCHEMA = f"bbl string, zipcode string, unitsres double, yearbuilt double, landuse string, {_FILE}, row_no bigint"
UNUSABLE_SCHEMA = f"{_FILE}, problem string, missing_roles array<string>"


def csv_string_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the records of all readable CSV files as strings, and list the other files in `unreadable_files`."""
    deliveries = HousingDataset(spark, data_dir).deliveries
    replace_table(
        deliveries.unreadable_files(),
        f"{resolve_job_dir(spark, 'scan', output_dir)}/unreadable_files",
    )
    return deliveries.records()


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column role to the matching header in each delivered file."""
    return HousingDataset(spark, data_dir).deliveries.role_headers()


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the report job would accept each delivery, with the reason for any rejection."""
    return HousingDataset(spark, data_dir).deliveries.verdicts()


def input_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 digest of each delivery's four expected files."""
    return compute_fingerprints(read_table(spark, data_dir, "feed_files"))


def backfill_delivery_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write manager rankings for every valid delivery to `scores`, and list invalid ones in `failed_deliveries`."""
    deliveries = HousingDataset(spark, data_dir).deliveries
    job_dir = resolve_job_dir(spark, "backfill", output_dir)
    failed = replace_table(
        deliveries.verdicts().filter(col("verdict") != "ok"),
        f"{job_dir}/failed_deliveries",
    )
    managers = deliveries.managers(failed.select("delivery_id"), policy)
    ranked = scoring.rank_markets(
        managers,
        ["delivery_id"],
        policy,
        details=["mailing_address", "phone", "zip_codes"],
    )
    return replace_table(ranked, f"{job_dir}/scores")


def merge_delivered_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each lot into `lots`, and list rejected files in `unusable_files`."""
    job_dir = resolve_job_dir(spark, "delivered-lots", output_dir)
    lots_table = KeyedTable(
        spark,
        f"{job_dir}/lots",
        LOT_SCHEMA,
        ["bbl"],
        newest=["received_at", "file_id", "row_no"],
    )
    unusable_table = KeyedTable(
        spark, f"{job_dir}/unusable_files", UNUSABLE_SCHEMA, ["file_id"]
    )
    deliveries = Deliveries(
        read_table(spark, data_dir, "feed_files").filter(
            col("file_name") == LOTS.file_name
        )
    )
    lot_records = deliveries.lots
    unusable_files = deliveries.unusable_files()
    run_concurrently(
        spark,
        [
            lambda: lots_table.upsert(lot_records),
            lambda: unusable_table.upsert(unusable_files),
        ],
    )
    return lots_table.read().select(*LOT_COLUMNS, "file_id")
