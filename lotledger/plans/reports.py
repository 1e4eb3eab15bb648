"""The two scheduled jobs: feed ingestion and manager report generation."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lotledger import layouts
from lotledger.operators import audit, buildings, conform, holdings, rollup, scoring
from lotledger.operators.relational import create_literal_df
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources import feeds, reports
from lotledger.sources.digests import fingerprint_inputs
from lotledger.sources.files import is_same_path
from lotledger.workspace import resolve_job_dir, materialize, run_concurrently

_JOIN_COLUMNS = ("row_no", "registrationid", "bbl")

log = logging.getLogger(__name__)


def capped_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parquet",
    sources: Sequence[layouts.Feed] = layouts.FEEDS,
    input_format: str = "parquet",
    uncapped: bool = False,
) -> DataFrame:
    """Ingest each source with retries, applying its row cap unless `uncapped`, and return the row counts."""
    landing_dir = resolve_job_dir(spark, "landed", output_dir)
    if is_same_path(spark, data_dir, landing_dir):
        raise ValueError(
            f"Landing in {landing_dir} would replace the sources themselves"
        )
    row_caps = {feed: None if uncapped else feed.row_cap for feed in sources}
    ingest_feed = partial(
        feeds.land_feed,
        spark,
        data_dir,
        landing_dir,
        source_format=input_format,
        file_format=output_format,
    )
    row_counts = run_concurrently(
        spark,
        [
            partial(feeds.with_retries, partial(ingest_feed, *feed_and_cap))
            for feed_and_cap in row_caps.items()
        ],
    )
    summary_df = create_literal_df(
        spark,
        [
            (feed.table, row_caps[feed], *counts)
            for feed, counts in zip(row_caps, row_counts)
        ],
        "feed string, row_cap bigint, source_rows bigint, landed_rows bigint",
    )
    return summary_df.withColumn("truncated", col("source_rows") > col("landed_rows"))


def data_notes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Return the report's methodology notes, followed by the SHA-256 digest of each input."""
    file_names = [
        feeds.get_feed_file_name(feed, input_format) for feed in layouts.FEEDS
    ]
    method_notes_df = create_literal_df(
        spark,
        reports.build_method_notes(file_names, policy),
        "note_key string, note_value string",
    )
    return method_notes_df.unionByName(fingerprint_inputs(spark, data_dir, file_names))


def _few_lines(rows: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size DataFrame by collecting it to the driver, preserving row order."""
    return create_literal_df(rows.sparkSession, rows.collect(), rows.schema.toDDL())


def _materialize_and_count(rows: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Materialize a cleaned feed and return it with its raw row count, the sum of `weight` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(weight).alias("rows"))
    )
    return materialized_df, observation.get["rows"] or 0


def _write_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    policy: Policy,
    input_format: str,
    output_format: str,
) -> dict[str, DataFrame]:
    raw_feeds = feeds.read_feeds(spark, data_dir, input_format)
    # Keep rows with null keys for now so the run log can count all rows without reparsing the feeds.
    cleaned_feeds = {
        "contacts": conform.prepare_contacts(raw_feeds["contacts"]),
        "registrations": conform.clean_feed(
            raw_feeds["registrations"], layouts.REGISTRATIONS
        ).select(*_JOIN_COLUMNS),
        "tax_lots": conform.clean_lots(raw_feeds["tax_lots"]).select(
            "row_no", *buildings.LOT_COLUMNS
        ),
        "violations": buildings.count_violations(
            conform.clean_feed(raw_feeds["violations"], layouts.VIOLATIONS)
        ),
    }
    weights = {
        table: col("violation_count") if table == "violations" else lit(1)
        for table in cleaned_feeds
    }
    materialize_tasks = [
        partial(_materialize_and_count, df, weights[table])
        for table, df in cleaned_feeds.items()
    ]
    (contacts_df, *keyed_dfs), row_counts = zip(
        *run_concurrently(spark, materialize_tasks)
    )
    registrations_df, lots_df, violation_counts_df = map(
        conform.drop_keyless, keyed_dfs
    )
    for feed, row_count in zip(layouts.FEEDS, row_counts):
        if row_count == feed.row_cap:
            log.warning(
                "%s has exactly the %d rows of its landing cap, so it was probably cut",
                feed.table,
                row_count,
            )

    def build_notes() -> DataFrame:
        return _few_lines(data_notes(spark, data_dir, policy, input_format))

    def build_run_log(manager_count: int) -> DataFrame:
        count_dfs = [
            create_literal_df(spark, [(row_count,)], "rows bigint").coalesce(1)
            for row_count in row_counts
        ]
        input_counts_df = audit.input_counts(
            dict(zip(cleaned_feeds, count_dfs)), **dict.fromkeys(cleaned_feeds, "rows")
        )
        return _few_lines(
            input_counts_df.union(
                audit.stage_counts(
                    contacts_df, registrations_df, lots_df, policy, manager_count
                )
            )
        )

    def build_data_tables() -> list[DataFrame]:
        matched_df = buildings.join_building_rows(
            contacts_df, registrations_df, lots_df, violation_counts_df, policy
        )
        # Materialize once, since both reports and the rollup read this table.
        buildings_df = materialize(buildings.building_table(matched_df, policy))
        managers_df = rollup.roll_up(
            holdings.from_buildings(buildings_df), policy=policy
        )
        observation = Observation()
        scored_df = scoring.score(
            managers_df.observe(observation, count("*").alias("rows")), policy=policy
        )
        unscored_df = scored_df.select(*rollup.MANAGER_COLUMNS)
        ranking_tasks = [
            partial(rollup.rank_by_portfolio, unscored_df),
            partial(scoring.rank_by_score, scored_df),
        ]
        return [
            *run_concurrently(
                spark, [partial(build_run_log, observation.get["rows"]), *ranking_tasks]
            ),
            buildings_df,
        ]

    notes_df, data_tables = run_concurrently(spark, [build_notes, build_data_tables])
    tables = reports.build_report_tables(notes_df, *data_tables)
    return reports.replace_tables(
        tables, resolve_job_dir(spark, "reports", output_dir), output_format
    )


def manager_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "csv",
    output_format: str = "parquet",
) -> DataFrame:
    """Write the unscored and scored reports for a directory of feeds, and return the scored managers.

    Nothing is written unless all inputs are valid: a missing file raises `FileNotFoundError`, a corrupt file
    `UnreadableFileError`, a missing column `MissingColumnError`, and an empty join `KeyMismatchError`.
    """
    written_tables = _write_reports(
        spark, data_dir, output_dir, policy, input_format, output_format
    )
    return written_tables[reports.SCORED_MANAGERS].toDF(*reports.MANAGER_HEADERS)


def unscored_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write both reports as CSV from ingested Parquet feeds, and return the unscored ranking with report headers."""
    return _write_reports(spark, data_dir, output_dir, policy, "parquet", "csv")[
        reports.RANKED_MANAGERS
    ]


def scored_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write both reports as CSV from ingested Parquet feeds, and return the scored ranking with report headers."""
    return _write_reports(spark, data_dir, output_dir, policy, "parquet", "csv")[
        reports.SCORED_MANAGERS
    ]
