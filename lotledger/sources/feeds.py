"""Land feeds in the report job's input directory and read them back."""

import logging
import time
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from lotledger.layouts import FEEDS, Feed
from lotledger.operators.relational import create_literal_df, with_rank
from lotledger.sources.csv_files import read_csv, write_csv
from lotledger.sources.files import exists
from lotledger.workspace import run_concurrently

MAX_RETRIES = 8
RETRY_DELAY_SECONDS = 3.0
# Each file is hashed in a single task, so large feeds are landed as multiple files.
ROWS_PER_PARQUET_FILE = 250_000

T = TypeVar("T")
log = logging.getLogger(__name__)


def get_feed_file_name(feed: Feed, file_format: str) -> str:
    """Return the feed's file name in the input directory for the given format ('csv' or 'parquet')."""
    return {"csv": feed.file_name, "parquet": f"{feed.table}.parquet"}[file_format]


def read_feed(
    spark: SparkSession, folder: str, feed: Feed, file_format: str = "csv"
) -> DataFrame:
    """Read a raw feed. Return an empty DataFrame if an optional feed is missing."""
    path = f"{folder}/{get_feed_file_name(feed, file_format)}"
    if not feed.required and not exists(spark, path):
        return create_literal_df(spark, [], "row_no bigint")
    if file_format == "csv":
        return read_csv(spark, path)
    df = spark.read.parquet(path)
    position = struct("_metadata.file_name", "_metadata.row_index")
    return df if "row_no" in df.columns else df.withColumn("row_no", position)


def read_feeds(
    spark: SparkSession, folder: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Read the four raw feeds, keyed by table name. Raise `FileNotFoundError` listing any missing required feeds."""
    required = [
        get_feed_file_name(feed, file_format) for feed in FEEDS if feed.required
    ]
    missing = [name for name in required if not exists(spark, f"{folder}/{name}")]
    if missing:
        raise FileNotFoundError(f"{folder} lacks required inputs: {', '.join(missing)}")
    readers = {
        feed.table: partial(read_feed, spark, folder, feed, file_format)
        for feed in FEEDS
    }
    return dict(zip(readers, run_concurrently(spark, readers.values())))


def take_first_rows(source: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of a Parquet source by file path and row index.

    `DataFrame.limit` would shuffle the head of every partition into one task. This uses a filter
    instead, which runs in parallel, prunes later files and is deterministic.
    """
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    file_row_counts = (
        source.groupBy(file_path.alias("file")).count().orderBy("file").limit(limit + 1)
    )
    remaining = limit
    for path, row_count in file_row_counts.toLocalIterator():
        if row_count > remaining:
            return source.filter(file_path <= path).filter(
                (file_path < path) | (row_index < remaining)
            )
        remaining -= row_count
    return source


def with_retries(
    action: Callable[[], T],
    retries: int = MAX_RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> T:
    """Run `action`, retrying up to `retries` times on failure with a fixed delay."""
    for attempt in range(1, retries + 1):
        try:
            return action()
        except Exception as error:
            log.warning("Attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(pause_seconds)
    return action()


def _read_source_rows(
    spark: SparkSession, path: str, file_format: str, row_cap: int | None
) -> tuple[int, DataFrame]:
    """Return the source's total row count and its first `row_cap` rows. CSV row order is preserved in `row_no`."""
    if file_format == "parquet":
        source = spark.read.parquet(path)
        row_count = source.count()
        return row_count, (
            source
            if row_cap is None or row_count <= row_cap
            else take_first_rows(source, row_cap)
        )
    source = read_csv(spark, path)
    ranked = with_rank(source, ["row_no"], name="_place")
    if isinstance(source.schema["row_no"].dataType, StructType):
        ranked = ranked.withColumn("row_no", col("_place"))
    return ranked.count(), (
        ranked if row_cap is None else ranked.filter(col("_place") <= row_cap)
    ).drop("_place")


def land_feed(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    feed: Feed,
    row_cap: int | None,
    source_format: str = "parquet",
    file_format: str = "parquet",
) -> tuple[int, int]:
    """Overwrite the feed in `folder`, limited to `row_cap` rows if set. Return the source and landed row counts."""
    source_count, capped_df = _read_source_rows(
        spark,
        f"{source_dir}/{get_feed_file_name(feed, source_format)}",
        source_format,
        row_cap,
    )
    path = f"{folder}/{get_feed_file_name(feed, file_format)}"
    if file_format == "csv":
        write_csv(capped_df, path)
    else:
        capped_df.write.option("maxRecordsPerFile", ROWS_PER_PARQUET_FILE).parquet(
            path, mode="overwrite"
        )

    landed_count = read_feed(spark, folder, feed, file_format).count()
    if landed_count != (
        source_count if row_cap is None else min(source_count, row_cap)
    ):
        raise OSError(
            f"{path} holds {landed_count} rows of {source_count}, under a cap of {row_cap}"
        )
    if landed_count < source_count:
        log.warning(
            "The cap cut %s from %d to %d rows; reports on it are incomplete",
            path,
            source_count,
            landed_count,
        )
    return source_count, landed_count
