"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.schemas import SCHEMAS

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (file or directory) with its stored schema, so that a missing column is an error."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read `<name>.parquet` as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
