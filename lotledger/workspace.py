"""Intermediate results, stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return sc.getCheckpointDir()


def resolve_job_dir(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so downstream plans get accurate size statistics.

    A checkpoint, as used by `materialize`, inherits its source plan's size estimate. In a loop of
    self-joins that estimate is squared on every iteration, until planning takes longer than execution.
    """
    path = resolve_job_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_dirs[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the directories backing `tables`. Call this only once nothing will read them again.

    Each table must be the same DataFrame object that `materialize_as_table` returned.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_materialized_dirs.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
