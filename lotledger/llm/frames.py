"""DataFrame helpers for handling arbitrary input column names and materializing large intermediate results."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotledger.workspace import materialize_as_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_own_{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_column = get_unused_column_name(df)
    with_struct = df.withColumn(temp_column, struct_column)
    return with_struct.withColumns(
        {
            name: col(temp_column)[name]
            for name in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes in the session of `df`, unless a size is already configured.

    A task holds several off-heap copies of a batch, and the default limit is 64 MB per batch.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back, letting Spark clean up the upstream shuffle files.

    By default Spark keeps them until garbage collection, so shuffle files from all steps would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
