"""Helpers for building small inputs and for comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.plans import sql
from lotledger.schemas import SCHEMAS

SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}

# Make small inputs behave like large ones: disable auto-broadcast and partition coalescing, and split skewed joins.
MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(
    data_dir: Path, table: str, rows: list[dict], part_name: str = "part-0"
) -> None:
    """Write one Parquet part file to a table in `data_dir`. Columns missing from a row are null."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{part_name}.parquet")


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_query(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query on `data_dir` and return its rows. `$name` expands to the named library SQL statement."""
    with connect(data_dir) as connection:
        return connection.sql(sql.expand_references(query)).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}") + 0.0 if math.isfinite(value) else str(value)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple, Row)):
        return tuple(map(_normalize_value, value))
    return value


def normalize_rows(rows) -> list[tuple]:
    """Normalize rows so that comparisons ignore row order and small floating-point differences."""
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql.expand_references(query))
        assert actual_df.columns == expected.columns
        for (name, actual_type), expected_type in zip(
            actual_df.dtypes, map(str, expected.types)
        ):
            assert (
                expected_type.startswith("STRUCT")
                or actual_type == SQL_TYPES[expected_type]
            ), name
        assert normalize_rows(actual_df) == normalize_rows(expected.fetchall())


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    rows.collect()
    return plan_of(rows)
