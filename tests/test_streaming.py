"""Tests that streaming jobs produce the same final tables regardless of batching, row order or interruptions."""

import random
import shutil
import time
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.plans import sql, streams
from lotledger.streaming import intake, managers, runner, violations
from tests.support import (
    assert_matches_sql,
    normalize_rows,
    read_table_rows,
    write_table,
)

STREAMED_TABLES = {
    "stream_file_intake": ["feed_files"],
    "current_violations": ["violations"],
    "stream_clean_violations": ["violations"],
    "stream_weekly_violations": ["violations"],
    "stream_inspection_episodes": ["violations"],
    "stream_lot_alerts": ["violations"],
    "stream_manager_scores": ["violations"],
    "stream_portfolio_sizes": ["contact_updates"],
    "stream_violations_after_change": ["contact_updates", "violations"],
}


@contextmanager
def unreadable_rows(folder: Path):
    """Simulate corruption by temporarily zeroing the row groups of a folder's Parquet files, leaving footers intact."""
    original_contents = {
        path: path.read_bytes() for path in folder.rglob("part-*.parquet")
    }
    for path, content in original_contents.items():
        with pq.ParquetFile(path) as parquet_file:
            row_groups = [
                parquet_file.metadata.row_group(i)
                for i in range(parquet_file.num_row_groups)
            ]
            data_size = sum(
                group.column(n).total_compressed_size
                for group in row_groups
                for n in range(group.num_columns)
            )
        path.write_bytes(content[:4] + bytes(data_size) + content[4 + data_size :])
        path.with_name(f".{path.name}.crc").unlink()
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def inject_failure_after_write(monkeypatch) -> None:
    """Make streams fail after a micro-batch is written, so that Spark replays that batch on restart."""

    def for_each_batch(stream, handler, state_dir, every):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        runner.for_each_batch(stream, process_then_fail, state_dir, every)

    for module in (intake, managers, violations):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)


def test_late_inspection_merges_two_episodes(spark, tmp_path):
    def ingest_and_get_episodes(*inspection_dates: date) -> list[tuple]:
        rows = [
            {
                "violationid": day.month,
                "bbl": "1",
                "inspected_on": day,
                "received_at": datetime(2026, 1, 1),
            }
            for day in inspection_dates
        ]
        write_table(tmp_path, "violations", rows, str(inspection_dates[0]))
        return normalize_rows(
            streams.stream_inspection_episodes(
                spark, str(tmp_path), str(tmp_path / "state")
            ).drop("bbl")
        )

    first = date(2025, 1, 1)
    middle = date(2025, 1, 31)
    last = date(2025, 3, 2)
    assert ingest_and_get_episodes(first, last) == [
        (first, first, 1, 1),
        (last, last, 1, 1),
    ]
    assert ingest_and_get_episodes(middle) == [(first, last, 3, 2)]


def test_new_delivery_does_not_scan_previous_files_or_statuses(
    spark, dirty_dir, tmp_path
):
    data_dir = shutil.copytree(dirty_dir, tmp_path / "data")
    state_dir = tmp_path / "state"
    streams.stream_file_intake(spark, str(data_dir), str(state_dir))
    new_file = {
        **read_table_rows(dirty_dir, "feed_files")[0],
        "file_id": 10**9,
        "delivery_id": 10**9,
    }
    write_table(data_dir, "feed_files", [new_file], "later")
    with unreadable_rows(state_dir):
        result = streams.stream_file_intake(spark, str(data_dir), str(state_dir))
    assert_matches_sql(result, sql.statement("stream_file_intake"), data_dir)
