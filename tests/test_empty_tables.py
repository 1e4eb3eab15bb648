import pytest

from lotledger.__main__ import JOBS
from lotledger.plans import steps

# These jobs reject input in which no contact joins to a lot.
GUARDED_JOBS = {"manager_reports", "unscored_report", "scored_report", "building_table"}
FIXED_ROW_COUNTS = {
    "capped_ingest": 4,
    "data_notes": 12,
    "run_log": 8,
    "join_guard": 1,
    "feed_profile": 20,
    "unit_range_sweep": 9,
    "approx_key_overlap": 3,
    "housing_stock_totals": 1,
}
UNGUARDED_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ != steps.__name__ and name not in GUARDED_JOBS
]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", UNGUARDED_JOBS)
def test_jobs_run_on_empty_tables(started_jobs, name, tables):
    # Exclude max_length because the maximum over an empty input is null by definition.
    rows = started_jobs[name, tables].result().drop("max_length").collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(value is not None for row in rows for value in row)
