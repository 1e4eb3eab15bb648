"""Tests against a small dataset with hand-calculated results. All names and phone numbers are synthetic.

Lots 1 to 3 are in ZIP 10021 with 50 units each, and lot 1 is mixed-use. Lot 4 is in ZIP 11209 with 30 units.
Ash manages lots 1 to 3 from 2021 to June 2022. Birch manages lot 1 from August 2022 to the end of 2023,
and lot 4 from 2021 with no end date. Cole owns lot 4. Lot 1 has three violations and lot 4 has one.
"""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lotledger.layouts import FEEDS
from lotledger.plans import history, markets, sql
from lotledger.workspace import materialize
from tests.support import normalize_rows, write_table

EAST_SIDE = "Upper East Side (Manhattan)"
BAY_RIDGE = "Bay Ridge (Brooklyn)"


def make_numbered_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [
        {"row_no": row_no, **dict(zip(column_names.split(), row))}
        for row_no, row in enumerate(rows, 1)
    ]


def key(lot: int) -> str:
    return f"100001000{lot}"


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("town")
    start_date = date(2021, 1, 1)
    ash_end_date = date(2022, 6, 30)
    tables = {
        "tax_lots": make_numbered_rows(
            "bbl zipcode unitsres landuse",
            *(
                (key(lot), "10021", "50", "04" if lot == 1 else "03")
                for lot in (1, 2, 3)
            ),
            (key(4), "11209", "30", "03"),
        ),
        "registrations": make_numbered_rows(
            "registration_id boro block lot registered_on expires_on",
            *(("a", "1", "1", lot, start_date, ash_end_date) for lot in "123"),
            ("b", "1", "1", "1", date(2022, 8, 1), date(2023, 12, 31)),
            ("c", "1", "1", "4", start_date, None),
        ),
        "contacts": make_numbered_rows(
            "registrationid contact_type agent_name phone",
            ("a", "Agent", "Ash", "555-0101"),
            ("b", "Agent", "Birch", None),
            ("c", "Agent", "Birch", None),
            ("c", "CorporateOwner", "Cole", None),
        ),
        "violations": make_numbered_rows(
            "violationid bbl inspected_on received_at",
            (1, key(1), ash_end_date, datetime(2022, 7, 1)),
            (2, key(1), date(2022, 7, 1), datetime(2022, 7, 2)),
            (3, key(1), date(2022, 8, 1), datetime(2023, 1, 1)),
            (4, key(4), date(2021, 5, 5), datetime(2021, 12, 31, 23, 59)),
        ),
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
    return str(folder)


def test_tier_summary(spark, town):
    """Violation rates are 1, 2 and 1, so only Birch reaches the 1.5 cutoff. Ash scores 45, Birch 50 and Cole 0."""
    assert normalize_rows(markets.tier_summary(spark, town)) == normalize_rows(
        [
            (EAST_SIDE, "B", 1, 1, 50.0, 50.0),
            (EAST_SIDE, "C", 1, 3, 150.0, 45.0),
            (EAST_SIDE, "ALL", 2, 3, 150.0, 47.5),
            (BAY_RIDGE, "B", 1, 1, 30.0, 50.0),
            (BAY_RIDGE, "C", 1, 1, 30.0, 0.0),
            (BAY_RIDGE, "ALL", 2, 1, 30.0, 25.0),
            ("ALL", "B", 1, 2, 80.0, 50.0),
            ("ALL", "C", 2, 4, 180.0, 22.5),
            ("ALL", "ALL", 3, 4, 180.0, 95 / 3),
        ]
    )


def test_registration_gaps(spark, town):
    gap_start = date(2022, 7, 1)
    as_of = date(2024, 1, 10)
    assert normalize_rows(
        history.registration_gaps(spark, town, as_of)
    ) == normalize_rows(
        [
            (key(1), gap_start, date(2022, 7, 31), 31, False),
            (key(1), date(2024, 1, 1), as_of, 10, True),
            *((key(lot), gap_start, as_of, 184 + 365 + 10, True) for lot in (2, 3)),
        ]
    )


def test_agent_turnover(spark, town):
    expected_change = key(1), date(2022, 8, 1), date(2021, 1, 1), ["birch"], ["ash"]
    assert history.agent_turnover(spark, town).collect() == [expected_change]


def test_violations_by_registration(spark, town):
    actual = history.violations_by_registration(spark, town).drop("bbl", "inspected_on")
    assert normalize_rows(actual) == [
        (1, 1, "a", 1),
        (2, None, None, 0),
        (3, 4, "b", 1),
        (4, 5, "c", 1),
    ]


def test_scores_by_year(spark, town):
    """The yearly cutoffs are 1, 1.375 and 1. At the end of 2022 the third violation has not been received yet."""
    yearly_scores = markets.manager_scores_by_year(
        spark, town, years=[2021, 2022, 2024]
    ).collect()
    assert sorted(
        (
            row.as_of.year,
            row.rank_no,
            row.manager,
            row.violation_total,
            row.priority_score,
            row.previous_tier,
        )
        for row in yearly_scores
    ) == [
        (2021, 1, "Ash", 0, 45, None),
        (2021, 2, "Birch", 1, 25, None),
        (2021, 3, "Cole", 1, 25, None),
        (2022, 1, "Birch", 3, 50, "C"),
        (2022, 2, "Cole", 1, 0, "C"),
        (2024, 1, "Birch", 1, 25, None),
        (2024, 2, "Cole", 1, 25, None),
    ]
