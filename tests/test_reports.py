"""End-to-end tests for the report job. All managers, addresses and phone numbers are synthetic."""

import hashlib
import json
import re
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from lotledger import layouts
from lotledger.__main__ import main
from lotledger.operators.audit import KeyMismatchError
from lotledger.operators.conform import MissingColumnError
from lotledger.plans import ranking, reports
from lotledger.sources import feeds
from lotledger.sources import reports as report_files
from lotledger.sources.csv_files import UnreadableFileError
from lotledger.sources.reports import MANAGER_HEADERS
from tests.support import normalize_rows, plan_of, get_sample_dir, read_table_rows

LOTS_CSV = """ BBL ,ZipCode,UnitsRes,YearBuilt,LandUse
1000010001.0,10021,60,1920,04
1-00001-0002,10021.0,60,1925,03
1000010003,10021,60,,03
1000010004,10028,60,1930,03
3000020001,11209,60,1940,02
3000020002,11209,25,1950,4
3000020003,11209,120,1955,03
4000030001,11375,40,1960,04
4000030002,11375,40,1961,03
4000030003,11375,40,1962,03
4000030004,11374,41,1963,
1000040001,10075,30,1970,03
1000040002,10075,30,1971,03
1000040003,10075,30,1972,03
1000050001,10021,24,1980,03
1000050002,10021,121,1981,03
1000050003,10021-1234,50,1982,03
1000050004,10021,30d,1983,03
0,10021,50,1984,03
1000050005.00000000,10021,50,1985,03
"""
_BBL_COMPONENTS = "1,1,1 1,1,2 1.0,1.0,3.0 1,1,4 3,2,1 3,2,2 3,2,3 4,3,1 4,3,2 4,3,3 4,3,4 1,4,1 1,4,2 1,4,3".split()
_BBL_COMPONENTS += "1,5,1 1,5,2 1,5,3 1,5,4 0,0,0 1,5,5".split()
REGISTRATIONS_CSV = "registration_id,boro,block,lot\n" + "".join(
    f"{n},{components}\n" for n, components in enumerate(_BBL_COMPONENTS, 1)
)
CONTACTS_CSV = """RegistrationID,Agent_Name,Address,Phone
1,Alpha Mgmt,,555-0101
2,Alpha Mgmt,9 Park Ave,555-0102
3,Alpha Mgmt,1 Park Ave,
4,Alpha Mgmt,,
5,Alpha Mgmt,,
6,Beta LLC,NONE,
7,Beta LLC,2 Shore Rd,N/A
7,Beta LLC,3 Shore Rd,
8,"Gamma, Inc",4 Hill Blvd,555-0108
9,"Gamma, Inc",,
10,"Gamma, Inc",,
11,"Gamma, Inc",,
12,Delta Co,,
13,Delta  Co,,
14,Delta Co,,
6,,,
""" + "".join(
    f"{registration_id},Omega,,\n" for registration_id in (15, 16, 17, 18, 19, 20, 99)
)
VIOLATIONS_CSV = """violationid,bbl
1,1000010001
2,3000020003
3,4000030001
4,4000030001
5,4000030001.0
6,4000030002
7,4000030004
8,
9,5999990001
"""


def write_feeds(folder: Path, **overrides: str | None) -> str:
    folder.mkdir()
    csv_by_table = {
        "contacts": CONTACTS_CSV,
        "registrations": REGISTRATIONS_CSV,
        "tax_lots": LOTS_CSV,
        "violations": VIOLATIONS_CSV,
        **overrides,
    }
    for feed in layouts.FEEDS:
        if csv_by_table[feed.table] is not None:
            (folder / feed.file_name).write_text(csv_by_table[feed.table])
    return str(folder)


def read_report(folder: Path, table: str) -> pd.DataFrame:
    """Read a report table's Parquet files in filename order, as a downstream reader would."""
    return pd.concat(
        map(pd.read_parquet, sorted((folder / table).glob("*.parquet"))),
        ignore_index=True,
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("reports")
    reports.manager_reports(spark, write_feeds(folder / "in"), str(folder / "out"))
    return folder / "out"


def test_unscored_report_ranks_by_portfolio_size(written):
    report = read_report(written, "unscored/Ranked_Managers")
    assert list(report.columns) == [*list(MANAGER_HEADERS.values())[:14], "Rank"]
    assert (
        report["Neighborhood"][0] == "Bay Ridge (Brooklyn), Upper East Side (Manhattan)"
    )
    assert report.drop(columns=["Neighborhood", "Notes"]).values.tolist() == [
        [
            "Alpha Mgmt",
            "9 Park Ave",
            "555-0101",
            "10021, 10028, 11209",
            5,
            300,
            60,
            1,
            1,
            True,
            True,
            True,
            1,
        ],
        [
            "Gamma, Inc",
            "4 Hill Blvd",
            "555-0108",
            "11374, 11375",
            4,
            161,
            40.2,
            5,
            1,
            True,
            False,
            True,
            2,
        ],
        ["Delta Co", "", "", "10075", 3, 90, 30, 0, 0, False, False, False, 3],
        [
            "Beta LLC",
            "2 Shore Rd",
            "",
            "11209",
            2,
            265,
            88.3,
            2,
            0,
            False,
            False,
            False,
            4,
        ],
        ["nan", "", "", "11209", 1, 25, 25, 0, 0, False, False, False, 5],
    ]


def test_scored_report_ranks_by_score(written):
    report = read_report(written, "scored/Ranked_Managers_Scored")
    assert list(report.columns) == list(MANAGER_HEADERS.values())
    assert report.iloc[:, [0, *range(14, 20)]].values.tolist() == [
        ["Alpha Mgmt", 0, 25, 20, 75, "A", 1],
        ["Gamma, Inc", 25, 25, 20, 70, "B", 2],
        ["Beta LLC", 25, 15, 0, 40, "C", 3],
        ["Delta Co", 0, 0, 0, 0, "C", 4],
        ["nan", 0, 0, 0, 0, "C", 5],
    ]


@pytest.mark.parametrize("report", ["unscored", "scored"])
def test_each_report_includes_run_log_and_data_notes(written, report):
    assert read_report(written, f"{report}/Run_Log").set_index("Metric")[
        "Value"
    ].to_dict() == {
        "contacts_rows": 23,
        "registrations_rows": 20,
        "pluto_rows": 20,
        "violations_rows": 9,
        "merged_contacts_regs_rows": 23,
        "merged_all_rows": 20,
        "filtered_rows": 16,
        "managers_rows": 5,
    }
    notes = read_report(written, f"{report}/Data_Notes").set_index("Key")["Value"]
    assert list(notes.index) == [
        "Inputs",
        "Neighborhood ZIPs",
        "Units Filter",
        "Join Method",
        "BBL Canonicalization",
        "Density Flag",
        "Mixed-use Flag",
        "Compliance Risk",
        *(f"sha256:{name}" for name in layouts.FILE_NAMES),
    ]
    assert notes["sha256:pluto.csv"] == hashlib.sha256(LOTS_CSV.encode()).hexdigest()


def test_both_reports_contain_same_buildings(written):
    unscored = read_report(written, "unscored/Raw_Buildings")
    scored = read_report(written, "scored/Raw_Buildings_Scored")
    assert len(unscored) == 16 and normalize_rows(
        unscored.values.tolist()
    ) == normalize_rows(scored.values.tolist())
    assert list(unscored.columns) == [
        "registrationid",
        "managing_agent",
        "mailing_address",
        "phone",
        "bbl",
        "zipcode",
        "unitsres",
        "yearbuilt",
        "landuse",
        "neighborhood",
        "violation_count",
        "mixed_use_flag",
        "_zip_buildings_for_manager",
        "density_flag",
        "managing_agent_norm",
    ]


def test_building_table_is_materialized_before_reports_are_written(
    spark, tmp_path, monkeypatch
):
    plans = []
    replace_tables = report_files.replace_tables

    def spy_replace_tables(tables, *args):
        plans.extend(map(plan_of, tables.values()))
        return replace_tables(tables, *args)

    monkeypatch.setattr(report_files, "replace_tables", spy_replace_tables)
    reports.manager_reports(spark, write_feeds(tmp_path / "in"), str(tmp_path))
    assert len(plans) == 8 and not any("Exchange" in plan for plan in plans)


def test_run_log_scans_each_required_feed_once_without_distinct(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_few_lines = reports._few_lines
    monkeypatch.setattr(
        reports,
        "_few_lines",
        lambda df: captured_dfs.append(df) or original_few_lines(df),
    )
    reports.manager_reports(
        spark, write_feeds(tmp_path / "in", violations=None), str(tmp_path)
    )
    (plan,) = (
        plan_of(df).partition("Initial Plan")[0]
        for df in captured_dfs
        if "metric" in df.columns
    )
    assert plan.count("Scan ExistingRDD") == 3 and "distinct" not in plan
    assert not re.search(
        r"Join .*registrationid", plan
    ), "contacts of a hot id must be counted before any shuffle"
    assert read_report(tmp_path, "scored/Run_Log")["Value"].tolist() == [
        23,
        20,
        20,
        0,
        23,
        20,
        16,
        5,
    ]


def test_run_log_reports_zeros_for_empty_market_and_warns_at_row_cap(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        layouts, "FEEDS", [replace(feed, row_cap=23) for feed in layouts.FEEDS]
    )
    input_dir = write_feeds(
        tmp_path / "in",
        tax_lots="bbl,zip,unitsres\n1000010001,99999,60\n",
        violations="bbl\n",
    )
    reports.manager_reports(spark, input_dir, str(tmp_path))
    assert read_report(tmp_path, "scored/Run_Log")["Value"].tolist() == [
        23,
        20,
        1,
        0,
        23,
        1,
        0,
        0,
    ]
    assert (
        caplog.text.count("landing cap") == 1
        and "contacts has exactly the 23 rows" in caplog.text
    )


@pytest.mark.parametrize(
    "violations",
    [None, "violationid,bbl\n", "id,site\n1,1000010001\n"],
    ids=["absent", "bare", "keyless"],
)
def test_violations_are_optional(spark, tmp_path, violations):
    scored = reports.manager_reports(
        spark, write_feeds(tmp_path / "in", violations=violations), str(tmp_path)
    )
    assert scored.orderBy("rank_no").select(
        "manager", "violation_total", "priority_score", "tier"
    ).take(3) == [
        ("Alpha Mgmt", 0, 75, "A"),
        ("Gamma, Inc", 0, 45, "C"),
        ("Beta LLC", 0, 15, "C"),
    ]
    if violations is None:
        assert ["violations_rows", 0] in read_report(
            tmp_path, "scored/Run_Log"
        ).values.tolist()
        assert (
            read_report(tmp_path, "scored/Data_Notes")["Value"].iloc[-1]
            == "MISSING (optional)"
        )


@pytest.mark.parametrize(
    ("changed", "error", "message"),
    [
        (
            {"contacts": None, "tax_lots": None},
            FileNotFoundError,
            "hpd_contacts.csv, pluto.csv",
        ),
        ({"violations": 'bbl\n"1'}, UnreadableFileError, "hpd_violations.csv"),
        (
            {"tax_lots": LOTS_CSV.replace("ZipCode", "Area")},
            MissingColumnError,
            "pluto.csv.*zipcode",
        ),
        (
            {
                "registrations": "registrationid,boro,block,lot\n"
                + "1,MN,1,1\n2,MN,1,2\n" * 3
            },
            KeyMismatchError,
            r"\['0000010001', '0000010002', '0000010001', '0000010002', '0000010001'\].*'3000020001'\]",
        ),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, changed, error, message
):
    with pytest.raises(error, match=message):
        reports.manager_reports(
            spark, write_feeds(tmp_path / "in", **changed), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_report_joins_null_ids_keeps_conflicting_columns_and_overwrites_on_rerun(
    spark, tmp_path
):
    contacts = (
        "registrationid,name,bbl,Manager,a.b,Pool,first_phone\n,Zeta,x,y,z,yes,1\n"
    )
    registrations = "registrationid,bbl\nN/A,1000010001\n"
    input_dir = write_feeds(
        tmp_path / "first", contacts=contacts, registrations=registrations
    )
    assert reports.manager_reports(spark, input_dir, str(tmp_path)).first()[:3] == (
        "Zeta",
        "",
        "",
    )
    building = read_report(tmp_path, "unscored/Raw_Buildings").iloc[0]
    assert building[["bbl", "contact_bbl", "contact_manager", "a.b"]].tolist() == [
        "1000010001",
        "x",
        "y",
        "z",
    ]

    out_of_market_dir = write_feeds(
        tmp_path / "second", tax_lots="bbl,zip,unitsres\n1000010001,99999,60\n"
    )
    assert reports.manager_reports(spark, out_of_market_dir, str(tmp_path)).isEmpty()
    assert read_report(tmp_path, "unscored/Ranked_Managers").empty
    assert read_report(tmp_path, "unscored/Raw_Buildings").empty


def test_cli_accepts_policy_and_writes_csv(spark, tmp_path, capsys):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        json.dumps(
            {"neighborhoods": {"Shore": ["11209"]}, "unit_min": 60, "tier_b_score": 25}
        )
    )
    dir_args = [
        "--data-dir",
        write_feeds(tmp_path / "in"),
        "--output-dir",
        str(tmp_path),
    ]
    main(
        [
            "manager_reports",
            *dir_args,
            "--policy",
            str(policy_path),
            "--output-format",
            "csv",
        ]
    )

    report = pd.concat(
        map(
            pd.read_csv,
            sorted((tmp_path / "scored/Ranked_Managers_Scored").glob("*.csv")),
        )
    )
    assert report.iloc[:, [0, 3, 17, 18]].values.tolist() == [
        ["Beta LLC", "Shore", 25, "B"],
        ["Alpha Mgmt", "Shore", 15, "C"],
    ]
    assert "manager_reports: 2 rows" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run_log", *dir_args, "--every", "1 minute"])


def test_building_table_validates_join_keys(spark, empty_dir):
    with pytest.raises(KeyMismatchError):
        ranking.building_table(spark, empty_dir)


def test_data_notes_include_parquet_input_checksum(spark):
    input_dir = get_sample_dir("sf0.001")
    digest = hashlib.sha256(
        (Path(input_dir) / "contacts.parquet").read_bytes()
    ).hexdigest()
    assert (
        dict(reports.data_notes(spark, input_dir).collect())["sha256:contacts.parquet"]
        == digest
    )


def test_capped_ingest_keeps_first_rows_and_overwrites_previous_output(
    spark, dirty_dir, tmp_path
):
    reports.capped_ingest(spark, dirty_dir, str(tmp_path / "new"))
    row_caps = {"contacts": 150, "registrations": 80, "tax_lots": 90, "violations": 0}
    capped_feeds = [
        replace(feed, row_cap=row_caps[feed.table]) for feed in layouts.FEEDS
    ]
    summary = reports.capped_ingest(
        spark, dirty_dir, str(tmp_path / "new"), sources=capped_feeds
    )

    assert summary.select("landed_rows", "truncated").collect() == [
        (150, True),
        (80, True),
        (90, False),
        (0, True),
    ]
    for table, cap in row_caps.items():
        assert normalize_rows(
            read_table_rows(tmp_path / "new", table)
        ) == normalize_rows(read_table_rows(dirty_dir, table)[:cap])


def test_large_file_is_ingested_as_ordered_part_files_hashed_individually(
    spark, tmp_path
):
    row_count = 600_000
    landing_dir = tmp_path / "landed"
    pd.DataFrame({"id": range(row_count)}).to_parquet(tmp_path / "contacts.parquet")
    reports.capped_ingest(
        spark, str(tmp_path), str(landing_dir), sources=[layouts.CONTACTS]
    )

    part_files = sorted((landing_dir / "contacts.parquet").glob("part-*"))
    ids_per_file = [pd.read_parquet(path).id for path in part_files]
    assert max(map(len, ids_per_file)) < row_count / 2 and pd.concat(
        ids_per_file
    ).tolist() == list(range(row_count))
    digests = "".join(
        hashlib.sha256(path.read_bytes()).hexdigest() for path in part_files
    )
    notes = dict(reports.data_notes(spark, str(landing_dir)).collect())
    assert (
        notes["sha256:contacts.parquet"] == hashlib.sha256(digests.encode()).hexdigest()
    )


def test_csv_ingest_preserves_order_and_warns_on_truncation(spark, tmp_path, caplog):
    input_dir = write_feeds(tmp_path / "in")
    capped_feeds = [replace(layouts.CONTACTS, row_cap=3)]
    reports.capped_ingest(
        spark,
        input_dir,
        str(tmp_path / "cut"),
        sources=capped_feeds,
        input_format="csv",
    )
    assert [
        row["registrationid"] for row in read_table_rows(tmp_path / "cut", "contacts")
    ] == ["1", "2", "3"]
    assert "from 23 to 3 rows" in caplog.text

    summary = reports.capped_ingest(
        spark,
        input_dir,
        str(tmp_path),
        sources=capped_feeds,
        input_format="csv",
        uncapped=True,
    )
    assert summary.collect() == [("contacts", None, 23, 23, False)]
    assert [row["row_no"] for row in read_table_rows(tmp_path, "contacts")] == list(
        range(1, 24)
    )


def test_individual_stages_read_same_csv_inputs_as_report(spark, written):
    input_dir = str(written.parent / "in")
    report_rows = read_report(written, "scored/Ranked_Managers_Scored").values.tolist()
    assert normalize_rows(
        ranking.manager_scores(spark, input_dir, input_format="csv")
    ) == normalize_rows(report_rows)
    assert ranking.prepare_lots(spark, input_dir, "csv").count() == 18


def test_ingest_refuses_to_overwrite_source_files(spark, tmp_path):
    with pytest.raises(ValueError, match="sources themselves"):
        reports.capped_ingest(spark, str(tmp_path), f"file:{tmp_path}/")


def test_csv_ingest_output_is_readable_as_report_input(spark, dirty_dir, tmp_path):
    summary = reports.capped_ingest(spark, dirty_dir, str(tmp_path), "csv").collect()
    feed_dfs = feeds.read_feeds(spark, str(tmp_path))
    assert [row.source_rows for row in summary] == [
        df.count() for df in feed_dfs.values()
    ]


@pytest.mark.parametrize(("failures", "succeeds"), [(0, True), (8, True), (9, False)])
def test_failed_ingest_is_retried_up_to_eight_times(failures, succeeds):
    attempts = []

    def flaky_ingest() -> str:
        attempts.append(None)
        if len(attempts) <= failures:
            raise OSError("source unreachable")
        return "landed"

    if succeeds:
        assert feeds.with_retries(flaky_ingest, pause_seconds=0) == "landed"
    else:
        with pytest.raises(OSError):
            feeds.with_retries(flaky_ingest, pause_seconds=0)
    assert len(attempts) == min(failures + 1, 9)
