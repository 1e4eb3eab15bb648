import random

import pytest

from lotledger import layouts
from lotledger.operators import conform
from lotledger.operators.deliveries import Deliveries
from lotledger.operators.relational import create_literal_df
from lotledger.plans import ranking
from lotledger.schemas import SCHEMAS


@pytest.fixture
def one_row(spark):
    def build(headers: str, *values: str | None):
        schema = ", ".join(f"c{index} string" for index in range(len(values)))
        return create_literal_df(spark, [values], schema).toDF(*headers.split(","))

    return build


@pytest.mark.parametrize(
    "role",
    {role for feed in layouts.FEEDS for role in feed.roles},
    ids=lambda role: role.name,
)
def test_first_alias_takes_precedence_regardless_of_column_order(role):
    for start, alias in enumerate(role.aliases):
        assert role.resolve(["res units name", *reversed(role.aliases[start:])]) == [
            alias
        ]


def test_keyword_match_selects_leftmost_header():
    assert layouts.UNITS.resolve(["units", "reserved_units", "units (res)"]) == [
        "reserved_units"
    ]
    assert layouts.AGENT.resolve(["id", "company", "first name"]) == ["company"]
    assert layouts.AGENT.resolve(["id", "who"]) == []


def test_duplicate_headers_get_unique_names():
    assert layouts.deduplicate_headers([" Zip ", "ZIP", "zip_", "", "Land Use"]) == [
        "zip",
        "zip__",
        "zip_",
        "_",
        "land use",
    ]


def test_prepare_lots_handles_irregular_headers_and_missing_optional_columns(one_row):
    raw_df = one_row(
        " Boro_Block_Lot ,ZIP,zip,Res. `Units`", "1-00001-0002", "501", "99999", "40.5"
    )
    assert conform.prepare_lots(raw_df).first().asDict() == {
        "bbl": "1000010002",
        "zipcode": "00501",
        "zip_": "99999",
        "unitsres": 40.5,
        "yearbuilt": None,
        "landuse": None,
    }


def test_parquet_feeds_support_column_aliases(spark, one_row, tmp_path):
    one_row("Boro,Block,Lot,ZIP,units_res", "1", "2", "3", "501", "40").selectExpr(
        "7L AS row_no", "*"
    ).write.parquet(str(tmp_path / "tax_lots.parquet"))
    assert ranking.prepare_lots(spark, str(tmp_path)).collect() == [
        (7, "1000020003", "00501", 40, None, None)
    ]


def test_key_parts_take_precedence_over_key_column_even_with_null_part(one_row):
    all_parts_df = one_row(
        "registration_id,bbl,borough,boro,block,lot",
        " 7",
        "3000010001",
        "4",
        "2",
        None,
        "7",
    )
    assert conform.prepare_registrations(all_parts_df).select(
        "registrationid", "bbl"
    ).first() == (" 7", "0002000007")
    two_parts_df = one_row("registrationid,bbl,boro,block", "7", "3000010001", "2", "1")
    assert conform.prepare_registrations(two_parts_df).first().bbl == "3000010001"


def test_prepare_contacts_preserves_extra_columns_and_is_idempotent(one_row):
    prepared_df = conform.prepare_contacts(
        one_row("Registration_ID,Owner of Record,a.b", None, None, " kept ")
    )
    assert prepared_df.first().asDict() == {
        "registrationid": None,
        "managing_agent": "nan",
        "a.b": " kept ",
        "mailing_address": "",
        "phone": "",
    }
    assert conform.prepare_contacts(prepared_df).collect() == prepared_df.collect()


def test_prepare_violations_accepts_key_parts_and_returns_empty_without_key(one_row):
    assert (
        conform.prepare_violations(one_row("Borough,Block,Lot", "1", "2", "3"))
        .first()
        .bbl
        == "1000020003"
    )
    assert conform.prepare_violations(one_row("site", "1000020003")).isEmpty()


@pytest.mark.parametrize(
    ("prepare", "headers", "missing"),
    [
        (conform.prepare_lots, "boro,block,zip,unitsres", "'bbl'"),
        (conform.prepare_lots, "bbl,units", "'zipcode', 'unitsres'"),
        (conform.prepare_registrations, "id,lot", "'registrationid', 'bbl'"),
        (conform.prepare_contacts, "id,who", "'registrationid', 'managing_agent'"),
    ],
)
def test_error_lists_all_missing_columns(one_row, prepare, headers, missing):
    with pytest.raises(
        conform.MissingColumnError, match=rf"no column for \[{missing}\]"
    ):
        prepare(one_row(headers, *headers.split(",")))


@pytest.mark.parametrize("feed", layouts.FEEDS, ids=lambda feed: feed.table)
def test_header_resolution_matches_for_archived_and_on_disk_files(spark, feed):
    rng = random.Random(0)
    known_headers = {
        part
        for role in (*feed.roles, layouts.LOT_KEY_PARTS)
        for parts in role.choices
        for part in parts
    }
    pool = [
        *sorted(known_headers),
        "res_units",
        "total units (res)",
        "units",
        "co_owner",
        "nickname",
        "other",
    ]
    headers = [
        [
            rng.choice([name, name.upper(), f" {name} "])
            for name in rng.choices(pool, k=rng.randint(1, 16))
        ]
        for _ in range(300)
    ]
    files = [
        (file_id, file_id, feed.file_name, None, ",".join(names))
        for file_id, names in enumerate(headers)
    ]
    archive = Deliveries(create_literal_df(spark, files, SCHEMAS["feed_files"]))
    assert set(archive.role_headers().collect()) == {
        (
            file_id,
            role.name,
            "+".join(conform.resolve_headers(role, layouts.deduplicate_headers(names)))
            or None,
        )
        for file_id, names in enumerate(headers)
        for role in feed.roles
    }
