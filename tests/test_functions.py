"""Test column expressions on edge cases. The names, phone numbers and malformed keys are synthetic test data."""

import math
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotledger import Neighborhood, Policy
from lotledger.functions import keys, numbers, rules, text
from lotledger.operators.relational import create_literal_df

KEY_LIKE_TEXTS = st.lists(
    st.text("0019.-+ \n\x1cE５a\N{NO-BREAK SPACE}", max_size=14),
    min_size=100,
    max_size=100,
)


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            keys.strip_float_suffix,
            {
                "1.0": "1",
                "1.0.0": "1.0",
                "1.00": "1.00",
                "1.0\n": "1\n",
                "1.0\r": "1.0\r",
            },
        ),
        (
            keys.normalize_zip,
            {
                "10021.0": "10021",
                " 10021 ": "10021",
                "501": "00501",
                None: "00000",
                "NONE": "00000",
                " ": "00000",
                "10021-1234": "10021-1234",
                "10021.0 ": "10021.0",
                "-1": "-0001",
                "N/A": "00N/A",
                "10021\n": "10021",
            },
        ),
        (
            keys.lot_key,
            {
                "1012345678.0": "1012345678",
                " 1-01234-5678 ": "1012345678",
                "12345": "0000012345",
                None: None,
                "abc": None,
                "0": None,
                "1012345678.00": None,
                "1.012345678E9": None,
                "1.01234567E9": "1012345679",
                "01012345678": None,
                "１２": "00000000１２",
                "1012345678.0 \x1f": "1012345678",
            },
        ),
        (
            numbers.to_number,
            {
                "30": 30,
                "1e2": 100,
                "25.5": 25.5,
                " 40\t": 40,
                "+.5": 0.5,
                "5.": 5,
                "INF": math.inf,
                "-infinity": -math.inf,
                "1,200": None,
                "30d": None,
                "0x1p3": None,
                "NaN": None,
                "1e999": None,
                "": None,
                ".": None,
                None: None,
                "４０": None,
                "\N{NO-BREAK SPACE}40": None,
            },
        ),
        (rules.is_mixed_use, {"04": True, " 04 ": True, "4": False, None: False}),
        (
            text.clean_text,
            {None: "nan", " \t": "", "\N{EM SPACE}a  b\x1c": "a  b", "N/A": "N/A"},
        ),
        (
            text.name_key,
            {
                "Alder, Realty.": "alderrealty",
                "ÉMILE 7": "émile7",
                "e\N{COMBINING ACUTE ACCENT}": "e",
                "--": "--",
            },
        ),
        (
            text.phone_key,
            {
                "(212) 555-0101": "2125550101",
                "555-0101": None,
                "000-000-0000": None,
                "212-555-0101 x2": None,
            },
        ),
        (
            text.trigrams,
            {
                "ab": [],
                "aaaa": ["aaa"],
                "a𝒜\nb": ["a𝒜\n", "𝒜\nb"],
                "𝒜𝒜𝒜b": ["𝒜𝒜𝒜", "𝒜𝒜b"],
            },
        ),
        (
            keys.strict_key,
            {"2-00031/0007.00": "2000310007", "6000310007": None, "200031007": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "cases"),
)
def test_edge_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_builds_keys_from_parts(spark):
    cases = {
        ("1", "23", "4"): ("1000230004", "1000230004"),
        ("1.0", "23.0", "4.0"): ("1000230004", "1000230004"),
        ("MN", "23", "4"): ("0000230004", "1000230004"),
        ("bk", "23", "4"): ("0000230004", "3000230004"),
        ("1", "23.00", "00004"): ("1230000004", "1000230004"),
        ("1", None, "4"): ("0001000004", None),
        ("1", "123456", "4"): (None, None),
        (None, None, None): (None, None),
    }
    df = create_literal_df(spark, cases, "a string, b string, c string")
    actual = df.select(
        keys.lot_key(keys.concat_key_parts(*"abc")), keys.build_validated_key(*"abc")
    ).collect()
    assert actual == list(cases.values())


def test_whitespace_trimming_matches_python_strip(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if chr(code).isspace() or code < 0x3100
    ]
    padded = [f"{character}x{character}" for character in characters]
    assert evaluate_expression(spark, text.trim, padded) == [
        value.strip() for value in padded
    ]
    assert evaluate_expression(spark, text.normalize_name, padded) == [
        value.strip() for value in padded
    ]


def test_round_to_tenth_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, numbers.round_to_tenth, [40.25, 40.75, 39.96], "double"
    ) == [40.2, 40.8, 40.0]


def test_tier_bounds_are_inclusive(spark):
    assert evaluate_expression(spark, rules.tier_of, [75, 70, 50, 45], "int") == [
        "A",
        "B",
        "B",
        "C",
    ]


def test_zip_maps_to_first_matching_neighborhood(spark):
    policy = Policy(
        (Neighborhood("Park", ("1", "2")), Neighborhood("Hill", ("2", "3")))
    )
    actual = evaluate_expression(
        spark,
        lambda zipcode: rules.lookup_neighborhood(zipcode, policy),
        ["2", "3", "4"],
    )
    assert actual == ["Park", "Hill", None]
    assert policy.zips == ["1", "2", "3"]


@pytest.mark.parametrize(
    "settings", [{"neighborhoods": {}}, {"unit_min": 200}, {"violation_quantile": 75}]
)
def test_rejects_invalid_policies(settings):
    with pytest.raises(ValueError):
        Policy.from_dict(settings)


@given(KEY_LIKE_TEXTS)
def test_lot_key_returns_ten_digits_or_null_and_is_idempotent(spark, values):
    cleaned = evaluate_expression(spark, keys.lot_key, values)
    assert all(key is None or (len(key) == 10 and key.isdecimal()) for key in cleaned)
    assert evaluate_expression(spark, keys.lot_key, cleaned) == cleaned


@given(KEY_LIKE_TEXTS)
def test_padding_and_name_normalization_match_python(spark, values):
    assert evaluate_expression(
        spark, lambda value: keys.zero_pad(value, 5), values
    ) == [value.zfill(5) for value in values]
    assert evaluate_expression(spark, text.normalize_name, values) == [
        " ".join(value.split()) for value in values
    ]
