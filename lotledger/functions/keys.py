"""Normalize and validate lot keys and ZIP codes. Both remain strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    left,
    length,
    lit,
    lpad,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    substr,
    substring,
    translate,
    upper,
    when,
)

from lotledger.functions.text import PLACEHOLDER_PATTERN, WHITESPACE_PATTERN, clean_text

# Number of digits in each part of a lot key (BBL): borough, block and lot.
KEY_PART_WIDTHS = (1, 5, 4)
KEY_WIDTH = sum(KEY_PART_WIDTHS)
ZIP_WIDTH = 5

# The letter codes of boroughs 1 to 5.
BOROUGH_CODES = ("MN", "BX", "BK", "QN", "SI")
VALID_KEY_PATTERN = r"\A[1-5][0-9]{9}\z"


def strip_float_suffix(text: Column | str) -> Column:
    """Remove the single trailing '.0' left by exporting a value as a float."""
    return regexp_replace(text, r"\.0(?=\n?\z)", "")


def _prepend_zeros(text: Column, width: int) -> Column:
    return concat(repeat(lit("0"), width - length(text)), text)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros after any leading sign. Unlike `lpad`, this never truncates."""
    signed_padded = concat(
        left(text, lit(1)), lpad(substr(text, lit(2)), width - 1, "0")
    )
    return (
        when(length(text) >= width, text)
        .when(text.rlike(r"\A[+-]"), signed_padded)
        .otherwise(lpad(text, width, "0"))
    )


def normalize_zip(raw: Column) -> Column:
    """Clean and zero-pad a ZIP to at least five characters. Missing values become '00000'; ZIP+4 is not truncated."""
    cleaned = regexp_replace(
        clean_text(strip_float_suffix(raw)), PLACEHOLDER_PATTERN, ""
    )
    return when(is_valid_zip(raw), raw).otherwise(zero_pad(cleaned, ZIP_WIDTH))


def is_valid_zip(zipcode: Column) -> Column:
    return zipcode.rlike(r"\A(?!00000)[0-9]{5}\z")


def lot_key(raw: Column | str) -> Column:
    """Normalize a raw value to a ten-digit lot key, or null if it has too many digits or only zeros.

    Non-digit characters are stripped rather than parsed, so dashes are harmless, but
    '.00' or an exponent adds digits.
    """
    # Fast path: most values are ten digits with an optional '.0', and a cast is far cheaper than the regex.
    prefix = substring(raw, 1, KEY_WIDTH)
    suffix = substr(raw, lit(KEY_WIDTH + 1))
    is_well_formed = suffix.isin("", ".0") & (
        prefix.try_cast("bigint") >= 10 ** (KEY_WIDTH - 1)
    )
    digits = regexp_replace(raw, rf"\.0{WHITESPACE_PATTERN}*+\z|\P{{Nd}}", "")
    padded = lpad(digits, KEY_WIDTH, "0")
    return when(is_well_formed, prefix).when(
        (length(digits) <= KEY_WIDTH) & (padded != "0" * KEY_WIDTH), padded
    )


def concat_key_parts(
    borough: Column | str, block: Column | str, lot: Column | str
) -> Column:
    """Zero-pad and concatenate borough, block and lot into a raw value for `lot_key`."""
    parts = (clean_text(strip_float_suffix(part)) for part in (borough, block, lot))
    return concat(*map(_prepend_zeros, parts, KEY_PART_WIDTHS))


def extract_block_key(key: Column | str) -> Column:
    """Return the borough and block prefix of a lot key."""
    return substring(key, 1, sum(KEY_PART_WIDTHS[:2]))


def _strip_zero_fraction(raw: Column | str) -> Column:
    return regexp_replace(clean_text(raw), r"\.0+\z", "")


def build_validated_key(
    borough: Column | str, block: Column | str, lot: Column | str
) -> Column:
    """Build a lot key from numeric parts, accepting borough letter codes. Return null if any part is out of range."""

    def parse_part(raw: Column | str, pattern: str, width: int) -> Column:
        value = regexp_extract(_strip_zero_fraction(raw), rf"\A0*({pattern})\z", 1)
        return lpad(nullif(value, lit("")), width, "0")

    borough_code = regexp_extract(_strip_zero_fraction(borough), r"\A[A-Za-z]{2}\z", 0)
    borough_number = nullifzero(
        array_position(lit(list(BOROUGH_CODES)), upper(borough_code))
    )
    return concat(
        coalesce(parse_part(borough, "[1-5]", 1), borough_number.cast("string")),
        parse_part(block, "[1-9][0-9]{0,4}", 5),
        parse_part(lot, "[1-9][0-9]{0,3}", 4),
    )


def strict_key(raw: Column | str) -> Column:
    """Parse a lot key from a single column. Return null unless it is ten ASCII digits with a valid borough."""
    return regexp_substr(
        translate(_strip_zero_fraction(raw), "-/", ""), lit(VALID_KEY_PATTERN)
    )
