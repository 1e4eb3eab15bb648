"""Free-text normalization: whitespace, placeholders, names and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    try_divide,
    upper,
)

# Unicode whitespace plus the separators U+001C to U+001F, as characters and as a regex class.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# String representation of a missing value.
MISSING_TEXT = "nan"

# Case-insensitive placeholders for missing values. The report uses the short list; the analyses use the long one.
PLACEHOLDER_PATTERN = r"(?i)\A(?:nan|none)?\z"
BLANK_PATTERN = r"(?i)\A(?:nan|none|n/a|null)?\z"


def trim(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace. Spark's built-in `trim` removes only U+0020."""
    return btrim(text, lit(WHITESPACE_CHARS))


def clean_text(text: Column | str) -> Column:
    """Trim text and replace null with `MISSING_TEXT`."""
    return coalesce(trim(text), lit(MISSING_TEXT))


def normalize_name(text: Column | str) -> Column:
    """Trim and collapse each run of whitespace to a single space, preserving case and accents."""
    return F.trim(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a class or status code. Return null if the result is empty."""
    return nullif(upper(trim(text)), lit(""))


def normalize_contact_role(contact_type: Column | str) -> Column:
    return lower(trim(contact_type))


def is_placeholder(trimmed: Column | str) -> Column:
    return rlike(trimmed, lit(PLACEHOLDER_PATTERN))


def is_blank(trimmed: Column | str) -> Column:
    """Check whether trimmed text is null, empty or a missing-value placeholder."""
    return coalesce(rlike(trimmed, lit(BLANK_PATTERN)), lit(True))


def name_key(name: Column | str) -> Column:
    """Build a match key from a name's lowercased letters and digits, falling back to the name if it has none."""
    alphanumeric = regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")
    return coalesce(nullif(alphanumeric, lit("")), name)


def build_address_key(address: Column | str) -> Column:
    """Normalize an address's whitespace and case. Return null if it is blank."""
    return nullif(
        regexp_replace(lower(normalize_name(address)), BLANK_PATTERN, ""), lit("")
    )


def phone_key(phone: Column | str) -> Column:
    """Extract the digits of a phone number. Return null unless there are exactly ten and they are not all zeros."""
    return regexp_substr(
        regexp_replace(phone, "[^0-9]+", ""), lit(r"\A(?!0{10})[0-9]{10}\z")
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string, by code point."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute intersection over union for two deduplicated arrays. Return null if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return try_divide(
        intersection_size, array_size(left) + array_size(right) - intersection_size
    )
