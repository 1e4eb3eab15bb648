"""Parse and standardize mailing addresses."""

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from lotledger.functions.text import is_blank, name_key, normalize_name
from lotledger.operators.relational import join_on, keep_latest
from lotledger.workspace import materialize

# Standard USPS abbreviations.
STREET_TYPES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "CRESCENT": "CRES",
    "DRIVE": "DR",
    "EXPRESSWAY": "EXPY",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TURNPIKE": "TPKE",
}
DIRECTIONS = {"NORTH": "N", "EAST": "E", "SOUTH": "S", "WEST": "W"}
UNIT_TYPES = {
    "APARTMENT": "APT",
    "FLOOR": "FL",
    "PENTHOUSE": "PH",
    "ROOM": "RM",
    "SUITE": "STE",
    "UNIT": "UNIT",
    "#": "#",
}

# City names that are recognized even without a preceding comma or a trailing ZIP code.
CITIES = ("NEW YORK", "MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")

_UNIT_WORDS, _STREET_WORDS = (
    "|".join(chain(*names.items())) for names in (UNIT_TYPES, STREET_TYPES)
)
_UNIT = r"\A(?:(.*) )?(#|\p{L}{2,}+) ?([0-9][\w-]*+|\b[A-Z][0-9]*+)\z"
_STREET = (
    r"\A(?:([0-9]++(?:-[0-9]++)?(?:[A-Z]\b| 1/2)?) ?|(?=PO BOX \S+\z))(.*\p{L}.*)\z"
)
# Patterns for unit and PO box variants, mapped to their canonical form.
_REWRITES = {
    rf"\b({_UNIT_WORDS}) # ?": "$1 ",
    r"\b([0-9]+)(?:ST|ND|RD|TH) (?:FLOOR|FLR|FL)\b": "FL $1",
    r"\A(?:P ?O|POST OFFICE) BOX (?:# ?)?": "PO BOX ",
}

_ZIP = r"[0-9]{5}(?:-[0-9]{4})?"
_CITY = "|".join(CITIES)
_GENERIC_LOCALITY = rf"[,\r\n] *+(?!(?:{_UNIT_WORDS})\b)(?:(?:\p{{L}}[\p{{L}} .'-]{{0,40}}?[, ]+)?[A-Z]{{2}}[., ]+)?{_ZIP}"
_KNOWN_LOCALITY = rf"[,\s] ?(?:{_CITY})(?:[, ]+(?:N\.?Y\.?|NEW YORK))?(?:[, ]+{_ZIP})?"
# Matches city, state and ZIP at the end of a line. A known city directly after a house number is a street name.
_CITY_STATE_ZIP_PATTERN = rf"(?i)(?:{_GENERIC_LOCALITY}|(?<!\A[0-9]{{1,6}}){_KNOWN_LOCALITY})(?= *+(?:[;\r\n]|\z))"
# Extra words after the street type, or an embedded ZIP code, indicate an incomplete parse.
_UNPARSED_TEXT_PATTERN = rf"\S (?:{_STREET_WORDS}) \S+ \S|(?<!BOX) {_ZIP}\b"


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _normalize_unit_type(word: Column) -> Column:
    """Return the standard abbreviation for a full or abbreviated unit type, tolerating typos in 'suite'."""
    exact_match = _lookup(
        {**UNIT_TYPES, **{abbr: abbr for abbr in UNIT_TYPES.values()}}, word
    )
    is_suite_typo = (levenshtein(word, lit("SUITE")) <= 2) & (word != "STATE")
    return coalesce(exact_match, when(is_suite_typo, UNIT_TYPES["SUITE"]))


def _abbreviate_street(street: Column) -> Column:
    """Abbreviate a trailing street type and a leading direction, unless the word is the street name itself."""
    words = split(street, " ")
    word_count = array_size(words)

    def abbreviate_word(word: Column, index: Column) -> Column:
        abbr = when(
            (index == word_count - 1) & (word_count > 1), _lookup(STREET_TYPES, word)
        )
        return coalesce(
            abbr.when((index == 0) & (word_count > 2), _lookup(DIRECTIONS, word)), word
        )

    return array_join(transform(words, abbreviate_word), " ")


def _parse_segments(address: Column) -> Column:
    """Split an address on commas, semicolons and line breaks, and parse each segment independently."""

    def normalize_segment(raw_segment: Column, index: Column) -> Column:
        line = upper(
            normalize_name(
                replace(translate(raw_segment, ",;.", "  "), lit("#"), lit(" #"))
            )
        )
        for pattern, replacement in _REWRITES.items():
            line = regexp_replace(line, pattern, replacement)
        return struct(
            index.alias("number"), raw_segment.alias("written"), line.alias("line")
        )

    def extract_unit(seg: Column) -> Column:
        unit_type = _normalize_unit_type(_extract_or_null(seg.line, _UNIT, 2))
        unit_id = _extract_or_null(seg.line, _UNIT, 3)
        return seg.withField("unit", concat(unit_type, lit(" "), unit_id))

    def strip_unit(seg: Column) -> Column:
        return seg.withField(
            "line",
            when(isnull(seg.unit), seg.line).otherwise(
                _extract_or_null(seg.line, _UNIT, 1)
            ),
        )

    text = regexp_replace(
        regexp_replace(address, _CITY_STATE_ZIP_PATTERN, ""), r"\A([0-9]+),", "$1 "
    )
    raw_segments = regexp_extract_all(text, lit(r"[^;,\r\n]++[;,\s]*+"), 0)
    return reduce(
        transform, (normalize_segment, extract_unit, strip_unit), raw_segments
    )


def parse(addresses: DataFrame) -> DataFrame:
    """Parse `mailing_address` into `house_number`, `street`, `unit` and `remark`, with an `is_doubtful` flag.

    The street and unit may appear on any line. City, state and ZIP are dropped, and any remaining text
    becomes the remark. A PO box is treated as a street with no house number.
    """
    address = col("mailing_address")
    df = addresses.filter(~is_blank(address)).withColumn(
        "parts", _parse_segments(address)
    )
    streets = F.filter("parts", lambda seg: seg.line.rlike(_STREET))
    suffixed_streets = F.filter(
        streets, lambda seg: seg.line.rlike(rf" (?:{_STREET_WORDS})\b")
    )
    units = F.filter("parts", lambda seg: seg.line.isNull())
    primary = coalesce(get(suffixed_streets, 0), get(streets, 0))
    df = df.select(
        address,
        "parts",
        explode(array(primary)).alias("main"),
        (size(suffixed_streets) > 1).alias("has_rival"),
    )
    df = df.withColumn(
        "apart", explode(array(when(isnull("main.unit"), get(units, 0))))
    )

    used_indices = array_compact(array("main.number", "apart.number"))
    remaining = F.filter(
        "parts",
        lambda seg: isnotnull("main") & ~array_contains(used_indices, seg.number),
    )
    last_used = get("parts", array_max(used_indices))
    has_trailing_text = last_used.written.rlike(r", *\z") & (
        last_used.number < size("parts") - 1
    )
    has_extra_unit = exists(remaining, lambda seg: seg.line.isNull())
    street = _extract_or_null("main.line", _STREET, 2)
    return df.select(
        address,
        _extract_or_null("main.line", _STREET, 1).alias("house_number"),
        _abbreviate_street(street).alias("street"),
        coalesce("main.unit", "apart.unit").alias("unit"),
        _extract_or_null(
            normalize_name(array_join(remaining.written, "")), r"\A(.*[^;, ])", 1
        ).alias("remark"),
        (
            col("has_rival")
            | has_trailing_text
            | has_extra_unit
            | street.rlike(_UNPARSED_TEXT_PATTERN)
        ).alias("is_doubtful"),
    )


def standardize(contacts: DataFrame) -> DataFrame:
    """Return the address components, `postal_address` and `status` for each prepared contact row.

    An address is corrected to its manager's most frequent address when the difference is minor: a street
    within edit distance 2 at the same house number, or '#' in place of the same unit's type. The status is
    'doubtful' if there are multiple streets or units, or unrecognized text on the address line.
    """
    address_cols = ["house_number", "street", "unit"]
    parsed = materialize(parse(contacts.select("mailing_address").distinct()))
    manager_key = when(~is_blank("managing_agent"), name_key("managing_agent")).alias(
        "owner"
    )
    raw_addresses = contacts.select("row_no", manager_key, "mailing_address")
    df = materialize(join_on(raw_addresses, parsed, ["mailing_address"], "left"))
    address_counts = (
        df.dropna(subset=["owner", "street"])
        .groupBy("owner", *address_cols)
        .count()
        .filter(col("count") > 1)
    )
    most_frequent = keep_latest(
        address_counts, ["owner"], ["count", *address_cols]
    ).select("owner", struct(*address_cols).alias("usual"))

    def extract_numbers_and_direction(col_name: str) -> Column:
        return regexp_extract_all(col_name, lit(r"[0-9]+|\A[NESW] "), 0)

    is_fuzzy_match = (
        (col("house_number") == col("usual.house_number"))
        & (
            extract_numbers_and_direction("street")
            == extract_numbers_and_direction("usual.street")
        )
        & (levenshtein("street", "usual.street", 2) >= 0)
    )
    is_same_unit = col("unit") == regexp_replace("usual.unit", r"\A\S+", "#")
    street = when(is_fuzzy_match, col("usual.street")).otherwise(col("street"))
    unit = when(is_fuzzy_match & is_same_unit, col("usual.unit")).otherwise(col("unit"))
    status = (
        when(is_blank("mailing_address"), "missing")
        .when(isnull("street"), "unparsed")
        .when(col("is_doubtful"), "doubtful")
        .when((street != col("street")) | (unit != col("unit")), "corrected")
        .otherwise("parsed")
    )
    return join_on(df, most_frequent, ["owner"], "left").select(
        "row_no",
        "house_number",
        street.alias("street"),
        unit.alias("unit"),
        "remark",
        when(street.isNotNull(), concat_ws(" ", "house_number", street, unit)).alias(
            "postal_address"
        ),
        status.alias("status"),
    )
