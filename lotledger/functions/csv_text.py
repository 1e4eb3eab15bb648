"""Parse the feeds' CSV dialect when the schema is not known in advance.

`from_csv` requires one schema for all rows and cannot detect a truncated file. These
patterns never backtrack, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from lotledger.functions.text import trim

# Values parsed as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_BODY = r'(?>[^"]*)(?:""(?>[^"]*))*+'
# A quote is special only at the start of a field. An unclosed quote extends to the end of the text.
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?>[^,\r\n]*)'
_NEXT_RECORD = rf"\G(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)"


def strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def extract_first_record(text: Column | str) -> Column:
    return nullif(regexp_extract(text, _NEXT_RECORD, 1), lit(""))


def split_records(text: Column | str) -> Column:
    """Split text into records, preserving quotes. Lines containing only spaces and tabs are skipped."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. `get_field_value` unquotes only the fields that are read."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    return regexp_count(concat(lit(","), record), lit(f",{_FIELD}"))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_BODY})"?+(.*)'
    body = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(body, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. The text must begin at the start of a field."""
    return text.contains('"') & text.rlike(rf'\A(?:{_FIELD}[,\r\n])*+"{_QUOTED_BODY}\z')


def parse_header_names(fields: Column | str) -> Column:
    return transform(fields, lambda field: trim(lower(_unquote(field))))


def nullify_missing(value: Column) -> Column:
    return when(~value.isin(*NULL_TOKENS), value)


def get_field_value(fields: Column | str, index: Column | int) -> Column:
    """Return the unquoted value at a zero-based index, or null if the field is absent or is a null token."""
    return nullify_missing(_unquote(get(fields, index)))


def is_regular(text: Column, max_fields: int, line_breaks: bool) -> Column:
    """Check whether all CSV parsers would read the text the same way.

    Records must have at most `max_fields` fields, follow RFC 4180 quoting, and not be whitespace-only.
    `line_breaks` controls whether quoted values may span multiple lines.
    """
    quoted_chars = '(?>[^"]*)' if line_breaks else r'(?>[^"\r\n]*)'
    field = rf'(?>"{quoted_chars}(?:""{quoted_chars})*+"|[^,"\r\n]*)'
    record = rf"(?![\x00- &&[^\r\n]]++(?:[\r\n]|\z)){field}(?:,{field}){{0,{max_fields - 1}}}+"
    return text.rlike(rf"\A{record}(?:[\r\n]{record})*+\z")


def get_read_error(
    header_width: Column, max_record_width: Column, unclosed_quote: Column
) -> Column:
    """Return the reason a file cannot be parsed, or null if it is readable."""
    return (
        when(header_width.isNull(), "no header")
        .when(unclosed_quote, "unclosed quote")
        .when(max_record_width > header_width, "record wider than header")
    )
