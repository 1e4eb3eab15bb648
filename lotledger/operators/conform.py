"""Map each raw feed's headers to canonical columns and clean the values.

Columns without a `ColumnSpec`, such as `row_no`, pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from lotledger import layouts
from lotledger.functions.keys import concat_key_parts, lot_key, normalize_zip
from lotledger.functions.numbers import to_number
from lotledger.functions.text import clean_text
from lotledger.layouts import Feed, ColumnSpec


class MissingColumnError(ValueError):
    """Raised when a feed is missing a required column."""


def column(header: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{header.replace('`', '``')}`")


def normalize_headers(raw: DataFrame) -> DataFrame:
    names = layouts.deduplicate_headers(raw.columns)
    return raw if names == raw.columns else raw.toDF(*names)


def resolve_headers(spec: ColumnSpec, headers: list[str]) -> list[str]:
    """Return the headers that match a column spec. The lot key format is resolved per table, never per row."""
    key_parts = (
        layouts.LOT_KEY_PARTS.resolve(headers) if spec == layouts.LOT_KEY else []
    )
    return key_parts or spec.resolve(headers)


def get_field_value(rows: DataFrame, spec: ColumnSpec) -> Column:
    """Return the raw string value for a column spec. `rows` must have normalized headers."""
    source_cols = [column(header) for header in resolve_headers(spec, rows.columns)]
    if not source_cols:
        return lit(spec.default).cast("string")
    string_cols = [source.cast("string") for source in source_cols]
    return string_cols[0] if len(string_cols) == 1 else concat_key_parts(*string_cols)


def map_canonical_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's source columns to its canonical columns without cleaning the values."""
    df = normalize_headers(raw)
    sources = {spec: resolve_headers(spec, df.columns) for spec in feed.roles}
    missing = [spec.name for spec in feed.required_roles if not sources[spec]]
    if missing:
        raise MissingColumnError(
            f"{feed.file_name} has no column for {missing}; it has {df.columns}"
        )
    renamed = df.withColumnsRenamed(
        {
            headers[0]: spec.name
            for spec, headers in sources.items()
            if len(headers) == 1
        }
    )
    return renamed.withColumns(
        {spec.name: get_field_value(renamed, spec) for spec in feed.roles}
    )


def clean_keys(rows: DataFrame, key_col: str) -> DataFrame:
    """Normalize the lot keys in `key_col`, setting invalid keys to null."""
    # The explode blocks predicate pushdown. Without it, every filter on the key, whether explicit or
    # inferred from a join, would inline and re-evaluate the cleaning expression.
    return rows.withColumn(key_col, lot_key(key_col)).withColumn(
        key_col, explode(array(key_col))
    )


def drop_keyless(rows: DataFrame) -> DataFrame:
    return rows.filter(col("bbl").isNotNull())


def clean_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed with a lot key to canonical columns and clean `bbl`. Invalid keys become null; no rows are dropped."""
    return clean_keys(map_canonical_columns(raw, feed), "bbl")


def clean_lots(raw: DataFrame) -> DataFrame:
    """Apply `clean_feed` to tax lots, pad `zipcode`, and make `unitsres` and `yearbuilt` numeric. `landuse` stays raw."""
    return clean_feed(raw, layouts.LOTS).withColumns(
        {
            "zipcode": normalize_zip(col("zipcode")),
            "unitsres": to_number(col("unitsres")),
            "yearbuilt": to_number(col("yearbuilt")),
        }
    )


def prepare_lots(raw: DataFrame) -> DataFrame:
    """Return cleaned tax lots with a valid `bbl`."""
    return drop_keyless(clean_lots(raw))


def prepare_registrations(raw: DataFrame) -> DataFrame:
    """Return registrations with a valid `bbl`, leaving `registrationid` unchanged."""
    return drop_keyless(clean_feed(raw, layouts.REGISTRATIONS))


def prepare_contacts(raw: DataFrame) -> DataFrame:
    """Return all contacts, with `managing_agent`, `mailing_address` and `phone` trimmed and non-null."""
    text_cols = (layouts.AGENT.name, layouts.ADDRESS.name, layouts.PHONE.name)
    return map_canonical_columns(raw, layouts.CONTACTS).withColumns(
        {name: clean_text(name) for name in text_cols}
    )


def prepare_violations(raw: DataFrame) -> DataFrame:
    """Return violations with a valid `bbl`. The result is empty if the feed has no key column."""
    return drop_keyless(clean_feed(raw, layouts.VIOLATIONS))
