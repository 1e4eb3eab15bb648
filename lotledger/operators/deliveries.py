"""Process archived deliveries: input folders stored as one row per file, each file with its own headers.

All deliveries are processed in one pass. Each file's records are repartitioned across the cluster before
being split into fields, and its headers are resolved to canonical columns using column expressions.
"""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    max_by,
    posexplode_outer,
    rlike,
    sha2,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from lotledger import layouts
from lotledger.functions import csv_text
from lotledger.functions.keys import concat_key_parts
from lotledger.layouts import (
    MISSING_OPTIONAL_MARKER,
    DIGEST_PREFIX,
    FEEDS,
    FILE_NAMES,
    REQUIRED_FILE_NAMES,
    Feed,
    ColumnSpec,
)
from lotledger.operators import conform, holdings
from lotledger.operators.buildings import count_violations, filter_target_lots
from lotledger.operators.relational import join_on
from lotledger.operators.rollup import roll_up
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize, materialize_as_table

FILE_COLUMNS = ("file_id", "delivery_id", "file_name", "received_at")
_FIELDS = tuple(dict.fromkeys(spec for feed in FEEDS for spec in feed.roles))


def _get_field_specs(file_name: Column) -> Column:
    """Return a file's column specs as a map from canonical name to `choices`, `fallback` and `required`."""

    def spec_to_dict(spec: ColumnSpec, feed: Feed) -> dict:
        key_parts = layouts.LOT_KEY_PARTS.choices if spec == layouts.LOT_KEY else []
        return {
            "choices": key_parts + spec.choices,
            "fallback": spec.fallback,
            "required": spec in feed.required_roles,
        }

    specs_by_file = {
        feed.file_name: {spec.name: spec_to_dict(spec, feed) for spec in feed.roles}
        for feed in FEEDS
    }
    schema = "map<string, map<string, struct<choices: array<array<string>>, fallback: string, required: boolean>>>"
    return from_json(lit(json.dumps(specs_by_file)), schema)[file_name]


def _resolve_header_positions(spec: Column, headers: Column) -> Column:
    """Return the zero-based positions of the headers that match a column spec, or null if none match.

    This is the per-row equivalent of `conform.resolve_headers`.
    """
    fallback_matches = F.filter(headers, lambda header: rlike(header, spec["fallback"]))
    candidates = concat(
        spec["choices"], transform(fallback_matches, lambda header: array(header))
    )
    matches = F.filter(
        candidates, lambda parts: array_size(array_except(parts, headers)) == 0
    )
    return transform(
        get(matches, 0), lambda part: array_position(headers, part).cast("int") - 1
    )


def _get_field_value(spec: ColumnSpec) -> Column:
    """Return a column spec's raw string from the record's `values` map, which holds one or three values per spec."""
    values = col("values")[spec.name]
    value = when(values.isNull(), spec.default)
    if spec == layouts.LOT_KEY:
        value = value.when(
            array_size(values) == 3, concat_key_parts(values[0], values[1], values[2])
        )
    return value.otherwise(values[0])


def missing_files(file_names: Column) -> Column:
    """Return a sorted array of the required file names missing from `file_names`."""
    return array_except(lit(sorted(REQUIRED_FILE_NAMES)), file_names)


class Deliveries:
    """Provides access to the CSV files in a set of deliveries. Files are parsed once, on first use."""

    def __init__(self, feed_files: DataFrame):
        self.feed_files = feed_files

    @cached_property
    def _records(self) -> DataFrame:
        """All records with their `fields` and canonical columns. `record_no` is 0 for a header, null for an empty file.

        Headers are resolved on the file-level row, which avoids joining them back to the records. The first row
        of each file stores the result in `layout`.
        """
        csv_files = self.feed_files.filter(col("file_name").endswith(".csv"))
        text = csv_text.strip_bom(col("file_text"))
        specs = _get_field_specs(col("file_name"))
        headers = csv_text.parse_header_names(
            csv_text.split_fields(csv_text.extract_first_record(text))
        )
        header_positions = transform_values(
            specs, lambda _, spec: _resolve_header_positions(spec, col("headers"))
        )
        # Exploding a single-element array stops the optimizer from recomputing the headers for every column spec.
        files = csv_files.withColumn("headers", explode(array(headers))).withColumn(
            "roles", header_positions
        )
        raw_records = posexplode_outer(csv_text.split_records(text)).alias(
            "record_no", "record"
        )
        missing = map_filter(
            specs, lambda name, spec: spec["required"] & col("roles")[name].isNull()
        )
        layout = struct("headers", "roles", map_keys(missing).alias("missing_roles"))
        records = files.select(*FILE_COLUMNS, "headers", "roles", raw_records)
        records = records.withColumn(
            "layout", when(col("record_no") > 0, None).otherwise(layout)
        )

        values = transform_values(
            "roles",
            lambda _, positions: transform(
                positions, lambda pos: csv_text.get_field_value("fields", pos)
            ),
        )
        parsed = records.repartition("file_id", "record_no").withColumn(
            "fields", csv_text.split_fields(col("record"))
        )
        return materialize(
            parsed.withColumn("values", values).select(
                *(*FILE_COLUMNS, "record_no", "fields", "layout"),
                csv_text.has_unclosed_quote(col("record")).alias("unclosed"),
                *(_get_field_value(spec).alias(spec.name) for spec in _FIELDS),
            )
        )

    @cached_property
    def files(self) -> DataFrame:
        """One row per CSV file with its `headers`, read error (`problem`), column positions (`roles`) and `missing_roles`."""
        layout = any_value("layout", True)
        read_error = csv_text.get_read_error(
            array_size(layout.headers), F.max(array_size("fields")), F.max("unclosed")
        )
        file_metadata = self._records.groupBy(*FILE_COLUMNS).agg(
            layout.alias("layout"), read_error.alias("problem")
        )
        return materialize(file_metadata.select(*FILE_COLUMNS, "layout.*", "problem"))

    @property
    def readable_files(self) -> DataFrame:
        return self.files.filter(col("problem").isNull())

    def unreadable_files(self) -> DataFrame:
        return self.files.filter(col("problem").isNotNull()).select(
            *FILE_COLUMNS, "problem"
        )

    def unusable_files(self) -> DataFrame:
        """Return the files that are unreadable or missing a required column."""
        unusable = self.files.filter(
            col("problem").isNotNull() | (array_size("missing_roles") > 0)
        )
        return unusable.select(*FILE_COLUMNS, "problem", "missing_roles")

    def records(self) -> DataFrame:
        """Return the records of all readable files, with one field per header and missing-value tokens as null."""
        fields = transform(
            "headers", lambda _, index: csv_text.get_field_value("fields", index)
        )
        headers = self.readable_files.select("file_id", "headers")
        data_rows = join_on(
            self._records.filter(col("record_no") > 0), headers, ["file_id"]
        )
        return data_rows.select(
            "file_id",
            col("record_no").cast("bigint"),
            "headers",
            fields.alias("fields"),
        )

    def role_headers(self) -> DataFrame:
        """Return each canonical column's source header per readable feed file. Three-part keys are joined with '+'."""
        header_positions = self.readable_files.select(
            "file_id", "headers", explode("roles").alias("role", "places")
        )
        header = array_join(transform("places", lambda pos: get("headers", pos)), "+")
        return header_positions.select("file_id", "role", header.alias("header"))

    @cached_property
    def _unusable_ids(self) -> DataFrame:
        return self.unusable_files().select("file_id")

    def raw_feed(self, feed: Feed) -> DataFrame:
        """Return the records of a feed's usable files, with canonical columns and their file position as `row_no`."""
        data_rows = self._records.filter(
            (col("file_name") == feed.file_name) & (col("record_no") > 0)
        )
        usable_rows = data_rows.join(self._unusable_ids, "file_id", "left_anti")
        row_no = col("record_no").cast("bigint").alias("row_no")
        return usable_rows.select(
            *FILE_COLUMNS, row_no, *(spec.name for spec in feed.roles)
        )

    @cached_property
    def contacts(self) -> DataFrame:
        return conform.prepare_contacts(self.raw_feed(layouts.CONTACTS))

    @cached_property
    def registrations(self) -> DataFrame:
        return conform.prepare_registrations(self.raw_feed(layouts.REGISTRATIONS))

    @cached_property
    def lots(self) -> DataFrame:
        return conform.prepare_lots(self.raw_feed(layouts.LOTS))

    @cached_property
    def violations(self) -> DataFrame:
        return conform.prepare_violations(self.raw_feed(layouts.VIOLATIONS))

    def verdicts(self) -> DataFrame:
        """Validate each delivery for the report job, returning its `verdict` and the `problems` that caused it."""
        file_name = col("file_name")
        missing_cols = transform(
            "missing_roles", lambda col_name: concat(file_name, lit(":"), col_name)
        )
        file_checks = (
            self.files.filter(file_name.isin(FILE_NAMES))
            .groupBy("delivery_id")
            .agg(
                collect_set(file_name).alias("present"),
                collect_set(when(col("problem").isNotNull(), file_name)).alias(
                    "unreadable"
                ),
                array_distinct(flatten(collect_set(missing_cols))).alias(
                    "missing_column"
                ),
            )
        )
        matched = self.registrations
        for other, join_key in ((self.lots, "bbl"), (self.contacts, "registrationid")):
            distinct_keys = other.select("delivery_id", join_key).distinct()
            matched = join_on(
                matched, distinct_keys, distinct_keys.columns, "left_semi"
            )

        checks = (
            self.feed_files.select("delivery_id")
            .distinct()
            .join(file_checks, "delivery_id", "left")
            .join(
                matched.groupBy("delivery_id").agg(count("*").alias("matches")),
                "delivery_id",
                "left",
            )
            .withColumn("missing_file", missing_files(coalesce("present", array())))
        )
        error_types = ("missing_file", "unreadable", "missing_column")
        first_error = coalesce(
            *(when(array_size(name) > 0, name) for name in error_types)
        )
        verdict = coalesce(
            first_error, when(isnull("matches"), "empty_join").otherwise("ok")
        )
        problems = coalesce(
            *(when(array_size(name) > 0, sort_array(name)) for name in error_types),
            array(),
        )
        return checks.select(
            "delivery_id", verdict.alias("verdict"), problems.alias("problems")
        )

    def managers(
        self, excluded_ids: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Compute the manager rollup for each delivery not in `excluded_ids`, using only that delivery's files."""
        keys = ["delivery_id"]
        target_lots = join_on(
            filter_target_lots(self.lots, policy), excluded_ids, keys, "left_anti"
        )
        market_keys = holdings.MarketKeys(keys, keys, keys, keys)
        violation_counts = count_violations(self.violations, keys)
        weights = holdings.compute_registration_weights(
            self.registrations, target_lots, violation_counts, market_keys, policy
        )
        return roll_up(
            holdings.from_contacts_pooled(
                self.contacts, materialize_as_table(weights), market_keys
            ),
            keys,
            policy,
        )


def compute_file_digests(feed_files: DataFrame) -> DataFrame:
    """Replace each delivered file's text with its SHA-256 `digest`. Unrecognized file names are set to null."""
    file_name = col("file_name")
    digests = feed_files.select(*FILE_COLUMNS, sha2("file_text", 256).alias("digest"))
    return digests.withColumn("file_name", when(file_name.isin(FILE_NAMES), file_name))


def latest_file_value(value: str, file_name: str) -> Column:
    """Return an aggregate expression for `value` from a delivery's most recently received file named `file_name`."""
    return max_by(
        value, when(col("file_name") == file_name, struct("received_at", "file_id"))
    )


def compute_fingerprints(feed_files: DataFrame) -> DataFrame:
    """Return the digest note that a report would include for each delivery and expected file."""
    notes = {
        DIGEST_PREFIX
        + name: coalesce(
            latest_file_value("digest", name), lit(MISSING_OPTIONAL_MARKER)
        )
        for name in FILE_NAMES
    }
    notes_map = map_from_arrays(lit(list(notes)), array(*notes.values()))
    delivery_notes = (
        compute_file_digests(feed_files)
        .groupBy("delivery_id")
        .agg(notes_map.alias("notes"))
    )
    return delivery_notes.select(
        "delivery_id", explode("notes").alias("note_key", "note_value")
    )
