"""I/O for CSV files with headers. Values are read as strings, using the same parsing rules as delivered files.

Spark's CSV reader silently accepts truncated files and records with extra fields, has its own rules for
unescaped quotes, and needs a single task per file for multiline values. Files are therefore validated as
text first, and Spark's reader is used only when it would parse them correctly. A line scan is enough to
validate a large file with one record per line. Other files are split into chunks of complete records.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from lotledger.functions import csv_text
from lotledger.layouts import deduplicate_headers
from lotledger.sources.files import detect_line_separator, list_part_files
from lotledger.workspace import materialize, materialize_as_table

# Maximum size of a part file that is read whole in a single task.
MAX_WHOLE_FILE_BYTES = 16 * 2**20
# Quotes are escaped by doubling. Without the second option, Spark's reader drops a NUL that follows a quote.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class UnreadableFileError(ValueError):
    """A file has no header, an unclosed quote, or a record that is wider than its header."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"Cannot read {path}: {reason}")


class _CsvProfile(NamedTuple):
    headers: list[str]
    is_regular: bool
    has_line_breaks: bool
    has_carriage_returns: bool


def read_csv(
    spark: SparkSession, path: str, whole_piece_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Validate and read a CSV file, or a directory of part files that each start with the same header.

    Headers are normalized and missing-value tokens become null. `row_no` sorts in file order: it is the
    file's own `row_no` column if present, otherwise the record's position.
    """
    largest_file = max(
        list_part_files(spark, path), key=lambda file: file.size, default=None
    )
    is_small = largest_file is None or largest_file.size <= whole_piece_bytes
    if is_small or not (profile := _validate_lines(spark, path)):
        chunks = (
            _read_whole_files(spark, path)
            if is_small
            else _split_pieces(spark, path, detect_line_separator(spark, largest_file))
        )
        profile = _validate_chunks(chunks, path)
    field_indices = range(len(profile.headers))

    # In multiLine mode, Spark's reader is also limited to one line ending style.
    can_use_multiline = is_small and not profile.has_carriage_returns
    if profile.is_regular and (can_use_multiline or not profile.has_line_breaks):
        schema = ", ".join(f"c{index} string" for index in field_indices)
        records = _with_position(
            spark.read.csv(
                path,
                schema,
                header=True,
                multiLine=profile.has_line_breaks,
                **QUOTE_OPTIONS,
            )
        )
        values = [csv_text.nullify_missing(col(f"c{index}")) for index in field_indices]
    else:
        records = _records(chunks).filter(~col("is_header"))
        values = [csv_text.get_field_value("fields", index) for index in field_indices]

    columns = {"row_no": col("position")}
    for name, value in zip(deduplicate_headers(profile.headers), values):
        columns[name] = value.try_cast("bigint") if name == "row_no" else value
    return records.select(*(value.alias(name) for name, value in columns.items()))


def write_csv(rows: DataFrame, path: str, records_per_piece: int = 50_000) -> None:
    """Overwrite `path` with CSV part files, each with a header, preserving whitespace, quotes and line breaks."""
    rows.write.option("maxRecordsPerFile", records_per_piece).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _records(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "position",
        "is_first",
        posexplode(csv_text.split_records("text")).alias("part", "record"),
    )
    return exploded.select(
        (col("is_first") & (col("part") == 0)).alias("is_header"),
        col("position").withField("part", col("part")).alias("position"),
        "record",
        csv_text.split_fields(col("record")).alias("fields"),
    )


def _validate_chunks(chunks: DataFrame, path: str) -> _CsvProfile:
    """Return the profile used to choose a read strategy, or raise `UnreadableFileError` if the CSV is invalid."""
    text = col("text")
    header = when(col("is_first"), csv_text.extract_first_record("text"))
    header_row = (
        chunks.select(csv_text.count_fields(header).alias("width")).dropna().first()
    )
    if header_row is None:
        raise UnreadableFileError(path, "no header")

    record_format = when(
        csv_text.is_regular(text, header_row.width, line_breaks=False), "lines"
    )
    record_format = record_format.when(
        csv_text.is_regular(text, header_row.width, line_breaks=True), "records"
    )
    chunk_profiles = chunks.select(
        header.alias("header"),
        record_format.alias("form"),
        text.contains("\r").alias("returns"),
    ).distinct()
    headers = csv_text.parse_header_names(csv_text.split_fields(col("header")))
    has_header_mismatch, *profile_values = chunk_profiles.agg(
        F.min(headers) != F.max(headers),
        F.min(headers),
        bool_and(isnotnull("form")),
        bool_or(col("form") == "records"),
        bool_or("returns"),
    ).first()
    if has_header_mismatch:
        raise UnreadableFileError(path, "its pieces have different headers")

    profile = _CsvProfile(*profile_values)
    if not profile.is_regular:
        has_unclosed_quote = csv_text.has_unclosed_quote(col("record"))
        read_error = csv_text.get_read_error(
            lit(header_row.width), array_size("fields"), has_unclosed_quote
        )
        if (
            error_message := _records(chunks)
            .agg(F.min(concat(read_error, lit(" in "), "position.piece")))
            .first()[0]
        ):
            raise UnreadableFileError(path, error_message)
    return profile


def _validate_lines(spark: SparkSession, path: str) -> _CsvProfile | None:
    """Return the CSV profile if every line is a regular record and all part files share a header, otherwise None."""
    lines = _with_position(spark.read.text(path))
    text = col("value")
    is_header_candidate = (col("position.split") == 0) & (text != "")
    header_row = (
        lines.filter(is_header_candidate)
        .select(text, csv_text.parse_header_names(csv_text.split_fields(text)))
        .first()
    )
    if header_row is None:
        return None
    header_line, headers = header_row

    def first_matching_line(condition: Column) -> Column:
        return F.min(when(condition, col("position.line")))

    is_regular = bool_and(csv_text.is_regular(text, len(headers), line_breaks=False))
    has_header = first_matching_line(is_header_candidate) == first_matching_line(
        is_header_candidate & (text == header_line)
    )
    file_checks = lines.groupBy("position.piece").agg(
        coalesce(is_regular & has_header, lit(False)).alias("is_plain")
    )
    return (
        _CsvProfile(headers, True, False, False)
        if file_checks.filter(~col("is_plain")).isEmpty()
        else None
    )


def _with_position(scan: DataFrame) -> DataFrame:
    """Add a `position` column that sorts the rows of a file scan in file order."""
    file_name = col("_metadata.file_name").alias("piece")
    split_offset = col("_metadata.file_block_start").alias("split")
    return scan.withColumn(
        "position",
        struct(file_name, split_offset, monotonically_increasing_id().alias("line")),
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one chunk: `text` (complete records), `position` and `is_first` (contains the header)."""
    text = csv_text.strip_bom(col("value")).alias("text")
    return _with_position(spark.read.text(path, wholetext=True)).select(
        "position", lit(True).alias("is_first"), text
    )


def _read_line_blocks(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read a file in blocks of a few thousand lines, in parallel and without a shuffle."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_split = pa.table(batch).group_by(["piece", "split"], use_threads=False)
            blocks = by_split.aggregate([("line", "min"), ("value", "list")])
            texts = pc.binary_join(blocks["value_list"], separator)
            columns = [blocks["piece"], blocks["split"], blocks["line_min"], texts]
            yield from pa.table(columns, batch.schema.names).to_batches()

    lines = _with_position(spark.read.text(path, lineSep=separator)).select(
        "position.*", "value"
    )
    blocks = lines.mapInArrow(
        concat_lines, "piece string, split bigint, line bigint, value string"
    )
    return blocks.select(
        struct("piece", "split", "line").alias("position"), col("value").alias("text")
    )


def _ends_in_quotes(running_window: WindowSpec) -> Column:
    """Return whether each block ends inside a quoted field, given its end state for both possible start states.

    A block with the same end state whether it starts inside or outside quotes resets the state. Other blocks
    preserve or toggle it, so the result is the state at the last reset XOR the parity of the toggles since.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_parity = count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    last_reset = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    )
    return coalesce(last_reset.over(running_window), lit(False)) != toggle_parity


def _split_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split large files into chunks, merging adjacent line blocks whose boundary falls inside a quoted value."""
    # File splits depend on the executors available at the time, so materialize to keep the boundaries stable.
    blocks = materialize(_read_line_blocks(spark, path, separator))
    text = col("text")
    position = col("position")
    file_window = Window.partitionBy("position.piece").orderBy(position)
    block_flags = blocks.select(
        position,
        csv_text.has_unclosed_quote(text).alias("from_outside"),
        csv_text.has_unclosed_quote(concat(lit('"'), text)).alias("from_inside"),
        text.rlike(r"[^ \t\r\n]").alias("is_filled"),
    )
    quote_states = block_flags.withColumn("ends_open", _ends_in_quotes(file_window))
    block_states = materialize_as_table(
        quote_states.withColumn(
            "starts_open", lag("ends_open", 1, False).over(file_window)
        ).select(
            position,
            (col("is_filled") & (count_if("is_filled").over(file_window) == 1)).alias(
                "is_first"
            ),
            (col("starts_open") | col("ends_open")).alias("is_part"),
            count_if(~col("starts_open")).over(file_window).alias("chunk"),
            (col("ends_open") & lead(position).over(file_window).isNull()).alias(
                "unclosed"
            ),
        )
    )
    if unclosed_block := block_states.filter("unclosed").first():
        raise UnreadableFileError(
            path, f"unclosed quote in {unclosed_block.position.piece}"
        )

    blocks_with_state = blocks.join(block_states, "position")
    merged_chunks = (
        blocks_with_state.filter("is_part")
        .groupBy("position.piece", "chunk")
        .agg(
            F.min(position).alias("position"),
            bool_or("is_first").alias("is_first"),
            array_join(
                sort_array(collect_list(struct(position, text)))["text"], separator
            ).alias("text"),
        )
    )
    columns = ["position", "is_first", "text"]
    return (
        blocks_with_state.filter(~col("is_part"))
        .select(*columns)
        .union(materialize(merged_chunks.select(*columns)))
    )
