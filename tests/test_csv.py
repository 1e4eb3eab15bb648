"""Test the CSV dialect on archived delivery texts and files on disk. The malformed files are synthetic test data."""

import csv
import hashlib
import io
import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lotledger.functions.csv_text import NULL_TOKENS
from lotledger.operators.deliveries import Deliveries
from lotledger.operators.relational import create_literal_df
from lotledger.plans import deliveries
from lotledger.schemas import SCHEMAS
from lotledger.sources import csv_files
from lotledger.sources.csv_files import (
    MAX_WHOLE_FILE_BYTES,
    UnreadableFileError,
    read_csv,
    write_csv,
)
from lotledger.sources.digests import WHOLE_FILE_BYTES, fingerprint_inputs
from lotledger.sources.reports import replace_table
from tests.support import normalize_rows, plan_of, get_sample_dir, read_table_rows

PARAMETRIZE_WHOLE_AND_SPLIT = pytest.mark.parametrize(
    "whole_piece_bytes", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)
EDGE_CASE_VALUES = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "\r",
    "a\r\n\r\nb",
    "#1",
    "𝒜é",
    "\0",
    '"\0',
]


def parse(text: str) -> list[list[str | None]] | None:
    """Parse text with Python's CSV reader and return the header and records, or None if it is unreadable."""
    lines = io.StringIO(
        text.removeprefix("\N{BYTE ORDER MARK}") + "\nEND", newline=""
    ).readlines()
    reader, records, start = csv.reader(lines), [], 0
    for record in reader:
        if "".join(lines[start : reader.line_num]).strip(" \t\r\n"):
            records.append(record)
        start = reader.line_num
    if (
        records.pop() != ["END"]
        or not records
        or max(map(len, records)) > len(records[0])
    ):
        return None
    header, *rows = records
    padded = (row + [""] * (len(header) - len(row)) for row in rows)
    return [
        header,
        *([None if value in NULL_TOKENS else value for value in row] for row in padded),
    ]


def collect_with_header(df: DataFrame) -> list[list[str | None]]:
    return [df.columns[1:], *(list(row)[1:] for row in df.orderBy("row_no").collect())]


def generate_random_csv_text(rng: random.Random, length: int) -> str:
    return "".join(
        rng.choices(
            [
                '"',
                '"',
                '""',
                ",",
                "\n",
                "\n",
                "\r",
                "\r\n",
                " ",
                "\t",
                "a",
                "NA",
                "\\",
                "é",
            ],
            k=length,
        )
    )


def make_deliveries(spark, texts: list[str]) -> Deliveries:
    rows = [
        (file_id, file_id, "any.csv", datetime(2025, 1, 1), text)
        for file_id, text in enumerate(texts)
    ]
    return Deliveries(create_literal_df(spark, rows, SCHEMAS["feed_files"]))


def test_parsing_random_texts_matches_python_csv_reader(spark):
    rng = random.Random(0)
    prefixes = [
        "",
        "\N{BYTE ORDER MARK}",
        "A, b ,c,d\n",
        '\N{BYTE ORDER MARK}"A",b,c\r\n',
    ]
    texts = [
        rng.choice(prefixes) + generate_random_csv_text(rng, rng.randrange(25))
        for _ in range(3000)
    ]
    archive = make_deliveries(spark, texts)
    parsed = dict(enumerate(map(parse, texts)))
    expected = [
        (file_id, record_no, [name.lower().strip() for name in records[0]], record)
        for file_id, records in parsed.items()
        for record_no, record in enumerate((records or [])[1:], 1)
    ]
    assert normalize_rows(archive.records()) == normalize_rows(expected)
    unreadable_ids = {row.file_id for row in archive.unreadable_files().collect()}
    assert unreadable_ids == {
        file_id for file_id, records in parsed.items() if records is None
    }


def test_parsing_sample_files_matches_pandas(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    records_by_file = {}
    for row in (
        deliveries.csv_string_scan(spark, data_dir, str(tmp_path))
        .orderBy("record_no")
        .collect()
    ):
        records_by_file.setdefault(row.file_id, []).append(row.fields)
    texts = {
        file["file_id"]: file["file_text"]
        for file in read_table_rows(data_dir, "feed_files")
    }
    for file_id, records in records_by_file.items():
        expected_pdf = pd.read_csv(io.BytesIO(texts[file_id].encode()), dtype=object)
        assert records == expected_pdf.where(expected_pdf.notna(), None).values.tolist()
    unreadable_files = spark.read.parquet(str(tmp_path / "unreadable_files")).collect()
    assert unreadable_files and all(
        parse(texts[row.file_id]) is None for row in unreadable_files
    )


def test_very_long_values_and_records(spark):
    value, width = 'x""' * 100_000, 20_000
    records_df = (
        make_deliveries(spark, [f'a\n"{value}"\n', "," * width + "\n" + '"1",' * width])
        .records()
        .orderBy("file_id")
    )
    assert [row.fields for row in records_df.collect()] == [
        ['x"' * 100_000],
        ["1"] * width + [None],
    ]


@pytest.mark.parametrize("seed", range(3))
def test_split_read_matches_whole_file_parse(spark, configure, tmp_path, seed):
    rng = random.Random(seed)
    header = "\N{BYTE ORDER MARK}" + " \n" * 40 + 'a,"b\nb",c,d\n'
    parts = (generate_random_csv_text(rng, 30) + "\n" for _ in range(120))
    text = (
        header
        + "".join(part for part in parts if parse(header + part))
        + '"'
        + "long\n" * 60
        + '",end'
    )
    (tmp_path / "feed.csv").write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 200,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 1 + seed,
        }
    )
    assert collect_with_header(
        read_csv(spark, str(tmp_path / "feed.csv"), whole_piece_bytes=0)
    ) == parse(text)


@PARAMETRIZE_WHOLE_AND_SPLIT
@pytest.mark.parametrize(
    ("text", "by_spark"),
    [
        ('\N{BYTE ORDER MARK}\r\n"a",b\r\n1\r\r"x,""",\\\n#,NA', "always"),
        ('a\n""\n\n""', "always"),
        ('\N{BYTE ORDER MARK}\n\n"a\nb",c\n"1\n\n \n", \n\n,\n"\\"\n', "if small"),
        ('a\n""\n"\n"\n\n""', "if small"),
        ('a,b\r\n"1\r\n2",3\n', "never"),
        ("a,b\n \t\n\x1c\n", "never"),
        ('a,b\n"é""\0",\0\n', "always"),
        ('a,b\n5" pipe,"x"y\n', "never"),
    ],
)
def test_native_csv_reader_is_used_only_for_compatible_files(
    spark, tmp_path, text, by_spark, whole_piece_bytes
):
    (tmp_path / "feed.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path / "feed.csv"), whole_piece_bytes)
    assert collect_with_header(df) == parse(text)
    expect_native_scan = {
        "always": True,
        "if small": whole_piece_bytes > 0,
        "never": False,
    }[by_spark]
    assert ("FileScan csv" in plan_of(df)) == expect_native_scan


@pytest.mark.parametrize(
    ("in_values", "endings"), [("", ["\n", "\r", "\r\n"]), ("\n", ["\n", "\n\n"])]
)
def test_native_csv_reader_matches_python_on_random_well_formed_files(
    spark, tmp_path, in_values, endings
):
    rng = random.Random(0)
    expected = [["a", "b", "c"]]

    def generate_field() -> str:
        value = "".join(rng.choices(f'"",, \t#\\\0é{in_values}', k=rng.randrange(5)))
        is_unquoted = (
            value.strip(" \t\0") and not set(value) & set('",\n') and rng.random() < 0.8
        )
        return value if is_unquoted else '"' + value.replace('"', '""') + '"'

    for file_index in range(100):
        records = [
            ",".join(generate_field() for _ in range(rng.randint(1, 3)))
            for _ in range(20)
        ]
        text = "a,b,c" + "".join(rng.choice(endings) + record for record in records)
        (tmp_path / f"{file_index:03}.csv").write_bytes(text.encode())
        expected += parse(text)[1:]
    df = read_csv(spark, str(tmp_path))
    assert "FileScan csv" in plan_of(df) and collect_with_header(df) == expected


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_large_file_with_single_line_records_is_read_in_parallel_without_copying(
    spark, configure, tmp_path, monkeypatch, ending
):
    text = ending.join(["a,b", *(f'{number},"x,y"' for number in range(300))])
    (tmp_path / "feed.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": 200})
    monkeypatch.delattr(csv_files, "_split_pieces")
    df = read_csv(spark, str(tmp_path), whole_piece_bytes=0)
    assert collect_with_header(df) == parse(text)
    assert df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("ending", ["\n", "\r"])
def test_large_file_with_multiline_records_is_read_in_parallel(
    spark, configure, tmp_path, ending
):
    text = f"a,b{ending}" + "".join(
        f'{number},"two{ending}lines"{ending}' for number in range(300)
    )
    (tmp_path / "feed.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": 200})
    df = read_csv(spark, str(tmp_path), whole_piece_bytes=0)
    assert collect_with_header(df) == parse(text)
    assert df.select(spark_partition_id()).distinct().count() > 1


@PARAMETRIZE_WHOLE_AND_SPLIT
def test_part_files_are_read_in_name_order(
    spark, configure, tmp_path, whole_piece_bytes
):
    (tmp_path / "a.csv").write_text("n\n0\nn\n")
    (tmp_path / "b.csv").write_text(
        " N\r\n" + "".join(f"{number}\r\n" for number in range(1, 99))
    )
    configure({"spark.sql.files.maxPartitionBytes": 64})
    df = read_csv(spark, str(tmp_path), whole_piece_bytes)
    assert [row.n for row in df.repartition(3).orderBy("row_no").collect()] == [
        "0",
        "n",
        *map(str, range(1, 99)),
    ]


@PARAMETRIZE_WHOLE_AND_SPLIT
@pytest.mark.parametrize(
    ("pieces", "problem"),
    [
        ([""], "no header"),
        ([" \n\n"], "no header"),
        (['a,b\n1,"cut\noff\n'], "unclosed quote"),
        (['a,"b\n1,2\n'], "unclosed quote"),
        (["a,b\n1,2\n", "a,b\n1,2,\n"], "wider than header in 1.csv"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "different headers"),
    ],
)
def test_unreadable_files_raise_error(
    spark, tmp_path, pieces, problem, whole_piece_bytes
):
    for file_index, text in enumerate(pieces):
        (tmp_path / f"{file_index}.csv").write_text(text)
    with pytest.raises(UnreadableFileError, match=problem):
        read_csv(spark, str(tmp_path), whole_piece_bytes)


@PARAMETRIZE_WHOLE_AND_SPLIT
def test_csv_feed_round_trip_preserves_values(spark, tmp_path, whole_piece_bytes):
    rows = [
        (value, -index, value) for index, value in enumerate([*EDGE_CASE_VALUES, None])
    ]
    write_csv(
        create_literal_df(spark, rows, "first string, row_no bigint, last string"),
        str(tmp_path),
        records_per_piece=5,
    )
    assert normalize_rows(
        read_csv(spark, str(tmp_path), whole_piece_bytes).select(
            "first", "row_no", "last"
        )
    ) == normalize_rows(rows)


def test_csv_report_round_trip_preserves_values(spark, tmp_path):
    rows = [(value, 1.5, True, value) for value in [*EDGE_CASE_VALUES, "", "nan"]]
    df = create_literal_df(
        spark, rows, "first string, units double, flag boolean, last string"
    )
    assert normalize_rows(replace_table(df, str(tmp_path), "csv")) == normalize_rows(
        rows
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "streamed"]
)
def test_digests_are_computed_from_raw_bytes(spark, tmp_path, whole_file_bytes):
    def digest(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    input_dir = tmp_path / "in put"
    (input_dir / "pieces").mkdir(parents=True)
    contents = {
        "one": b"\xef\xbb\xbfa\r\n" * 300_000,
        "empty": b"",
        "pieces/1": b"a\n1\n",
        "pieces/2": b"a\n22\n",
    }
    for name, content in {**contents, "pieces/_SUCCESS": b""}.items():
        (input_dir / name).write_bytes(content)
    digests_df = fingerprint_inputs(
        spark, str(input_dir), ["one", "empty", "pieces", "absent"], whole_file_bytes
    )
    assert digests_df.collect() == [
        ("sha256:one", digest(contents["one"])),
        ("sha256:empty", digest(b"")),
        (
            "sha256:pieces",
            digest(
                (digest(contents["pieces/1"]) + digest(contents["pieces/2"])).encode()
            ),
        ),
        ("sha256:absent", "MISSING (optional)"),
    ]


def test_hashes_large_files_on_hadoop_only_filesystem(spark, tmp_path):
    contents = {
        "noise+1": random.Random(0).randbytes(300_000),
        "returns": b"a,b\r" * 50_000,
        "line": b"\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.digests.link./in", tmp_path.as_uri()
    )
    digests_df = fingerprint_inputs(
        spark, "viewfs://digests/in", list(contents), whole_file_bytes=0
    )
    assert [row.note_value for row in digests_df.collect()] == [
        hashlib.sha256(raw).hexdigest() for raw in contents.values()
    ]
