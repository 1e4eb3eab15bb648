"""SHA-256 digests of input files, used to trace a report to its exact inputs.

Files of any size are read through Spark data sources, so Spark's file systems and credentials apply.
"""

import hashlib
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, sha2, url_decode

from lotledger.layouts import MISSING_OPTIONAL_MARKER, DIGEST_PREFIX
from lotledger.operators.relational import create_literal_df, unordered_digest
from lotledger.sources.files import (
    PartFile,
    escape_glob,
    is_compressed,
    detect_line_separator,
    list_part_files,
    read_head,
)

WHOLE_FILE_BYTES = 128 * 2**20

# These settings stop Spark from splitting a file or packing multiple files into one task.
_ONE_TASK_PER_FILE = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**42)
)


def _input_file_path() -> Column:
    """Return each row's source file path, URL-decoded to match directory listings."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "path"
    )


def _hash_whole_files(
    spark: SparkSession, part_files: Sequence[PartFile]
) -> dict[str, str]:
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(file.path) for file in part_files]
    )
    return dict(files_df.select("path", sha2("content", 256)).collect())


def _hash_streamed(
    spark: SparkSession, part_files: Sequence[PartFile], separator: bytes
) -> dict[str, str]:
    """Hash each file incrementally in one task, restoring the BOM and line separators that the text source strips."""
    size_and_bom = {
        file.path: (file.size, BOM_UTF8 * (read_head(spark, file, 3) == BOM_UTF8))
        for file in part_files
    }

    def hash_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = first_batch["path"][0].as_py()
        (remaining_bytes, prefix), digest = size_and_bom[path], hashlib.sha256()
        for batch in chain([first_batch], batches):
            content = prefix + separator.join(batch["line"].to_pylist())
            digest.update(content)
            remaining_bytes = remaining_bytes - len(content)
            prefix = separator
        if remaining_bytes not in (0, len(separator)):
            raise OSError(f"{path} changed while it was read")
        digest.update(separator[:remaining_bytes])
        yield pa.record_batch({"path": [path], "digest": [digest.hexdigest()]})

    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **_ONE_TASK_PER_FILE,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    lines = session.read.text(
        [escape_glob(file.path) for file in part_files], lineSep=separator.decode()
    )
    binary_lines = lines.select(
        _input_file_path(), col("value").cast("binary").alias("line")
    )
    return dict(
        binary_lines.mapInArrow(hash_file, "path string, digest string").collect()
    )


def _hash_part_files(
    spark: SparkSession, part_files: Sequence[PartFile], whole_file_bytes: int
) -> dict[str, str]:
    """Return digests keyed by path. Compressed files are read whole because the text source would decompress them."""
    digests, files_by_separator = {}, {}
    for file in part_files:
        if not file.size:
            digests[file.path] = hashlib.sha256().hexdigest()
        elif file.size <= whole_file_bytes or is_compressed(file):
            files_by_separator.setdefault(None, []).append(file)
        else:
            files_by_separator.setdefault(
                detect_line_separator(spark, file).encode(), []
            ).append(file)
    for separator, files in files_by_separator.items():
        digests |= (
            _hash_streamed(spark, files, separator)
            if separator
            else _hash_whole_files(spark, files)
        )
    return digests


def fingerprint_inputs(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return a (`note_key`, `note_value`) row with the digest of each named input in `input_dir`.

    A single file yields the digest of its bytes, regardless of size. A directory of multiple part files yields
    the digest of their hex digests concatenated in name order, so the files can be hashed in parallel.
    """
    files_by_input = {
        name: list_part_files(spark, f"{input_dir}/{name}") for name in names
    }
    digests = _hash_part_files(
        spark, list(chain.from_iterable(files_by_input.values())), whole_file_bytes
    )

    def combine_digests(part_files: list[PartFile]) -> str:
        concatenated = "".join(digests[file.path] for file in part_files)
        return (
            hashlib.sha256(concatenated.encode()).hexdigest()
            if len(part_files) > 1
            else concatenated or MISSING_OPTIONAL_MARKER
        )

    notes = [
        (DIGEST_PREFIX + name, combine_digests(part_files))
        for name, part_files in files_by_input.items()
    ]
    return create_literal_df(spark, notes, "note_key string, note_value string")


def compute_input_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under `paths` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.agg(
        unordered_digest("path", "length", "modificationTime").cast("string")
    ).first()[0]
