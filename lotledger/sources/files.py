"""File and directory utilities for any file system Spark is configured to access."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

# File extensions that Spark's text sources decompress automatically.
COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_SAMPLE_BYTES = 2**16


class PartFile(NamedTuple):
    name: str
    path: str
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    resolved_paths = (_get_fs_and_path(spark, path) for path in (path_a, path_b))
    return (
        len(
            {
                fs.makeQualified(hadoop_path).toString()
                for fs, hadoop_path in resolved_paths
            }
        )
        == 1
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, fetched in bulk, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def list_part_files(spark: SparkSession, path: str) -> list[PartFile]:
    """List the non-hidden files at a file or directory path, sorted by name. A missing path yields an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths_and_sizes = (
        (status.getPath().toString(), status.getLen())
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    part_files = (
        PartFile(path.rpartition("/")[2], path, size) for path, size in paths_and_sizes
    )
    return sorted(file for file in part_files if not file.name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_partition_dir_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the directory name Spark uses for the partition `column=value`."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, str(value))


def is_compressed(file: PartFile) -> bool:
    return file.name.lower().endswith(COMPRESSED_EXTENSIONS)


def read_head(spark: SparkSession, file: PartFile, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, file.path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def detect_line_separator(spark: SparkSession, file: PartFile) -> str:
    """Return CR if the start of the file has more than twice as many CRs as LFs, otherwise LF (including for CRLF)."""
    head = b"" if is_compressed(file) else read_head(spark, file, _SAMPLE_BYTES)
    return "\r" if head.count(b"\r") > 2 * head.count(b"\n") else "\n"
