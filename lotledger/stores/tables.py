"""Parquet tables that incremental jobs update through numbered commits.

Each commit is a directory that becomes visible once Spark writes its _SUCCESS marker. An interrupted
write therefore leaves the table unchanged, and replaying a micro-batch with the same commit number
is idempotent. Completed commits are immutable. A table supports only one writer at a time.

Compaction is tiered: commits are periodically merged into one directory, and those directories are
merged in turn. Read and write amplification therefore grow only logarithmically with the commit count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lotledger.operators.relational import (
    join_on,
    keep_latest,
    create_literal_df,
    union_all,
)
from lotledger.sources.files import exists, list_names

COMPACTION_INTERVAL = 8
# Maximum number of values in an IN filter.
MAX_IN_LIST_SIZE = 1000

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_MERGED = "since"


def build_pushdown_filter(keys: DataFrame, col_name: str) -> Column:
    """Build a Parquet pushdown filter covering all values of a column: an IN list, or a range if there are too many."""
    values = [
        value
        for (value,) in keys.select(col_name).distinct().take(MAX_IN_LIST_SIZE + 1)
    ]
    if len(values) <= MAX_IN_LIST_SIZE:
        return col(col_name).isin(values)
    return col(col_name).between(*keys.agg(F.min(col_name), F.max(col_name)).first())


class StoredTable:
    """A table that supports append and replace. It consists of its latest snapshot and all later commits.

    Rows are sorted by `sort_by` on write, so a filter on those columns skips most of a large table.
    `condense` is applied during compaction and may drop rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_by = sort_by
        self.merge_every = merge_every
        self._condense = condense

    def commits(self, before: int | None = None, since: int = 0) -> dict[int, str]:
        """Return the fewest directories covering commits in [`since`, `before`), keyed by their last commit number."""
        commit_dirs = {}
        for dir_name in reversed(list_names(self.spark, self.path)):
            last, _, kind = dir_name.partition("-")
            if not last.isdigit() or (before is not None and int(last) >= before):
                continue
            first = (
                int(kind.removeprefix(_MERGED))
                if kind.startswith(_MERGED)
                else int(last)
            )
            if first >= since and exists(
                self.spark, f"{self.path}/{dir_name}/_SUCCESS"
            ):
                commit_dirs[int(last)], before = f"{self.path}/{dir_name}", (
                    0 if kind == _SNAPSHOT else first
                )
        return commit_dirs

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to rows written by commits in [`since`, `before`)."""
        if not (commit_dirs := self.commits(before, since).values()):
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*commit_dirs)

    def append(self, df: DataFrame, commit_no: int | None = None) -> None:
        if (current_commit := self._commit(df, commit_no, _CHANGES)) is None:
            return
        span = 1
        while (current_commit + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        first_commit = current_commit + 1 - span
        if span > 1 and not any(
            path.endswith(_SNAPSHOT)
            for path in self.commits(since=first_commit).values()
        ):
            compacted = self._condense(self.read(since=first_commit))
            compacted = (
                compacted.repartitionByRange(*self.sort_by)
                if self.sort_by
                else compacted
            )
            self._write(compacted, current_commit, f"{_MERGED}{first_commit}")

    def replace(self, df: DataFrame, commit_no: int | None = None) -> None:
        self._commit(df, commit_no, _SNAPSHOT)

    def _commit(self, df: DataFrame, commit_no: int | None, kind: str) -> int | None:
        """Write `df` and return its commit number, or None if that commit was already applied."""
        next_commit_no = self.next_commit()
        current_commit = next_commit_no if commit_no is None else commit_no
        if current_commit < next_commit_no:
            return None
        self._write(df, current_commit, kind)
        return current_commit

    def _write(self, df: DataFrame, commit_no: int, kind: str) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        writer = (
            df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
        ).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{commit_no:012d}-{kind}")


class KeyedTable:
    """A merge-on-read table with one row per `key`, where each commit stores only changed rows.

    The latest row per key wins, ordered by `newest` and then by commit number. If `newest` is
    given, the result is therefore independent of batching, arrival order and duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.key, self.newest = key, newest
        self._columns = StructType.fromDDL(schema).names
        log_schema = f"{schema}, _commit bigint, _removed boolean"
        self._log = StoredTable(
            spark, path, log_schema, sort_by, merge_every, condense=self._merge
        )

    def next_commit(self) -> int:
        return self._log.next_commit()

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to `only`, which holds a subset of the key columns.

        `where` is a predicate on key columns that is pushed down to the file scan.
        """
        versions = self._log.read(before)
        if where is not None:
            versions = versions.filter(where)
        if only is not None:
            versions = join_on(versions, only, only.columns, "left_semi")
        if len(self._log.commits(before)) > 1:
            versions = self._merge(versions)
        return versions.filter(~col("_removed")).select(*self._columns)

    def upsert(
        self,
        df: DataFrame,
        commit_no: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, and delete the stored rows in `replacing` whose keys are not in `df`."""
        current_commit = self.next_commit() if commit_no is None else commit_no
        df = df.select(*self._columns)
        changes = keep_latest(df, self.key, self.newest) if self.newest else df
        changes = changes.withColumn("_removed", lit(False))
        if replacing is not None and self._log.commits(current_commit):
            tombstones = replacing.select(*self.key, lit(True).alias("_removed"))
            combined = union_all([changes, tombstones]).withColumn(
                "_kept", ~col("_removed")
            )
            changes = keep_latest(combined, self.key, ["_kept"]).drop("_kept")
        self._log.append(
            changes.withColumn("_commit", lit(current_commit).cast("bigint")),
            current_commit,
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        return keep_latest(versions, self.key, [*self.newest, "_commit"])
