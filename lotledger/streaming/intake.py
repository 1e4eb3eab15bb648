"""Incremental tracking of each delivery's status as its files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    greatest,
    min_by,
    nullif,
    sha2,
    struct,
    to_json,
    when,
)

from lotledger.layouts import FILE_NAMES, REQUIRED_FILE_NAMES, VIOLATIONS
from lotledger.operators.deliveries import (
    compute_file_digests,
    latest_file_value,
    missing_files,
)
from lotledger.operators.relational import join_on
from lotledger.stores.tables import KeyedTable, StoredTable, build_pushdown_filter
from lotledger.streaming.runner import for_each_batch
from lotledger.workspace import materialize

FILE_SCHEMA = "file_id bigint, delivery_id bigint, file_name string, received_at timestamp_ntz, digest string"
STATUS_SCHEMA = (
    "delivery_id bigint, missing_files array<string>, ready_at timestamp_ntz, has_violations boolean, "
    "copy_of bigint, content string"
)


def _summarize_deliveries(files: DataFrame) -> DataFrame:
    """Aggregate files to one row per delivery. For ready deliveries, `content` is a digest for duplicate detection."""
    missing = missing_files(collect_set("file_name"))
    is_ready = array_size(missing) == 0
    arrival_times = (
        latest_file_value("received_at", name) for name in REQUIRED_FILE_NAMES
    )
    digests = (latest_file_value("digest", name) for name in FILE_NAMES)
    return files.groupBy("delivery_id").agg(
        missing.alias("missing_files"),
        when(is_ready, greatest(*arrival_times)).alias("ready_at"),
        latest_file_value("digest", VIOLATIONS.file_name)
        .isNotNull()
        .alias("has_violations"),
        when(is_ready, sha2(to_json(array(*digests)), 256)).alias("content"),
    )


def _mark_duplicates(deliveries: DataFrame) -> DataFrame:
    originals = (
        deliveries.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(min_by("delivery_id", struct("ready_at", "delivery_id")).alias("original"))
    )
    joined = join_on(deliveries, originals, ["content"], "left")
    return joined.withColumn("copy_of", nullif("original", "delivery_id"))


def track_deliveries(
    file_stream: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Track each delivery's missing files, when it became ready, and which earlier delivery it duplicates.

    File contents are hashed on arrival. Each batch recomputes the deliveries it adds files to, plus
    any that share their previous or current content digest, since their original may change.
    Statuses are stored twice, sorted by delivery ID and by content digest, to support both lookups.
    """
    spark = file_stream.sparkSession
    delivery_key = ["delivery_id"]
    content_key = ["content", "delivery_id"]
    files_table = StoredTable(
        spark, f"{state_dir}/files", FILE_SCHEMA, sort_by=delivery_key
    )
    status_table = KeyedTable(
        spark, f"{state_dir}/status", STATUS_SCHEMA, delivery_key, sort_by=delivery_key
    )
    ready_table = KeyedTable(
        spark, f"{state_dir}/ready", STATUS_SCHEMA, content_key, sort_by=content_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_table.append(batch_df, batch_id)
        affected_ids = files_table.read(since=batch_id).select(*delivery_key).distinct()
        id_filter = build_pushdown_filter(affected_ids, "delivery_id")
        changed = materialize(
            _summarize_deliveries(
                join_on(
                    files_table.read().filter(id_filter),
                    affected_ids,
                    delivery_key,
                    "left_semi",
                )
            )
        )
        stale = materialize(
            status_table.read(batch_id, affected_ids, id_filter).dropna(
                subset=["content"]
            )
        )
        digests = (
            changed.select("content").dropna().union(stale.select("content")).distinct()
        )
        content_matches = ready_table.read(
            batch_id, digests, build_pushdown_filter(digests, "content")
        ).join(affected_ids, delivery_key, "left_anti")
        statuses = materialize(
            _mark_duplicates(changed.unionByName(content_matches.drop("copy_of")))
        )
        ready_table.upsert(
            statuses.dropna(subset=["content"]), batch_id, replacing=stale
        )
        status_table.upsert(statuses, batch_id)

    for_each_batch(compute_file_digests(file_stream), process_batch, state_dir, every)
    return status_table.read().drop("content")
