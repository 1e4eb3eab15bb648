"""Tests that stored tables and their batch jobs are unaffected by batching, input order, reruns and interruptions."""

import random
import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from lotledger.__main__ import main
from lotledger.operators.relational import create_literal_df
from lotledger.plans import deliveries, history, markets, quality, sql
from lotledger.policy import Policy
from lotledger.schemas import SCHEMAS
from lotledger.sources.tables import read_table
from lotledger.stores.contacts import ContactStore, HistoryStore
from lotledger.stores.tables import KeyedTable, StoredTable
from tests.support import (
    assert_matches_sql,
    normalize_rows,
    read_table_rows,
    write_table,
)

SCHEMA = "id int, version int, value string"


def make_batches_with_replay(
    rows: list[dict], num_batches: int = 3
) -> list[list[dict]]:
    """Split rows into random batches, repeating the first batch at the end to simulate a replay."""
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[i % num_batches :: num_batches] for i in range(num_batches + 1)]


def test_failed_write_preserves_table_and_replay_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    failing_df = spark.range(2, 10, 1, 4).select(
        when(col("id") < 9, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df, 1)
    assert normalize_rows(table.read()) == [(0,), (1,)]

    for _ in range(2):
        table.append(spark.range(2, 3), 1)
    assert normalize_rows(table.read()) == [(0,), (1,), (2,)]
    assert normalize_rows(table.read(before=1)) == [(0,), (1,)] and normalize_rows(
        table.read(since=1)
    ) == [(2,)]


def test_upsert_keeps_latest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], newest=["version"], merge_every=2
    )
    for batch in (
        [(1, 5, None), (1, 2, "old")],
        [(2, 1, "b")],
        [(1, 4, "late")],
        [(2, 3, "c"), (1, None, "undated")],
    ):
        table.upsert(create_literal_df(spark, batch, SCHEMA))
    assert normalize_rows(table.read()) == normalize_rows([(1, 5, None), (2, 3, "c")])
    assert spark.read.parquet(str(tmp_path / "000000000003-since0")).count() == 2


def test_compaction_limits_directories_read_and_keeps_commits_readable(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint", sort_by=["id"], merge_every=3
    )
    for i in range(14):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert list(table.commits()) == [13, 12, 11, 8]
    assert sorted(row.id for row in table.read().collect()) == list(range(14))
    assert sorted(row.id for row in table.read(before=8, since=2).collect()) == list(
        range(2, 8)
    )
    table.replace(spark.range(1), 16)
    table.append(spark.range(1, 2))
    assert normalize_rows(table.read()) == [(0,), (1,)]


def test_upsert_deletes_replaced_rows_missing_from_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id", "version"], merge_every=2)
    ids_to_replace = create_literal_df(spark, [(1,)], "id int")
    table.upsert(
        create_literal_df(spark, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], SCHEMA)
    )
    for batch in ([(1, 1, "d")], [], [(1, 2, "e")]):
        table.upsert(
            create_literal_df(spark, batch, SCHEMA),
            replacing=table.read(only=ids_to_replace),
        )
        assert normalize_rows(table.read()) == normalize_rows([*batch, (2, 1, "c")])


def test_contact_stores_handle_out_of_order_and_replayed_batches(
    spark, dirty_dir, tmp_path
):
    contacts = read_table(spark, dirty_dir, "contacts")
    contact_store = ContactStore(spark, str(tmp_path / "merged"))
    history_store = HistoryStore(spark, str(tmp_path / "history"))
    for batch in make_batches_with_replay(
        read_table_rows(dirty_dir, "contact_updates")
    ):
        updates = create_literal_df(
            spark, [tuple(row.values()) for row in batch], SCHEMAS["contact_updates"]
        )
        contact_store.load(contacts)
        contact_store.merge(updates)
        history_store.record(contacts, updates)
    assert_matches_sql(
        contact_store.read(), sql.statement("merge_contact_updates"), dirty_dir
    )
    assert_matches_sql(
        contact_store.quarantine.read(),
        sql.expand_references("FROM contact_updates EXCEPT $valid_updates"),
        dirty_dir,
    )
    assert_matches_sql(
        history_store.read(), sql.statement("contact_history"), dirty_dir
    )


def test_late_update_splits_existing_validity_period(spark, tmp_path):
    def make_update(month: int):
        row = (
            month,
            1,
            "upsert",
            datetime(2025, month, 1),
            datetime(2026, 1, 1),
            None,
            None,
            str(month),
            None,
            None,
        )
        return create_literal_df(spark, [row], SCHEMAS["contact_updates"])

    store = HistoryStore(spark, str(tmp_path))
    for month in (1, 9, 5):
        store.record(
            create_literal_df(spark, [], SCHEMAS["contacts"]), make_update(month)
        )
    periods = store.read().select(
        "version_no", F.month("valid_from"), F.month("valid_to"), "is_current"
    )
    assert normalize_rows(periods) == [
        (1, 1, 5, False),
        (2, 5, 9, False),
        (3, 9, None, True),
    ]


def test_lot_files_merge_in_any_order(spark, dirty_dir, tmp_path):
    for batch_id, files in enumerate(
        make_batches_with_replay(read_table_rows(dirty_dir, "feed_files"), 2)
    ):
        write_table(tmp_path / str(batch_id), "feed_files", files)
        lots = deliveries.merge_delivered_lots(
            spark, str(tmp_path / str(batch_id)), str(tmp_path / "out")
        )
    assert_matches_sql(lots, sql.statement("merge_delivered_lots"), dirty_dir)

    quarantine = KeyedTable(
        spark,
        str(tmp_path / "out/unusable_files"),
        deliveries.UNUSABLE_SCHEMA,
        ["file_id"],
    )
    unusable_files_sql = """
        SELECT file_id FROM feed_files LEFT JOIN $resolve_headers USING (file_id) WHERE file_name = 'pluto.csv'
        GROUP BY file_id HAVING count(header) FILTER (role IN ('bbl', 'zipcode', 'unitsres')) < 3"""
    assert_matches_sql(
        quarantine.read().select("file_id"),
        sql.expand_references(unusable_files_sql),
        dirty_dir,
    )


def test_backfill_is_idempotent_and_quarantines_failed_deliveries(
    spark, dirty_dir, tmp_path
):
    for _ in range(2):
        scores = deliveries.backfill_delivery_scores(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(scores, sql.statement("backfill_delivery_scores"), dirty_dir)
    failed_df = spark.read.parquet(str(tmp_path / "failed_deliveries"))
    assert_matches_sql(
        failed_df,
        sql.expand_references("FROM $validate_deliveries WHERE verdict <> 'ok'"),
        dirty_dir,
    )
    assert failed_df.select("verdict").distinct().count() == 4


def list_part_files(folder) -> set:
    return set(folder.rglob("part-*"))


def test_rerunning_one_neighborhood_preserves_other_partitions(
    spark, dirty_dir, tmp_path
):
    markets.neighborhood_manager_scores(spark, dirty_dir, str(tmp_path))
    files_before = list_part_files(tmp_path / "reports/neighborhood_id=7")
    no_match_policy = Policy(unit_min=900, unit_max=901)
    result = markets.neighborhood_manager_scores(
        spark, dirty_dir, str(tmp_path), no_match_policy, only=[3]
    )
    assert normalize_rows(result.select("neighborhood_id").distinct()) == [(7,), (8,)]
    assert files_before and files_before == list_part_files(
        tmp_path / "reports/neighborhood_id=7"
    )


def test_cli_selectively_overwrites_malformed_zipcodes(spark, tmp_path):
    zipcodes = ["10021", "00000", "10021-1234", "../x y=", "z" * 300, "-0001"]
    keys = [
        {
            "row_no": lot,
            "bbl": f"100001000{lot}",
            "boro": "1",
            "block": "1",
            "lot": str(lot),
        }
        for lot in range(6)
    ]
    write_table(
        tmp_path,
        "tax_lots",
        [{**key, "zipcode": zipcode} for key, zipcode in zip(keys, zipcodes)],
    )
    write_table(
        tmp_path, "registrations", [{**key, "registration_id": "1"} for key in keys]
    )
    write_table(tmp_path, "violations", [])
    for agent_name, extra_args in (("Old", []), ("New", ["--only", *zipcodes[1:4]])):
        write_table(
            tmp_path,
            "contacts",
            [{"row_no": 1, "registrationid": "1", "agent_name": agent_name}],
        )
        main(
            [
                "manager_lots",
                "--data-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path / "out"),
                *extra_args,
            ]
        )
    actual = dict(
        spark.read.parquet(str(tmp_path / "out/result"))
        .select("zipcode", "manager")
        .collect()
    )
    assert actual == dict(zip(zipcodes, ["Old", "New", "New", "New", "Old", "Old"]))


def test_new_export_overwrites_all_tier_partitions(spark, dirty_dir, tmp_path):
    markets.manager_dossiers(spark, dirty_dir, str(tmp_path))
    partition_formats = {
        (path.parent.name, path.suffix) for path in list_part_files(tmp_path)
    }
    assert partition_formats == {("tier=A", ".json"), ("tier=B", ".json")}
    markets.manager_dossiers(spark, dirty_dir, str(tmp_path), Policy(tier_a_score=101))
    assert {path.parent.name for path in list_part_files(tmp_path)} == {"tier=B"}
