import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from lotledger.llm.sharding import assign_shards, write_shards
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import keeps_clashes, add_conflicting_columns

SCHEMA = "doc_id long, bytes long, x double, y double, kind string"


def run_shard_assignment(spark, rows, partitions=3, dimensions="xy", **options):
    df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA).repartition(partitions), "shard", "slot"
    )
    return assign_shards(
        df, col("bytes"), [col(name) for name in dimensions], **options
    )


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def build_reference_kd_tree(
    rows: list[tuple], num_leaves: int, spans: list[float]
) -> list[list[int]]:
    if num_leaves == 1:
        return [sorted(row[0] for row in rows)]
    axis = max(
        (2, 3),
        key=lambda axis: (
            max(row[axis] for row in rows) - min(row[axis] for row in rows)
        )
        / spans[axis],
    )
    rows = sorted(rows, key=lambda row: row[axis])
    target_bytes = sum(row[1] for row in rows) * (num_leaves // 2) / num_leaves
    split = min(
        range(len(rows), -1, -1),
        key=lambda index: abs(sum(row[1] for row in rows[:index]) - target_bytes),
    )
    return build_reference_kd_tree(
        rows[:split], num_leaves // 2, spans
    ) + build_reference_kd_tree(rows[split:], num_leaves - num_leaves // 2, spans)


def test_shards_match_reference_kd_tree(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randint(1, 99), rng.random() ** 8, rng.gauss(0, 1e6), "")
        for doc_id in range(700)
    ]
    spans = [
        None,
        None,
        *(
            max(row[axis] for row in rows) - min(row[axis] for row in rows)
            for axis in (2, 3)
        ),
    ]
    sharded_df = run_shard_assignment(
        spark, rows, target_bytes=math.ceil(sum(row[1] for row in rows) / 6.5)
    )
    shards = group_by_shard(sharded_df)
    assert [
        [row.doc_id for row in shards[shard]] for shard in range(7)
    ] == build_reference_kd_tree(rows, 7, spans)
    for left, right in combinations(range(7), 2):
        assert any(
            max(row[axis] for row in shards[left])
            < min(row[axis] for row in shards[right])
            for axis in "xy"
        )
    assert keeps_clashes(shards[0][0])

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards/shard=3")).count() == len(
        shards[3]
    )


def test_shards_are_balanced_and_deterministic_with_ties_invalid_values_and_skew(spark):
    rows = [
        (doc_id, 10, 1.0, 1.0, "hot" if doc_id % 3 == 0 else f"group {doc_id // 6}")
        for doc_id in range(900)
    ]
    rows += [
        (None, None, None, None, None),
        (900, -5, math.nan, math.inf, None),
        *[(901, 10, 1.0, -math.inf, "")] * 2,
    ]
    options = {"shards": 4, "group": col("kind"), "dimensions": ["x", "y", "kind"]}
    shards = group_by_shard(run_shard_assignment(spark, rows, **options))
    assert Counter(
        row.doc_id for shard_rows in shards.values() for row in shard_rows
    ) == Counter(row[0] for row in rows)
    assert all(
        abs(sum(max(row.bytes or 0, 0) for row in shard_rows) - 9020 / 4) <= 40
        for shard_rows in shards.values()
    )
    shards_per_group = Counter(
        kind
        for shard_rows in shards.values()
        for kind in {row.kind for row in shard_rows}
    )
    assert [kind for kind, count in shards_per_group.items() if count > 1] == ["hot"]
    rerun = group_by_shard(
        run_shard_assignment(spark, rows[::-1], partitions=5, **options)
    )
    assert all(
        [row.doc_id for row in rerun[shard]] == [row.doc_id for row in shards[shard]]
        for shard in shards
    )


def test_identical_rows_are_distributed_evenly(spark):
    shards = group_by_shard(
        run_shard_assignment(spark, [(1, 5, 0.0, 0.0, "")] * 90, shards=3)
    )
    assert [len(shards[shard]) for shard in range(3)] == [30] * 3


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_rows_than_shards(spark, count):
    sharded_rows = run_shard_assignment(
        spark, [(1, 5, 0.0, 0.0, "")] * count, shards=3
    ).collect()
    assert [(row.shard in range(3), row.slot) for row in sharded_rows] == [
        (True, 0)
    ] * count


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError):
        run_shard_assignment(spark, [], shards=2, target_bytes=10)
