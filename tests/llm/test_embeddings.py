import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode

from lotledger.llm import embeddings
from lotledger.llm.embeddings import HashTables, find_near_duplicate_vectors
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import compute_component_ids, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def run_near_duplicate_search(spark, rows, **options) -> Counter:
    vectors_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA).repartition(3), "kept", "vector"
    )
    return Counter(
        map(
            tuple,
            find_near_duplicate_vectors(
                vectors_df, within="label", **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "noise", [(0.14, 0.14), (0.02, 0.22)], ids=["at the threshold", "core and fringe"]
)
def test_edges_and_components_match_brute_force(spark, noise):
    rng = np.random.default_rng(0)
    cluster_sizes = [150, 20, 5, 3, 2, 2, *[1] * 60]
    noise_scales = [np.linspace(*noise, size)[:, None] for size in cluster_sizes]
    vectors = np.vstack(
        [
            rng.normal(size=32) + scale * rng.normal(size=(len(scale), 32))
            for scale in noise_scales
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[:10], 3 * vectors[170:175]]))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert run_near_duplicate_search(
        spark, rows, block_rows=32, miss_chance=1e-7
    ) == Counter(expected)
    assert 1000 < adjacency.sum() < 150 * 149


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    partner_counts = []
    compare_tiles = embeddings.compare_tiles

    def compare_tiles_spy(members, partners, *args):
        partner_counts.append(members.select(explode(partners)).count())
        return compare_tiles(members, partners, *args)

    monkeypatch.setattr(embeddings, "compare_tiles", compare_tiles_spy)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=32) + 0.03 * rng.normal(size=(5000, 32))
    actual = run_near_duplicate_search(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        block_rows=32,
    )
    assert actual == Counter((vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000))
    assert partner_counts == [0]


@pytest.mark.parametrize("block_rows", [1, 512])
def test_handles_edge_case_vectors(spark, block_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates
    ]
    assert run_near_duplicate_search(
        spark, rows + duplicates, block_rows=block_rows
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert not run_near_duplicate_search(spark, [])


@pytest.mark.parametrize("table_size", [100, 10**7])
def test_lsh_meets_recall_at_threshold_and_orthogonal_vectors_rarely_collide(
    table_size,
):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 48, 2)))[0].transpose(
        2, 0, 1
    )
    hash_tables = HashTables.for_recall(0.98, 0.01, table_size)
    at_threshold = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    assert (hash_tables.buckets(base) == hash_tables.buckets(at_threshold)).any(
        axis=1
    ).mean() >= 0.98
    assert (hash_tables.buckets(base) == hash_tables.buckets(orthogonal)).any(
        axis=1
    ).mean() <= 0.005
