import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm.mixing import SourceMixer, _pivotal_sample, assign_cyclic_weights
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
    split_words,
)


def weights(spark, *rows):
    return create_literal_df(spark, rows, "source string, weight double")


def test_pivotal_sampling_preserves_total_and_probabilities_and_leaves_one_unit_undecided():
    rng = np.random.default_rng(0)
    sizes = np.array([90, 40, 40, 17, 5, 1])
    probabilities = np.array([0.2, 0.9, 0.5, 0.35, 0.7, 0.1])
    outcomes = []
    for _ in range(3000):
        units = pa.table(
            {
                "unit": range(6),
                "size": sizes,
                "mass": sizes * probabilities,
                "draw": rng.random(6),
            }
        )
        sampled = _pivotal_sample(units)
        outcomes.append(sampled["mass"].to_numpy() / sizes)
        assert (
            set(outcomes[-1][~sampled["is_held"].to_numpy()]) <= {0, 1}
            and sum(sampled["is_held"].to_pylist()) == 1
        )
    assert np.allclose(np.array(outcomes) @ sizes, sizes @ probabilities)
    assert np.allclose(np.mean(outcomes, axis=0), probabilities, atol=0.03)


def test_multilevel_sampling_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 700
        + ["middle"] * 150
        + ["tiny"] * 10
        + [None] * 100
        + ["unwanted"] * 40
    )
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    weights_df = weights(
        spark,
        ("hot", 2),
        ("middle", 3),
        ("middle", 1),
        ("tiny", 9),
        (None, 1),
        ("absent", 5),
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    remaining_budget = sizes.total() - 3 * sizes["tiny"] - 3 * sizes["middle"]
    targets = {
        "hot": remaining_budget * 2 / 3,
        None: remaining_budget / 3,
        "tiny": 3 * sizes["tiny"],
        "middle": 3 * sizes["middle"],
    }

    plan = SourceMixer(documents(spark, rows), weights_df, fan_in=16).plan().collect()
    for source, size in sizes.items():
        source_rows, target = [
            row for row in plan if row.source == source
        ], targets.get(source, 0)
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 20
        assert {row.copies for row in source_rows} == {
            math.floor(target / size),
            math.ceil(target / size),
        }
    assert set(
        SourceMixer(documents(spark, rows[::-1], partitions=7), weights_df, fan_in=16)
        .plan()
        .collect()
    ) == set(plan)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(make_edge_case_texts())]
    rows += [
        (None, "no id", "b"),
        (None, "none either", "b"),
        *[(50, "twice over", "b")] * 2,
        (51, None, "empty"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "target")
    mixer = SourceMixer(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]))
    plan = mixer.plan().collect()
    mixed_df = mixer.documents()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        row.copies == (3 if row.source == "b" else 0)
        for row in plan
        if row.source != "a" or not row.size
    )
    actual = mixed_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert mixed_df.dtypes == docs_df.dtypes and all(map(keeps_clashes, actual))


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = documents(
        spark, [(0, "", source) for source in ("b", None, "😀", "Z", "b", "\uff21")]
    )
    assert dict(assign_cyclic_weights(docs_df, [1, 2, 3]).collect()) == {
        "Z": 1,
        "b": 2,
        "\uff21": 3,
        "😀": 1,
        None: 2,
    }


def test_empty_input_returns_no_rows(spark):
    mixer = SourceMixer(documents(spark, []), weights(spark))
    assert mixer.plan().collect() == mixer.documents().collect() == []
