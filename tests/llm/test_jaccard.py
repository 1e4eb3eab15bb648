import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import jaccard
from lotledger.llm.id_bitmaps import build_bitmap_filter
from lotledger.llm.jaccard import JaccardJoin, JoinSettings
from lotledger.llm.shingles import (
    build_frequency_sketch,
    compute_shingle_sets,
    compute_sort_keys,
)
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    make_edge_case_texts,
    prose,
    compute_component_ids,
    add_conflicting_columns,
    split_words,
)


def make_shingles(text: str | None, size: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate text clusters with similarities on both sides of any threshold. Some are large; some share a passage."""
    shared_passage, texts = prose(rng, 40), []
    for cluster_size in (1, 1, 2, 2, 3, 3, 5, 8, 25, 70):
        base_words = f"{prose(rng, rng.randint(60, 120))} {shared_passage * (cluster_size % 2)}".split()
        for _ in range(cluster_size):
            words = base_words[: len(base_words) - rng.randrange(4)]
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = prose(rng, 1, 3)
            texts.append(" ".join(words))
    chain_words = prose(rng, 200).split()
    return texts + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)
    ]


@settings(max_examples=200)
@given(
    st.lists(st.text("aAbÄä \t\n\xa0\x00", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed_sets = [
        set(hashes)
        for hashes in compute_shingle_sets(pa.array(["skipped", *texts])[1:], size)
    ]
    raw_sets = [make_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


def test_orderings_are_distinct_and_sort_frequent_shingles_last(spark):
    rng = random.Random(0)
    shared_passage = prose(rng, 30)
    texts = [f"{prose(rng, 50)} {shared_passage}" for _ in range(20)]
    sketch = build_frequency_sketch(
        documents(spark, enumerate(texts)), words=3, orders=3, sketch_bits=14
    )
    doc_shingles, frequent_shingles = compute_shingle_sets(
        pa.array([texts[0], shared_passage]), 3
    )
    orderings = [
        doc_shingles[np.argsort(compute_sort_keys(doc_shingles, sketch, order))]
        for order in range(3)
    ]
    assert all(
        set(ordering[-len(frequent_shingles) :]) == set(frequent_shingles)
        for ordering in orderings
    )
    assert len({tuple(ordering) for ordering in orderings}) == 3


@pytest.mark.parametrize(
    "chosen",
    [
        JoinSettings(block_rows=8, sketch_bits=12, small_bucket=4),
        JoinSettings(3, Fraction(9, 10), sketch_bits=6, block_rows=16),
        JoinSettings(1, Fraction(1, 2), sketch_bits=10),
    ],
    ids=["crowded buckets", "saturated sketch", "tiny sets"],
)
def test_edges_and_components_match_brute_force(spark, configure, chosen):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = random.Random(chosen.words)
    texts = [
        *generate_near_duplicate_texts(rng),
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        "X",
        "two words",
        "TWO\nwords",
        "two",
        "two words x",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, "two words"), (None, None)]
    shingle_sets = {
        doc_id: make_shingles(text, chosen.words) for doc_id, text in enumerate(texts)
    }
    similarities = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
    }
    edges = {
        pair: score for pair, score in similarities.items() if score >= chosen.threshold
    }
    component_ids = compute_component_ids([*shingle_sets, None], edges)

    join = JaccardJoin(
        add_conflicting_columns(documents(spark, rows), "component_id"), chosen
    )
    expected = [
        (doc_id, len(make_shingles(text, chosen.words)), component_ids[doc_id])
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, join.components().collect())) == Counter(expected)
    duplicates = dict(join.copies().collect())
    assert duplicates == {
        b: a for (a, b), score in sorted(edges.items(), reverse=True) if score == 1
    }
    expected_edges = {
        pair: float(score)
        for pair, score in edges.items()
        if not duplicates.keys() & pair
    }
    assert {
        (a, b): score for a, b, score in join.links().collect()
    } == expected_edges and len(expected_edges) > 100


def test_threshold_is_inclusive_and_deduplication_keeps_one_row_per_component(spark):
    words = [f"w{i}" for i in range(40)]
    match_a, match_b, below_a, below_b = (
        " ".join(part) for part in (words[:14], words[:12], words[20:33], words[20:31])
    )
    rows = [
        (5, match_a),
        (3, match_b),
        (8, below_a),
        (9, below_b),
        (8, below_a),
        (7, "b"),
        (7, "a"),
        (1, None),
        (2, None),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (5, match_a), (None, match_a), (None, match_a)])
    )
    deduplicated_df = JaccardJoin(docs_df, JoinSettings(sketch_bits=8)).deduplicated()
    actual = deduplicated_df.collect()
    expected = [
        (3, match_b),
        (8, below_a),
        (9, below_b),
        (7, "a"),
        (1, None),
        (2, None),
        (None, match_a),
        (None, match_a),
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert deduplicated_df.dtypes == docs_df.dtypes and all(map(keeps_clashes, actual))


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    base_text = prose(random.Random(0), 200)
    partner_counts = []
    compare_tiles = jaccard.compare_tiles

    def compare_tiles_spy(members, partners, *args):
        partner_counts.extend(
            len(row[0] or ()) for row in members.select(partners).collect()
        )
        return compare_tiles(members, partners, *args)

    monkeypatch.setattr(jaccard, "compare_tiles", compare_tiles_spy)
    docs_df = documents(
        spark, ((doc_id, f"{base_text} own{doc_id}") for doc_id in range(1500))
    )
    components_df = JaccardJoin(
        docs_df, JoinSettings(block_rows=32, sketch_bits=14)
    ).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(partner_counts) <= 3 * 1500


@pytest.mark.parametrize("max_bits", [1, 2**30])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark, max_bits
):
    filtered_df = spark.range(60_000).filter(
        build_bitmap_filter(spark.range(0, 60_000, 3), "id", max_bits)
    )
    assert filtered_df.filter("id % 3 = 0").count() == 20_000
    assert max_bits == 1 or filtered_df.count() < 22_000


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []), JoinSettings(sketch_bits=8))
    assert join.components().collect() == join.links().collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        JoinSettings(threshold=0)
    assert JoinSettings(threshold=0.9).threshold == Fraction(9, 10)
