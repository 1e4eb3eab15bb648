"""Test networks, partners, text similarity and lot proximity against brute-force reference implementations.

All names, addresses and typos are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from lotledger.graph import communities, partners, proximity, similarity, typos
from lotledger.graph.components import connected_components
from lotledger.operators.outreach import greedy_cover
from lotledger.operators.relational import create_literal_df
from lotledger.plans import networks, sql
from tests.support import (
    MANY_PARTITIONS_CONF,
    normalize_rows,
    connect,
    get_final_plan,
    run_query,
    get_sample_dir,
)


@pytest.fixture(params=["dirty", "sample"])
def folder(request, dirty_dir) -> str:
    return dirty_dir if request.param == "dirty" else get_sample_dir("sf0.001")


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_edge_weights(memberships) -> dict[str, Counter]:
    """Count the lots each manager shares with each partner, given (manager, bbl) pairs."""
    return {
        manager: Counter(
            dst
            for src, bbl in memberships
            if src == manager
            for dst, lot in memberships
            if lot == bbl and dst != src
        )
        for manager in {manager for manager, _ in memberships}
    }


def modularity(weights: dict[str, Counter], labels: dict[str, str]) -> float:
    volume = Counter()
    for manager, shared in weights.items():
        volume[labels[manager]] += shared.total()
    internal_weight = sum(
        lots
        for a, shared in weights.items()
        for b, lots in shared.items()
        if labels[a] == labels[b]
    )
    return internal_weight / volume.total() - sum(
        (degree_sum / volume.total()) ** 2 for degree_sum in volume.values()
    )


def generate_skewed_memberships() -> list[tuple[str, str]]:
    rng = random.Random(0)
    sizes = [60, 45, 30, 30, *(rng.randint(1, 6) for _ in range(50))]
    return [
        (f"m{manager}", f"lot{lot}")
        for lot, size in enumerate(sizes)
        for manager in rng.sample(range(120), size)
    ]


def members_of(spark, memberships):
    return partners.build_memberships(
        create_literal_df(spark, memberships, "manager string, bbl string").withColumn(
            "is_target", lit(True)
        )
    )


def test_connected_components_handles_long_chains_and_hubs_in_small_partitions(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(f"chain{step}" for step in range(300)),
        *(("hub", f"leaf{leaf}") for leaf in range(200)),
        ("é", "é"),
    ]
    edges += [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(90)]
    labels = dict(
        connected_components(
            create_literal_df(spark, edges * 2, "a string, b string"),
            edges_per_task=100,
        ).collect()
    )
    actual = {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(label == min(actual[node]) for node, label in labels.items())


def compute_expected_networks(data_dir) -> list[tuple]:
    from_clause = "$named_contacts JOIN $manager_name_variants USING (manager)"
    rows = run_query(
        data_dir, f"SELECT manager, name_key, mailing_address, phone FROM {from_clause}"
    )
    managers_by_key = defaultdict(list)
    for manager, name_key, address, phone in rows:
        managers_by_key[name_key].append(manager)
        address = " ".join(address.lower().split())
        digits = [digit for digit in phone if digit in "0123456789"]
        if (
            address not in ("", "nan", "none", "n/a", "null")
            and len(digits) == 10
            and set(digits) != {"0"}
        ):
            managers_by_key[address, *digits].append(manager)
    groups = find_connected_components(
        {row[0] for row in rows},
        (pair for names in managers_by_key.values() for pair in pairwise(names)),
    )
    return [(manager, min(group), len(group)) for manager, group in groups.items()]


@pytest.mark.parametrize("small_crowd", [1, 4, 32])
def test_partner_counts_are_exact_on_overlapping_hot_lots(spark, small_crowd):
    memberships = generate_skewed_memberships()
    expected = {
        manager: len(shared)
        for manager, shared in compute_edge_weights(memberships).items()
        if shared
    }
    assert (
        dict(
            partners.count_partners(
                members_of(spark, memberships), small_crowd
            ).collect()
        )
        == expected
    )


def test_frequent_pairs_are_exact_on_overlapping_hot_lots(spark):
    memberships = generate_skewed_memberships()
    expected = [
        (a, b, lots)
        for a, shared in compute_edge_weights(memberships).items()
        for b, lots in shared.items()
        if a < b and lots > 1
    ]
    actual_df = partners.find_frequent_pairs(members_of(spark, memberships))
    assert normalize_rows(
        actual_df.select("manager_a", "manager_b", "shared_target_lots")
    ) == normalize_rows(expected)


def test_hot_lot_does_not_cause_pair_explosion(spark):
    count = 100_000
    bbl_col = explode(array(col("manager"), lit("hot"))).alias("bbl")
    manager_lots_df = (
        spark.range(count)
        .select(col("id").cast("string").alias("manager"))
        .select("manager", bbl_col)
    )
    memberships = partners.build_memberships(
        manager_lots_df.withColumn("is_target", lit(True))
    )
    assert partners.find_frequent_pairs(memberships).isEmpty()
    assert partners.count_partners(memberships).groupBy(
        "partners"
    ).count().collect() == [(count - 1, count)]


def test_community_detection_splits_bridged_clusters_regardless_of_partitioning(
    spark, configure
):
    memberships = [
        (f"{side}{manager}", f"{side}{lot}")
        for side in "ab"
        for lot in range(4)
        for manager in range(5)
        if manager != lot
    ]
    memberships += [
        ("a0", "bridge"),
        ("b0", "bridge"),
        ("loner", "own"),
        ("x", "pair"),
        ("y", "pair"),
    ]
    expected = [
        (f"{side}{manager}", f"{side}0", 5) for side in "ab" for manager in range(5)
    ]
    expected += [("loner", "loner", 1), ("x", "x", 2), ("y", "x", 2)]
    assert normalize_rows(
        communities.detect_communities(members_of(spark, memberships))
    ) == normalize_rows(expected)
    configure(MANY_PARTITIONS_CONF)
    assert normalize_rows(
        communities.detect_communities(members_of(spark, memberships[::-1]))
    ) == normalize_rows(expected)


def test_label_propagation_runs_until_modularity_converges(spark, monkeypatch):
    rng = random.Random(1)
    scores = []
    original_measure = communities._measure
    manager_pairs = (
        rng.sample(range(lot % 6 * 25, lot % 6 * 25 + 28), 2) for lot in range(500)
    )
    memberships = [
        (f"m{manager}", f"lot{lot}")
        for lot, pair in enumerate(manager_pairs)
        for manager in pair
    ]

    def measure_spy(*args):
        scores.append((clustering := original_measure(*args)).modularity)
        return clustering

    monkeypatch.setattr(communities, "_measure", measure_spy)
    labels = dict(
        communities.detect_communities(members_of(spark, memberships), least_gain=0.05)
        .drop("members")
        .collect()
    )
    assert modularity(compute_edge_weights(memberships), labels) == pytest.approx(
        max(scores)
    )
    assert scores[3] + 0.05 < max(scores) <= max(scores[:-2]) + 0.05


def test_hot_lot_does_not_stop_other_communities_from_converging(spark):
    rng = random.Random(1)
    manager_pairs = (
        rng.sample(range(lot % 4 * 12, lot % 4 * 12 + 12), 2) for lot in range(160)
    )
    memberships = [
        (f"m{manager}", f"lot{lot}")
        for lot, pair in enumerate(manager_pairs)
        for manager in pair
    ]
    hot_memberships = [(f"h{manager}", "hot") for manager in range(2000)]
    labels = dict(
        communities.detect_communities(members_of(spark, memberships + hot_memberships))
        .drop("members")
        .collect()
    )

    assert {labels[manager] for manager, _ in hot_memberships} == {"h0"}
    for manager, shared in compute_edge_weights(memberships).items():
        label_weights = Counter(labels[partner] for partner in shared.elements())
        assert label_weights[labels[manager]] == max(label_weights.values())


def run_label_propagation_step(
    memberships, labels: dict[str, str], active_managers
) -> dict[str, str]:
    """Run one label propagation step, recomputing each active manager's label from all of its lots."""
    managers_by_lot = defaultdict(list)
    strength = Counter()
    volume = Counter()
    for manager, bbl in memberships:
        managers_by_lot[bbl].append(manager)
    for manager, bbl in memberships:
        strength[manager] += len(managers_by_lot[bbl]) - 1
        volume[labels[manager]] += len(managers_by_lot[bbl]) - 1
    label_weights = defaultdict(Counter)
    for manager, bbl in memberships:
        label_counts, current_label = (
            Counter(map(labels.get, managers_by_lot[bbl])),
            labels[manager],
        )
        top_label = max(
            label_counts, key=lambda label: (label_counts[label], volume[label], label)
        )
        label_weights[manager].update(
            {
                top_label: label_counts[top_label],
                current_label: label_counts[current_label] - 1,
            }
        )

    def choose_label(manager: str) -> str:
        share = strength[manager] / strength.total()
        other_volume = volume - Counter({labels[manager]: strength[manager]})
        return max(
            (weight - share * other_volume[label], label)
            for label, weight in label_weights[manager].items()
        )[1]

    return {**labels, **{manager: choose_label(manager) for manager in active_managers}}


def test_label_propagation_skips_converged_managers_without_missing_updates(
    spark, monkeypatch
):
    rng = random.Random(2)
    active_counts = []
    label_history = []
    original_choose = communities._choose
    manager_groups = (
        rng.sample(range(lot % 4 * 10, lot % 4 * 10 + 14), 2 + lot % 3)
        for lot in range(70)
    )
    memberships = [
        (f"m{manager}", f"lot{lot}")
        for lot, group in enumerate(manager_groups)
        for manager in group
    ]
    memberships += [
        (f"couple{manager}", f"house{manager // 2}") for manager in range(400)
    ]
    names = sorted({manager for manager, _ in memberships})

    def choose_spy(links, managers, clustering, total_strength):
        active_counts.append(managers.count())
        label_history.append(
            {
                names[row.manager - 1]: names[row.community - 1]
                for row in clustering.labels.collect()
            }
        )
        return original_choose(links, managers, clustering, total_strength)

    monkeypatch.setattr(communities, "_choose", choose_spy)
    communities.detect_communities(members_of(spark, memberships))
    hashes = (
        create_literal_df(spark, zip(names), "manager string")
        .select("manager", xxhash64("manager"))
        .collect()
    )
    for step, (before, after) in enumerate(pairwise(label_history)):
        assert after == run_label_propagation_step(
            memberships,
            before,
            [
                name
                for name, name_hash in hashes
                if step == 0 or name_hash % 2 == step % 2
            ],
        )
    assert active_counts[0] == len(names) and max(active_counts[4:]) <= len(names) / 20


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_fuzzy_matches(keys) -> list[tuple]:
    char_counts = {key: Counter(key) for key in keys}
    candidates = (
        (a, b)
        for a, b in combinations(sorted(keys), 2)
        if abs(len(a) - len(b)) <= 2 and (char_counts[a] - char_counts[b]).total() <= 2
    )
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]


def add_typos(rng: random.Random, text: str, edits: int, alphabet: str = "abé𝒜") -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("bucket_size", [1, 16])
def test_finds_all_typo_pairs(spark, bucket_size):
    rng = random.Random(bucket_size)
    stems = [
        "".join(rng.choices("abé𝒜", k=length))
        for length in (1, 3, 8, 9, 10, 11, 23, 150)
    ]
    stems += ["".join(rng.choices("abc", k=5)) + "managementllc" for _ in range(25)]
    keys = {
        add_typos(rng, stem, edits) for stem in stems for edits in (0, 1, 1, 2, 2, 2, 3)
    }
    actual_df = typos.find_typo_pairs(
        create_literal_df(spark, [(key,) for key in keys], "key string"), bucket_size
    )
    assert normalize_rows(actual_df) == normalize_rows(find_fuzzy_matches(keys))


@pytest.mark.parametrize("bucket_size", [2, 64])
def test_finds_two_edits_of_any_type_at_any_position(spark, bucket_size):
    def generate_edits(text: str, letter: str) -> set[str]:
        splits = [
            (text[:pos], text[pos + skip :])
            for pos in range(len(text) + 1)
            for skip in (0, 1)
        ]
        return {
            head + middle + tail for head, tail in splits for middle in ("", letter)
        }

    keys = {
        key
        for stem in ("ab", "cdefghijk")
        for variant in generate_edits(stem, "x")
        for key in generate_edits(variant, "y")
    }
    actual_df = typos.find_typo_pairs(
        create_literal_df(spark, zip(keys), "key string"), bucket_size
    )
    assert normalize_rows(actual_df) == normalize_rows(find_fuzzy_matches(keys))


@pytest.mark.parametrize(
    "keys",
    [[], [None], [None, "", "a", "ab", "ab", "ba", "abcdefgh", "abcdefgh", "bcdefgha"]],
)
def test_typo_pairs_are_unique_with_null_empty_and_duplicate_keys(spark, keys):
    actual_df = typos.find_typo_pairs(create_literal_df(spark, zip(keys), "key string"))
    assert normalize_rows(actual_df) == normalize_rows(
        find_fuzzy_matches(set(keys) - {None})
    )


def test_bucket_fanout_per_name_is_bounded(spark):
    rows = [
        ("abcdefghijkl", 0, "abcdefghijkl", size, size == 12) for size in (10, 11, 12)
    ]
    entries_df = create_literal_df(
        spark, rows, "key string, bucket int, text string, size int, is_stored boolean"
    )
    assert typos._refine_buckets(entries_df).count() == 24


def test_names_shuffle_only_by_bucket_and_indexed_names_shuffle_once(spark):
    keys_df = create_literal_df(
        spark, zip(["abcdefgh", "abcdefghi", "abcxefgh"]), "key string"
    )
    plan = get_final_plan(typos.find_typo_pairs(keys_df)).partition("Initial Plan")[0]
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == [
        "key_a",
        "bucket",
        "bucket",
    ]


def test_names_with_long_common_prefix_are_refined_once(spark, monkeypatch):
    rng = random.Random(0)
    row_counts = []
    original_trim = typos._trim

    def trim_spy(entries_df):
        row_counts.append(original_trim(entries_df).count())
        return original_trim(entries_df)

    monkeypatch.setattr(typos, "_trim", trim_spy)
    keys = list(
        {
            "harborviewpropertymanagement" + "".join(rng.choices("abcdef", k=8))
            for _ in range(3000)
        }
    )
    with connect("") as connection:
        connection.register("keys", pa.table({"key": keys}))
        query = "SELECT a.key, b.key, levenshtein(a.key[29:], b.key[29:]) AS d FROM keys a JOIN keys b ON a.key < b.key"
        expected = connection.sql(f"{query} WHERE d <= 2").fetchall()
    assert normalize_rows(
        typos.find_typo_pairs(create_literal_df(spark, zip(keys), "key string"))
    ) == normalize_rows(expected)
    assert len(expected) > 1000 and row_counts == [len(keys)]


def test_similar_names(spark, folder):
    contact_counts = dict(
        run_query(
            folder,
            "SELECT name_key, sum(contact_rows) FROM $manager_name_variants WHERE length(name_key) >= 8 GROUP BY 1",
        )
    )
    expected = [
        (a, b, distance, contact_counts[a], contact_counts[b])
        for a, b, distance in find_fuzzy_matches(contact_counts)
    ]
    assert expected and normalize_rows(
        networks.similar_manager_names(spark, folder)
    ) == normalize_rows(expected)


def assert_near_duplicate_recall(actual, texts) -> None:
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
        if len(text) > 2
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected = set(normalize_rows(pair for pair in pairs if pair[2] >= 0.7))
    actual = normalize_rows(actual)
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= len(expected) - max(2, 0.05 * len(expected))


def test_refining_oversized_address_buckets_preserves_matches(spark):
    rng = random.Random(0)
    streets = [
        f"{rng.randrange(999)} {''.join(rng.choices('aeklmnorst', k=9))} ave"
        for _ in range(120)
    ]
    addresses = [
        street + "; leave all post with the porter at the side door" * (index % 2)
        for index, street in enumerate(streets)
    ]
    texts = {
        add_typos(rng, address, edits) for address in addresses for edits in (0, 1, 2)
    } | {"", "ab"}
    texts_df = create_literal_df(spark, [(text,) for text in texts], "text string")
    refined = similarity.find_near_duplicate_texts(texts_df, bucket_size=1).collect()
    assert_near_duplicate_recall(refined, texts)
    assert normalize_rows(refined) == normalize_rows(
        similarity.find_near_duplicate_texts(texts_df, bucket_size=len(texts))
    )


def test_bucket_entries_exclude_address_text(spark, monkeypatch):
    rng = random.Random(0)
    schemas = []
    original_plausible = similarity._plausible

    def plausible_spy(candidates_df, threshold):
        schemas.append(candidates_df.select("smaller", "larger").schema.simpleString())
        return original_plausible(candidates_df, threshold)

    monkeypatch.setattr(similarity, "_plausible", plausible_spy)
    addresses = ["".join(rng.choices("aeklmnorst ", k=200)) for _ in range(10)]
    texts = [
        add_typos(rng, address, edits)
        for address in addresses
        for edits in (0, 0, 1, 2)
    ]
    actual_df = similarity.find_near_duplicate_texts(
        create_literal_df(spark, zip(texts), "text string"), bucket_size=2
    )
    assert_near_duplicate_recall(actual_df, texts)
    assert len(schemas) == 2 and not any("string" in schema for schema in schemas)


def test_similar_addresses(spark, folder):
    raw_addresses = run_query(
        folder,
        "SELECT mailing_address FROM $prepare_contacts WHERE lower(mailing_address) NOT IN $blanks",
    )
    assert_near_duplicate_recall(
        networks.similar_addresses(spark, folder),
        {" ".join(text.lower().split()) for (text,) in raw_addresses},
    )


@pytest.mark.parametrize("radius", [5, 300])
def test_neighbor_counts_are_exact_including_radius_boundary(spark, radius):
    rng = random.Random(radius)
    weights = {
        (rng.randint(-radius, radius), rng.randint(-2 * radius, radius)): rng.randint(
            1, 3
        )
        for _ in range(400)
    }
    weights.update(
        {
            (0, 0): 1,
            (radius, 0): 1,
            (radius + 1, 0): 1,
            (-3 * radius // 5, 4 * radius // 5): 1,
            (2**31 - 1, -(2**31)): 1,
        }
    )
    points_df = create_literal_df(
        spark,
        [(*point, weight) for point, weight in weights.items()],
        "xcoord int, ycoord int, weight int",
    )
    actual_df = (
        proximity.find_boxes_within_radius(points_df, radius)
        .groupBy(*proximity.AXES)
        .agg(F.sum("reached.weight"))
    )
    assert normalize_rows(actual_df) == normalize_rows(
        (*a, sum(weight for b, weight in weights.items() if math.dist(a, b) <= radius))
        for a in weights
    )


def test_building_clusters(spark, folder):
    lots = {
        row[0]: row[1:]
        for row in run_query(
            folder,
            "SELECT bbl, unitsres, xcoord, ycoord FROM $current_lots WHERE is_target",
        )
    }
    geocoded_bbls = [bbl for bbl, attributes in lots.items() if None not in attributes]
    groups = find_connected_components(
        lots,
        (
            (a, b)
            for a, b in combinations(geocoded_bbls, 2)
            if math.dist(lots[a][1:], lots[b][1:]) <= 300
        ),
    )
    expected = [
        (bbl, min(group), len(group), sum(lots[other][0] for other in group))
        for bbl, group in groups.items()
    ]
    assert normalize_rows(networks.building_clusters(spark, folder)) == normalize_rows(
        expected
    )


@pytest.mark.parametrize("shift", [0, -1_000_003])
def test_clustering_dense_grid_cells_is_translation_invariant(spark, shift):
    rng = random.Random(0)
    centers = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(45)]
    points = [
        (x + rng.randrange(90), y + rng.randrange(90))
        for x, y in centers
        for _ in range(10)
    ]
    points += [(9000, 0), (9180, 240), (9481, 240)]
    lots = {
        f"{index:04}": (x + shift, y + shift) for index, (x, y) in enumerate(points)
    }
    groups = find_connected_components(
        lots,
        (
            (a, b)
            for a, b in combinations(lots, 2)
            if math.dist(lots[a], lots[b]) <= 300
        ),
    )
    rows = [(bbl, 1.0, *point) for bbl, point in lots.items()]
    actual_df = proximity.cluster_lots(
        create_literal_df(
            spark, rows, "bbl string, unitsres double, xcoord int, ycoord int"
        ),
        300,
    )
    assert normalize_rows(actual_df.drop("cluster_units")) == normalize_rows(
        (bbl, min(group), len(group)) for bbl, group in groups.items()
    )


def compute_greedy_cover(manager_lots: list[tuple]) -> list[tuple]:
    selected, covered_units = [], 0.0
    while manager_lots and len(selected) < 20:
        gains = Counter()
        for manager, _, units in manager_lots:
            gains[manager] += units
        best = min(gains, key=lambda manager: (-gains[manager], manager))
        lots, covered_units = {
            bbl for manager, bbl, _ in manager_lots if manager == best
        }, covered_units + gains[best]
        selected.append(
            (len(selected) + 1, best, len(lots), gains[best], covered_units)
        )
        manager_lots = [row for row in manager_lots if row[1] not in lots]
    return selected


def test_greedy_cover_with_small_shortlist_matches_reference_despite_ties(spark):
    rng = random.Random(0)
    manager_lots = [
        (f"m{manager}", f"lot{lot}", 30.0)
        for lot in range(90)
        for manager in rng.sample(range(50), 2)
    ]
    manager_lots_df = create_literal_df(
        spark, manager_lots, "manager string, bbl string, unitsres double"
    )
    assert normalize_rows(greedy_cover(manager_lots_df, shortlist=3)) == normalize_rows(
        compute_greedy_cover(manager_lots)
    )
