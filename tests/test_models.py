"""Test model quality on held-out rows and robustness to dirty data. All names and addresses are synthetic."""

import random
from datetime import date
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, year

from lotledger.models import descriptions, identities, lots, matching, segments
from lotledger.operators.relational import create_literal_df
from lotledger.plans import learning, quality
from lotledger.plans.housing import HousingDataset
from lotledger.stores.tables import KeyedTable
from lotledger.workspace import materialize
from tests.support import (
    normalize_rows,
    run_query,
    get_sample_dir,
    read_table_rows,
    write_table,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = scores[labels.astype(bool)].to_numpy()[:, None]
    negatives = scores[~labels.astype(bool)].to_numpy()
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def run_holdout_evaluation(
    job, spark, tmp_path
) -> tuple[pd.DataFrame, pd.DataFrame, dict]:
    """Run a job on the sample data and return all predictions, the test split and the reported metrics."""
    predictions_df = job(spark, get_sample_dir("sf0.01"), str(tmp_path)).toPandas()
    test_df = predictions_df[predictions_df.used_for == "test"]
    metrics = pd.read_parquet(tmp_path / "quality").set_index("metric").value.to_dict()
    assert metrics["test_rows"] == len(test_df) >= 200
    return predictions_df, test_df, metrics


def test_unit_estimates_beat_median_baseline(spark, tmp_path):
    predictions_df, test_df, metrics = run_holdout_evaluation(
        learning.estimate_units, spark, tmp_path
    )
    mae = (test_df.estimated_units - test_df.unitsres).abs().mean()
    assert (
        mae
        <= (
            predictions_df[predictions_df.used_for == "train"].unitsres.median()
            - test_df.unitsres
        )
        .abs()
        .mean()
        / 2
    )
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize(
    ("job", "label", "floor"),
    [
        (learning.predict_mixed_use, "label", 0.85),
        (learning.violation_risk, "label", 0.78),
        (learning.learned_contact_match, "same_manager", 0.9),
    ],
)
def test_probabilities_meet_minimum_auc_and_are_calibrated(
    spark, tmp_path, job, label, floor
):
    _, test_df, metrics = run_holdout_evaluation(job, spark, tmp_path)
    assert area_under_roc(test_df[label], test_df.probability) == pytest.approx(
        metrics["area_under_roc"], abs=0.005
    )
    assert metrics["area_under_roc"] >= floor
    assert test_df.probability.mean() == pytest.approx(test_df[label].mean(), abs=0.05)


def test_severity_classifier_meets_minimum_accuracy(spark, tmp_path):
    _, test_df, metrics = run_holdout_evaluation(
        learning.classify_violations, spark, tmp_path
    )
    assert (test_df.predicted_class == test_df.label).mean() == pytest.approx(
        metrics["accuracy"]
    )
    assert metrics["accuracy"] >= 0.68


SPLIT_BY_LAST_DIGIT_SQL = (
    "WHEN right(bbl, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
)
LABEL_AND_SPLIT_QUERIES = {
    learning.estimate_units: f"""
        SELECT bbl, unitsres,
            CASE WHEN unitsres IS NULL OR unitsres < 0 OR isinf(unitsres) THEN 'unlabeled' {SPLIT_BY_LAST_DIGIT_SQL}
        FROM $current_lots""",
    learning.predict_mixed_use: f"""
        SELECT bbl, if(regexp_full_match(trim(landuse, $spaces), '[0-9][0-9]'), mixed_use_flag, NULL) AS label,
            CASE WHEN label IS NULL THEN 'unlabeled' {SPLIT_BY_LAST_DIGIT_SQL}
        FROM $current_lots""",
    learning.violation_risk: f"""
        SELECT bbl, bbl IN (SELECT bbl FROM $prepare_violations WHERE year(inspected_on) = 2025), CASE {SPLIT_BY_LAST_DIGIT_SQL}
        FROM $current_lots""",
    learning.learned_contact_match: """
        SELECT review_id, same_manager,
            CASE WHEN same_manager IS NULL THEN 'unlabeled'
                WHEN least(row_no_a, row_no_b) % 3 = 0 THEN 'test' ELSE 'train' END
        FROM match_reviews JOIN contacts a ON a.row_no = row_no_a JOIN contacts b ON b.row_no = row_no_b""",
    learning.classify_violations: """
        SELECT violationid, if(violation_class IN ('A', 'B', 'C'), violation_class, NULL) AS label,
            CASE WHEN label IS NULL THEN 'unlabeled' WHEN year(inspected_on) >= 2025 THEN 'test' ELSE 'train' END
        FROM $current_violations""",
}
COLUMN_VALIDATORS = {
    "estimated_units": lambda value: 0 <= value < np.inf,
    "probability": lambda value: 0 <= value <= 1,
    "predicted_class": lambda value: value in ("A", "B", "C"),
}


def collect_probabilities(predictions) -> dict:
    return {row[0]: row.probability for row in predictions.rows.collect()}


def test_all_negative_labels_yield_zero_probability(spark, dirty_dir):
    single_class_df = HousingDataset(spark, dirty_dir).current_lots.withColumn(
        "mixed_use_flag", lit(False)
    )
    assert set(
        collect_probabilities(lots.predict_mixed_use(single_class_df)).values()
    ) == {0.0}


def test_violation_risk_has_no_leakage_from_test_labels_or_late_arriving_rows(spark):
    dataset = HousingDataset(spark, get_sample_dir("sf0.001"))
    held_out_lots_df = dataset.current_lots.where(col("bbl").endswith("5"))
    late_df = held_out_lots_df.select(
        "bbl", explode(lit([date(2024, 6, 1), date(2025, 6, 1)])).alias("inspected_on")
    )
    late_df = late_df.withColumns(
        {
            "violationid": year("inspected_on"),
            "received_at": lit("2025-01-01").cast("timestamp_ntz"),
        }
    )
    combined_df = dataset.violations.unionByName(late_df, allowMissingColumns=True)
    before, after = (
        collect_probabilities(
            lots.predict_violation_risk(dataset.current_lots, df, 2025)
        )
        for df in (dataset.violations, combined_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_labeled_pairs_are_symmetric(spark, dirty_dir):
    dataset = HousingDataset(spark, dirty_dir)
    reviews_df = dataset.raw("match_reviews")
    swapped_df = reviews_df.toDF("review_id", "row_no_b", "row_no_a", "same_manager")
    assert normalize_rows(
        matching.build_labeled_pairs(reviews_df, dataset.contacts)
    ) == normalize_rows(matching.build_labeled_pairs(swapped_df, dataset.contacts))


def test_severity_classifier_is_case_insensitive_and_handles_missing_classes(spark):
    rows = [
        (1, "B", "slow drip"),
        (2, "C", "bare wiring"),
        (3, None, "BARE WIRING"),
        (4, "I", "x " * 9000 + "Drip"),
    ]
    violations_df = create_literal_df(
        spark, rows, "violationid bigint, violation_class string, description string"
    )
    predictions_df = descriptions.classify_severity(
        violations_df, lit(False)
    ).rows.select("violationid", "predicted_class")
    assert normalize_rows(predictions_df) == [(1, "B"), (2, "C"), (3, "C"), (4, "B")]


def test_severity_and_topic_models_cover_every_word_in_large_vocabulary(spark):
    words = [
        "zq" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), 12_000)
    ]
    rows = [(index, "ABC"[index % 3], word) for index, word in enumerate(words * 2)]
    violations_df = create_literal_df(
        spark, rows, "violationid bigint, violation_class string, description string"
    )
    assert (
        descriptions.classify_severity(
            violations_df, col("violationid") >= len(words)
        ).quality["accuracy"]
        == 1
    )
    assert (
        descriptions.find_topics(violations_df, topics=3)
        .where(col("topic_id") == descriptions.NO_TOPIC_ID)
        .isEmpty()
    )


def test_topics_with_same_label_keep_distinct_ids(spark):
    texts = [
        f"alpha beta delta epsilon gamma {suffix}" for suffix in ("omega", "sigma")
    ]
    actual = descriptions.find_topics(
        create_literal_df(spark, zip(texts), "description string"), max_word_share=1
    ).collect()
    assert (
        len({row.topic for row in actual}) == 1
        and len({row.topic_id for row in actual}) == 2
    )


def test_unit_estimates_scale_to_very_large_buildings(spark):
    rows = [
        (f"{power}1", "10021", 2.0**power, 1000 * 2**power, 0, 1, 1)
        for power in range(4, 21)
    ]
    schema = "bbl string, zipcode string, unitsres double, bldgarea int, comarea int, assesstot long, numfloors int"
    estimates_df = lots.estimate_units(create_literal_df(spark, rows, schema)).rows
    assert estimates_df.agg(F.max("estimated_units")).first()[0] == pytest.approx(
        2**20, rel=0.1
    )


@pytest.mark.parametrize("crowd", [0, 48])
def test_candidate_pairs_include_non_dominant_office_names_and_short_names(
    spark, crowd
):
    office = ("1 Elm St", "212-555-0101")
    names = ["Alder Realty"] * 3 + [
        "Quillharbor Estates",
        "Quill Harborgroup",
        *(f"Firm {n}" for n in range(crowd)),
    ]
    rows = [*((name, *office) for name in names), ("Al Wu", "", ""), ("Al Woo", "", "")]
    contacts_df = create_literal_df(
        spark, rows, "managing_agent string, mailing_address string, phone string"
    )
    mentions_df = identities._build_mentions(
        contacts_df.withColumns({"row_no": lit(0), "contact_id": lit(0)})
    )
    pairs = (
        identities._candidates(mentions_df.groupBy("mention", "profile").count())
        .select("a.name", "b.name")
        .collect()
    )
    assert {("quillharborestates", "quillharborgroup"), ("alwoo", "alwu")} <= set(pairs)


def test_name_variants_sorted_far_apart_in_large_block_resolve_to_same_identity(
    spark, tmp_path
):
    other_names = [
        f"{name} {number}"
        for name in ("John Miller", "Mary Smith")
        for number in range(100, 140)
    ]
    names = ["John A Smith", "Smith, John", *other_names, *other_names]
    rows = [
        (row_no, row_no, name, "1 Elm St", "212-555-0101")
        for row_no, name in enumerate(names)
    ]
    schema = "row_no long, contact_id long, managing_agent string, mailing_address string, phone string"
    table = KeyedTable(
        spark, str(tmp_path / "identities"), identities.IDENTITY_SCHEMA, ["mention"]
    )
    token_overlap = col("features")[1]
    resolved_df = identities.resolve(
        create_literal_df(spark, rows, schema), token_overlap, table, threshold=0.6
    )
    manager_ids = dict(resolved_df.select("row_no", "manager_id").collect())
    assert (
        manager_ids[0] == manager_ids[1]
        and len(set(manager_ids.values())) == len(other_names) + 1
    )


def test_dissimilar_names_at_shared_address_are_not_scored_pairwise(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_candidates = identities._candidates

    def candidates_spy(*args):
        pair_counts.append((pairs_df := original_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(identities, "_candidates", candidates_spy)
    owners = ["".join(rng.choices(ascii_lowercase, k=16)) for _ in range(150)]
    names = [
        f"{owner} {suffix}" for owner in owners for suffix in ("Realty", "Realty Group")
    ]
    rows = [
        (row_no, row_no, name, "1 Elm St", None) for row_no, name in enumerate(names)
    ]
    schema = "row_no long, contact_id long, managing_agent string, mailing_address string, phone string"
    table = KeyedTable(
        spark, str(tmp_path / "identities"), identities.IDENTITY_SCHEMA, ["mention"]
    )
    resolved_df = identities.resolve(
        create_literal_df(spark, rows, schema), col("features")[0], table
    )
    groups_df = (
        resolved_df.groupBy("manager_id")
        .agg(F.min("row_no"), F.max("row_no"))
        .drop("manager_id")
    )
    assert normalize_rows(groups_df) == normalize_rows(
        (row_no, row_no + 1) for row_no in range(0, len(names), 2)
    )
    assert pair_counts[0] <= 5 * len(names)


def test_signature_score_is_upper_bound_on_profile_score_for_any_weights(spark):
    rng = random.Random(0)
    long_name = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(170))
    names = [
        "Al",
        "LLC",
        "Alder",
        "Alder Realty",
        "Alder Realty LP",
        "Realty, Alder",
        "7 Alder Realty",
        "Birch Realty",
    ]
    names += [long_name, long_name[7:]]
    offices = product(
        [None, "7", "1 Elm St", "1 Elm Street"], [None, "212-555-0101", "212-555-0199"]
    )
    rows = [(name, *office) for office in offices for name in rng.sample(names, 3)]
    contacts_df = create_literal_df(
        spark, rows, "managing_agent string, mailing_address string, phone string"
    )
    profiles_df = materialize(contacts_df.select(matching.build_profile().alias("a")))
    signatures_df = materialize(
        profiles_df.withColumn("outline_a", matching.build_signature(col("a")))
    )
    pairs_df = signatures_df.crossJoin(signatures_df.toDF("b", "outline_b"))
    pairs_df = materialize(
        pairs_df.select("outline_a", "outline_b", matching.build_pair_features()).toDF(
            "a", "b", "features"
        )
    )
    for signs in ([1] * 14, [-1] * 14, [1, -1] * 7, [-1, 1] * 7, [0] * 6 + [1, -1] * 4):
        score = sum(
            col("features")[index] * sign * rng.random()
            for index, sign in enumerate(signs)
        )
        scored_df = pairs_df.withColumn("actual", score).withColumn(
            "features", matching.build_upper_bound_features(spark, score)
        )
        assert scored_df.agg(F.min(score - col("actual"))).first()[0] == pytest.approx(
            0
        )


def test_identical_managers_share_segment_with_few_distinct_feature_vectors(spark):
    rows = [(f"m{index}", 1 + index % 2, 40.0, 0, 0) for index in range(9)]
    schema = "manager string, building_count bigint, avg_units double, violation_total bigint, mixed_use_count bigint"
    segments_df = segments.segment_managers(create_literal_df(spark, rows, schema))
    sizes_df = segments_df.groupBy("segment").agg(
        count("*"), F.round(F.max("distance"), 9)
    )
    assert normalize_rows(sizes_df.drop("segment")) == [(4, 0), (5, 0)]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    issues = [f"{letter}ing {letter}board" for letter in "bcdfghjklmnpqrstvwxz"]
    true_issues = [rng.choice(issues) for _ in range(2000)]
    templates = [
        "Inspector found {} in the hall",
        "TENANT SHOWED {} in the cellar",
        "Seen again: {}, flat 4B",
    ]
    texts = [rng.choice(templates).format(issue) for issue in true_issues]
    descriptions_df = create_literal_df(
        spark, [(text,) for text in [*texts, None]], "description string"
    )
    topic_by_text = dict(
        descriptions.find_topics(descriptions_df)
        .select("description", "topic")
        .collect()
    )
    assert topic_by_text[None] == descriptions.NO_TOPIC
    assert all(
        sorted(topic_by_text[text].split(", ")) == sorted(issue.split())
        for text, issue in zip(texts, true_issues)
    )


def test_identity_resolution_meets_minimum_precision_and_recall_on_holdout(
    spark, tmp_path
):
    sample_dir = get_sample_dir("sf0.01")
    manager_ids = dict(
        learning.resolve_managers(spark, sample_dir, str(tmp_path))
        .select("row_no", "manager_id")
        .collect()
    )
    labeled_pairs = run_query(
        sample_dir,
        "SELECT row_no_a, row_no_b, same_manager FROM match_reviews WHERE least(row_no_a, row_no_b) % 3 = 0",
    )
    outcomes = [
        (manager_ids[a] == manager_ids[b], is_match)
        for a, b, is_match in labeled_pairs
        if a in manager_ids and b in manager_ids
    ]
    true_positives = outcomes.count((True, True))
    precision, recall = (
        true_positives / (true_positives + outcomes.count(error))
        for error in ((True, False), (False, True))
    )
    assert precision >= 0.9 and recall >= 0.8
    metrics = pd.read_parquet(tmp_path / "quality").set_index("metric").value
    assert (metrics["precision"], metrics["recall"]) == pytest.approx(
        (precision, recall)
    )


def test_manager_ids_are_stable_across_runs(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    office = {"business_address": "1 Elm St", "phone": "212-555-0101"}
    extra_contacts = {
        -1: {"agent_name": "Quill Harbor Realty LLC", **office},
        -2: {"agent_name": "Quill Harbor Realty LLC", **office},
        -3: {"agent_name": "Quill Harbor Realty"},
        -4: {"agent_name": None, **office},
        -5: {"agent_name": "Orla Finch", **office},
        -6: {
            "agent_name": "Quill Harbor Realty LP",
            "business_address": "9 Oak Ave",
            "phone": "212-555-0199",
        },
        -7: {"agent_name": None},
    }

    def run_resolution(run_name: str) -> dict[int, str]:
        extra_rows = [
            {"row_no": row_no, **fields} for row_no, fields in extra_contacts.items()
        ]
        write_table(
            tmp_path / run_name,
            "contacts",
            read_table_rows(sample_dir, "contacts") + extra_rows,
        )
        write_table(
            tmp_path / run_name,
            "match_reviews",
            read_table_rows(sample_dir, "match_reviews"),
        )
        rows = learning.resolve_managers(
            spark, str(tmp_path / run_name), str(tmp_path / "state")
        ).collect()
        assert len(rows) == len(read_table_rows(tmp_path / run_name, "contacts"))
        return {row.row_no: row.manager_id for row in rows}

    first_ids = run_resolution("first")
    assert (
        first_ids[-1] == first_ids[-2] == first_ids[-3] == first_ids[-4]
        and len({first_ids[row_no] for row_no in extra_contacts}) == 4
    )
    extra_contacts[-8] = {
        "agent_name": "Auill Harbor Realty LLC",
        "phone": office["phone"],
    }
    assert run_resolution("second") == {**first_ids, -8: first_ids[-1]}


def test_standardizes_addresses_to_postal_format(spark, tmp_path):
    cases = [
        ("Alder", "12 Elm Street, Suite 4", "12 ELM ST STE 4", None, "parsed"),
        ("ALDER.", " 12  ELM ST. ste. 4 ", "12 ELM ST STE 4", None, "parsed"),
        (
            "Alder",
            "12 Elm St, Sutie 4\nRear entrance",
            "12 ELM ST STE 4",
            "Rear entrance",
            "parsed",
        ),
        ("Alder", "12 Emm St #4", "12 ELM ST STE 4", None, "corrected"),
        ("Alder", "13 Emm St #4", "13 EMM ST # 4", None, "parsed"),
        (
            "Birch",
            '104-20 West 5th Avenue Apt B; ring "twice"',
            "104-20 W 5TH AVE APT B",
            'ring "twice"',
            "parsed",
        ),
        ("Birch", "8 Oak Road, Unit #C2", "8 OAK RD UNIT C2", None, "parsed"),
        ("Birch", "7A West Street", "7A WEST ST", None, "parsed"),
        *[("Cedar", "5 E Oak St", "5 E OAK ST", None, "parsed")] * 2,
        ("Cedar", "5 W Oak St", "5 W OAK ST", None, "parsed"),
        (None, "9 Avenue C", "9 AVENUE C", None, "parsed"),
        (None, "40 State Route 9", "40 STATE ROUTE 9", None, "parsed"),
        (None, "12 Elm St\nSuite 4", "12 ELM ST STE 4", None, "parsed"),
        (None, "c/o Alder Mgmt\n12 Elm St", "12 ELM ST", "c/o Alder Mgmt", "parsed"),
        (
            None,
            "12 Elm Street, Suite 4, New York, NY 10021",
            "12 ELM ST STE 4",
            None,
            "parsed",
        ),
        (
            None,
            "12 Elm Street Apt B Brooklyn NY 11209-1234",
            "12 ELM ST APT B",
            None,
            "parsed",
        ),
        (
            None,
            "12 Elm Ct\r\nSt. Paul, MN 55101; 2 flights up, left",
            "12 ELM CT",
            "2 flights up, left",
            "parsed",
        ),
        (None, "12 Elm Street, 3rd Floor", "12 ELM ST FL 3", None, "parsed"),
        (None, "P.O. Box 10455, Albany, NY 12201", "PO BOX 10455", None, "parsed"),
        (
            None,
            "12 Elm Street behind the yard",
            "12 ELM STREET BEHIND THE YARD",
            None,
            "doubtful",
        ),
        (None, "12 Elm St, Oakdale", "12 ELM ST", "Oakdale", "doubtful"),
        (None, "12 Elm St; 9 Oak Ave", "12 ELM ST", "9 Oak Ave", "doubtful"),
        ("Birch", "Care of the porter", None, None, "unparsed"),
        ("Birch", "N/A", None, None, "missing"),
        ("Birch", None, None, None, "missing"),
    ]
    rows = [
        {"row_no": row_no, "agent_name": case[0], "business_address": case[1]}
        for row_no, case in enumerate(cases)
    ]
    write_table(tmp_path, "contacts", rows)
    actual = (
        quality.standardize_addresses(spark, str(tmp_path)).orderBy("row_no").collect()
    )
    assert [(row.postal_address, row.remark, row.status) for row in actual] == [
        case[2:] for case in cases
    ]
    assert actual[5][1:4] == ("104-20", "W 5TH AVE", "APT B")
