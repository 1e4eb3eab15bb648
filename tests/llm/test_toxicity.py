"""The abusive texts in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if

from lotledger.llm import queries, toxicity
from lotledger.llm.toxicity import SampleLimits, train_chain, with_toxicity
from lotledger.operators.relational import create_literal_df
from lotledger.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
)
from tests.support import plan_of, get_sample_dir

LABELS_SCHEMA = "doc_id long, insult boolean, threat boolean"


def train(docs_df, labels_df, **options):
    insult, threat = col("insult"), col("threat")
    categories = {"insult": insult, "threat": threat, "toxic": insult | threat}
    return train_chain(docs_df, labels_df, categories["toxic"], categories, **options)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(None, "idiot"), (900, None)]
    labels = [(None, True, True), (999, True, False)]
    for doc_id in range(400):
        insult, threat = doc_id % 10 == 0, doc_id % 7 == 0
        words = [
            prose(rng, rng.randint(3, 80), 300),
            "Idiot!" * insult,
            f"smash{doc_id}" * threat,
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, insult, threat))
    labels += [labels[5], (900, False, False), (3, None, None)]
    docs_df = add_conflicting_columns(documents(spark, rows + rows[:20]), "insult")
    return docs_df, add_conflicting_columns(
        create_literal_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def chain(labelled):
    return train(*labelled)


def test_distinguishes_categories_regardless_of_case_punctuation_or_suffix(
    spark, chain
):
    texts = ["w1 w2 w3 w4", "w1 “IDIOT” w2", "w5 smashing w6", "idiot, w7 smashes"]
    scored_df = with_toxicity(
        add_conflicting_columns(documents(spark, enumerate(texts)), "rejected"), chain
    ).orderBy("doc_id")
    actual = [
        (row.p_insult > 0.5, row.p_threat > 0.5, row.rejected, keeps_clashes(row))
        for row in scored_df.collect()
    ]
    assert actual == [
        (insult, threat, insult or threat, True)
        for threat in (False, True)
        for insult in (False, True)
    ]


def test_final_model_uses_earlier_predictions(chain):
    assert (chain.links[-1].other_weights[-2:] > 1).all()


def test_later_models_train_on_out_of_fold_predictions(monkeypatch):
    fits, original_fit = [], toxicity._fit_link

    def fit_spy(sparse_features, num_features, dense_features, labels, weights):
        model = original_fit(
            sparse_features, num_features, dense_features, labels, weights
        )
        fits.append(
            (dense_features, weights, model.predict(sparse_features, dense_features))
        )
        return model

    monkeypatch.setattr(toxicity, "_fit_link", fit_spy)
    flags = [index % 4 == 0 for index in range(100)]
    texts = ["idiot" * flag for flag in flags]
    sample = {
        "lot": range(100),
        "text": texts,
        "is_flagged": flags,
        "truths": list(zip(flags, flags)),
    }
    assert (
        len(list(toxicity._fit_chain([pa.record_batch(sample)], (75, 25), folds=3)))
        == 2
    )
    assert (sum(weights == 0 for _, weights, _ in fits[1:4]) == 1).all()
    assert np.array_equal(
        fits[4][0][:, -1],
        sum(predicted * (weights == 0) for _, weights, predicted in fits[1:4]),
    )


@pytest.mark.parametrize("bound", [SampleLimits(rows=4), SampleLimits(text_bytes=300)])
def test_tiny_sample_yields_empty_vocabulary(labelled, bound):
    assert not len(train(*labelled, bound=bound).vocabulary)


def test_accepts_edge_cases_and_detects_abuse_at_end_of_long_text(spark, chain):
    texts = [*make_edge_case_texts(), f"{make_edge_case_texts()[-1]} idiot smashed"]
    scored = (
        with_toxicity(documents(spark, enumerate(texts)), chain)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in scored] == [False] * len(make_edge_case_texts()) + [
        True
    ]
    assert all(
        row.p_toxic == pytest.approx(scored[0].p_toxic) and row.p_toxic < 0.01
        for row in scored[:6]
    )


def test_rejects_nothing_without_labels(spark):
    docs_df = documents(spark, [(1, "idiot")])
    untrained_chain = train(docs_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert with_toxicity(docs_df, untrained_chain).select(
        "p_toxic", "rejected"
    ).collect() == [(0.5, False)]
    assert with_toxicity(documents(spark, []), untrained_chain).collect() == []


def test_single_learned_insult_triggers_rejection(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    insults = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
    synthetic_df = documents(
        spark,
        [
            (-1, f"{word} {prose(random.Random(0), 60)}")
            for word in [*insults, "friend"]
        ],
    )
    rejected_df = queries.score_toxicity(
        docs_df.unionByName(synthetic_df), labels_df
    ).filter("doc_id = -1 AND rejected")
    assert sorted(row.text.split()[0] for row in rejected_df.collect()) == insults


def test_precision_and_recall_on_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    scored_df = queries.score_toxicity(docs_df, labels_df.filter(~is_held_out))
    rejected = col("rejected")
    toxic = col("toxic") == 1
    held_out_df = scored_df.join(labels_df.filter(is_held_out), "doc_id")
    true_positives, num_rejected, num_toxic = held_out_df.agg(
        count_if(rejected & toxic), count_if(rejected), count_if(toxic)
    ).first()
    assert true_positives / num_rejected > 0.95 and true_positives / num_toxic > 0.9
    assert "Exchange" not in plan_of(scored_df)
