"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's hashed words and stems and the probabilities
of the preceding categories. Training uses out-of-fold predictions for those probabilities, so later models
learn how reliable they are on unseen text.

Term weights are non-negative, and padding a text can at most halve a term's contribution. Weights are
regularized towards each term's naive Bayes log-count ratio (after Wang and Manning, 2012): abusive words
tend to co-occur, and would otherwise split their weight so that none is strong enough on its own.

A single task fits the chain on a bounded sample of the labelled rows. All documents are then scored map-side,
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from lotledger.llm.frames import (
    expand_struct,
    limit_arrow_batch_size,
    named,
    materialize,
)
from lotledger.llm.words import tokenize_words, iter_text_batches
from lotledger.operators.relational import create_literal_df

# Common English insults. Used only to split a toxic label into categories, never to score a text.
INSULTS = (
    "bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic pig scum "
    "stupid trash ugly worthless"
).split()

# Word prefixes of these byte lengths are added as stems, so that inflected forms share features.
STEM_BYTES = (5, 7)
# A term's feature value starts at 0.5 when present and reaches 1 at this relative term frequency.
FULL_SHARE = 0.01

# Minimum G statistic (about p < 0.0001) for selecting a term that is overrepresented in a category.
_MIN_G_STATISTIC = 15.0
# Regularization strengths: term weights towards their log ratio, weak terms towards 0, and other weights towards 0.
_RATIO_PULL = 0.3
_WEAK_TERM_PULL = 2.7
_OTHER_PULL = 0.02
_MAX_STEPS, _SETTLED_STEP = 120, 0.01
_MODEL_FIELD_TYPES = {
    "vocabulary": "array<long>",
    "term_weights": "array<double>",
    "other_weights": "array<double>",
}


@dataclass(frozen=True)
class SampleLimits:
    """Maximum documents and text bytes in the training sample. Half of each limit is reserved for flagged rows."""

    rows: int = 10_000
    text_bytes: int = 2**24


class _SparseMatrix(NamedTuple):
    """Document-term matrix in coordinate (COO) format. `terms` holds either hashes or vocabulary indices."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class _ChainModel(NamedTuple):
    """One logistic model in a chain. `other_weights` covers the intercept and the preceding probabilities."""

    term_weights: np.ndarray
    other_weights: np.ndarray

    def predict(self, cells: _SparseMatrix, others: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(
            cells.rows, self.term_weights[cells.terms] * cells.values, len(others)
        )
        return 0.5 + 0.5 * np.tanh((others @ self.other_weights + term_scores) / 2)


def _extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> _SparseMatrix:
    """Extract hashed word and stem features, sorted by row and optionally restricted to `vocabulary`."""
    words = tokenize_words(texts)
    lengths = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    parts = [(rows, words.hashes())]
    for size in STEM_BYTES:
        to_stem = np.flatnonzero(words.ends - words.starts > size)
        parts.append(
            (
                rows[to_stem],
                ~words._replace(
                    starts=words.starts[to_stem], ends=words.ends[to_stem]
                ).hashes(size),
            )
        )
    rows, hashes = map(np.concatenate, zip(*parts))
    occurrences = pa.table({"row": rows, "term": hashes.view(np.int64)})
    if vocabulary is not None:
        occurrences = occurrences.filter(
            pc.is_in(occurrences["term"], pa.array(vocabulary))
        )
    term_counts = (
        occurrences.group_by(["row", "term"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("row")
    )
    rows, terms, counts = (
        term_counts[name].to_numpy() for name in ("row", "term", "count_all")
    )
    return _SparseMatrix(
        rows,
        terms,
        (0.5 + 0.5 * np.minimum(counts / lengths[rows] / FULL_SHARE, 1)).astype(
            np.float32
        ),
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. `vocabulary` holds the sorted hashes of terms with a nonzero weight in any model."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[_ChainModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one column per category."""
        hashed_terms = _extract_terms(texts, self.vocabulary)
        dense_features = np.ones((len(texts), 1))
        term_matrix = hashed_terms._replace(
            terms=np.searchsorted(self.vocabulary, hashed_terms.terms)
        )
        for model in self.links:
            dense_features = np.column_stack(
                [dense_features, model.predict(term_matrix, dense_features)]
            )
        return dense_features[:, 1:]


def _is_significant(
    doc_freq: np.ndarray, positive_doc_freq: np.ndarray, count: int, num_positive: int
) -> np.ndarray:
    """Return a mask of the terms that are significantly more frequent in positive texts, using the G-test."""

    def entropy(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        total_term, pos_term, neg_term = (
            n * np.log(np.maximum(n, 1)) for n in (total, positives, total - positives)
        )
        return total_term - pos_term - neg_term

    entropy_without_term = entropy(num_positive - positive_doc_freq, count - doc_freq)
    g_statistic = 2 * (
        entropy(num_positive, count)
        - entropy(positive_doc_freq, doc_freq)
        - entropy_without_term
    )
    return (g_statistic >= _MIN_G_STATISTIC) & (
        positive_doc_freq * count > num_positive * doc_freq
    )


def _log_ratios(
    doc_freq: np.ndarray, positive_doc_freq: np.ndarray, count: int, num_positive: int
) -> np.ndarray:
    """Return the smoothed log ratio of each term's rate in positive versus negative texts, clipped to stay above 0."""
    negative_rate = (doc_freq - positive_doc_freq + 0.5) / (count - num_positive + 1)
    return np.log((positive_doc_freq + 0.5) / (num_positive + 1) / negative_rate).clip(
        0.1
    )


def _fit_link(
    cells: _SparseMatrix,
    term_count: int,
    others: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> _ChainModel:
    """Fit a regularized logistic regression with Rprop. Zero-weight rows are also excluded from feature selection."""
    is_train = weights > 0
    doc_freq, positive_doc_freq = (
        np.bincount(cells.terms[mask[cells.rows]], minlength=term_count)
        for mask in (is_train, is_train & labels)
    )
    term_stats = doc_freq, positive_doc_freq, is_train.sum(), (is_train & labels).sum()
    is_selected = _is_significant(*term_stats)
    entry_mask = is_selected[cells.terms]
    num_selected = is_selected.sum()
    ratios = _log_ratios(*term_stats)[is_selected]
    cells = _SparseMatrix(
        cells.rows[entry_mask],
        (np.cumsum(is_selected) - 1)[cells.terms[entry_mask]],
        cells.values[entry_mask],
    )

    coefs = np.zeros(num_selected + others.shape[1])
    step_sizes = np.full(len(coefs), 0.1)
    prev_sign = np.zeros(len(coefs))
    for _ in range(_MAX_STEPS):
        errors = weights * (
            _ChainModel(coefs[:num_selected], coefs[num_selected:]).predict(
                cells, others
            )
            - labels
        )
        term_gradient = np.bincount(
            cells.terms, errors[cells.rows] * cells.values, num_selected
        )
        term_gradient = (
            term_gradient
            + _RATIO_PULL * (coefs[:num_selected] - ratios)
            + _WEAK_TERM_PULL / ratios**2
        )
        sign = np.sign(
            np.concatenate(
                [term_gradient, errors @ others + _OTHER_PULL * coefs[num_selected:]]
            )
        )
        sign[:num_selected][(coefs[:num_selected] == 0) & (sign[:num_selected] > 0)] = 0
        if not (step_sizes[sign != 0] > _SETTLED_STEP).any():
            break
        sign_product = sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, sign)
        coefs -= step_sizes * prev_sign
        coefs[:num_selected] = coefs[:num_selected].clip(0)

    term_weights = np.zeros(term_count)
    term_weights[is_selected] = coefs[:num_selected]
    return _ChainModel(term_weights, coefs[num_selected:])


def _build_term_matrix(
    texts: pa.Array, has_category: np.ndarray
) -> tuple[np.ndarray, _SparseMatrix]:
    """Build the vocabulary and document-term matrix.

    Only terms found in at least two texts that have a category are included, since rarer ones are uninformative.
    """
    hashes = [
        np.empty(0, np.int64),
        *(
            _extract_terms(batch).terms
            for batch in iter_text_batches(texts.filter(has_category))
        ),
    ]
    terms, counts = np.unique(np.concatenate(hashes), return_counts=True)
    vocabulary = terms[counts > 1]
    parts = []
    row_offset = 0
    for batch in iter_text_batches(texts):
        matrix = _extract_terms(batch, vocabulary)
        parts.append(
            (
                matrix.rows + row_offset,
                np.searchsorted(vocabulary, matrix.terms).astype(np.int32),
                matrix.values,
            )
        )
        row_offset += len(batch)
    return vocabulary, _SparseMatrix(*map(np.concatenate, zip(*parts)))


def _fit_chain(
    batches: Iterator[pa.RecordBatch], labelled: Sequence[int], folds: int
) -> Iterator[pa.RecordBatch]:
    """Fit the chain on the sample and yield one row per model.

    `labelled` holds the unflagged and flagged row counts of the full labelled dataset.
    """
    if not (sample_batches := list(batches)):
        return
    sample = pa.Table.from_batches(sample_batches).sort_by("lot")
    strata = sample["is_flagged"].to_numpy().astype(int)
    weights = (labelled / np.maximum(np.bincount(strata, minlength=2), 1))[strata]
    weights /= weights.min()
    targets = np.array(sample["truths"].to_pylist()).T
    vocabulary, term_matrix = _build_term_matrix(
        sample["text"].combine_chunks(), targets.any(axis=0)
    )

    dense_features = np.ones((len(sample), 1))
    fold_ids = sample["lot"].to_numpy() % folds
    models = []
    for labels in targets:
        models.append(
            _fit_link(term_matrix, len(vocabulary), dense_features, labels, weights)
        )
        if len(models) < len(targets):
            out_of_fold_probs = np.zeros(len(sample))
            for fold in range(folds):
                model = _fit_link(
                    term_matrix,
                    len(vocabulary),
                    dense_features,
                    labels,
                    weights * (fold_ids != fold),
                )
                out_of_fold_probs[fold_ids == fold] = model.predict(
                    term_matrix, dense_features
                )[fold_ids == fold]
            dense_features = np.column_stack([dense_features, out_of_fold_probs])

    used_terms = np.flatnonzero(sum(model.term_weights for model in models))
    for model in models:
        yield pa.record_batch(
            [
                [vocabulary[used_terms]],
                [model.term_weights[used_terms]],
                [model.other_weights],
            ],
            list(_MODEL_FIELD_TYPES),
        )


def build_insult_categories(is_toxic: Column, text: Column) -> dict[str, Column]:
    """Derive three categories from a binary toxicity label: explicit insults, other abuse, and any toxicity."""
    has_insult = text.rlike(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")
    return {
        "insult": is_toxic & has_insult,
        "other_abuse": is_toxic & ~has_insult,
        "toxic": is_toxic,
    }


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    is_flagged: Column,
    categories: dict[str, Column],
    *,
    bound: SampleLimits = SampleLimits(),
    folds: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Train a classifier chain for `categories`, in order. Each is a predicate on the `labels` columns and the text.

    `is_flagged`, a predicate on `labels` only, marks the minority class, which is allocated half of the sample.
    Sample weights correct for this stratification. Labels with a null `is_flagged` or no matching document are
    dropped, and a null category counts as false. Duplicate texts are merged into one example with the union of
    their categories.
    """
    spark, key = docs.sparkSession, named(id_column)
    text = coalesce(make_valid_utf8(named(text_column)), lit(""))
    class_samples = [
        labels.filter(key.isNotNull() & (is_flagged == flag))
        .orderBy(xxhash64(key))
        .limit(bound.rows // 2)
        for flag in (False, True)
    ]
    sampled_labels = broadcast(
        class_samples[0].union(class_samples[1]).drop(text_column)
    )
    targets = [coalesce(condition, lit(False)) for condition in categories.values()]
    examples = materialize(
        docs.select(key, text.alias(text_column))
        .join(sampled_labels, id_column)
        .groupBy(named(text_column).alias("text"))
        .agg(
            bool_or(is_flagged).alias("is_flagged"),
            array(*map(bool_or, targets)).alias("truths"),
        )
        .withColumns({"lot": xxhash64("text"), "size": octet_length("text")})
    )

    remaining_bytes = dict.fromkeys((False, True), bound.text_bytes // 2)
    sampled_hashes = []
    for text_hash, flag, size in sorted(
        examples.select("lot", "is_flagged", "size").limit(bound.rows).collect()
    ):
        if size <= remaining_bytes[flag]:
            remaining_bytes[flag] -= size
            sampled_hashes.append((text_hash,))
    sample = examples.join(
        broadcast(create_literal_df(spark, sampled_hashes, "lot long")), "lot"
    )

    class_counts = tuple(
        labels.agg(count_if(~is_flagged), count_if(is_flagged)).first()
    )
    fit = partial(_fit_chain, labelled=class_counts, folds=folds)
    schema = ", ".join(map(" ".join, _MODEL_FIELD_TYPES.items()))
    untrained = [
        ([], [], [0.0] * (1 + num_preceding))
        for num_preceding in range(len(categories))
    ]
    fitted = sample.coalesce(1).mapInArrow(fit, schema).collect() or untrained
    models = tuple(
        _ChainModel(np.array(term_weights), np.array(other_weights))
        for _, term_weights, other_weights in fitted
    )
    return ClassifierChain(tuple(categories), np.array(fitted[0][0], np.int64), models)


def with_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a `p_<category>` column per category, and `rejected`, which is true if the last one exceeds `threshold`.

    Texts are scored in full, and duplicate rows get the same scores. A text that is null, empty or has no
    vocabulary terms gets the lowest possible probabilities. A chain trained on no data predicts 0.5, so it
    rejects nothing at the default threshold.
    """
    prob_columns = [f"p_{category}" for category in chain.categories]

    @arrow_udf(
        ", ".join([*(f"`{name}` double" for name in prob_columns), "rejected boolean"])
    )
    def score_toxicity(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [chain.predict(batch) for batch in iter_text_batches(texts)]
        )
        return pa.StructArray.from_arrays(
            [*probs.T, probs[:, -1] > threshold], [*prob_columns, "rejected"]
        )

    return expand_struct(
        limit_arrow_batch_size(docs),
        score_toxicity(make_valid_utf8(named(text_column))),
    )
