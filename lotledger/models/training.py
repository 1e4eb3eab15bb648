"""Shared utilities for train/test splitting, model fitting and evaluation."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, when

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

# Probabilities are quantized to this many steps when computing ROC AUC.
ROC_STEPS = 10_000
MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    rows: DataFrame
    quality: dict[str, float | None]


def used_for(is_labeled: Column, is_held_out: Column) -> Column:
    return when(is_labeled, when(is_held_out, TEST).otherwise(TRAIN)).otherwise(
        UNLABELED
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("used_for") == split)


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _log_convergence(estimator: object, iterations: int) -> None:
    if iterations < MAX_ITERATIONS:
        log.info(
            "%s converged after %d iterations", type(estimator).__name__, iterations
        )
    else:
        log.warning(
            "%s was stopped after %d iterations without converging",
            type(estimator).__name__,
            iterations,
        )


def _fit_linear(
    estimator: LinearRegression | LogisticRegression, df: DataFrame, label: Column
) -> Column:
    """Fit on the training split and return the linear predictor as an expression over `features`; 0 if the split is empty."""
    train_df = (
        filter_split(df, TRAIN)
        .select(array_to_vector("features"), label.cast("double"))
        .toDF("features", "label")
    )
    if train_df.isEmpty():
        return lit(0.0)
    model = estimator.fit(train_df)
    _log_convergence(estimator, model.summary.totalIterations)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_linear_regression(df: DataFrame, label: Column) -> Column:
    return _fit_linear(LinearRegression(regParam=1e-4, solver="normal"), df, label)


def fit_logistic_regression(df: DataFrame, label: Column) -> Column:
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    return 1 / (1 + exp(-_fit_linear(estimator, df, label)))


def fit_kmeans(points: DataFrame, num_clusters: int, weight: Column) -> KMeansModel:
    """Fit weighted k-means on `features`. Fewer clusters are found if there are fewer than `num_clusters` distinct points."""
    # Force the row solver: Spark may otherwise choose the block solver, which fails with too few distinct points.
    estimator = KMeans(
        k=num_clusters,
        weightCol="weight",
        solver="row",
        maxIter=MAX_ITERATIONS,
        tol=1e-2,
        seed=0,
    )
    model = estimator.fit(points.select("features", weight.alias("weight")))
    _log_convergence(estimator, model.summary.numIter)
    return model


def evaluate_probabilities(df: DataFrame, label: Column) -> dict[str, float | None]:
    """Compute ROC AUC and calibration (mean `probability` versus the share of positive labels) on the test split."""
    bins = (
        filter_split(df, TEST)
        .groupBy(F.round(col("probability") * ROC_STEPS))
        .agg(count_if(label), count_if(~label), F.sum("probability"))
    )
    positives = negatives = concordant_pairs = expected_positives = 0
    for _, bin_positives, bin_negatives, probability_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        expected_positives = expected_positives + probability_sum
    total = positives + negatives
    return {
        "test_rows": total,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": expected_positives / total if total else None,
        "true_share": positives / total if total else None,
    }
