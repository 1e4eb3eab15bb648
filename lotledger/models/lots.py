"""Lot-level models that impute missing unit counts and land use, and predict violation risk."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    substring,
    try_divide,
    when,
)

from lotledger.functions import rules
from lotledger.functions.numbers import is_finite
from lotledger.functions.text import trim
from lotledger.models import training
from lotledger.models.training import Predictions
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize

# Cap log-scale predictions so that estimates and their sums do not overflow.
_MAX_LOG_UNITS = 600.0


def _is_held_out() -> Column:
    return substring("bbl", -1, 1).isin("0", "5")


def _log(amount: Column | str) -> Column:
    """Return ln(1 + amount), or 0 for null and negative values."""
    return log1p(greatest(amount, lit(0)))


def _valid_units() -> Column:
    units = col("unitsres")
    return when((units >= 0) & is_finite(units), units)


def _living_area() -> Column:
    return col("bldgarea").cast("double") - coalesce("comarea", lit(0))


def _classify(lots: DataFrame, features: list[Column]) -> Predictions:
    label = col("label")
    split = training.used_for(label.isNotNull(), _is_held_out()).alias("used_for")
    examples = materialize(
        lots.select(
            "bbl", label, split, training.feature_array(features).alias("features")
        )
    )
    scored = examples.withColumn(
        "probability", training.fit_logistic_regression(examples, label)
    ).drop("features")
    return Predictions(scored, training.evaluate_probabilities(scored, label))


def estimate_units(lots: DataFrame, policy: Policy = DEFAULT_POLICY) -> Predictions:
    """Estimate each lot's units by log-scale regression on living area, falling back to assessed value and floors."""
    log_area = _log(_living_area())
    is_area_missing = _living_area().isNull()
    fallback_features = [
        _log("assesstot"),
        isnull("assesstot"),
        _log("numfloors"),
        isnull("numfloors"),
        lit(1),
    ]
    features = [
        *(greatest(log_area - knot, lit(0.0)) for knot in (0, 6, 7, 8, 9)),
        *(when(is_area_missing, feature) for feature in fallback_features),
    ]
    split = training.used_for(_valid_units().isNotNull(), _is_held_out()).alias(
        "used_for"
    )
    features_col = training.feature_array(features).alias("features")
    examples = materialize(
        lots.select("bbl", "zipcode", "unitsres", split, features_col)
    )

    log_units = least(
        training.fit_linear_regression(examples, _log("unitsres")), lit(_MAX_LOG_UNITS)
    )
    scored = examples.withColumn(
        "estimated_units", greatest(expm1(log_units), lit(0.0))
    )
    metrics = training.filter_split(scored, training.TEST).agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("estimated_units") - col("unitsres"))).alias(
            "mean_absolute_error"
        ),
    )
    likely_target = rules.is_target(col("zipcode"), col("estimated_units"), policy)
    predictions = scored.withColumn("likely_target", likely_target).drop(
        "zipcode", "features"
    )
    return Predictions(predictions, metrics.first().asDict())


def predict_mixed_use(lots: DataFrame) -> Predictions:
    """Predict the probability that each lot is mixed-use, training on lots with a well-formed land-use code."""
    commercial_area = col("comarea")
    has_both_uses = (commercial_area > 0) & coalesce(
        _living_area() > 0, _valid_units() > 0
    )
    commercial_share = least(try_divide(commercial_area, "bldgarea"), lit(1.0))
    features = [
        commercial_area > 0,
        commercial_area.isNull(),
        has_both_uses,
        *(
            has_both_uses & (commercial_share > threshold)
            for threshold in (0.02, 0.05, 0.1, 0.3)
        ),
        _log(_valid_units()),
        _valid_units() > 2,
        _valid_units().isNull(),
        _log("numfloors"),
        _log("bldgarea"),
        isnull("bldgarea"),
    ]
    label = when(trim("landuse").rlike(r"\A[0-9]{2}\z"), col("mixed_use_flag"))
    return _classify(lots.withColumn("label", label), features)


def predict_violation_risk(
    lots: DataFrame, violations: DataFrame, year: int
) -> Predictions:
    """Predict each lot's probability of a violation in `year` from its size, age and violations received before that year."""
    received_on = col("received_at").cast("date")
    known_since = F.min(
        when(received_on < date(year, 1, 1), coalesce("inspected_on", received_on))
    )
    per_violation = violations.groupBy("bbl", "violationid").agg(
        bool_or(F.year("inspected_on") == year).alias("label"),
        (year - F.year(known_since)).alias("years_ago"),
    )
    lookback_years = {"last_year": 1, "last_two_years": 2, "ever": year}
    lot_history = per_violation.groupBy("bbl").agg(
        bool_or("label").alias("label"),
        *(
            count_if(col("years_ago") <= years).alias(name)
            for name, years in lookback_years.items()
        ),
    )
    age = when(col("yearbuilt").between(1600, year), year - col("yearbuilt"))
    features = [
        *map(_log, lookback_years),
        col("ever") > 0,
        _log(_valid_units()),
        _valid_units().isNull(),
        _log(_living_area()),
        _living_area().isNull(),
        age,
        age.isNull(),
    ]
    return _classify(
        lots.join(lot_history, "bbl", "left").fillna({"label": False}), features
    )
