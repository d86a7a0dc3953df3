"""Twelve-month forecasts per municipality, trained on all municipalities.

Both models compute features for each code at the forecast origin and at a cutoff in the same month
of every earlier year in the data. The outcomes of those earlier cutoffs are known at the origin and
serve as training labels. Rows after the origin are used only to report actual values.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_mw, thermal_mw
from wattshed.functions.dates import month_index
from wattshed.learning.evaluation import (
    DEFAULT_ORIGIN,
    compute_error_metrics,
    compute_classification_metrics,
    store_report,
)
from wattshed.operators.frames import alias_columns
from wattshed.operators.staging import staged
from wattshed.plans.observations import code_history_window, read_observations
from wattshed.schemas import CODE_COLUMN
from wattshed.sinks.warehouse import Warehouse

HORIZON_MONTHS = 12

# Each momentum class is smoothed with this many pseudo-examples of unchanged growth rate.
_PRIOR_EXAMPLES = 5
# Markets mature, so sample weights are divided by this factor for each year of age.
_YEARLY_DECAY = 4
# Weight of the most recent examples. Weights are integers with a minimum of 1.
_MAX_SAMPLE_WEIGHT = 4096

_RETIREMENT_FEATURES = ("log_fall_rate", "log_rise_rate", "log_size")
# A standard normal prior on each weight keeps the fit well defined even with very little history.
_PRIOR_PRECISION = 1.0
_MAX_NEWTON_STEPS = 25


def _expand_by_cutoff(
    observations: DataFrame, value: Column, origin: date
) -> DataFrame:
    """Explode observations into one row per cutoff: the origin and each whole year before it.

    ``mw`` is ``value`` and ``change`` is its change per month since the code's previous
    observation. ``age`` is the number of months before the cutoff identified by ``years_back``;
    the target month has age ``-HORIZON_MONTHS``.
    """
    window = code_history_window()
    mw_delta, month_delta = (
        F.col(name) - F.lag(name).over(window) for name in ("mw", "month_no")
    )
    age_at_origin = month_index(F.lit(origin)) - F.col("month_no")
    max_years_back = ((age_at_origin + HORIZON_MONTHS) / 12).cast("int")
    return (
        observations.withColumns({"mw": value, "month_no": month_index("month_start")})
        .select(CODE_COLUMN, "month_no", "mw", (mw_delta / month_delta).alias("change"))
        .filter(age_at_origin >= -HORIZON_MONTHS)
        .withColumn("years_back", F.explode(F.sequence(F.lit(0), max_years_back)))
        .withColumn("age", age_at_origin - F.col("years_back") * 12)
        .filter(f"age >= 0 OR age = -{HORIZON_MONTHS}")
    )


def _aggregate_features(expanded_df: DataFrame, **features: Column) -> DataFrame:
    """Aggregate ``base``, ``outcome`` and features per code and cutoff at which it was observed."""
    return (
        expanded_df.groupBy(CODE_COLUMN, "years_back")
        .agg(
            F.expr("max(IF(age = 0, mw, NULL)) AS base"),
            F.expr("max(IF(age < 0, mw, NULL)) AS outcome"),
            *alias_columns(features),
        )
        .filter("base IS NOT NULL")
    )


def build_renewable_features(observations: DataFrame, origin: date) -> DataFrame:
    """Compute each code's renewable growth rate (``pace``, MW per month) and ``momentum`` class.

    Growth rates are medians, so they are robust to a single new wind farm or misplaced decimal
    point. Momentum bins the year-over-year ratio of rates into nine classes, and is 0 if unknown.
    """
    recent_df = _expand_by_cutoff(observations, renewable_mw(), origin).filter(
        "age < 17"
    )
    features_df = _aggregate_features(
        recent_df,
        pace=F.expr("coalesce(median(IF(age BETWEEN 0 AND 4, change, NULL)), 0)"),
        earlier_pace=F.expr("median(IF(age BETWEEN 12 AND 16, change, NULL))"),
    )
    momentum = "int(greatest(-4, least(rint(5 * ln(pace / earlier_pace)), 4)))"
    return features_df.withColumn(
        "momentum", F.expr(f"IF(pace > 0 AND earlier_pace > 0, {momentum}, 0)")
    )


def renewable_forecasts(features_df: DataFrame) -> DataFrame:
    """Extrapolate each code's growth rate, scaled by the factor learned for its momentum class."""
    growth_ratio = (
        f"greatest(0, least((outcome - base) / (pace * {HORIZON_MONTHS}), 4))"
    )
    weight = f"greatest(1, bigint({_MAX_SAMPLE_WEIGHT} / pow({_YEARLY_DECAY}, years_back - 1)))"
    weighted_count = f"sum({weight}) / {_MAX_SAMPLE_WEIGHT}"
    # Rounding to hundredths leaves at most 401 distinct values per class, so an exact median is cheap.
    median = f"percentile(rint({growth_ratio} * 100), 0.5, {weight}) / 100"
    factor = f"({median} * {weighted_count} + {_PRIOR_EXAMPLES}) / ({weighted_count} + {_PRIOR_EXAMPLES})"
    factors_df = (
        features_df.filter("years_back > 0 AND outcome IS NOT NULL AND pace > 0")
        .groupBy("momentum")
        .agg(F.expr(factor).alias("factor"))
    )
    return (
        features_df.filter("years_back = 0")
        .join(F.broadcast(factors_df), "momentum", "left")
        .selectExpr(
            CODE_COLUMN,
            "base AS base_mw",
            f"greatest(base + pace * {HORIZON_MONTHS} * coalesce(factor, 1), 0) AS predicted_mw",
            "outcome AS actual_mw",
        )
    )


def build_thermal_features(observations: DataFrame, origin: date) -> DataFrame:
    """Compute log decrease rate, log increase rate and log size for codes with thermal capacity."""

    def log_rate(condition: str) -> Column:
        """Return the log of events per year, smoothed with a prior of half an event in two years."""
        events = f"count_if(age >= 0 AND {condition})"
        months = "count_if(age >= 0)"
        return F.expr(f"ln(12 * ({events} + 0.5D) / ({months} + 24))")

    features_df = _aggregate_features(
        _expand_by_cutoff(observations, F.round(thermal_mw(), 3), origin),
        log_fall_rate=log_rate("change < 0"),
        log_rise_rate=log_rate("change > 0"),
    )
    return features_df.filter("base > 0").withColumns(
        {
            "log_size": F.expr("least(log1p(base), 12)"),
            "retired": F.expr("outcome < base"),
        }
    )


def retirement_probabilities(features_df: DataFrame) -> DataFrame:
    """Predict the probability of lower thermal capacity in a year, using logistic regression."""
    features = [F.lit(1.0), *map(F.col, _RETIREMENT_FEATURES)]
    train_df = features_df.filter("years_back > 0 AND retired IS NOT NULL")
    weights = _fit_logistic(train_df, features, F.col("retired").cast("double"))
    return features_df.filter("years_back = 0").select(
        CODE_COLUMN,
        F.col("base").alias("thermal_mw"),
        _predict_probability(features, weights).alias("probability"),
        "retired",
    )


def _predict_probability(features: list[Column], weights: np.ndarray) -> Column:
    return 1 / (
        1 + F.exp(-sum(x * weight for x, weight in zip(features, weights.tolist())))
    )


def _fit_logistic(
    train_df: DataFrame, features: list[Column], label: Column
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, running one aggregation per iteration.

    Sums use decimals, so unlike MLlib's fit the result does not depend on row order.
    """
    n_features = len(features)
    probability = F.col("chance")
    gradient_terms = [(label - probability) * x for x in features]
    hessian_terms = [
        probability * (1 - probability) * x * y for x in features for y in features
    ]
    sums = [
        F.sum(term.cast("decimal(18, 10)")) for term in gradient_terms + hessian_terms
    ]
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        row = (
            train_df.withColumn("chance", _predict_probability(features, weights))
            .agg(*sums)
            .first()
        )
        totals = np.array([float(total or 0) for total in row])
        gradient = totals[:n_features] - _PRIOR_PRECISION * weights
        hessian = totals[n_features:].reshape(
            n_features, n_features
        ) + _PRIOR_PRECISION * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def forecast_renewables(
    warehouse: Warehouse, observations: DataFrame, origin: date
) -> DataFrame:
    """Store and return the forecasts, and store error metrics against a no-change baseline."""
    with staged(build_renewable_features(observations, origin)) as features_df:
        forecasts = warehouse.store(
            "renewable_forecasts", renewable_forecasts(features_df)
        )
    metrics = compute_error_metrics(
        forecasts, "actual_mw", "predicted_mw", baseline="base_mw"
    )
    store_report(warehouse, "renewable_forecast_errors", metrics)
    return forecasts


def predict_retirements(
    warehouse: Warehouse, observations: DataFrame, origin: date
) -> DataFrame:
    """Store and return the probabilities, and store classification metrics for the next year."""
    with staged(build_thermal_features(observations, origin)) as features_df:
        predictions = warehouse.store(
            "retirement_risks", retirement_probabilities(features_df)
        )
    metrics = compute_classification_metrics(predictions, "retired", "probability")
    store_report(warehouse, "retirement_risk_quality", metrics)
    return predictions


def forecast_renewable_capacity(
    spark: SparkSession, data_dir: str, origin: date = DEFAULT_ORIGIN
) -> DataFrame:
    """Return forecast and actual renewable MW per municipality twelve months after ``origin``."""
    return forecast_renewables(
        Warehouse.scratch(spark), read_observations(spark, data_dir), origin
    )


def predict_thermal_retirement(
    spark: SparkSession, data_dir: str, origin: date = DEFAULT_ORIGIN
) -> DataFrame:
    """Predict which municipalities will reduce thermal capacity in the year after ``origin``."""
    return predict_retirements(
        Warehouse.scratch(spark), read_observations(spark, data_dir), origin
    )
