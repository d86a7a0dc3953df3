"""Per-municipality curve fitting: logistic solar adoption and linear renewable share trends."""

import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import is_valid_capacity_mix, round_two_decimals
from wattshed.functions.dates import month_index
from wattshed.operators.keys import filter_valid_monthly_keys
from wattshed.operators.sizing import repartition_if_small
from wattshed.plans.observations import compute_monthly_shares, read_observations
from wattshed.schemas import CODE_COLUMN, FACTS_TABLE
from wattshed.sources.inputs import read_input

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Curve time is measured in months since this date.
CURVE_EPOCH = date(2019, 1, 1)
TARGET_MONTH = date(2030, 1, 1)

# Bounds on (growth rate, midpoint), and on saturation as a multiple of the peak count.
_LOWER_BOUNDS = np.array([0.0, -120.0])
_UPPER_BOUNDS = np.array([1.0, 240.0])
_MAX_SATURATION = 20.0

_INITIAL_PARAM_GRID = np.array(
    [
        (rate, midpoint)
        for rate in (0.0, *np.geomspace(0.004, 1.0, 18))
        for midpoint in np.arange(_LOWER_BOUNDS[1], _UPPER_BOUNDS[1] + 1, 4.0)
    ]
)
_FINITE_DIFF_STEPS = np.array([1e-7, 1e-5])
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-8
_SERIES_PER_FIT = 512

_CURVE_SCHEMA = (
    f"{CODE_COLUMN} string, observations int, saturation double, growth_rate double, midpoint double, "
    "rmse double"
)


def fit_adoption_curves(facts: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit a least-squares logistic curve to each code's solar installation counts.

    Spark aggregates each code to one count per month. Each task then fits hundreds of these short
    series at a time with vectorised NumPy operations.
    """
    months = (month_index("month_start") - month_index(F.lit(CURVE_EPOCH))).alias(
        "month"
    )
    series_df = (
        filter_valid_monthly_keys(facts.where("numbersolarpanels > 0"))
        .groupBy(CODE_COLUMN, "month_start")
        .agg(F.max("numbersolarpanels").alias("installations"))
        .groupBy(CODE_COLUMN)
        .agg(F.collect_list(F.struct(months, "installations")).alias("points"))
        .where(F.size("points") >= min_months)
        .selectExpr(
            CODE_COLUMN, "points.month AS months", "points.installations AS counts"
        )
    )
    return repartition_if_small(series_df).mapInPandas(_fit_batches, _CURVE_SCHEMA)


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _SERIES_PER_FIT):
            yield _fit_series(batch.iloc[start : start + _SERIES_PER_FIT])


def _fit_series(series: pd.DataFrame) -> pd.DataFrame:
    """Align the series on one time axis, zero-fill gaps, normalise to a peak of 1, and fit them."""
    lengths = series["months"].map(len).to_numpy()
    months, column_indices = np.unique(
        np.concatenate(series["months"].tolist()), return_inverse=True
    )
    counts = np.zeros((len(series), len(months)))
    row_indices = np.repeat(np.arange(len(series)), lengths)
    counts[row_indices, column_indices] = np.concatenate(series["counts"].tolist())
    peaks = counts.max(axis=1)
    counts /= peaks[:, None]

    params = _refine_params(_select_initial_params(months, counts), months, counts)
    saturation, residuals = _solve_saturation(params, months, counts)
    return pd.DataFrame(
        {
            CODE_COLUMN: series[CODE_COLUMN].to_numpy(),
            "observations": lengths,
            "saturation": saturation * peaks,
            "growth_rate": params[:, 0],
            "midpoint": params[:, 1],
            "rmse": np.sqrt((residuals**2).sum(axis=1) / lengths) * peaks,
        }
    )


def _logistic(params: np.ndarray, months: np.ndarray) -> np.ndarray:
    return 1.0 / (
        1.0 + np.exp(np.minimum(-params[:, :1] * (months - params[:, 1:]), 300.0))
    )


def _solve_saturation(
    params: np.ndarray, months: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for saturation in closed form, since the curve is linear in it given rate and midpoint."""
    curves = _logistic(params, months) * (counts > 0)
    unbounded_saturation = (curves * counts).sum(axis=1) / (curves**2).sum(axis=1)
    saturation = np.minimum(unbounded_saturation, _MAX_SATURATION)
    return saturation, saturation[:, None] * curves - counts


def _select_initial_params(months: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Grid-search the initial rate and midpoint of each series using two matrix products."""
    curves = _logistic(_INITIAL_PARAM_GRID, months)
    dot_products = counts @ curves.T
    squared_norms = (counts > 0).astype(float) @ (curves**2).T
    saturation = np.minimum(dot_products / squared_norms, _MAX_SATURATION)
    return _INITIAL_PARAM_GRID[
        (saturation * (saturation * squared_norms - 2 * dot_products)).argmin(axis=1)
    ]


def _refine_params(
    params: np.ndarray, months: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Refine each series' parameters with Levenberg-Marquardt until its error stops improving."""
    residuals = _solve_saturation(params, months, counts)[1]
    damping = np.full(len(params), 1e-4)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        trial_params = _gauss_newton_step(
            params[active], months, counts[active], residuals[active], damping[active]
        )
        trial_residuals = _solve_saturation(trial_params, months, counts[active])[1]
        squared_error = (residuals[active] ** 2).sum(axis=1)
        error_reduction = squared_error - (trial_residuals**2).sum(axis=1)
        improved = error_reduction > 0
        params[active[improved]], residuals[active[improved]] = (
            trial_params[improved],
            trial_residuals[improved],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.2, 8.0), 1e-9
        )
        active = active[
            (np.abs(error_reduction) > _CONVERGENCE_TOLERANCE * squared_error)
            & (damping[active] < 1e9)
        ]
        if not active.size:
            break
    return params


def _gauss_newton_step(
    params: np.ndarray,
    months: np.ndarray,
    counts: np.ndarray,
    residuals: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Take one damped Gauss-Newton step, holding parameters at an active bound fixed."""
    perturbed_residuals = [
        _solve_saturation(params + delta, months, counts)[1]
        for delta in np.diag(_FINITE_DIFF_STEPS)
    ]
    jacobian = (
        np.stack(perturbed_residuals, axis=1) - residuals[:, None]
    ) / _FINITE_DIFF_STEPS[:, None]
    neg_gradient = -(jacobian @ residuals[:, :, None])[:, :, 0]
    is_free = np.where(neg_gradient > 0, params < _UPPER_BOUNDS, params > _LOWER_BOUNDS)
    jacobian *= is_free[:, :, None]
    hessian = jacobian @ jacobian.transpose(0, 2, 1)
    hessian += np.eye(2) * (hessian * damping[:, None, None] + 1e-18)
    step = np.linalg.solve(hessian, (neg_gradient * is_free)[:, :, None])[:, :, 0]
    # Good fits lie along straight lines in (rate, rate * midpoint) space, so step in that space.
    rate = np.clip(params[:, 0] + step[:, 0], 1e-9, _UPPER_BOUNDS[0])
    step[:, 1] *= params[:, 0] / rate
    return np.clip(params + step, _LOWER_BOUNDS, _UPPER_BOUNDS)


def project_renewable_shares(
    observations: DataFrame, target_month: date = TARGET_MONTH, min_months: int = 12
) -> DataFrame:
    """Fit a linear trend to each code's renewable share and extrapolate it to ``target_month``."""
    # Time is measured relative to the target month, so the intercept is the projected share.
    months = month_index("month_start") - month_index(F.lit(target_month))
    projected_share = F.greatest(
        F.lit(0.0), F.least(F.regr_intercept("share", months), F.lit(100.0))
    )
    return (
        compute_monthly_shares(observations.where(is_valid_capacity_mix()))
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").cast("int").alias("observations"),
            F.round(F.regr_slope("share", months) * 12, 4).alias("points_per_year"),
            round_two_decimals(projected_share).alias("projected_percentage"),
        )
        .where(F.col("observations") >= min_months)
        .withColumn("on_course", F.col("projected_percentage") == 100)
    )


def fit_solar_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saturation level of each municipality's solar installation count."""
    return fit_adoption_curves(read_input(spark, data_dir, FACTS_TABLE))


def project_share_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project renewable shares to 2030 and flag the municipalities on course to reach 100%."""
    return project_renewable_shares(read_observations(spark, data_dir))
