"""Tests for model fits against brute-force references and forecasts against held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_fact, make_df, month
from wattshed.learning import curves, forecasts, imputation, mixes
from wattshed.learning.evaluation import DEFAULT_ORIGIN
from wattshed.plans.observations import (
    get_latest_capacity_mixes,
    build_monthly_observations,
)
from wattshed.schemas import CAPACITY_COLUMNS, FACTS_TABLE
from wattshed.sources.inputs import read_input


@pytest.fixture
def facts(spark, larger_sample_dir):
    return read_input(spark, larger_sample_dir, FACTS_TABLE)


def perturb_facts(facts_df, condition: str):
    """Alter the capacities of rows matching ``condition`` and repartition to change row order."""
    perturbed_cols = {
        name: F.expr(f"IF({condition}, {name} * 3 + 1, {name})")
        for name in CAPACITY_COLUMNS
    }
    return facts_df.withColumns(perturbed_cols).repartition(3)


def test_capacity_mix_uses_latest_valid_month(spark):
    rows = [
        make_fact(month("2024-01"), "1", (1, 1, 1, 1, 1)),
        make_fact(month("2024-02"), "1", (0, 1, 0, 1, 2)),
        make_fact(month("2024-03"), "1", (0, -1, 0, 9, 9)),
        make_fact(month("2024-03"), "2", (0, 0, 0, 0, 0)),
    ]
    actual = get_latest_capacity_mixes(
        build_monthly_observations(make_df(spark, FACTS_TABLE, rows))
    ).collect()
    assert dict(actual) == {"1": [0, 0.25, 0, 0.25, 0.5]}


def test_clustering_converges_deterministically_without_increasing_inertia(facts):
    assignments = mixes.cluster_mixes(
        get_latest_capacity_mixes(build_monthly_observations(facts))
    ).collect()
    points = np.array([row[1:6] for row in assignments])
    labels = np.array([row.cluster_id for row in assignments])
    centroids = {row.cluster_id: np.array(row.centre) for row in assignments}

    assert set(centroids) <= set(range(5))
    for label, centroid in centroids.items():
        assert points[labels == label].mean(axis=0) == pytest.approx(centroid, abs=0.01)
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        0,
    )
    assert [row.distance for row in assignments] == pytest.approx(min_distances)
    initial_clusters = [
        points[points.argmax(axis=1) == feature]
        for feature in set(points.argmax(axis=1))
    ]
    assert (min_distances**2).sum() <= sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in initial_clusters
    )

    repartitioned_df = mixes.cluster_mixes(
        get_latest_capacity_mixes(build_monthly_observations(facts)).repartition(5)
    )
    assert sorted(repartitioned_df.collect()) == sorted(assignments)


def _grid_search_rmse(months: np.ndarray, counts: np.ndarray) -> float:
    """Return the lowest logistic-curve RMSE over a dense grid of rates and midpoints."""
    best_mse = np.inf
    for rate in [0, *np.geomspace(0.001, 1, 150)]:
        sigmoids = 1 / (
            1 + np.exp(-rate * (months - np.arange(-120, 240.1, 0.5)[:, None]))
        )
        saturation = np.minimum(
            sigmoids @ counts / (sigmoids**2).sum(axis=1), 20 * counts.max()
        )
        best_mse = min(
            best_mse,
            ((saturation[:, None] * sigmoids - counts) ** 2).mean(axis=1).min(),
        )
    return best_mse**0.5


def test_adoption_curves_fit_as_well_as_grid_search(spark):
    rng, t = np.random.default_rng(6), np.arange(90)
    series_by_code = {
        "s-curve": 5000 / (1 + np.exp(-0.09 * (t - 40))),
        "noisy": 800 / (1 + np.exp(-0.05 * (t - 70))) * rng.uniform(0.9, 1.1, 90),
        "just begun": 3 * np.exp(0.08 * t),
        "nearly done": 90_000 / (1 + np.exp(-0.04 * (t + 50))),
        "flat": np.full(90, 7),
        "falling": 500 - 4 * t,
        "step": np.where(t < 33, 1, 1000),
        "slipped": (100 + 10 * t) * np.where(t == 80, 10, 1),
    }
    months = {
        code: np.sort(rng.choice(t, 70, replace=False)) for code in series_by_code
    }
    counts = {
        code: np.ceil(series[months[code]]) for code, series in series_by_code.items()
    }
    months["too short"], counts["too short"] = t[:23], t[1:24]
    rows = [
        make_fact(
            f"{2019 + month_index // 12}-{month_index % 12 + 1:02d}-01",
            code,
            units=(0, 0, 0, 0, panels),
        )
        for code in months
        for month_index, count in zip(months[code], counts[code])
        for panels in (int(count), 0, None)
    ]

    fits = curves.fit_adoption_curves(make_df(spark, FACTS_TABLE, rows)).collect()
    assert {fit.municipalityno: fit.observations for fit in fits} == dict.fromkeys(
        series_by_code, 70
    )
    for code, _, saturation, rate, midpoint, rmse in fits:
        assert 0 <= saturation <= 20 * counts[code].max()
        assert 0 <= rate <= 1 and -120 <= midpoint <= 240
        curve = saturation / (1 + np.exp(-rate * (months[code] - midpoint)))
        assert rmse == pytest.approx(
            ((curve - counts[code]) ** 2).mean() ** 0.5, abs=1e-6
        )
        assert (
            rmse <= _grid_search_rmse(months[code], counts[code]) * 1.001 + 0.01
        ), code


def test_forecasts_beat_naive_baseline_without_data_leakage(warehouse, facts):
    def forecast(df):
        observations_df = build_monthly_observations(df)
        return forecasts.forecast_renewables(
            warehouse, observations_df, DEFAULT_ORIGIN
        ).toPandas()

    forecast_pdf = forecast(facts)
    abs_error = (forecast_pdf.predicted_mw - forecast_pdf.actual_mw).abs()
    assert (
        forecast_pdf.actual_mw.count() >= 100 and (forecast_pdf.predicted_mw >= 0).all()
    )
    assert (
        abs_error.median()
        <= 0.5 * (forecast_pdf.base_mw - forecast_pdf.actual_mw).abs().median()
    )
    metrics = warehouse.read("renewable_forecast_errors").first()
    assert metrics.model_mean_error == pytest.approx(abs_error.mean())
    assert metrics.model_median_error < metrics.baseline_median_error

    perturbed_pdf = forecast(perturb_facts(facts, "month >= '2025-07'"))
    assert dict(perturbed_pdf[["municipalityno", "predicted_mw"]].values) == dict(
        forecast_pdf[["municipalityno", "predicted_mw"]].values
    )


def test_retirement_predictions_meet_auc_threshold_without_data_leakage(
    warehouse, facts
):
    def predict(df):
        observations_df = build_monthly_observations(df)
        return forecasts.predict_retirements(
            warehouse, observations_df, DEFAULT_ORIGIN
        ).collect()

    predictions = predict(facts)
    positive_scores = np.array([row.probability for row in predictions if row.retired])
    negative_scores = np.array(
        [row.probability for row in predictions if row.retired is False]
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7 and all(0 < row.probability < 1 for row in predictions)
    assert warehouse.read(
        "retirement_risk_quality"
    ).first().area_under_roc == pytest.approx(auc)

    perturbed_predictions = predict(perturb_facts(facts, "month >= '2025-07'"))
    assert sorted(row[:3] for row in perturbed_predictions) == sorted(
        row[:3] for row in predictions
    )


def test_single_month_of_history_gives_neutral_forecasts(spark, warehouse):
    observations_df = build_monthly_observations(
        make_df(spark, FACTS_TABLE, [make_fact(month("2025-06"), "1")])
    )
    forecast_df = forecasts.forecast_renewables(
        warehouse, observations_df, DEFAULT_ORIGIN
    )
    assert tuple(forecast_df.first()) == ("1", 30, 30, None)
    risk_df = forecasts.predict_retirements(warehouse, observations_df, DEFAULT_ORIGIN)
    assert tuple(risk_df.first()) == ("1", 10, 0.5, None)


def test_imputation_beats_national_baseline_without_holdout_leakage(warehouse, facts):
    def impute(df):
        rows = imputation.impute_capacities(warehouse, df, DEFAULT_ORIGIN).collect()
        return {row[:3]: row.estimated_mw for row in rows}

    imputed = impute(facts)
    metrics = warehouse.read("capacity_estimate_errors").first()
    assert metrics.tested_rows >= 100 and min(imputed.values()) >= 0
    assert metrics.model_mean_error <= 0.5 * metrics.baseline_mean_error
    assert impute(perturb_facts(facts, "month LIKE '2025-06%'")) == pytest.approx(
        imputed
    )


def test_imputation_prefers_municipality_history_and_ignores_decimal_point_error(spark):
    def make_solar_fact(month_no, code, mw, panels):
        return make_fact(
            month(f"2024-{month_no:02d}"), code, (0, 0, 0, 0, mw), (0, 0, 0, 0, panels)
        )

    rows = [
        make_solar_fact(1, "1", 2, 10),
        make_solar_fact(2, "1", 22, 11),
        make_solar_fact(3, "1", None, 15),
    ]
    rows += [
        make_solar_fact(4, "1", 3.8, 19),
        make_solar_fact(3, "2", None, 10),
        make_solar_fact(4, "2", None, 0),
    ]
    rows.append(make_fact(month("2024-01"), "3", (None, 0, 0, 0, 0), (1, 0, 0, 0, 0)))
    estimates_df = imputation.estimate_capacities(
        make_df(spark, FACTS_TABLE, rows), date(2030, 1, 1)
    )
    actual = dict(estimates_df.select("municipalityno", "estimated_mw").collect())
    assert actual == pytest.approx({"1": 3.0, "2": 10 * 27.8 / 40, "3": 0})
