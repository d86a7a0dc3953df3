"""Model evaluation metrics on held-out data. Each report is a single row."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.sinks.warehouse import Warehouse

# The as-of month for the built-in models, and the last month that forecasts may train on.
DEFAULT_ORIGIN = date(2025, 6, 1)

logger = logging.getLogger(__name__)


def compute_error_metrics(
    df: DataFrame, actual: str, prediction: str, baseline: str
) -> DataFrame:
    """Compute the mean and approximate median absolute error of a prediction and a baseline."""
    error_exprs = {
        "model": f"abs({prediction} - {actual})",
        "baseline": f"abs({baseline} - {actual})",
    }
    return df.filter(F.isnotnull(actual)).selectExpr(
        "count(*) AS tested_rows",
        *(f"avg({error}) AS {name}_mean_error" for name, error in error_exprs.items()),
        *(
            f"approx_percentile({error}, 0.5) AS {name}_median_error"
            for name, error in error_exprs.items()
        ),
    )


def compute_classification_metrics(
    df: DataFrame, label: str, probability: str
) -> DataFrame:
    """Compute the area under the ROC curve and the Brier score of predicted probabilities."""
    class_counts_df = (
        df.filter(F.isnotnull(label))
        .groupBy(F.col(probability).alias("p"))
        .agg(F.count_if(label).alias("hits"), F.count_if(~F.col(label)).alias("misses"))
    )
    negatives_below = RunningAggregate("sum", F.col("misses"))
    ranked_df = with_running_aggregates(
        class_counts_df, keys=[], order=["p"], misses_below=negatives_below
    )
    return ranked_df.selectExpr(
        "coalesce(sum(hits), 0) AS true_rows",
        "coalesce(sum(misses), 0) AS false_rows",
        "try_divide(sum(hits * (misses_below + misses / 2)), double(sum(hits)) * sum(misses))"
        " AS area_under_roc",
        "sum(hits * pow(1 - p, 2) + misses * pow(p, 2)) / sum(hits + misses) AS brier_score",
    )


def store_report(warehouse: Warehouse, name: str, report_df: DataFrame) -> None:
    """Store a one-row report as a table, and log it."""
    logger.info("%s: %s", name, warehouse.store(name, report_df).first().asDict())
