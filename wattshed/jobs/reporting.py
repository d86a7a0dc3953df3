"""Rebuild all report tables from a single scan of the fact table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from wattshed.learning.curves import project_renewable_shares
from wattshed.operators.staging import staged
from wattshed.plans import dashboard, transition, trends
from wattshed.plans.observations import build_monthly_observations, with_region
from wattshed.quality.anomalies import find_capacity_spikes
from wattshed.sinks.warehouse import Warehouse


def rebuild_reports(
    warehouse: Warehouse, facts: DataFrame, mapping: DataFrame
) -> list[str]:
    """Overwrite every report table and return the table names.

    Built separately, each report would scan and shuffle the facts and join the mapping. That work
    is done once here, and each report reads only the columns it needs from the staged result.
    """
    table_names = []
    with staged(with_region(build_monthly_observations(facts), mapping)) as regional_df:
        for name, report_df in _reports(regional_df, mapping):
            warehouse.table(name).replace(report_df)
            table_names.append(name)
    return table_names


def _reports(
    regional_df: DataFrame, mapping: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    observations = regional_df.drop("region_name")
    yield "report_national_trend", dashboard.national_trend(observations)
    yield "report_regional_leaderboard", dashboard.regional_leaderboard(regional_df)
    yield "report_municipality_drilldown", dashboard.municipality_drilldown(
        observations, mapping
    )
    yield "capacity_rollup", dashboard.area_rollup(regional_df)
    yield "latest_capacity_snapshot", dashboard.latest_snapshot(observations, mapping)
    yield "top_municipalities_per_region", dashboard.regional_leaders(regional_df)
    yield "fill_monthly_series", trends.forward_fill_months(observations)
    yield "regional_year_over_year", trends.compute_year_over_year(regional_df)
    yield "capacity_additions_by_source", trends.compute_yearly_capacity_changes(
        regional_df
    )
    yield "transition_ranking", transition.rank_share_changes(observations)
    yield "thermal_retirements", transition.find_thermal_drops(observations)
    yield "renewable_spells", transition.find_streaks_above_thresholds(observations)
    yield "share_band_migration", transition.count_band_transitions(observations)
    yield "project_share_2030", project_renewable_shares(observations)
    yield "detect_capacity_spikes", find_capacity_spikes(observations)
