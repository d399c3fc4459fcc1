"""Check that each built-in query with a DuckDB SQL equivalent returns the same result."""

import pytest

from hourcast.queries import (
    accuracy,
    accuracy_sql,
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    incidents,
    incidents_sql,
    modelling,
    modelling_sql,
    volumes,
    volumes_sql,
)
from tests.support import assert_matches_sql, get_executed_plan

SQL_BY_QUERY = {
    accuracy.forecast_skill_vs_naive: accuracy_sql.FORECAST_SKILL_VS_NAIVE,
    accuracy.maintain_horizon_scores: accuracy_sql.MAINTAIN_HORIZON_SCORES,
    accuracy.monthly_forecast_accuracy: accuracy_sql.MONTHLY_FORECAST_ACCURACY,
    accuracy.scorecard: accuracy_sql.SCORECARD,
    accuracy.scorecard_by_horizon: accuracy_sql.SCORECARD_BY_HORIZON,
    cleaning.boxcox_apply: cleaning_sql.BOXCOX_APPLY,
    cleaning.clean_outliers: cleaning_sql.CLEAN_OUTLIERS,
    cleaning.clean_outliers_custom: cleaning_sql.CLEAN_OUTLIERS_CUSTOM,
    cleaning.clean_outliers_frozen: cleaning_sql.CLEAN_OUTLIERS_FROZEN,
    cleaning.clean_outliers_past_years: cleaning_sql.CLEAN_OUTLIERS_PAST_YEARS,
    cleaning.events_to_clean_hours: cleaning_sql.EVENTS_TO_CLEAN_HOURS,
    cleaning.outlier_report: cleaning_sql.OUTLIER_REPORT,
    cleaning.profile_support: cleaning_sql.PROFILE_SUPPORT,
    cleaning.seasonal_profile: cleaning_sql.SEASONAL_PROFILE,
    cleaning.versioned_profiles: cleaning_sql.VERSIONED_PROFILES,
    diagnostics.find_series_gaps: diagnostics_sql.FIND_SERIES_GAPS,
    diagnostics.last_week_points: diagnostics_sql.LAST_WEEK_POINTS,
    diagnostics.moving_average: diagnostics_sql.MOVING_AVERAGE,
    diagnostics.seasonal_decomposition: diagnostics_sql.SEASONAL_DECOMPOSITION,
    diagnostics.stationarity_after_differencing: diagnostics_sql.STATIONARITY_AFTER_DIFFERENCING,
    diagnostics.value_density: diagnostics_sql.VALUE_DENSITY,
    diagnostics.value_histogram: diagnostics_sql.VALUE_HISTOGRAM,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.encode_categorical_features: features_sql.ENCODE_CATEGORICAL_FEATURES,
    features.flat_training_table: features_sql.FLAT_TRAINING_TABLE,
    features.load_series_range: features_sql.LOAD_SERIES_RANGE,
    features.next_origin_features: features_sql.NEXT_ORIGIN_FEATURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.seasonal_difference: features_sql.SEASONAL_DIFFERENCE,
    features.split_summary: features_sql.SPLIT_SUMMARY,
    features.supervised_matrix: features_sql.SUPERVISED_MATRIX,
    features.supervised_matrix_custom: features_sql.SUPERVISED_MATRIX_CUSTOM,
    incidents.extract_incidents: incidents_sql.EXTRACT_INCIDENTS,
    incidents.incident_volume_impact: incidents_sql.INCIDENT_VOLUME_IMPACT,
    modelling.dry_run_forecast_changes: modelling_sql.DRY_RUN_FORECAST_CHANGES,
    modelling.plan_model_versions: modelling_sql.PLAN_MODEL_VERSIONS,
    modelling.select_best_trials: modelling_sql.SELECT_BEST_TRIALS,
    modelling.upsert_naive_forecasts: modelling_sql.UPSERT_NAIVE_FORECASTS,
    volumes.audit_operations: volumes_sql.AUDIT_OPERATIONS,
    volumes.backfill_hourly_counts: volumes_sql.BACKFILL_HOURLY_COUNTS,
    volumes.backfill_metric_sums: volumes_sql.BACKFILL_METRIC_SUMS,
    volumes.catch_up_missing_facts: volumes_sql.CATCH_UP_MISSING_FACTS,
    volumes.dry_run_fact_changes: volumes_sql.DRY_RUN_FACT_CHANGES,
    volumes.extract_operations: volumes_sql.EXTRACT_OPERATIONS,
    volumes.refresh_facts: volumes_sql.REFRESH_FACTS,
    volumes.refresh_status: volumes_sql.REFRESH_STATUS,
    volumes.templated_query_facts: volumes_sql.TEMPLATED_QUERY_FACTS,
    volumes.update_stored_facts: volumes_sql.UPDATE_STORED_FACTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, plans, query):
    result = query(spark, data_dir)
    for expensive_node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert not any(
            expensive_node in plan for plan in [*plans, get_executed_plan(result)]
        )
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_data_dir, query):
    assert_matches_sql(
        query(spark, odd_data_dir), SQL_BY_QUERY[query], odd_data_dir, min_rows=0
    )
