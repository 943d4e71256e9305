"""Compare each SQL-expressible query with its reference SQL on sample data with edge cases."""

import pytest

from siteops.analytics import queries as analytics
from siteops.analytics import spec_sql as analytics_sql
from siteops.forecast import queries as forecast
from siteops.forecast import spec_sql as forecast_sql
from siteops.ingest import queries as ingest
from siteops.ingest import spec_sql as ingest_sql
from siteops.models import queries as models
from siteops.models import spec_sql as models_sql
from siteops.plans import queries as plans
from siteops.plans import spec_sql as plans_sql
from siteops.quality import queries as quality
from siteops.quality import spec_sql as quality_sql
from siteops.recipes import forecasting, sinks, transforms
from siteops.recipes import spec_sql as recipes_sql
from siteops.streaming import queries as streaming
from siteops.streaming import spec_sql as streaming_sql
from tests.support import assert_rows, get_spark_dtypes

SQL_BY_QUERY = {
    plans.daily_run: plans_sql.METRICS_AFTER_NIGHTLY_RUN,
    plans.daily_run_restart: plans_sql.COUNTS_AFTER_NIGHTLY_RUN,
    plans.consecutive_nightly_runs: plans_sql.MONTHS_AFTER_EACH_NIGHT,
    plans.build_warehouse: plans_sql.LAYER_SUMMARY,
    plans.warehouse_sql_query: plans_sql.STORED_AND_LIVE_FIGURES,
    plans.apply_source_deletions: plans_sql.MINE_DAYS_AFTER_DELETIONS,
    plans.compact_sensor_staging: plans_sql.COMPACTION_REPORT,
    plans.upsert_mine_production: plans_sql.UPSERTED_MINE_TOTALS,
    plans.incremental_mine_production: plans_sql.CAUGHT_UP_MINE_DAYS,
    plans.incremental_daily_equipment: plans_sql.CAUGHT_UP_MACHINE_DAYS,
    ingest.load_sensor_csv: ingest_sql.LOADED_READINGS,
    ingest.replay_sensor_quarantine: ingest_sql.RECOVERED_READINGS,
    ingest.replicate_operational_database: ingest_sql.REPLICA_PROFILE,
    ingest.load_operational_tables: ingest_sql.LOGS_AFTER_SNAPSHOT,
    ingest.load_weather_responses: ingest_sql.LOADED_WEATHER,
    ingest.source_query_scan: ingest_sql.LOGS_OF_ACTIVE_MINES,
    ingest.weather_api_scan: ingest_sql.REQUEST_OUTCOMES,
    ingest.weather_backfill: ingest_sql.BACKFILLED_WEATHER,
    ingest.conform_relational_types: ingest_sql.CONVERSION_REPORT,
    ingest.conform_inferred_types: ingest_sql.INFERRED_TYPES,
    ingest.keyed_ingest: ingest_sql.CURRENT_EXTRACT_ROWS,
    ingest.sensor_file_audit: ingest_sql.SENSOR_FILE_AUDIT,
    models.bronze_mines: models_sql.CURRENT_MINES,
    models.bronze_production_logs: models_sql.CURRENT_LOGS,
    models.bronze_equipment_sensors: models_sql.CURRENT_READINGS,
    models.bronze_weather: models_sql.CURRENT_WEATHER,
    models.daily_mine_production: models_sql.DAILY_MINE_PRODUCTION,
    models.daily_equipment: models_sql.DAILY_EQUIPMENT,
    models.daily_weather: models_sql.DAILY_WEATHER,
    models.daily_production_metrics: models_sql.DAILY_PRODUCTION_METRICS,
    models.monthly_rainy_metrics: models_sql.MONTHLY_RAINY_METRICS,
    models.site_daily_weather: models_sql.SITE_DAILY_WEATHER,
    models.site_daily_metrics: models_sql.SITE_DAILY_METRICS,
    models.mine_daily_series: models_sql.MINE_DAILY_SERIES,
    quality.check_weather_coverage: quality_sql.MINE_DAYS_WITHOUT_WEATHER,
    quality.check_known_mines: quality_sql.UNKNOWN_MINES,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.arrival_delay_profile: quality_sql.ARRIVAL_DELAYS,
    quality.load_audit: quality_sql.LOAD_AUDIT,
    quality.staging_column_profile: quality_sql.COLUMN_PROFILE,
    quality.source_reconciliation: quality_sql.SOURCE_DIFFERENCES,
    quality.log_correction_history: quality_sql.LOG_CORRECTIONS,
    quality.mine_status_history: quality_sql.MINE_PERIODS,
    quality.production_restatement: quality_sql.RESTATED_MONTHS,
    analytics.production_rollup: analytics_sql.PRODUCTION_ROLLUP,
    analytics.shift_comparison: analytics_sql.SHIFT_COMPARISON,
    analytics.shift_log_completeness: analytics_sql.SHIFT_LOG_PROBLEMS,
    analytics.top_mines_monthly: analytics_sql.TOP_MINES,
    analytics.monthly_production_growth: analytics_sql.MONTHLY_GROWTH,
    analytics.rolling_mine_production: analytics_sql.ROLLING_PRODUCTION,
    analytics.grade_tonnage_curve: analytics_sql.GRADE_TONNAGE_CURVE,
    analytics.negative_tonnage_report: analytics_sql.NEGATIVE_TONNAGE,
    analytics.production_by_mine_status: analytics_sql.PRODUCTION_BY_STATUS,
    analytics.mine_monthly_rainy_metrics: analytics_sql.MINE_RAINY_MONTHS,
    analytics.rain_band_metrics: analytics_sql.RAIN_BANDS,
    analytics.rain_lag_correlation: analytics_sql.LAGGED_RAIN_CORRELATION,
    analytics.wet_spell_production: analytics_sql.WET_SPELLS,
    analytics.weather_gap_ranges: analytics_sql.WEATHER_GAPS,
    analytics.equipment_status_episodes: analytics_sql.STATUS_EPISODES,
    analytics.sensor_outages: analytics_sql.OUTAGES,
    analytics.time_weighted_utilization: analytics_sql.TIME_WEIGHTED_UTILIZATION,
    analytics.equipment_reliability: analytics_sql.RELIABILITY,
    analytics.fleet_peak_activity: analytics_sql.PEAK_ACTIVITY,
    analytics.equipment_calendar_fill: analytics_sql.MACHINE_CALENDAR,
    analytics.fuel_per_ton: analytics_sql.FUEL_PER_TON,
    analytics.idle_fuel_ranking: analytics_sql.IDLE_FUEL_RANKING,
    analytics.stuck_fuel_sensors: analytics_sql.STUCK_METERS,
    analytics.fuel_outliers: analytics_sql.FUEL_OUTLIERS,
    forecast.future_calendar_regressors: forecast_sql.EXTENDED_CALENDAR,
    forecast.forecast_rain_scenarios: forecast_sql.RAIN_SCENARIOS,
    streaming.stream_sensor_ingest: streaming_sql.LATEST_READINGS,
    streaming.stream_daily_equipment: streaming_sql.STREAMED_MACHINE_DAYS,
    streaming.stream_equipment_sessions: streaming_sql.SESSIONS,
    streaming.stream_hourly_fleet: streaming_sql.HOURLY_FLEET,
    streaming.stream_daily_mine_production: streaming_sql.STREAMED_MINE_DAYS,
    streaming.stream_negative_tonnage_alerts: streaming_sql.NEGATIVE_TONNAGE_ALERTS,
    streaming.stream_production_weather_join: streaming_sql.LOGS_WITH_WEATHER,
    sinks.scan_staged_logs: recipes_sql.STAGED_LOG_VERSIONS,
    sinks.stamp_source_logs: recipes_sql.STAMPED_SOURCE_LOGS,
    sinks.append_source_logs: recipes_sql.APPENDED_LOGS,
    sinks.upsert_source_logs: recipes_sql.UPSERTED_LOGS,
    sinks.replace_mine_months: recipes_sql.MINE_MONTHS,
    sinks.publish_mine_days: models_sql.MINE_DAYS,
    sinks.store_logs_by_date: models_sql.CURRENT_LOGS,
    transforms.current_site_weather: models_sql.CURRENT_SITE_WEATHER,
    transforms.mine_tons: analytics_sql.MINE_TONS,
    transforms.counted_tons: recipes_sql.COUNTED_TONS,
    transforms.implausible_readings: recipes_sql.IMPLAUSIBLE_READINGS,
    transforms.named_logs: recipes_sql.NAMED_LOGS,
    transforms.daily_coverage: recipes_sql.DAILY_COVERAGE,
    transforms.machine_days_without_weather: recipes_sql.MACHINE_DAYS_WITHOUT_WEATHER,
    transforms.site_monthly_weather: recipes_sql.SITE_MONTHLY_WEATHER,
    transforms.mine_quality: recipes_sql.MINE_QUALITY,
    transforms.company_quality: recipes_sql.COMPANY_QUALITY,
    transforms.anomaly_days: recipes_sql.ANOMALY_DAYS,
    transforms.active_rates: recipes_sql.ACTIVE_RATES,
    transforms.fleet_means: models_sql.FLEET_MEANS,
    transforms.fuel_by_status: recipes_sql.FUEL_BY_STATUS,
    transforms.mine_freshness: recipes_sql.MINE_FRESHNESS,
    transforms.filled_fuel: recipes_sql.FILLED_FUEL,
    transforms.last_known_fuel: recipes_sql.LAST_KNOWN_FUEL,
    transforms.latest_mine_days: recipes_sql.LATEST_MINE_DAYS,
    transforms.staged_and_source_logs: recipes_sql.STAGED_AND_SOURCE_LOGS,
    transforms.weather_entry_dates: recipes_sql.WEATHER_ENTRY_DATES,
    transforms.logs_per_month: recipes_sql.LOGS_PER_MONTH,
    transforms.readings_per_day: recipes_sql.READINGS_PER_DAY,
    transforms.log_load_epochs: recipes_sql.LOG_LOAD_EPOCHS,
    transforms.log_local_load_times: recipes_sql.LOG_LOCAL_LOAD_TIMES,
    transforms.fetched_weather_entries: recipes_sql.FETCHED_WEATHER_ENTRIES,
    forecasting.forecast_calendar: recipes_sql.FORECAST_CALENDAR,
    forecasting.assumed_weather: recipes_sql.ASSUMED_WEATHER,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, small_sql, query):
    result = query(spark, small_dir)
    expected = small_sql.sql(SQL_BY_QUERY[query])
    assert result.dtypes == get_spark_dtypes(expected)
    assert_rows(result, expected)
