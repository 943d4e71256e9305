"""Entry points that run each report on a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from siteops.analytics import fleet, fuel, production, rain
from siteops.models.folder import DataFolder
from siteops.models.sites import with_site


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnage and quality by mine and month, with subtotals per mine, site and company."""
    data = DataFolder(spark, data_dir)
    return production.production_rollup(data.logs(), data.mines())


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day and night shift output per mine and month."""
    return production.shift_comparison(DataFolder(spark, data_dir).logs())


def shift_log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts with missing or duplicate logs."""
    return production.find_shift_log_problems(DataFolder(spark, data_dir).logs())


def top_mines_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten mines by tonnage, with their share of output."""
    data = DataFolder(spark, data_dir)
    return production.top_mines(data.logs(), data.mines())


def monthly_production_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year tonnage ratios per mine."""
    return production.monthly_growth(DataFolder(spark, data_dir).logs())


def rolling_mine_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and running totals of each mine's daily production."""
    return production.rolling_production(DataFolder(spark, data_dir).mine_tons())


def grade_tonnage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mine's tonnage at or above each quality cutoff."""
    return production.grade_tonnage_curve(DataFolder(spark, data_dir).logs())


def negative_tonnage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative tonnage per mine and month, and the impact of clamping it to 0."""
    return production.negative_tonnage(DataFolder(spark, data_dir).logs())


def production_by_mine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production by each mine's point-in-time status, such as under maintenance."""
    data = DataFolder(spark, data_dir)
    return production.production_by_status(data.mine_days(), data.table("mines"))


def production_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each mine's history at change points in mean output."""
    return production.detect_level_shifts(DataFolder(spark, data_dir).mine_tons())


def mine_monthly_rainy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily production on rainy and dry days per mine and month."""
    return rain.mine_rainy_months(DataFolder(spark, data_dir).mine_series())


def rain_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production, fleet utilisation and fuel consumption by rainfall band."""
    return rain.rain_bands(DataFolder(spark, data_dir).daily_metrics())


def rain_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each mine's output with rainfall at lags of zero to seven days."""
    data = DataFolder(spark, data_dir)
    return rain.lagged_rain_correlation(
        with_site(data.mine_tons(), data.mines()), data.site_days()
    )


def wet_spell_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production before, during and after each run of rainy days at a site."""
    return rain.find_wet_spells(DataFolder(spark, data_dir).site_metrics())


def weather_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges to backfill, where a site has production but no rainfall data."""
    return rain.find_weather_gaps(DataFolder(spark, data_dir).mine_series())


def equipment_status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's episodes of unchanged status."""
    return fleet.get_status_episodes(DataFolder(spark, data_dir).sliced_readings())


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over six hours in each machine's readings."""
    return fleet.find_outages(DataFolder(spark, data_dir).sliced_readings())


def time_weighted_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily utilisation per machine, weighted by elapsed time instead of reading count."""
    return fleet.time_weighted_utilization(
        DataFolder(spark, data_dir).sliced_readings()
    )


def equipment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maintenance stops, mean active time between them and mean repair time per machine."""
    return fleet.compute_reliability_metrics(
        DataFolder(spark, data_dir).sliced_readings()
    )


def fleet_peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrently active machines, for fleet sizing."""
    return fleet.peak_activity(DataFolder(spark, data_dir).sliced_readings())


def equipment_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per machine, forward-filling fuel consumption on missing days."""
    return fleet.build_machine_calendar(DataFolder(spark, data_dir).machine_days())


def approx_active_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct counts of active machines."""
    return fleet.estimate_active_machine_counts(DataFolder(spark, data_dir).readings())


def sample_equipment_readings(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample up to 100 readings per machine, with sampling weights, for charts and spot checks."""
    return fleet.sample_readings(DataFolder(spark, data_dir).readings(), seed=seed)


def fuel_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's daily fuel consumption in litres per ton produced."""
    data = DataFolder(spark, data_dir)
    return fuel.fuel_per_ton(data.sliced_readings(), data.logs())


def idle_fuel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten machines by idle fuel consumption."""
    return fuel.idle_fuel_ranking(DataFolder(spark, data_dir).sliced_readings())


def approx_fuel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fuel consumption percentiles of active machines."""
    return fuel.monthly_fuel_quantiles(DataFolder(spark, data_dir).readings())


def stuck_fuel_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuel meters that repeatedly report the same value."""
    return fuel.find_stuck_meters(DataFolder(spark, data_dir).sliced_readings())


def fuel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier fuel readings per machine and status."""
    return fuel.find_fuel_outliers(DataFolder(spark, data_dir).readings())


def fuel_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for machines whose fuel consumption while active has drifted above baseline."""
    return fuel.detect_fuel_drift(DataFolder(spark, data_dir).sliced_readings())
