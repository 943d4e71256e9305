"""Entry points that train and apply the models on a directory of staging tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from siteops.learning.fuel_imputation import impute_fuel
from siteops.learning.maintenance_risk import score_maintenance_risk
from siteops.learning.usage_clusters import cluster_profiles, build_usage_profiles
from siteops.models.folder import DataFolder


def equipment_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by their time-of-day usage profiles."""
    return cluster_profiles(
        build_usage_profiles(DataFolder(spark, data_dir).readings())
    )


def maintenance_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Return each operating machine's next-day maintenance risk and the actual outcome."""
    return score_maintenance_risk(DataFolder(spark, data_dir).readings(), score_from)


def fuel_imputation(
    spark: SparkSession, data_dir: str, holdout_day: int = 15
) -> DataFrame:
    """Impute missing fuel readings, plus those on one holdout day per month for validation."""
    is_holdout = dayofmonth("read_at") == holdout_day
    return impute_fuel(DataFolder(spark, data_dir).readings(), is_holdout)
