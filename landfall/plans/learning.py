"""Queries that fit models to the archived arrivals."""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import predict
from landfall.models import anomalies, clusters, seasons
from landfall.sources.raw_tables import load
from landfall.workspace import create_scratch_folder


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonally adjusted monthly visitors per nationality."""
    return seasons.adjust_for_season(load(spark, data_dir, "arrivals"))


def nationality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per nationality to identify growing and shrinking markets."""
    return seasons.fit_linear_trends(load(spark, data_dir, "arrivals"))


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by visitor seasonality."""
    country_codes = load(spark, data_dir, "country_codes")
    return clusters.cluster_by_seasonality(
        load(spark, data_dir, "arrivals"), country_codes
    )


def origin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor origin coordinates into six regions."""
    return clusters.cluster_origins(load(spark, data_dir, "arrivals"))


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes, drops and level shifts in each nationality's monthly visitors."""
    return anomalies.detect_monthly_anomalies(load(spark, data_dir, "arrivals"))


def forecast_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's monthly forecasts for 2024 alongside the actuals."""
    country_codes = load(spark, data_dir, "country_codes")
    output_dir = create_scratch_folder(spark, "forecast")
    return predict.write_forecasts(
        load(spark, data_dir, "arrivals"), country_codes, output_dir
    )["forecasts"]


def impute_female_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing female counts, and predict those of 2024 as a test set."""
    output_dir = create_scratch_folder(spark, "estimates")
    return predict.write_female_estimates(
        load(spark, data_dir, "arrivals"), output_dir
    )["estimates"]
