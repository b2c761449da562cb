"""Write model predictions along with their error metrics on held-out data."""

from pyspark.sql import DataFrame

from landfall.models import forecast, imputation
from landfall.reporting import Report, save_report


def write_forecasts(raw_df: DataFrame, country_codes: DataFrame, output: str) -> Report:
    """Write monthly `forecasts` per country, plus model and baseline `errors`."""
    report = save_report(
        {"forecasts": forecast.forecast_year(raw_df, country_codes)}, output
    )
    return report | save_report(
        {"errors": forecast.compute_forecast_errors(report["forecasts"])}, output
    )


def write_female_estimates(raw_df: DataFrame, output: str) -> Report:
    """Write `estimates` of missing female counts, plus model and baseline `errors`."""
    report = save_report(
        {"estimates": imputation.estimate_female_counts(raw_df)}, output
    )
    return report | save_report(
        {"errors": imputation.estimate_errors(report["estimates"])}, output
    )
