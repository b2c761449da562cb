"""Data quality checks for records, names, exchange rates, delivered files and message topics."""

from pyspark.sql import DataFrame, SparkSession

from landfall.analytics import (
    cleaning,
    countries,
    deliveries,
    exchange_rates,
    feeds,
    geography,
    names,
    quality,
    revisions,
)
from landfall.sources.raw_tables import load


def publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable counts that block publishing and need correcting at the source."""
    return cleaning.find_unparseable_counts(load(spark, data_dir, "arrivals"))


def compare_cleaning_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly record and visitor counts across cleaning strategies."""
    return cleaning.compare_cleaning_strategies(load(spark, data_dir, "arrivals"))


def dedupe_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arrivals, keeping the first occurrence of each record."""
    return quality.deduplicate_records(load(spark, data_dir, "arrivals"))


def recover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing or unparseable counts from the other counts in the same record."""
    return quality.recover_counts(load(spark, data_dir, "arrivals"))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much late-filed records revised each month's visitor count."""
    return revisions.summarize_late_filings(load(spark, data_dir, "arrivals"))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing delays in months for each reporting month, using the registry's receipts."""
    receipts = load(spark, data_dir, "filing_receipts")
    return revisions.compute_filing_delays(load(spark, data_dir, "arrivals"), receipts)


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid coordinates for each record, imputed from its nationality where needed."""
    return geography.impute_coordinates(load(spark, data_dir, "arrivals"))


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with well-formed coordinates far from their nationality's typical location."""
    return geography.find_coordinate_outliers(load(spark, data_dir, "arrivals"))


def suspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exchange rate quotes with an invalid value or period, or far from the monthly median."""
    return exchange_rates.find_suspect_quotes(load(spark, data_dir, "rate_periods"))


def merge_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors per nationality, merging spellings that differ in case, accents or spacing."""
    return names.merge_spellings(load(spark, data_dir, "arrivals"))


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each country code in use against its reported names and the country code lookup."""
    country_codes = load(spark, data_dir, "country_codes")
    return names.find_code_conflicts(load(spark, data_dir, "arrivals"), country_codes)


def match_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match spellings missing from the country code lookup to the closest official name."""
    country_codes = load(spark, data_dir, "country_codes")
    return names.fuzzy_match_unlisted_names(
        load(spark, data_dir, "arrivals"), country_codes
    )


def resolve_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported name and code pair to an official country, with the match evidence."""
    country_codes = load(spark, data_dir, "country_codes")
    return countries.resolve_countries(load(spark, data_dir, "arrivals"), country_codes)


def country_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect countries whose predominant name changed, and when the change occurred."""
    return countries.detect_country_renames(load(spark, data_dir, "arrivals"))


def nationality_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that are linked through shared country codes."""
    return names.group_linked_names(load(spark, data_dir, "arrivals"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each delivered file to expose schema drift."""
    return deliveries.infer_schemas(load(spark, data_dir, "csv_lines"))


def delivered_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schemas of the delivered files, with missing, extra and renamed columns."""
    return deliveries.delivered_schema(load(spark, data_dir, "csv_lines"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify delivered files that are empty or duplicate an earlier delivery."""
    return deliveries.audit_files(load(spark, data_dir, "csv_lines"))


def reconcile_feed_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON topic's messages against the arrivals file."""
    messages = load(spark, data_dir, "json_messages")
    return feeds.reconcile(load(spark, data_dir, "arrivals"), messages)


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, missing and late messages for each shard of both topics."""
    topics = {
        topic: load(spark, data_dir, f"{topic}_messages") for topic in ("json", "text")
    }
    return feeds.audit_shards(topics)
