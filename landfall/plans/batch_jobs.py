"""Queries that run a batch job on the archive, write to a scratch folder and return the output.

Replayed inputs and intermediate tables are deleted as soon as the job finishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.analytics.cleaning import clean_with_defaults
from landfall.jobs import clean_export as export_job
from landfall.jobs import first_look as look_job
from landfall.jobs import merge_deliveries as merge_job
from landfall.jobs import migration_report as report_job
from landfall.jobs import monthly_totals
from landfall.jobs.publish import MATCH_KEYS, backfill, publish
from landfall.jobs.validate import validate
from landfall.operators.projection import union_by_name
from landfall.reporting import Report, save_report
from landfall.schema import OUTLIER_TOTAL
from landfall.sources.csv_files import read_csv_in_order, read_export
from landfall.sources.messages import decode_published
from landfall.sources.raw_tables import load
from landfall.sources.replay import replay_arrivals_csv, replay_rates_csv
from landfall.sources.store import Store
from landfall.sources.topics import FolderTopic
from landfall.workspace import create_scratch_folder, scratch_scope


def first_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exchange rates CSV and return rates `above` 5000 and the `top` 20 by `section`."""
    output_dir = create_scratch_folder(spark, "first-look")
    with scratch_scope():
        report = save_report(
            look_job.profile_csv(spark, replay_rates_csv(spark, data_dir)), output_dir
        )
    return _union_sections({"above": report["above"], "top": report["top"]}).select(
        "section",
        "place",
        F.col("VALOR").cast("double").alias("valor"),
        F.col("VIGENCIADESDE").cast("date").alias("vigenciadesde"),
        F.col("VIGENCIAHASTA").cast("date").alias("vigenciahasta"),
    )


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned CSV export, flagging records that are also in the outlier export."""
    output_dir = create_scratch_folder(spark, "clean-export")
    with scratch_scope():
        export_job.clean_export(replay_arrivals_csv(spark, data_dir), output_dir)
    cleaned = read_export(spark, f"{output_dir}/cleaned", export_job.EXPORT_SCHEMA)
    outliers = read_export(spark, f"{output_dir}/outliers", export_job.EXPORT_SCHEMA)
    outlier_flags = outliers.select("row_id", F.lit(True).alias("is_outlier"))
    # Only records above the threshold can be outliers, so the rest skip the join and its shuffle.
    exceeds_threshold = F.col("total") > OUTLIER_TOTAL
    flagged_candidates = cleaned.filter(exceeds_threshold).join(
        outlier_flags, "row_id", "left"
    )
    non_outliers = cleaned.filter(~exceeds_threshold | F.col("total").isNull())
    return union_by_name([flagged_candidates, non_outliers]).fillna(False, "is_outlier")


def migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migration report as one table labeled by `section`, with metrics in `amount`."""
    output_dir = create_scratch_folder(spark, "migration-report")
    with scratch_scope():
        raw = replay_arrivals_csv(spark, data_dir)
        report = save_report(report_job.migration_report(raw), output_dir)

    def build_section(table_name: str, metric_column: str) -> DataFrame:
        return report[table_name].withColumn(
            "amount", F.col(metric_column).cast("bigint")
        )

    sections = _union_sections(
        {
            "records_per_year": build_section("records_per_year", "n_records"),
            "max_entradas": build_section("extremes", "max_entradas"),
            "min_entradas": build_section("extremes", "min_entradas"),
            "high_months": build_section("high_months", "total"),
            "top_rows": build_section("top_rows", "total"),
            "top_nationalities": build_section("top_nationalities", "total_entradas"),
        }
    )
    rank = F.col("place").cast("int")
    return sections.select(
        "section", rank, "row_id", "anio", "mes", "nacionalidad", "amount"
    )


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records to CSV by total descending and return each one's position as `place`."""
    output_dir = f"{create_scratch_folder(spark, 'sorted-export')}/sorted"
    export_job.export_sorted(
        clean_with_defaults(load(spark, data_dir, "arrivals")), output_dir
    )
    columns = ["row_id", "nacionalidad", "total"]
    ranked = read_csv_in_order(spark, output_dir, export_job.EXPORT_SCHEMA, columns)
    return ranked.select("row_id", "place", "nacionalidad", "total")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the arrivals CSV as JSON messages and return the decoded messages."""
    output_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    with scratch_scope():
        publish(replay_arrivals_csv(spark, data_dir), topic, f"{output_dir}/rejects")
    return decode_published(topic.read(spark))


def backfill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the JSON topic and return the records that were added."""
    output_dir = create_scratch_folder(spark, "backfill")
    topic = FolderTopic(f"{output_dir}/topic")
    topic.append(load(spark, data_dir, "json_messages"))
    backfilled = backfill(
        replay_arrivals_csv(spark, data_dir), topic, f"{output_dir}/rejects"
    )
    return backfilled.select("row_id", *MATCH_KEYS)


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate arrivals and return one row per quarantined record and violated rule."""
    output_dir = f"{create_scratch_folder(spark, 'validate')}/records"
    country_codes = load(spark, data_dir, "country_codes")
    tables = validate(load(spark, data_dir, "arrivals"), country_codes, output_dir)
    return tables["quarantine"].select(
        "row_id", F.explode("broken_rules").alias("rule")
    )


def monthly_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored monthly totals per nationality after a full load and a latest-year reload."""
    arrivals = load(spark, data_dir, "arrivals")
    store = Store(spark, create_scratch_folder(spark, "monthly-totals"))
    monthly_totals.load_all(arrivals, store)
    if years := store.partitions(monthly_totals.MONTHLY_TOTALS):
        monthly_totals.reload_year(arrivals, store, years[-1])
    return store.read(monthly_totals.MONTHLY_TOTALS)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly arrival totals after merging all delivered files.

    To simulate incremental delivery, the merge runs on the earlier files first, then on all files.
    """
    lines = load(spark, data_dir, "csv_lines")
    store = Store(spark, create_scratch_folder(spark, "merge-deliveries"))
    merge_job.initialize_totals(load(spark, data_dir, "arrivals"), store)
    min_file_id, max_file_id = lines.agg(F.min("file_id"), F.max("file_id")).first()
    if min_file_id is not None:
        merge_job.merge_files(
            lines.filter(F.col("file_id") <= (min_file_id + max_file_id) // 2), store
        )
        merge_job.merge_files(lines, store)
    return merge_job.read_current_totals(store)


def _union_sections(tables: Report) -> DataFrame:
    return union_by_name(
        table.withColumn("section", F.lit(name)) for name, table in tables.items()
    )
