"""Output a job's result tables to the log, or to Parquet for downstream jobs."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from landfall.filesystem import require_absent
from landfall.workspace import run_concurrently

log = logging.getLogger("landfall")

Report = dict[str, DataFrame]

PREVIEW_ROWS = 20


def show_table(title: str, df: DataFrame, max_rows: int | None = None) -> None:
    """Log a DataFrame at INFO level as tab-separated lines, optionally limited to `max_rows`.

    Rows are fetched one partition at a time. Nothing is fetched if INFO logging is disabled.
    """
    if not log.isEnabledFor(logging.INFO):
        return
    rows = df.toLocalIterator() if max_rows is None else df.take(max_rows + 1)
    log.info("\n== %s ==\n%s", title, "\t".join(df.columns))
    for index, row in enumerate(rows):
        log.info("..." if index == max_rows else "\t".join(map(_format_cell, row)))


def show_report(report: Report, ranking_rows: int = PREVIEW_ROWS) -> None:
    """Log a preview of each table. `ranking_rows` raises the limit for tables ranked by `place`."""
    for name, df in report.items():
        is_ranking = "place" in df.columns
        show_table(
            name, df, max(ranking_rows, PREVIEW_ROWS) if is_ranking else PREVIEW_ROWS
        )


def save_report(report: Report, folder: str) -> Report:
    """Write each table as Parquet to a new `folder/<name>`, and return the written tables."""
    spark = next(iter(report.values())).sparkSession
    paths = {name: f"{folder}/{name}" for name in report}
    require_absent(spark, *paths.values())
    run_concurrently(
        spark, [partial(report[name].write.parquet, paths[name]) for name in report]
    )
    return {
        name: spark.read.schema(report[name].schema).parquet(paths[name])
        for name in report
    }


def _format_cell(value: object) -> str:
    text = "NULL" if value is None else str(value)
    return text if text.isprintable() else repr(text)
