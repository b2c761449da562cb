"""Streaming ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.analytics.deliveries import file_headers, parse_lines
from landfall.functions.numbers import parse_count_or_zero
from landfall.reporting import log
from landfall.sources.landing import number_lines
from landfall.sources.store import Store, Table
from landfall.streaming.runner import REFRESH_SECONDS, start_stream
from landfall.workspace import cached, materialize

LOADED = Table(
    "loaded",
    "file_id string, anio string, mes string, nacionalidad string, codigo_iso string, "
    "femenino string, masculino string, indefinido string, total int, latitud_longitud string",
    append=True,
)
REJECTED = Table(
    "rejected", "file_id string, reason string, line_text string", append=True
)
LEDGER = Table(
    "ledger",
    "file_id string, n_loaded bigint, n_rejected bigint, visitors bigint",
    append=True,
)


def start_landing_ingest(
    landing_stream: DataFrame, store: Store, *, every: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Ingest the stream from `watch_landing`, writing each file to all three tables in one commit.

    A line goes to `LOADED` if its quoting is valid, its field count matches the header and its
    total is parseable or empty (treated as 0). All other lines go unchanged to `REJECTED`. `LEDGER`
    gets one row per file, including header-only files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch_df)
        headers = materialize(file_headers(lines))
        with cached(_validate_lines(lines, headers)) as records:
            log.info("landing batch %d: %d data lines", batch_id, records.count())
            is_valid = F.col("reason").isNull()
            file_stats = records.groupBy("file_id").agg(
                F.count_if(is_valid).alias("n_loaded"),
                F.count("reason").alias("n_rejected"),
                F.sum(F.when(is_valid, F.col("total"))).alias("visitors"),
            )
            ledger = headers.join(file_stats, "file_id", "left").fillna(0)
            store.commit(
                {
                    LOADED: records.filter(is_valid),
                    REJECTED: records.filter(~is_valid),
                    LEDGER: ledger,
                },
                batch_id,
            )

    return start_stream(landing_stream, store, process_batch, every)


def _validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines, convert `total` to an integer and add a rejection `reason` (null if valid)."""
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("has_total_column"), "no_total_column")
        .when(F.col("total").isNull(), "bad_total")
    )
    return (
        parse_lines(lines, headers)
        .withColumn("total", parse_count_or_zero("total"))
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
    )
