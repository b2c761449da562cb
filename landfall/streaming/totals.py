"""Running totals since the start of a stream.

Late messages are never dropped, and duplicates are counted each time. Each task pre-aggregates its
messages before the shuffle, so a dominant nationality causes no skew. Executors write the totals to
the store; they are never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.text import padded_code
from landfall.operators.ranking import ranking_order
from landfall.reporting import show_table
from landfall.sources.messages import decode_delimited, decode_json
from landfall.sources.store import Store, Table
from landfall.streaming.runner import REFRESH_SECONDS, start_overwrite_stream

RECORD_COUNTS = Table("record_counts", "nacionalidad string, n_messages bigint")
VISITOR_TOTALS = Table(
    "visitor_totals", "nacionalidad string, n_messages bigint, total_visitantes bigint"
)
CONTINENT_TOTALS = Table(
    "continent_totals",
    "is_listed boolean, continente string, n_messages bigint, total_visitantes bigint",
)

DEFAULT_VIEW = "top_paises"


def decode_visitor_reports(json_messages: DataFrame) -> DataFrame:
    """Decode the JSON fields needed for visitor totals: `nacionalidad` and `total`."""
    return decode_json(json_messages, ["nacionalidad", "total"])


def aggregate_message_totals(messages: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate decoded messages into `n_messages` and `total_visitantes` by the given keys."""
    return messages.groupBy(*keys).agg(
        F.count("*").alias("n_messages"), F.sum("total").alias("total_visitantes")
    )


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the output of `aggregate_message_totals` by the given keys."""
    sums = [F.sum(name).alias(name) for name in ("n_messages", "total_visitantes")]
    return totals.groupBy(*keys).agg(*sums)


def start_record_counts(
    text_messages: DataFrame, store: Store, *, every: float | None = REFRESH_SECONDS
) -> StreamingQuery:
    """Count delimited messages per nationality, and log the whole table after each batch."""

    def log_counts(counts: DataFrame) -> None:
        sort_keys = ranking_order("n_messages", "nacionalidad")
        show_table("records per nationality", counts.orderBy(*sort_keys))

    records = decode_delimited(text_messages)
    counts = records.groupBy("nacionalidad").agg(F.count("*").alias("n_messages"))
    return start_overwrite_stream(
        counts, store, RECORD_COUNTS, every, on_update=log_counts
    )


def start_visitor_totals(
    json_messages: DataFrame,
    store: Store,
    *,
    view: str = DEFAULT_VIEW,
    every: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Sum visitors per nationality, and expose the totals as the temp view named by `view`.

    After a restart the view is fully populated immediately, even if no new messages arrive.
    """

    def refresh_view(current_totals: DataFrame) -> None:
        current_totals.createOrReplaceTempView(view)

    totals = aggregate_message_totals(
        decode_visitor_reports(json_messages), "nacionalidad"
    )
    return start_overwrite_stream(
        totals, store, VISITOR_TOTALS, every, on_update=refresh_view
    )


def start_continent_totals(
    json_messages: DataFrame,
    store: Store,
    *,
    country_codes: DataFrame,
    every: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Sum visitors per continent, using the `country_codes` lookup table.

    Running totals are kept per country code and joined to the lookup table after aggregation. The
    join therefore doesn't grow with the stream, and restarting with a corrected lookup table also
    corrects historical totals.
    """

    def aggregate_by_continent(code_totals: DataFrame) -> DataFrame:
        enriched = code_totals.join(
            country_codes, F.col("code") == F.col("codigo_iso"), "left"
        )
        return merge_totals(
            enriched, F.col("codigo_iso").isNotNull().alias("is_listed"), "continente"
        )

    messages = decode_json(json_messages, ["codigo_iso", "total"])
    code_totals = aggregate_message_totals(
        messages, padded_code("codigo_iso").alias("code")
    )
    return start_overwrite_stream(
        code_totals, store, CONTINENT_TOTALS, every, aggregate_by_continent
    )
