"""Queries that run streaming jobs on archived topics in micro-batches and return final results."""

from collections import deque
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.jobs.publish import publish
from landfall.sources.raw_tables import load
from landfall.sources.replay import (
    archived_file_id,
    replay_arrivals_csv,
    replay_capture,
    replay_deliveries,
    replay_topic,
)
from landfall.sources.store import Store
from landfall.sources.topics import FolderTopic
from landfall.streaming import (
    alerts,
    dead_letters,
    feed_match,
    frequent,
    landing_ingest,
    latest_reports,
    leaderboard,
    redeliveries,
    sessions,
    totals,
    windows,
)
from landfall.workspace import create_scratch_folder, scratch_scope

_JSON, _TEXT = "json_messages", "text_messages"


def stream_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delimited messages per nationality."""
    return _run_replay_job(spark, data_dir, totals.start_record_counts, _TEXT).read(
        totals.RECORD_COUNTS
    )


def stream_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and visitor counts per nationality from the running totals view."""
    view = _unique_view_name()
    _run_replay_job(
        spark, data_dir, partial(totals.start_visitor_totals, view=view), _JSON
    )
    return spark.table(view)


def stream_top_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 nationalities by visitor count in the JSON topic."""
    store = _create_scratch_store(spark)
    with scratch_scope():
        leaderboard_df = _final_leaderboard(replay_topic(spark, data_dir, _JSON), store)
    return leaderboard_df.select("place", "nacionalidad", "total_visitantes")


def publish_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 from an end-to-end run: CSV, JSON messages, stream, leaderboard."""
    store = _create_scratch_store(spark)
    rejects_dir = f"{create_scratch_folder(spark, 'publish')}/rejects"
    with scratch_scope():
        topic = FolderTopic(create_scratch_folder(spark, "topic"))
        publish(replay_arrivals_csv(spark, data_dir), topic, rejects_dir)
        leaderboard_df = _final_leaderboard(replay_capture(spark, topic.path), store)
    return leaderboard_df.select(
        "place", "nacionalidad", "total_visitantes", "n_messages"
    )


def live_leaderboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top 20 snapshots taken every five seconds while streaming, and on completion."""
    snapshot_store = _create_scratch_store(spark)
    view = _unique_view_name()
    with scratch_scope():
        messages = replay_topic(spark, data_dir, _JSON, batches=6)
        query = totals.start_visitor_totals(
            messages, _create_scratch_store(spark), view=view, every=None
        )
        try:
            leaderboard.record_snapshots(
                leaderboard.watch_leaderboard(spark, query, view), snapshot_store
            )
        finally:
            query.stop()
    spark.catalog.dropTempView(view)
    return snapshot_store.read(leaderboard.SNAPSHOTS)


def stream_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals from a job that stops halfway while messages keep arriving.

    The job restarts to process the backlog, then again with no new input to serve the result.
    """
    messages = load(spark, data_dir, _JSON)
    store_dir = create_scratch_folder(spark, "stream")
    sent_micros = F.unix_micros("sent_at")
    cutoff_micros = messages.agg(F.avg(sent_micros)).first()[0] or 0

    def run_job(topic: FolderTopic) -> DataFrame:
        store = Store(spark, store_dir)
        view = _unique_view_name()
        stream = topic.subscribe(spark, "earliest", store_dir)
        totals.start_visitor_totals(
            stream, store, view=view, every=None
        ).awaitTermination()
        return spark.table(view)

    with scratch_scope():
        topic = FolderTopic(create_scratch_folder(spark, "topic"))
        for batch_filter in (sent_micros < cutoff_micros, sent_micros >= cutoff_micros):
            topic.append(messages.filter(batch_filter))
            run_job(topic)
        return run_job(topic)


def stream_continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and visitors per continent."""
    country_codes = load(spark, data_dir, "country_codes")
    start = partial(totals.start_continent_totals, country_codes=country_codes)
    return _run_replay_job(spark, data_dir, start, _JSON).read(totals.CONTINENT_TOTALS)


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and visitors per nationality, deduplicating redelivered messages."""
    store = _run_replay_job(
        spark, data_dir, redeliveries.start_deduplicated_totals, _JSON
    )
    return store.read(totals.VISITOR_TOTALS)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON message's outcome: accepted, or its rejection reason."""
    return dead_letters.outcomes(
        _run_replay_job(spark, data_dir, dead_letters.start_dead_letters, _JSON)
    )


def stream_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each year, month and nationality."""
    store = _run_replay_job(spark, data_dir, latest_reports.start_latest_reports, _JSON)
    return store.read(latest_reports.LATEST_REPORTS)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and visitors per nationality in hourly windows of send time."""
    return _run_replay_job(spark, data_dir, windows.start_hourly_totals, _JSON).read(
        windows.HOURLY_TOTALS
    )


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 nationalities per 24-hour window, sliding every six hours."""
    store = _run_replay_job(spark, data_dir, windows.start_sliding_totals, _JSON)
    return windows.sliding_leaderboards(store)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour in which each nationality's running total first exceeded 50,000."""
    return _run_replay_job(spark, data_dir, alerts.start_threshold_alerts, _JSON).read(
        alerts.ALERTS
    )


def stream_send_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by send time for each shard of the delimited topic."""
    store = _run_replay_job(spark, data_dir, sessions.start_send_sessions, _TEXT)
    return sessions.send_sessions(store)


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delimited messages that match each JSON message within ten minutes."""
    return feed_match.read_match_counts(
        _run_replay_job(spark, data_dir, feed_match.start_feed_match, _JSON, _TEXT)
    )


def stream_frequent_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most frequent nationalities in the delimited topic using bounded state."""
    store = _run_replay_job(
        spark, data_dir, frequent.start_frequent_nationalities, _TEXT
    )
    return frequent.most_frequent(store)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded lines, rejected lines and loaded visitors for each delivered file."""
    store = _create_scratch_store(spark)
    with scratch_scope():
        landed_files = replay_deliveries(load(spark, data_dir, "csv_lines"))
        landing_ingest.start_landing_ingest(
            landed_files, store, every=None
        ).awaitTermination()
    file_id = archived_file_id("file_id").alias("file_id")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_loaded", "n_rejected", "visitors")
    ]
    return store.read(landing_ingest.LEDGER).groupBy(file_id).agg(*sum_exprs)


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "stream"))


def _unique_view_name() -> str:
    """Generate a running totals view name that is unique within the session."""
    return f"{totals.DEFAULT_VIEW}_{uuid4().hex}"


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *topics: str,
) -> Store:
    """Run a streaming job against a new store until it has consumed the archived topics."""
    store = _create_scratch_store(spark)
    with scratch_scope():
        streams = [replay_topic(spark, data_dir, topic) for topic in topics]
        start(*streams, store, every=None).awaitTermination()
    return store


def _final_leaderboard(json_messages: DataFrame, store: Store) -> DataFrame:
    view = _unique_view_name()
    query = totals.start_visitor_totals(json_messages, store, view=view, every=None)
    return deque(
        leaderboard.watch_leaderboard(store.spark, query, view), maxlen=1
    ).pop()
