"""Tests for streaming jobs under restarts, failures and late data, using synthetic messages."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from landfall.session import temporary_settings
from landfall.sources import replay
from landfall.sources.raw_tables import SCHEMAS
from landfall.sources.store import Store
from landfall.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from landfall.streaming import (
    feed_match,
    landing_ingest,
    leaderboard,
    runner,
    totals,
)
from tests.helpers import START, make_df, make_message, messages, rows


class RestartingJob:
    """A streaming job that restarts from on-disk state alone for each batch of messages."""

    def __init__(self, spark, base_dir: Path, start, n_topics: int = 1, **options):
        self.spark = spark
        self.start = start
        self.options = options
        self.path = str(base_dir / "store")
        self.topics = [
            FolderTopic(str(base_dir / f"topic-{n}")) for n in range(n_topics)
        ]

    def send(self, *batches: list[tuple]) -> None:
        for topic, batch in zip(self.topics, batches):
            topic.append(messages(self.spark, batch).coalesce(1))

    def run(self, *batches: list[tuple], position: str = "earliest") -> Store:
        self.send(*batches)
        store = Store(self.spark, self.path)
        streams = [
            topic.subscribe(self.spark, position, self.path) for topic in self.topics
        ]
        self.start(*streams, store, every=None, **self.options).awaitTermination()
        return store


def make_report(total, nationality: str = "Chile") -> dict:
    return {"Año": 2020, "Mes": "Enero", "Nacionalidad": nationality, "Total": total}


def timestamp_at_minute(minutes: float):
    return START + timedelta(minutes=minutes)


def test_record_counts_are_logged_in_full_and_resume_after_restart(
    spark, tmp_path, logged
):
    job = RestartingJob(spark, tmp_path, totals.start_record_counts)
    job.run([make_message(n, f"2019,Enero,name {n},604,1,2,3") for n in range(30)])
    assert all(f"name {n}\t1" in logged.messages for n in range(30))
    store = job.run([make_message(30, "2019,Marzo,name 0"), make_message(31, "junk")])
    counts = dict(rows(store.read(totals.RECORD_COUNTS)))
    assert (counts["name 0"], counts["name 1"], counts[None]) == (2, 1, 1)


def test_totals_are_served_after_restart_without_new_messages(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, totals.start_visitor_totals, view="restarted")
    job.run(
        [make_message(0, make_report(100)), make_message(1, make_report(70, "Perú"))]
    )
    job.run(
        [
            make_message(2, make_report(70, "Perú")),
            make_message(3, make_report("7", "España")),
            make_message(4, "x"),
        ]
    )
    spark.catalog.dropTempView("restarted")
    job.run()
    assert rows(leaderboard.get_leaderboard(spark, "restarted")) == [
        (1, "Perú", 2, 140),
        (2, "Chile", 1, 100),
        (3, "España", 1, None),
        (4, None, 1, None),
    ]


def test_latest_position_skips_backlog_but_reads_messages_sent_while_stopped(
    spark, tmp_path
):
    job = RestartingJob(spark, tmp_path, totals.start_visitor_totals)
    job.run([make_message(0, make_report(100))], position="latest")
    store = job.run([make_message(1, make_report(5))], position="latest")
    assert rows(store.read(totals.VISITOR_TOTALS)) == [("Chile", 1, 5)]


def test_latest_position_counts_new_file_with_old_mtime_once(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, totals.start_visitor_totals)
    job.run([make_message(0, make_report(100))], position="latest")
    job.send([make_message(1, make_report(5))])
    for file in Path(job.topics[0].path).iterdir():
        os.utime(file, (1e9, 1e9))
    for _ in range(2):
        assert rows(job.run(position="latest").read(totals.VISITOR_TOTALS)) == [
            ("Chile", 1, 5)
        ]


def test_start_position_applies_only_to_first_run(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, totals.start_visitor_totals)
    job.run([make_message(0, make_report(100))], position="earliest")
    store = job.run([make_message(1, make_report(5))], position="latest")
    assert rows(store.read(totals.VISITOR_TOTALS)) == [("Chile", 2, 105)]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("start", "table"),
    [
        (totals.start_visitor_totals, totals.VISITOR_TOTALS),
    ],
)
def test_failed_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, start, table, after_commit
):
    original_publish = Store._publish

    def fail_publish(*args):
        if after_commit:
            original_publish(*args)
        raise OSError("machine lost")

    job = RestartingJob(spark, tmp_path, start)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Store, "_publish", fail_publish)
        job.run([make_message(0, make_report(10))])
    store = job.run([make_message(1, make_report(5))])
    assert rows(store.read(table).select("n_messages", "total_visitantes")) == [(2, 15)]


def test_state_partition_setting_applies_without_changing_session_conf(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "5000",
        runner.STATE_PARTITIONS_SETTING: "3",
    }
    with temporary_settings(spark, settings):
        conf_before = spark.conf.getAll
        store = RestartingJob(spark, tmp_path, totals.start_visitor_totals).run(
            [make_message(0, make_report(1))]
        )
        assert spark.conf.getAll == conf_before
    partitions = list(Path(store.checkpoint).glob("state/0/[0-9]*"))
    assert len(partitions) == 3


def test_resume_fails_when_tables_have_no_checkpoint(spark, tmp_path, store):
    store.commit({totals.VISITOR_TOTALS: store.read(totals.VISITOR_TOTALS)})
    with pytest.raises(RuntimeError, match="no checkpoint"):
        RestartingJob(spark, tmp_path, totals.start_visitor_totals).run()


@pytest.mark.parametrize("every", [0, 0.1])
def test_leaderboard_snapshots_are_recorded_while_stream_runs(
    spark, tmp_path, store, every
):
    topic = FolderTopic(f"{tmp_path}/topic")
    history_store = Store(spark, f"{tmp_path}/history")
    stream = topic.subscribe(spark, "earliest", store.path)
    query = totals.start_visitor_totals(stream, store, view="live", every=0.1)

    def generate_leaderboards():
        watcher = leaderboard.watch_leaderboard(spark, query, "live", k=1, every=every)
        for offset, (total, nationality) in enumerate([(5, "Chile"), (9, "Perú")]):
            topic.append(
                messages(spark, [make_message(offset, make_report(total, nationality))])
            )
            query.processAllAvailable()
            yield next(watcher)
        query.stop()
        yield from watcher

    leaderboard.record_snapshots(generate_leaderboards(), history_store)
    snapshots_df = history_store.read(leaderboard.SNAPSHOTS).drop("taken_at")
    assert rows(snapshots_df) == [
        (1, 1, "Chile", 5),
        (2, 1, "Perú", 9),
        (3, 1, "Perú", 9),
    ]


@pytest.mark.parametrize(
    ("start", "table", "n_topics"),
    [
        (feed_match.start_feed_match, feed_match.FEED_EVENTS, 2),
    ],
)
def test_single_message_reads_and_writes_one_data_file(
    spark, tmp_path, monkeypatch, start, table, n_topics
):
    def read_and_track_files(*args):
        files_read.update((stored_df := original_read(*args)).inputFiles())
        return stored_df

    job = RestartingJob(spark, tmp_path, start, n_topics)
    interval_minutes = 14 * 24 * 60
    store = job.run(
        [
            make_message(n, make_report(3, f"name {n}"), 90 + n * interval_minutes)
            for n in range(6)
        ]
    )
    files_before = set(store.read(table).inputFiles())
    original_read = Store.read
    files_read = set()
    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", read_and_track_files)
        job.run([make_message(9, make_report(3, "name 2"), 91 + 2 * interval_minutes)])
    files_after = set(store.read(table).inputFiles())
    assert len(files_before) > 3
    assert (len(files_read), len(files_after - files_before)) == (
        1,
        1,
    ) and files_before - files_after <= files_read
    assert store.read(feed_match.MATCH_COUNTS).count() == (7 if n_topics == 2 else 0)


def test_matches_are_found_when_either_topic_is_late(spark, tmp_path, scratch):
    def make_text_message(offset: int, minutes: float):
        return make_message(offset, "2020,Enero,Chile,152,1,2,3", minutes)

    job = RestartingJob(spark, tmp_path, feed_match.start_feed_match, n_topics=2)
    job.run(
        [make_message(0, make_report(3), 0), make_message(1, make_report(4), 0)],
        [make_text_message(0, 10), make_text_message(1, 500)],
    )
    store = job.run(
        [make_message(2, make_report(3), 495)],
        [
            make_text_message(0, 10),
            make_text_message(2, -10),
            make_text_message(3, -10.01),
        ],
    )
    assert rows(feed_match.read_match_counts(store)) == [
        (0, 0, 2),
        (0, 1, 0),
        (0, 2, 1),
    ]
    assert list(scratch.iterdir()) == []


def test_matches_with_same_key_and_timestamp_are_counted_across_partitions(
    spark, many_partitions
):
    events = [(n < 300, 0, n, "Enero", "Chile", 3, 0) for n in range(500)]
    counts_df = feed_match.count_matches(
        make_df(spark, events, feed_match.FEED_EVENTS.schema), reach=0
    )
    assert rows(counts_df) == [(0, n, 200) for n in range(300)]


def test_replay_splits_large_delivery_into_parts_with_headers(spark, store):
    csv_lines = [(-7, -1, "Total"), *[(-7, n, str(n)) for n in range(100)]]
    stream = replay.replay_deliveries(
        make_df(spark, csv_lines, SCHEMAS["csv_lines"]), 30
    )
    landing_ingest.start_landing_ingest(stream, store, every=None).awaitTermination()
    loaded_df = store.read(landing_ingest.LOADED).select(
        replay.archived_file_id("file_id"), "total"
    )
    assert rows(loaded_df) == [(-7, n) for n in range(100)]
    assert store.read(landing_ingest.LEDGER).count() == 4


@pytest.mark.parametrize("messages_per_file", [1, 6])
def test_capture_is_replayed_in_multiple_micro_batches(
    spark, tmp_path, store, messages_per_file
):
    capture_topic = FolderTopic(f"{tmp_path}/capture")
    messages_df = messages(spark, [make_message(n, make_report(1)) for n in range(6)])
    capture_topic.append(messages_df.coalesce(1), messages_per_file)
    stream = replay.replay_capture(spark, capture_topic.path)
    query = totals.start_visitor_totals(stream, store, every=None)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]


def test_kafka_uri_is_parsed_into_connector_options():
    topic = open_topic("kafka://one:9092,two:9092/arrivals", batch_size=500)
    assert topic == KafkaTopic("one:9092,two:9092", "arrivals", 500)
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "arrivals",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options()["topic"] == "arrivals"
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://one:9092")


def test_kafka_records_are_converted_to_captured_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    converted_df = from_kafka_records(
        make_df(spark, [(None, b"x", 3, 7, START)], kafka_schema)
    )
    expected_df = messages(spark, [make_message(7, "x", shard=3)])
    assert (converted_df.dtypes, rows(converted_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )
