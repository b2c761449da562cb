"""Write a stream to a store with exactly-once micro-batch commits."""

from collections.abc import Callable
from datetime import timedelta
from threading import Lock
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall import filesystem
from landfall.reporting import log
from landfall.session import is_local, temporary_settings, filter_unset_settings
from landfall.sources.store import Store, Table
from landfall.workspace import materialize, scratch_scope

REFRESH_SECONDS = 5.0

# Session config keys. Each state partition writes files in every batch, so a session tuned for
# large shuffles may want fewer state partitions than the default, its shuffle partition count.
STATE_PARTITIONS_SETTING = "spark.landfall.statePartitions"
# A running job deletes superseded data after this many hours. Readers must finish within that time.
RETENTION_HOURS_SETTING = "spark.landfall.keepSupersededHours"
DEFAULT_RETENTION_HOURS = 24

_start_lock = Lock()

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_LOCAL_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)


def start_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    every: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch.

    The callback must commit to the store under `batch_id`. After a failure, Spark replays the last
    batch. If that batch was already committed, it is evaluated to update the streaming state but
    not applied again.
    """
    last_committed_id = store.last_commit()
    if last_committed_id >= 0 and not filesystem.exists(store.spark, store.checkpoint):
        raise RuntimeError(
            f"{store.path} has tables but no checkpoint to resume them from"
        )

    retention = timedelta(
        hours=float(
            store.spark.conf.get(RETENTION_HOURS_SETTING, str(DEFAULT_RETENTION_HOURS))
        )
    )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > last_committed_id:
            with scratch_scope():
                process_batch(batch_df, batch_id)
            log.info("batch %d committed to %s", batch_id, store.path)
            store.expire(older_than=retention)
        else:
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _start_lock:
        settings = _stream_settings(store, has_state=output_mode != "append")
        with temporary_settings(stream.sparkSession, settings):
            return writer.start(checkpointLocation=store.checkpoint)


def start_overwrite_stream(
    aggregates: DataFrame,
    store: Store,
    table: Table,
    every: float | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    on_update: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Overwrite a table after each batch with `transform` applied to the complete aggregate.

    `on_update` is called with the table at startup (the previous result, after a restart) and again
    after each batch.
    """

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        store.commit({table: transform(batch_df)}, batch_id)
        if on_update:
            on_update(store.read(table))

    if on_update:
        on_update(store.read(table))
    return start_stream(aggregates, store, overwrite_table, every, "complete")


def start_upsert_stream(
    stream: DataFrame,
    store: Store,
    table: Table,
    combine: Callable[[DataFrame], DataFrame],
    every: float | None,
) -> StreamingQuery:
    """Upsert each batch so a partitioned table equals `combine` applied to all rows so far.

    `combine` reduces rows with the table's schema to one per key, and must give the same result
    whether applied all at once or incrementally. The table is the only state: each batch reads and
    rewrites just the affected partitions, so late data is always accepted and inactive keys add no
    overhead.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(combine(batch_df))
        existing = store.read(table, table.partitions_of(updates))
        store.commit({table: combine(existing.unionByName(updates))}, batch_id)

    return start_stream(stream, store, upsert_batch, every)


def _stream_settings(store: Store, has_state: bool) -> dict[str, str]:
    """Return config overrides for off-heap RocksDB state and changelog checkpointing."""
    spark = store.spark
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark) and urlparse(store.path).scheme in ("", "file"):
        # On a local disk, Spark's default checkpoint manager spawns a process for every rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_MANAGER
        )
    settings = filter_unset_settings(spark, defaults)
    if has_state and (partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None)):
        settings[_SHUFFLE_PARTITIONS_SETTING] = partitions
    return settings
