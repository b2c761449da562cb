"""The live leaderboard of nationalities, read from the running visitor totals."""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.ranking import ranking_order, top_k
from landfall.sources.store import Store, Table
from landfall.streaming.runner import REFRESH_SECONDS
from landfall.streaming.totals import DEFAULT_VIEW

SNAPSHOTS = Table(
    "leaderboard_snapshots",
    "snapshot_no int, taken_at timestamp, place int, nacionalidad string, total_visitantes bigint",
    append=True,
)

# Spark's awaitTermination rejects a timeout of 0.
_MIN_WAIT_SECONDS = 0.01


def get_leaderboard(
    spark: SparkSession, view: str = DEFAULT_VIEW, k: int = 20
) -> DataFrame:
    """Return the top `k` nationalities by total visitors so far."""
    return top_k(
        spark.table(view), ranking_order("total_visitantes", "nacionalidad"), k
    )


def watch_leaderboard(
    spark: SparkSession,
    query: StreamingQuery,
    view: str = DEFAULT_VIEW,
    k: int = 20,
    every: float = REFRESH_SECONDS,
) -> Iterator[DataFrame]:
    """Yield the leaderboard at intervals of `every` seconds, and once more when the query ends.

    Polling runs at a fixed rate, so long batches and slow consumers don't cause drift.
    """
    start_time = time.monotonic()
    interval = max(every, _MIN_WAIT_SECONDS)

    def seconds_until_next_poll() -> float:
        return max(
            interval - (time.monotonic() - start_time) % interval, _MIN_WAIT_SECONDS
        )

    while not query.awaitTermination(seconds_until_next_poll()):
        yield get_leaderboard(spark, view, k)
    yield get_leaderboard(spark, view, k)


def record_snapshots(leaderboards: Iterator[DataFrame], store: Store) -> None:
    """Append each leaderboard to `SNAPSHOTS` as it arrives, for dashboards to read."""
    for commit_id, leaderboard in enumerate(
        leaderboards, start=store.last_commit() + 1
    ):
        metadata_columns = {
            "snapshot_no": F.lit(commit_id + 1),
            "taken_at": F.current_timestamp(),
        }
        store.commit({SNAPSHOTS: leaderboard.withColumns(metadata_columns)}, commit_id)
