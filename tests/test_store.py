"""Tests for atomic multi-table commits and scratch directories."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall import workspace
from landfall.sources.store import Store, Table
from tests.helpers import rows

LATEST = Table("latest", "id bigint")
HISTORY = Table("history", "id bigint", append=True)
PARTITIONED_BY_TENS = Table("by_tens", "id bigint", partition_by="id div 10")


def ids(df) -> list[int]:
    return [row[0] for row in rows(df)]


def test_new_store_has_empty_tables(store):
    assert store.last_commit() == -1
    assert store.read(LATEST).dtypes == [("id", "bigint")]
    assert ids(store.read(LATEST)) == []


def test_commit_overwrites_or_appends_with_snapshot_isolation(spark, store):
    store.commit({LATEST: spark.range(2), HISTORY: spark.range(2)})
    snapshot_df = store.read(LATEST)
    store.commit({LATEST: spark.range(5, 6), HISTORY: spark.range(5, 6)})
    tables = Store(spark, store.path).read_all()
    assert {name: ids(tables[name]) for name in tables} == {
        "history": [0, 1, 5],
        "latest": [5],
    }
    assert ids(snapshot_df) == [0, 1]


def test_only_written_or_cleared_partitions_are_replaced(spark, store):
    store.commit({PARTITIONED_BY_TENS: spark.range(0, 30, 5)})
    store.commit(
        {PARTITIONED_BY_TENS: spark.range(11, 12)}, clear={PARTITIONED_BY_TENS: [2]}
    )
    assert ids(store.read(PARTITIONED_BY_TENS)) == [0, 5, 11]
    assert store.partitions(PARTITIONED_BY_TENS) == [0, 1]
    assert ids(store.read(PARTITIONED_BY_TENS, [1, 7])) == [11]


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit({LATEST: spark.range(1), HISTORY: spark.range(1)})
    failing_df = spark.range(0, 1, 1, 1).filter(F.raise_error("lost").isNull())
    with pytest.raises(PySparkException, match="lost"):
        store.commit({HISTORY: spark.range(7, 8), LATEST: failing_df})
    store.commit({HISTORY: spark.range(9, 10)})
    assert (ids(store.read(LATEST)), ids(store.read(HISTORY))) == ([0], [0, 9])


def test_duplicate_commit_number_is_rejected(spark, store):
    store.commit({HISTORY: spark.range(1)}, 0)
    with pytest.raises(ValueError, match="is at commit 0"):
        Store(spark, store.path).commit({HISTORY: spark.range(1)}, 0)


def test_expire_removes_only_superseded_batches_from_current_run_past_retention(
    spark, tmp_path
):
    def list_batch_ids(table: Table) -> list[int]:
        return sorted(
            int(batch_dir.name[:12]) for batch_dir in (tmp_path / table.name).iterdir()
        )

    Store(spark, str(tmp_path)).commit({LATEST: spark.range(1)})
    store = Store(spark, str(tmp_path))
    store.commit({PARTITIONED_BY_TENS: spark.range(0, 20, 10)})
    for commit_number in (2, 3):
        store.commit(
            {
                LATEST: spark.range(commit_number),
                PARTITIONED_BY_TENS: spark.range(commit_number, commit_number + 1),
            }
        )
    store.expire(older_than=timedelta(hours=1))
    assert (list_batch_ids(LATEST), list_batch_ids(PARTITIONED_BY_TENS)) == (
        [0, 2, 3],
        [1, 2, 3],
    )
    store.expire(older_than=timedelta(0))
    assert (list_batch_ids(LATEST), list_batch_ids(PARTITIONED_BY_TENS)) == (
        [0, 3],
        [1, 3],
    )
    assert ids(store.read(PARTITIONED_BY_TENS)) == [3, 10]


def test_many_commits_keep_snapshot_readable_and_marker_size_constant(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({LATEST: spark.range(1)})
    snapshot_df = store.read(LATEST)
    for commit_number in range(1, 102):
        store.commit({LATEST: spark.range(commit_number, commit_number + 1, 1, 1)})
    assert (ids(snapshot_df), ids(Store(spark, store.path).read(LATEST))) == (
        [0],
        [101],
    )
    assert (
        len({marker.stat().st_size for marker in tmp_path.glob("_commits/*.json")}) == 1
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, scratch):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        workspace.materialize(spark.range(5))
        assert len(list(scratch.iterdir())) == 2
    assert len(list(scratch.iterdir())) == 1
    assert ids(outer_df) == [0, 1, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert workspace.shared_root(cluster_session) == "hdfs:///scratch"
