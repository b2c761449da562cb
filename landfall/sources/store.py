"""Job output stored as batch-numbered Parquet folders, published atomically by commit markers.

    <store>/<table>/<batch>-<attempt>/[part=<n>/]*.parquet
    <store>/_commits/<batch>.json

Each marker records only what its batch wrote and replaced. Uncommitted folders left by a failed
job are never read. A store supports a single writer and any number of concurrent readers.
"""

import json
import time
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import filesystem
from landfall.filesystem import OwnedPath
from landfall.workspace import run_concurrently


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    A commit appends to the table if `append` is set, and overwrites it otherwise. `partition_by` is
    a low-cardinality, non-null integer SQL expression. When it is set, a commit overwrites only the
    partitions it has rows for (dynamic partition overwrite), and readers can select partitions.
    """

    name: str
    schema: str
    append: bool = False
    partition_by: str | None = None

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of `df`."""
        return [
            row[0] for row in df.select(F.expr(self.partition_by)).distinct().collect()
        ]


def epoch_week_expr(timestamp: str) -> str:
    """Return a SQL partition expression for weeks since the epoch, independent of time zone."""
    return f"unix_seconds({timestamp}) div {7 * 24 * 3600}"


class Store:
    """A folder holding one job's tables and, for a streaming job, its checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.checkpoint = f"{self.path}/_checkpoint"
        self._lock = RLock()
        self._last = -1
        self._folders: dict[str, dict[int | None, list[str]]] = defaultdict(dict)
        self._uses: Counter[str] = Counter()
        self._own: dict[str, OwnedPath] = {}
        self._superseded: list[tuple[float, OwnedPath]] = []

    def last_commit(self) -> int:
        """Return the latest commit ID, or -1 for a new store. Each marker is read only once."""
        with self._lock:
            while filesystem.exists(self.spark, marker := self._marker(self._last + 1)):
                for name, change in json.loads(
                    filesystem.read_text(self.spark, marker)
                ).items():
                    self._note(name, **change)
                self._last += 1
            return self._last

    def partitions(self, table: Table) -> list[int]:
        """Return the non-empty partitions of a table in ascending order."""
        with self._lock:
            self.last_commit()
            return sorted(self._folders[table.name])

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or selected partitions. Later commits don't affect it."""
        with self._lock:
            self.last_commit()
            paths = self._paths(table.name, partitions)
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all written tables as of the same commit, keyed by table name."""
        with self._lock:
            self.last_commit()
            paths = {name: self._paths(name) for name in sorted(self._folders)}
        return {
            name: self.spark.read.parquet(*paths[name]) for name in paths if paths[name]
        }

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        commit_id: int | None = None,
        clear: Mapping[Table, Collection[int]] | None = None,
    ) -> None:
        """Write to multiple tables and commit the changes atomically. No files are deleted.

        `commit_id`, if given, must be the next in sequence. `clear` lists partitions to overwrite
        even if the commit has no rows for them or the table is in append mode.
        """
        last_id = self.last_commit()
        if commit_id not in (None, last_id + 1):
            raise ValueError(
                f"{self.path} is at commit {last_id} and can't take commit {commit_id}"
            )
        batch = f"{last_id + 1:012d}-{uuid4().hex}"

        def write(table: Table) -> tuple[str, dict]:
            written = self._write(table, changes[table], batch)
            replaced = {
                *(clear or {}).get(table, ()),
                *([] if table.append else written),
            }
            return table.name, {
                "batch": batch,
                "written": written,
                "replaced": list(replaced),
            }

        marker = dict(
            run_concurrently(self.spark, [partial(write, table) for table in changes])
        )
        self._publish(last_id + 1, marker)
        self.last_commit()

    def expire(self, older_than: timedelta) -> None:
        """Delete folders written by this run that were superseded at least `older_than` ago.

        Use a retention period longer than the slowest read. Folders from earlier runs are kept.
        """
        cutoff = time.monotonic() - older_than.total_seconds()
        with self._lock:
            while self._superseded and self._superseded[0][0] <= cutoff:
                self._superseded.pop(0)[1].remove()

    def _marker(self, commit_id: int) -> str:
        return f"{self.path}/_commits/{commit_id:012d}.json"

    def _publish(self, commit_id: int, marker: dict) -> None:
        OwnedPath.new_file(self.spark, self._marker(commit_id), json.dumps(marker))

    def _note(self, name: str, batch: str, written: list, replaced: list) -> None:
        folders = self._folders[name]
        new_folder = f"{self.path}/{name}/{batch}"
        superseded = [
            folder for partition in replaced for folder in folders.pop(partition, [])
        ]
        for partition in written:
            folders.setdefault(partition, []).append(new_folder)
        self._uses[new_folder] = len(written)
        self._uses.subtract(superseded)
        for folder in {new_folder, *superseded}:
            if not self._uses[folder]:
                del self._uses[folder]
                if owned_path := self._own.pop(folder, None):
                    self._superseded.append((time.monotonic(), owned_path))

    def _paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        folders = self._folders[name]
        return sorted(
            folder if partition is None else f"{folder}/part={partition}"
            for partition in (folders if partitions is None else set(partitions))
            for folder in folders.get(partition, [])
        )

    def _write(self, table: Table, df: DataFrame, batch: str) -> list[int | None]:
        """Write `df` to a new batch folder, and return the partitions written."""
        path = f"{self.path}/{table.name}/{batch}"
        self._own[path] = OwnedPath.new_folder(self.spark, path)
        schema = StructType.fromDDL(table.schema)
        df = df.selectExpr(
            *[f"cast({f.name} as {f.dataType.simpleString()})" for f in schema]
        )
        if table.partition_by is None:
            df.write.mode("append").parquet(path)
            return [None]
        rebalanced = df.withColumn("part", F.expr(table.partition_by)).hint(
            "rebalance", "part"
        )
        rebalanced.write.mode("append").partitionBy("part").parquet(path)
        names = filesystem.list_names(self.spark, path)
        return [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]
