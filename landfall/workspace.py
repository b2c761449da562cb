"""Helpers for intermediate results: shared scratch folders, caching and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.filesystem import OwnedPath
from landfall.session import is_local

Result = TypeVar("Result")

_scoped_folders: ContextVar[list[OwnedPath] | None] = ContextVar(
    "scoped_folders", default=None
)

# Parquet options for tables with as many rows as the input. Increasing integers are delta-encoded,
# and row groups are small enough to split a file across several tasks.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 8 * 2**20,
}


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its `scratch_scope` or the application exits."""
    folder = OwnedPath.new_folder(
        spark, f"{shared_root(spark)}/landfall-{label}-{uuid4().hex}"
    )
    if (scope := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    folders: list[OwnedPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write a DataFrame to a shared Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream queries
    column pruning, filter pushdown and accurate size statistics for join planning.
    """
    return materialize_result(df.sparkSession, lambda: df, options)


def materialize_result(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with scratch_scope():
        df = build()
        df.write.options(**(options or {})).save(path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
