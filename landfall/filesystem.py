"""File utilities for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any output path exists, so a job fails before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists and is never overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if the path does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class OwnedPath:
    """A file or folder created by this run. A run may only delete paths it created."""

    def __init__(self, spark: SparkSession, path: str):
        require_absent(spark, path)
        self.path = path
        self._system, self._location = _resolve(spark, path)

    @classmethod
    def new_folder(cls, spark: SparkSession, path: str) -> Self:
        """Create an empty folder. The path must not already exist."""
        folder = cls(spark, path)
        folder._system.mkdirs(folder._location)
        return folder

    @classmethod
    def new_file(cls, spark: SparkSession, path: str, text: str) -> Self:
        """Atomically create a UTF-8 file. The path must not already exist."""
        file = cls(spark, path)
        temp_path = file._location.suffix(f".{uuid4().hex}.draft")
        with closing(file._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not file._system.rename(temp_path, file._location):
            raise OSError(f"could not create {path}")
        return file

    def remove(self) -> None:
        """Recursively delete the path immediately."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the path for recursive deletion when the application exits."""
        self._system.deleteOnExit(self._location)
