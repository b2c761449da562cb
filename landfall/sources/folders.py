"""Streaming file source that watches a folder for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from landfall import filesystem

# By default, Spark silently skips new files more than a week older than the newest it has read.
# Files keep their modification time when moved into the folder, so effectively disable the limit.
_UNLIMITED_FILE_AGE = "36500d"


def build_folder_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for all existing and new files in a folder, oldest first.

    The folder is created if missing, so a consumer can start before its producer.
    """
    filesystem.make_folder(spark, folder)
    reader = spark.readStream.options(path=folder, maxFileAge=_UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
