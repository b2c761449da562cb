"""Message topics backed by Kafka or by a folder of Parquet files.

Both are read as a stream of `shard_id`, `msg_offset`, `sent_at` and `payload`, and both publish a
DataFrame with a `payload` column, so jobs are independent of the transport.
"""

import time
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import filesystem
from landfall.schema import MESSAGE_SCHEMA
from landfall.sources.folders import build_folder_stream_reader

START_POSITIONS = ("latest", "earliest")

# Without a limit, a single task would decode all of a hot Kafka partition's messages in a batch.
_MESSAGES_PER_TASK = 500_000

# Decoding costs far more than reading, so write small row groups that can be split across tasks.
# Payloads are mostly unique, so Parquet would build a dictionary only to discard it.
_PARQUET_OPTIONS = {"parquet.block.size": 2 * 2**20, "parquet.enable.dictionary": False}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    messages_per_batch: int | None = None

    def read_options(self, start: str) -> dict[str, str]:
        """Return the Kafka source options. `start` may also be a JSON map of offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def subscribe(self, spark: SparkSession, start: str, state_dir: str) -> DataFrame:
        """Stream the topic from `start` on the first run. Restarts resume from the checkpoint."""
        records = (
            spark.readStream.format("kafka").options(**self.read_options(start)).load()
        )
        return from_kafka_records(records)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        records = (
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame) -> None:
        """Publish unkeyed payloads with at-least-once delivery, and wait for acknowledgment."""
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder, for replaying captures or running without a broker."""

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession, start: str, state_dir: str) -> DataFrame:
        """Stream the folder's files, oldest first.

        `latest` skips exactly the files present on the job's first run, regardless of the
        modification times of later files. As with Kafka, `start` applies only to the first run:
        the skipped file names are persisted in `state_dir`, so a restart skips no additional files.
        """
        if start not in START_POSITIONS:
            raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
        messages = self.from_start(spark)
        file_name = F.col("_metadata.file_name")
        starts_dir = f"{state_dir}/_starts"
        marker = f"{starts_dir}/{uuid5(NAMESPACE_URL, filesystem.qualify_path(spark, self.path))}"
        if not filesystem.exists(spark, marker):
            manifest_name = f"skipped-{uuid4().hex}" if start == "latest" else ""
            if manifest_name:
                existing_files = (
                    self.read(spark).select(file_name.alias("file")).distinct()
                )
                existing_files.write.parquet(f"{starts_dir}/{manifest_name}")
            filesystem.OwnedPath.new_file(spark, marker, manifest_name)
        if not (manifest_name := filesystem.read_text(spark, marker)):
            return messages
        skip_files = spark.read.parquet(f"{starts_dir}/{manifest_name}")
        return (
            messages.withColumn("file", file_name)
            .join(skip_files, "file", "anti")
            .drop("file")
        )

    def from_start(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new files in the folder, oldest first."""
        reader = build_folder_stream_reader(spark, self.path, self.files_per_batch)
        return reader.load(format="parquet", schema=MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame, creating the folder if missing."""
        filesystem.make_folder(spark, self.path)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Publish the payloads to a new shard to avoid message ID collisions."""
        self.append(
            messages.select(
                F.lit(time.time_ns()).alias("shard_id"),
                F.monotonically_increasing_id().alias("msg_offset"),
                F.current_timestamp().alias("sent_at"),
                "payload",
            )
        )

    def append(self, messages: DataFrame, messages_per_file: int = 0) -> None:
        """Append messages that already have a shard ID and offset, such as captured messages."""
        writer = messages.write.options(
            **_PARQUET_OPTIONS, maxRecordsPerFile=messages_per_file
        )
        writer.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the common message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("shard_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def open_topic(uri: str, batch_size: int | None = None) -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, or a folder topic otherwise.

    `batch_size` limits the micro-batch size, in messages for Kafka and in files for a folder.
    """
    if not uri.startswith("kafka://"):
        return FolderTopic(uri, batch_size)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {uri!r}")
    return KafkaTopic(servers, name, batch_size)
