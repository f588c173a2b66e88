"""Topics of unkeyed JSON messages, backed by Kafka or, without a broker, by a directory."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract_all,
    shiftleft,
    xxhash64,
)

from wardtally import schemas
from wardtally.sources import storage


class Topic(ABC):
    """A source and sink of rows with the schema ``schemas.MESSAGES_SCHEMA``."""

    format: str

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    @abstractmethod
    def outgoing(self, messages: DataFrame) -> DataFrame:
        """Project messages to the columns the sink expects."""

    @abstractmethod
    def sink_options(self) -> dict[str, str]:
        """Return the writer options for the sink."""


@dataclass(frozen=True)
class ParquetTopic(Topic):
    """A Parquet-backed topic that preserves each message's partition, offset and timestamp."""

    folder: str
    files_per_batch: int = 10_000
    format = "parquet"

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**_file_stream_options(self.files_per_batch))
        return reader.schema(schemas.MESSAGES_SCHEMA).parquet(self.folder)

    def outgoing(self, messages: DataFrame) -> DataFrame:
        return schemas.require_schema(messages, schemas.MESSAGES_SCHEMA)

    def sink_options(self) -> dict[str, str]:
        return {"path": self.folder}


@dataclass(frozen=True)
class JsonLinesTopic(Topic):
    """A topic backed by a directory of UTF-8 files with one payload per line.

    Each file is a topic partition, with line numbers as offsets and its modification time as
    ``received_at``. Each file is read by a single task, so the sink limits records per file.
    """

    folder: str
    files_per_batch: int = 10_000
    format = "text"

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**_file_stream_options(self.files_per_batch))
        lines = regexp_extract_all("value", lit(r"(?!\z)([^\n]*?)(?:\r?\n|\z)"))
        messages = reader.text(self.folder, wholetext=True).select(
            xxhash64("_metadata.file_path").alias("log_partition"),
            col("_metadata.file_modification_time").alias("received_at"),
            posexplode(lines).alias("line", "payload"),
        )
        return messages.select(
            xxhash64("log_partition", "line").alias("message_id"),
            "log_partition",
            col("line").cast("long").alias("log_offset"),
            "received_at",
            "payload",
        )

    def outgoing(self, messages: DataFrame) -> DataFrame:
        return messages.select("payload")

    def sink_options(self) -> dict[str, str]:
        return {"path": self.folder, "maxRecordsPerFile": "200000"}


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    messages_per_batch: int = 100_000_000
    format = "kafka"

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Allow a hot Kafka partition to be split across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return self.incoming(
            spark.readStream.format(self.format).options(**options).load()
        )

    @staticmethod
    def incoming(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. The ID packs the partition above a 48-bit offset."""
        partition = col("partition").cast("long")
        return records.select(
            (shiftleft(partition, 48) + col("offset")).alias("message_id"),
            partition.alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("received_at"),
            col("value").cast("string").alias("payload"),
        )

    def outgoing(self, messages: DataFrame) -> DataFrame:
        return messages.select(col("payload").alias("value"))

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": "5",
        }


def topic_at(address: str) -> Topic:
    """Return the topic for ``kafka://host:port/name``, ``jsonl:folder`` or a Parquet directory."""
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        return KafkaTopic(parts.netloc, parts.path.lstrip("/"))
    if address.startswith("jsonl:"):
        return JsonLinesTopic(address.removeprefix("jsonl:"))
    return ParquetTopic(address)


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Append a batch of messages to the topic, blocking until all are written."""
    writer = topic.outgoing(messages).write.format(topic.format)
    writer.options(**topic.sink_options()).mode("append").save()


def _file_stream_options(files_per_batch: int) -> dict[str, str]:
    return {
        "maxFilesPerTrigger": str(files_per_batch),
        **storage.UNLIMITED_FILE_AGE_OPTIONS,
    }
