"""Topics: keyed message logs between pipeline stages, backed by Parquet files or Kafka."""

from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tenderlake.schemas import TOPIC_HEADERS, TOPIC_MESSAGE
from tenderlake.sinks.log import SegmentLog

_HEADER_NAME = "tenderlake"
_HEADER_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class BatchLimit(NamedTuple):
    """Maximum micro-batch size, in bytes (folder topics), messages (Kafka) or landed pages.

    `drain` still processes all available data, but a failure replays only one batch.
    """

    bytes: int = 8 << 30
    messages: int = 50_000_000
    pages: int = 1_000_000


class Topic(Protocol):
    """The topic interface used by pipeline stages."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages with `msg_key`, `msg_value`, `msg_time` and optional header columns."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, limit: BatchLimit | None = None) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


class FolderTopic(SegmentLog):
    """A Parquet-backed topic with exactly-once publishing for labeled writes."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 64):
        super().__init__(spark, path, TOPIC_MESSAGE)
        self._partitions = partitions

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append messages without a shuffle, assigning each a key-hash partition and new offset."""
        position_columns = {
            "msg_partition": F.pmod(F.hash("msg_key"), F.lit(self._partitions)),
            "msg_offset": self.fresh_ids("msg_offset"),
        }
        self.append(messages.withColumns(position_columns), label)

    def stream(self, limit: BatchLimit | None = None, **options) -> DataFrame:
        """Stream all messages. With a `limit`, batches contain whole files in no guaranteed order."""
        if limit:
            options["maxBytesPerTrigger"] = limit.bytes
        return super().stream(**options)


class KafkaTopic:
    """A Kafka topic accessed through Spark's connector, which must be on the classpath.

    Publishing is at-least-once; the pipeline stages tolerate redelivered messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages to Kafka. `label` is ignored."""
        to_kafka_records(messages).write.format("kafka").save(
            topic=self._name, **self._options
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._load(self._spark.read)

    def stream(self, limit: BatchLimit | None = None) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        options = {"maxOffsetsPerTrigger": limit.messages} if limit else {}
        return self._load(self._spark.readStream.options(**options))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self._name,
            startingOffsets="earliest",
            includeHeaders=True,
            minPartitions=self._spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(reader.load(**self._options))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, packing header columns into one JSON header."""
    header = F.struct(
        F.lit(_HEADER_NAME).alias("key"),
        F.to_json(F.struct(*TOPIC_HEADERS.names), _HEADER_FORMAT)
        .cast("binary")
        .alias("value"),
    )
    return messages.to(TOPIC_MESSAGE).select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, decoding keys and values as UTF-8."""
    app_header = F.get(
        F.filter("headers", lambda header: header["key"] == _HEADER_NAME), 0
    )
    headers = F.from_json(
        app_header["value"].cast("string"), TOPIC_HEADERS, _HEADER_FORMAT
    )
    return records.withColumn("headers", headers).select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        "headers.*",
    )
