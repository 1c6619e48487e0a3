"""Message topics backed by Kafka or a file-based broker.

Both return the same schema, so every job runs on either: ``topic``, ``partition_no`` and
``msg_offset``, which identify a message, its ``sent_at`` timestamp in UTC, and its ``payload``.
"""

import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowscope.sources.datasets import read_parquet, stream_parquet, write_parquet
from flowscope.sources.filesystem import Folder

MESSAGE_KEY = ("topic", "partition_no", "msg_offset")

# Called with a DataFrame of messages and a delivery ID.
Publisher = Callable[[DataFrame, str], None]

_HOST_AND_PORT = re.compile(r"[^/\s]+:\d+")


class Broker(ABC):
    """A message log organized into topics."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in the topics as a batch."""

    @abstractmethod
    def stream(self, *topics: str) -> DataFrame:
        """Read the topics as a stream, starting from the earliest offset."""

    @abstractmethod
    def publish(
        self, df: DataFrame, topic: str, delivery_id: str | None = None
    ) -> None:
        """Publish each row's ``payload`` as a message without a key, writing from the executors.

        Brokers that support idempotent writes skip a ``delivery_id`` that is already committed.
        """

    def publisher(self, topic: str) -> Publisher:
        """Return a callable for repeated publishing to a topic. Assumes no concurrent writers."""
        return lambda df, delivery_id: self.publish(df, topic, delivery_id)


class KafkaBroker(Broker):
    """A Kafka-backed broker with at-least-once delivery. Requires Spark's Kafka connector."""

    # A partition with more messages than this to read is split across multiple tasks.
    _MESSAGES_PER_TASK = 1_000_000

    def __init__(self, spark: SparkSession, servers: Sequence[str]):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": ",".join(servers)}

    def read(self, *topics: str) -> DataFrame:
        return self._subscribe(self._spark.read, topics)

    def stream(self, *topics: str) -> DataFrame:
        batch_size = (
            self._MESSAGES_PER_TASK * self._spark.sparkContext.defaultParallelism
        )
        reader = self._spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        return self._subscribe(reader, topics)

    def publish(
        self, df: DataFrame, topic: str, delivery_id: str | None = None
    ) -> None:
        values_df = df.select(col("payload").cast("binary").alias("value"))
        values_df.write.format("kafka").options(**self._connection, topic=topic).mode(
            "append"
        ).save()

    def _subscribe(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        kafka_df = (
            reader.format("kafka")
            .option("maxRecordsPerPartition", self._MESSAGES_PER_TASK)
            .options(
                **self._connection,
                subscribe=",".join(topics),
                startingOffsets="earliest",
            )
            .load()
        )
        return kafka_df.select(
            "topic",
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("msg_offset"),
            _to_utc_timestamp_ntz("unix_micros(timestamp)").alias("sent_at"),
            col("value").alias("payload"),
        )


class FileBroker(Broker):
    """A broker backed by Parquet files, such as the archive of a Kafka cluster.

    Each delivery is committed atomically as a numbered subdirectory, so readers never see partial
    writes and duplicate deliveries are detected. Only one job at a time may publish to a directory.
    """

    # An offset is the delivery number followed by this many bits for the row index.
    # This matches the width of the row number in Spark's monotonically_increasing_id().
    _PLACE_BITS = 33

    _LAYOUT = (
        StructType()
        .add("topic", "string")
        .add("partition_no", "long")
        .add("msg_offset", "long")
        .add("sent_at", "timestamp_ntz")
        .add("payload", "binary")
        .add("delivery", "string")
    )

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._batch_bytes = batch_bytes

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, batch_bytes: int | None = None
    ) -> Self:
        """Open the log at ``path``, creating an empty one if it does not exist."""
        Folder(spark, path).create()
        return cls(spark, path, batch_bytes)

    @classmethod
    def delivery_no(cls) -> Column:
        """Extract the zero-based delivery number from a published message's offset."""
        return shiftright("msg_offset", cls._PLACE_BITS).cast("int")

    def read(self, *topics: str) -> DataFrame:
        return self._of_topics(
            read_parquet(self._spark, self._folder.path, self._LAYOUT), topics
        )

    def stream(self, *topics: str) -> DataFrame:
        df = stream_parquet(
            self._spark, self._folder.path, self._LAYOUT, self._batch_bytes
        )
        return self._of_topics(df, topics)

    def publish(
        self, df: DataFrame, topic: str, delivery_id: str | None = None
    ) -> None:
        self.publisher(topic)(df, delivery_id or uuid.uuid4().hex)

    def publisher(self, topic: str) -> Publisher:
        """Return a publisher. The log is listed once, so write cost does not grow with its size."""
        names = self._folder.names("[^._]*")
        if self._folder.is_file() or not all(
            name.startswith("delivery=") for name in names
        ):
            raise ValueError(
                f"{self._folder.path} holds an archive, which can only be read"
            )
        committed_ids = {name.partition("_")[2] for name in names}

        def publish_once(df: DataFrame, delivery_id: str) -> None:
            if delivery_id not in committed_ids:
                self._write_delivery(df, topic, len(committed_ids), delivery_id)
                committed_ids.add(delivery_id)

        return publish_once

    def _write_delivery(
        self, df: DataFrame, topic: str, delivery_no: int, delivery_id: str
    ) -> None:
        now_micros = time.time_ns() // 1000
        row_index = monotonically_increasing_id() % (1 << self._PLACE_BITS)
        messages_df = df.select(
            lit(topic).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (row_index + (delivery_no << self._PLACE_BITS)).alias("msg_offset"),
            _to_utc_timestamp_ntz(str(now_micros)).alias("sent_at"),
            col("payload").cast("binary"),
        )
        with self._folder.child(
            f"delivery={delivery_no:08d}_{delivery_id}"
        ).writing() as path:
            write_parquet(messages_df, path)

    @staticmethod
    def _of_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
        return df.filter(col("topic").isin(*topics)).select(
            *MESSAGE_KEY, "sent_at", "payload"
        )


def connect_broker(
    spark: SparkSession, location: str | Sequence[str] | Broker
) -> Broker:
    """Return a Kafka broker for a list of ``host:port`` addresses, or a file broker for a path."""
    if isinstance(location, Broker):
        return location
    location = location if isinstance(location, str) else ",".join(location)
    servers = location.split(",")
    if all(_HOST_AND_PORT.fullmatch(server) for server in servers):
        return KafkaBroker(spark, servers)
    return FileBroker(spark, location)


def _to_utc_timestamp_ntz(epoch_micros_sql: str) -> Column:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ, regardless of the session time zone."""
    return expr(
        f"timestampadd(MICROSECOND, {epoch_micros_sql}, TIMESTAMP_NTZ '1970-01-01')"
    )
