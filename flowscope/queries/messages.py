"""Queries that read and write topics, and serialize and deserialize flow records."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators.messages import decode, encode
from flowscope.plans.archive import archive_topic
from flowscope.queries.tables import TOPIC_FORMATS, TableCatalog
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import FileBroker


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON topic's raw messages to a table unchanged, from the earliest offset."""
    table_path = new_scratch_path(spark, "messages")
    archive_topic(
        spark, TableCatalog(spark, data_dir).broker(), "flows_json", table_path
    ).awaitTermination()
    return spark.read.parquet(table_path).drop("topic")


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the CSV topic to another broker and return the mirrored payloads."""
    target_broker = FileBroker.create(spark, new_scratch_path(spark, "broker"))
    target_broker.publish(
        TableCatalog(spark, data_dir).broker().read("flows_csv"), "flows_csv"
    )
    return target_broker.read("flows_csv").select("topic", "payload")


def encode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each flow in the dataset as a CSV message."""
    return encode(TableCatalog(spark, data_dir).flows(), "csv").toDF("message")


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each flow in the dataset as a JSON message, including null fields."""
    return encode(TableCatalog(spark, data_dir).flows(), "json", json_nulls=True).toDF(
        "message"
    )


def decode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV messages into typed columns, keeping the readable fields of malformed ones."""
    return _decode_topic(TableCatalog(spark, data_dir), "flows_csv")


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into typed columns, keeping the readable fields of malformed ones."""
    return _decode_topic(TableCatalog(spark, data_dir), "flows_json")


def _decode_topic(tables: TableCatalog, topic: str) -> DataFrame:
    schema = tables.schema()
    records = decode(tables.broker().read(topic), schema, TOPIC_FORMATS[topic])
    return records.select("partition_no", "msg_offset", *schema.names)
