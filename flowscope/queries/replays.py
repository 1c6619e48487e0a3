"""Queries that replay stored flows to a topic and read their results back from it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flowscope.flows import FLOW_KEY, LABEL_COLUMNS
from flowscope.operators.messages import decode
from flowscope.operators.verdicts import p_attack
from flowscope.plans.detect import detect
from flowscope.plans.replay import replay
from flowscope.queries.tables import TableCatalog
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import FileBroker

TOPIC = "replayed_flows"


def replay_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole dataset into a topic as CSV messages."""
    tables = TableCatalog(spark, data_dir)
    return _read_message_texts(
        _replay_to_broker(spark, tables.dataset, schema=tables.schema())
    )


def publish_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset as JSON messages without labels, to match live traffic."""
    dataset = TableCatalog(spark, data_dir).dataset
    return _read_message_texts(
        _replay_to_broker(spark, dataset, text_format="json", drop=LABEL_COLUMNS)
    )


def replay_csv_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into a topic as JSON; return each message and its decoded fields."""
    tables = TableCatalog(spark, data_dir)
    schema = tables.schema()
    broker = _replay_to_broker(
        spark, tables.restore_exports(), schema=schema, text_format="json"
    )
    message = col("payload").cast("string").alias("message")
    return decode(broker.read(TOPIC), schema, "json").select(message, *schema.names)


def replay_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a seeded sample of 500 flows as a smoke test for the topic's consumers."""
    tables = TableCatalog(spark, data_dir)
    schema = tables.schema()
    broker = _replay_to_broker(
        spark,
        tables.dataset,
        schema=schema,
        text_format="json",
        limit=500,
        key=FLOW_KEY,
    )
    return decode(broker.read(TOPIC), schema, "json").select(*schema.names)


def replay_paced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shuffled dataset in eight batches, a second apart, indexed by ``batch_no``."""
    tables = TableCatalog(spark, data_dir)
    schema = tables.schema()
    batch_size = math.ceil(tables.flows().count() / 8)
    broker = _replay_to_broker(
        spark,
        tables.dataset,
        schema=schema,
        text_format="json",
        batch_size=batch_size,
        key=FLOW_KEY,
    )
    read_schema = StructType(
        [schema[name] for name in (FLOW_KEY, "started_at", "in_bytes")]
    )
    batch_no = broker.delivery_no().alias("batch_no")
    return decode(broker.read(TOPIC), read_schema, "json").select(
        batch_no, *read_schema.names
    )


def replay_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate live traffic by publishing unlabelled flows, sampled with replacement, as CSV."""
    dataset = TableCatalog(spark, data_dir).dataset
    broker = _replay_to_broker(
        spark, dataset, drop=LABEL_COLUMNS, with_replacement=True, key=FLOW_KEY
    )
    return _read_message_texts(broker)


def replay_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the unlabelled dataset and score the topic. Predictions match batch scoring."""
    tables = TableCatalog(spark, data_dir)
    broker = _replay_to_broker(spark, tables.dataset, drop=LABEL_COLUMNS)
    keep_cols = (FLOW_KEY, "started_at", "app_info")
    output = new_scratch_path(spark, "predictions")
    model = tables.model()
    schema = tables.schema("flow_unlabelled")
    detect(
        spark, model, broker, TOPIC, schema, output=output, keep=keep_cols
    ).awaitTermination()
    return spark.read.parquet(output).select(
        *keep_cols, p_attack().alias("p_attack"), "prediction"
    )


def _replay_to_broker(spark: SparkSession, dataset: str, **options) -> FileBroker:
    broker = FileBroker.create(spark, new_scratch_path(spark, "broker"))
    replay(spark, dataset, broker, TOPIC, **options)
    return broker


def _read_message_texts(broker: FileBroker) -> DataFrame:
    return broker.read(TOPIC).select(col("payload").cast("string").alias("message"))
