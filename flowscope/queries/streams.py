"""Streaming detection on message topics. Each query runs to completion and reads its sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope.flows import FLOW_KEY
from flowscope.operators.messages import decode
from flowscope.operators.verdicts import p_attack
from flowscope.plans import detect
from flowscope.queries.tables import TOPIC_FORMATS, TableCatalog
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import MESSAGE_KEY, FileBroker
from flowscope.streaming.episodes import AlertSessionMonitor
from flowscope.streaming.monitors import (
    HourlyAlertMonitor,
    LatestPredictionMonitor,
    Monitor,
    ConfusionMatrixMonitor,
)


def score_stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid message in the CSV topic with the saved decision tree."""
    return _run_detection(TableCatalog(spark, data_dir), "attack_tree", "flows_csv")


def score_stream_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid message in the JSON topic with the saved random forest."""
    return _run_detection(TableCatalog(spark, data_dir), "attack_forest", "flows_json")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions for both topics to one table, with a probability per attack family."""
    tables = TableCatalog(spark, data_dir)
    output_path = new_scratch_path(spark, "predictions")
    model = tables.model("family_tree")
    detect.start_detection_stream(
        tables.feed(), model, output=output_path, keep=[FLOW_KEY]
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the saved tree cannot score, with the reason and the invalid field."""
    tables = TableCatalog(spark, data_dir)
    output_path = new_scratch_path(spark, "quarantine")
    detect.quarantine(tables.feed(), tables.model(), output_path).awaitTermination()
    return spark.read.parquet(output_path).select(*MESSAGE_KEY, "reason", "field_name")


def stream_publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert with the predicted family for each attack and return the decoded alerts."""
    tables = TableCatalog(spark, data_dir)
    broker = FileBroker.create(spark, new_scratch_path(spark, "broker"))
    models = tables.model("attack_tree"), tables.model("family_tree")
    checkpoint_path = new_scratch_path(spark, "alert-progress")
    detect.publish_alerts(
        tables.feed(), *models, broker, "alerts", checkpoint_path
    ).awaitTermination()
    alerts = broker.read("alerts").select("payload")
    return decode(alerts, StructType.fromDDL(detect.ALERT_SCHEMA), "json").drop(
        "payload"
    )


def stream_running_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed tree's running confusion matrix per topic from labelled messages."""
    return _run_monitor(TableCatalog(spark, data_dir), ConfusionMatrixMonitor)


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, scored and flagged messages per topic and hour."""
    return _run_monitor(TableCatalog(spark, data_dir), HourlyAlertMonitor)


def stream_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each flow, deduplicating redelivered flows."""
    return _run_monitor(TableCatalog(spark, data_dir), LatestPredictionMonitor)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into sessions per source address, using a ten-minute inactivity gap."""
    return _run_monitor(TableCatalog(spark, data_dir), AlertSessionMonitor)


def _run_detection(tables: TableCatalog, model_name: str, topic: str) -> DataFrame:
    output_path = new_scratch_path(tables.spark, "predictions")
    detect.detect(
        tables.spark,
        tables.model(model_name),
        tables.broker(),
        topic,
        tables.schema(),
        text_format=TOPIC_FORMATS[topic],
        output=output_path,
        keep=[FLOW_KEY],
    ).awaitTermination()
    prediction_cols = (FLOW_KEY, "features", p_attack().alias("p_attack"), "prediction")
    return tables.spark.read.parquet(output_path).select(
        "partition_no", "msg_offset", *prediction_cols
    )


def _run_monitor(tables: TableCatalog, monitor_cls: type[Monitor]) -> DataFrame:
    monitor = monitor_cls(tables.spark, new_scratch_path(tables.spark, "monitor"))
    monitor.start(tables.feed(), tables.model()).awaitTermination()
    return monitor.read()
