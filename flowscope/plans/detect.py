"""Detection jobs: score streaming flows, publish alerts and quarantine invalid messages.

Each returns its running query. See ``flowscope.streaming.sinks`` for stopping and resuming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowscope.flows import FLOW_KEY
from flowscope.models.classifier import Classifier, predicted_class_name
from flowscope.models.loading import load_model
from flowscope.operators.messages import encode
from flowscope.operators.validation import get_rejected_records
from flowscope.sources.datasets import stream_dataset
from flowscope.sources.schemas import load_schema
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import MESSAGE_KEY, Broker
from flowscope.streaming import sinks
from flowscope.streaming.feed import MessageFeed, score_valid_records

ALERT_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, flow_id bigint, "
    "started_at timestamp_ntz, src_addr string, dst_addr string, dst_port int, "
    "p_attack double, predicted_family string"
)


def detect(
    spark: SparkSession,
    model: str | Classifier,
    brokers: str | Sequence[str] | Broker,
    topic: str,
    schema: str | StructType,
    *,
    text_format: str = "csv",
    output: str | None = None,
    keep: Sequence[str | Column] = (),
    follow: bool = False,
) -> StreamingQuery:
    """Score a topic's valid messages with a saved model, starting from the earliest offset."""
    feed = MessageFeed.of_topic(spark, brokers, topic, schema, text_format)
    return start_detection_stream(
        feed, load_model(spark, model), output=output, keep=keep, follow=follow
    )


def start_detection_stream(
    feed: MessageFeed,
    model: Classifier,
    *,
    output: str | None = None,
    keep: Sequence[str | Column] = (),
    follow: bool = False,
) -> StreamingQuery:
    """Append a prediction for each valid message to the ``output`` table, or to the console.

    Each row has the message's topic, partition and offset, the ``keep`` columns, the features, the
    class probabilities and the predicted class.
    """
    return _write_predictions(
        feed.scored_by(model), [*MESSAGE_KEY, *keep], output, follow
    )


def detect_in_files(
    spark: SparkSession,
    model: str | Classifier,
    folder: str,
    schema: str | StructType,
    *,
    output: str | None = None,
    keep: Sequence[str | Column] = (),
    follow: bool = False,
) -> StreamingQuery:
    """Score valid records from files as they land in a folder. Each file is processed once."""
    schema = load_schema(spark, schema)
    scored_df = score_valid_records(
        stream_dataset(spark, folder, schema), schema, load_model(spark, model)
    )
    return _write_predictions(scored_df, keep, output, follow)


def publish_alerts(
    feed: MessageFeed,
    detector: Classifier,
    family_model: Classifier,
    broker: Broker,
    topic: str,
    checkpoint: str,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Publish a JSON alert matching ``ALERT_SCHEMA`` for each message classified as an attack.

    Only those messages go to ``family_model``, which predicts the attack family where possible.
    """
    flow_cols = (
        *MESSAGE_KEY,
        FLOW_KEY,
        "started_at",
        "src_addr",
        "dst_addr",
        "dst_port",
    )
    attacks_df = feed.scored_by(detector).filter(detector.is_alert())
    attacks_df = attacks_df.withColumn("p_attack", detector.p_attack())
    alerts_df = family_model.score(attacks_df, unusable="keep").select(
        *flow_cols,
        "p_attack",
        predicted_class_name(family_model).alias("predicted_family"),
    )
    return sinks.write_to_topic(
        encode(alerts_df, "json"), broker, topic, checkpoint, follow=follow
    )


def quarantine(
    feed: MessageFeed, model: Classifier, output: str, *, follow: bool = False
) -> StreamingQuery:
    """Append each message dropped by detection to a table, with its payload and the reason."""
    records_df = feed.stream()
    scored_df = model.score(records_df, unusable="keep")
    input_cols = model.required_inputs(records_df)
    is_scored = scored_df["prediction"].isNotNull()
    rejected_df = get_rejected_records(scored_df, feed.schema, input_cols, is_scored)
    quarantine_df = rejected_df.select(
        *MESSAGE_KEY, "sent_at", "payload", "reason", "field_name"
    )
    return sinks.write_to_table(quarantine_df, output, follow=follow)


def _write_predictions(
    scored_df: DataFrame, keep: Sequence[str | Column], output: str | None, follow: bool
) -> StreamingQuery:
    predictions_df = scored_df.select(*keep, "features", "probability", "prediction")
    if output is not None:
        return sinks.write_to_table(predictions_df, output, follow=follow)
    checkpoint = new_scratch_path(scored_df.sparkSession, "console-progress")
    return sinks.write_to_console(predictions_df, checkpoint, follow=follow)
