"""Monitoring tables for a deployed model, updated with every micro-batch.

None of them uses a watermark, so late-arriving messages are never dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from flowscope.flows import FLOW_KEY
from flowscope.functions.columns import all_not_null
from flowscope.models.classifier import Classifier
from flowscope.operators.confusion import outcome_counts
from flowscope.session import overriding
from flowscope.sources.schemas import get_required_fields
from flowscope.sources.topics import MESSAGE_KEY
from flowscope.streaming.feed import MessageFeed
from flowscope.streaming.keyed_table import KeyedTable, get_latest_per_key
from flowscope.streaming.sinks import upsert_to_keyed_table


class Monitor(ABC):
    """Base class for streaming queries that maintain a table with one row per ``key`` at ``path``."""

    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, self._merge)

    def start(
        self, feed: MessageFeed, model: Classifier, *, follow: bool = False
    ) -> StreamingQuery:
        """Start or resume the streaming query that updates the table from the feed."""
        return upsert_to_keyed_table(
            self._stream(feed, model), self._table, self._upsert, follow=follow
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._table.read()

    @abstractmethod
    def _stream(self, feed: MessageFeed, model: Classifier) -> DataFrame:
        """Build the streaming DataFrame that updates the table."""

    def _upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert one micro-batch into the table."""
        self._table.upsert(batch_df, batch_no)

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one row per key."""
        return get_latest_per_key(df, self.key)


class _AggregationMonitor(Monitor):
    """Base class for monitors backed by a low-cardinality streaming aggregation."""

    _STATE_PARTITIONS = 4

    def start(
        self, feed: MessageFeed, model: Classifier, *, follow: bool = False
    ) -> StreamingQuery:
        # A query creates one state store per shuffle partition when it first starts, and commits
        # all of them in every batch. A large cluster's setting would create thousands.
        with overriding(
            self._spark, "spark.sql.shuffle.partitions", self._STATE_PARTITIONS
        ):
            return super().start(feed, model, follow=follow)


class HourlyAlertMonitor(_AggregationMonitor):
    """Counts received messages, scored messages and alerts by topic and ``sent_at`` hour.

    The streaming state is one row per topic and hour.
    """

    key = ("topic", "hour_start")

    def _stream(self, feed: MessageFeed, model: Classifier) -> DataFrame:
        is_scored = all_not_null([*get_required_fields(feed.schema), "prediction"])
        return (
            model.score(feed.stream(), unusable="keep")
            .withColumn("hour_start", window("sent_at", "1 hour").start)
            .groupBy(*self.key)
            .agg(
                count("*").alias("n_messages"),
                count_if(is_scored).alias("n_scored"),
                count_if(is_scored & model.is_alert()).alias("n_alerts"),
            )
        )


class ConfusionMatrixMonitor(_AggregationMonitor):
    """Tracks each topic's cumulative confusion matrix, accuracy and F1 over labeled messages.

    The streaming state is one row per topic.
    """

    key = ("topic",)

    def _stream(self, feed: MessageFeed, model: Classifier) -> DataFrame:
        return (
            model.with_known_label(feed.scored_by(model))
            .groupBy(*self.key)
            .agg(*outcome_counts(lit(1), model.benign_class))
            .selectExpr(
                "*",
                "(tn + tp) / (tn + fp + fn + tp) AS accuracy",
                "try_divide(2 * tp, 2 * tp + fp + fn) AS attack_f1",
            )
        )


class LatestPredictionMonitor(Monitor):
    """Tracks each flow's delivery count and the prediction for its most recently sent message.

    Key cardinality grows with the number of flows, so the stream is stateless. The table's merge
    function keeps the latest message, regardless of which batch it arrived in.
    """

    key = (FLOW_KEY,)

    def read(self) -> DataFrame:
        prediction_cols = ("latest.sent_at", "latest.p_attack", "latest.prediction")
        return super().read().select(*self.key, *prediction_cols, "n_deliveries")

    def _stream(self, feed: MessageFeed, model: Classifier) -> DataFrame:
        # Structs compare field by field, so max() selects the latest message.
        latest = struct(
            "sent_at", *MESSAGE_KEY, model.p_attack().alias("p_attack"), "prediction"
        )
        return feed.scored_by(model).select(*self.key, latest.alias("latest"))

    def _upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        predictions_df = batch_df.groupBy(*self.key).agg(
            F.max("latest").alias("latest"), count("*").alias("n_deliveries")
        )
        self._table.upsert(predictions_df, batch_no)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            F.max("latest").alias("latest"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.max("batch_no").alias("batch_no"),
        )
