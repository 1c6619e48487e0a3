"""Sessionize alerts by source address, so that a burst of attacks is reported once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from flowscope.models.classifier import Classifier
from flowscope.sources.scratch import cached
from flowscope.streaming.feed import MessageFeed
from flowscope.streaming.monitors import Monitor


class AlertSessionMonitor(Monitor):
    """Maintains one row per session: a source's alerts with no gap longer than ``gap_seconds``.

    The table is the only state. Each batch is merged with nearby stored sessions, so a late alert
    can extend an old session or merge two, and open sessions are visible immediately. A session
    that was merged into another is overwritten by a tombstone row with ``n_alerts = 0``.
    """

    key = ("src_addr", "first_at")

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 600):
        super().__init__(spark, path)
        self._gap_seconds = gap_seconds
        self._gap = expr(f"INTERVAL {gap_seconds} SECONDS")

    def read(self) -> DataFrame:
        return super().read().filter(col("n_alerts") > 0)

    def _stream(self, feed: MessageFeed, model: Classifier) -> DataFrame:
        alerts_df = feed.scored_by(model).filter(model.is_alert())
        alerts_df = alerts_df.dropna(subset=["src_addr", "started_at"])
        return alerts_df.select(
            "src_addr", "started_at", model.p_attack().alias("p_attack")
        )

    def _upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        # Alerts in the same gap-sized tumbling window always share a session. Pre-aggregating by
        # window bounds a source's row count by its time range, regardless of alert volume.
        intervals_df = (
            batch_df.groupBy(
                "src_addr", F.window("started_at", f"{self._gap_seconds} seconds")
            )
            .agg(
                F.min("started_at").alias("first_at"),
                F.max("started_at").alias("last_at"),
                count("*").alias("n_alerts"),
                F.max("p_attack").alias("max_p_attack"),
            )
            .drop("window")
        )
        if self._table.last_batch_no < 0:
            self._table.upsert(self._join_up(intervals_df), batch_no)
            return

        with cached(intervals_df), cached(self._stored_near(intervals_df)) as stored_df:
            sessions_df = self._join_up(intervals_df.unionByName(stored_df))
            superseded_df = stored_df.join(sessions_df, list(self.key), "left_anti")
            updates_df = sessions_df.unionByName(
                superseded_df.withColumn("n_alerts", lit(0))
            )
            self._table.upsert(updates_df, batch_no)

    def _stored_near(self, intervals_df: DataFrame) -> DataFrame:
        """Return stored sessions within one gap of their source's time range in the batch."""
        bounds_df = intervals_df.groupBy("src_addr").agg(
            (F.min("first_at") - self._gap).alias("reach_from"),
            (F.max("last_at") + self._gap).alias("reach_to"),
        )
        # A session's last_at never decreases, so this filter cannot expose a stale row version.
        (earliest,) = bounds_df.agg(F.min("reach_from").cast("string")).first()
        is_recent = f"last_at >= TIMESTAMP_NTZ '{earliest}'" if earliest else "false"
        recent_df = self._table.read(is_recent, among=bounds_df.select("src_addr"))
        return (
            recent_df.join(bounds_df, "src_addr")
            .filter("n_alerts > 0 AND last_at >= reach_from AND first_at <= reach_to")
            .drop("reach_from", "reach_to")
        )

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each source's intervals that overlap or are at most one gap apart into sessions."""
        window = Window.partitionBy("src_addr").orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = col("first_at") > prev_max_end + self._gap
        return (
            intervals_df.withColumn("starts_episode", is_session_start)
            .withColumn("episode_no", count_if("starts_episode").over(window))
            .groupBy("src_addr", "episode_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_alerts").alias("n_alerts"),
                F.max("max_p_attack").alias("max_p_attack"),
            )
            .drop("episode_no")
        )
