"""Streaming sinks for tables, topics and the console.

A query stops after processing the input available at startup, unless ``follow`` is set. On
restart, it resumes from its checkpoint. Table sinks store the checkpoint inside the table
directory, so the two stay in sync.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowscope.operators.sampling import limit_rows
from flowscope.sources.topics import Broker
from flowscope.streaming.keyed_table import KeyedTable
from flowscope.streaming.progress import ProgressStore


class BatchRateLimiter:
    """Throttles consecutive batches so that they start at least ``delay`` seconds apart."""

    def __init__(self, delay: float):
        if delay < 0:
            raise ValueError(f"The delay must not be negative, but is {delay}")
        self._delay = delay
        self._next_start = time.monotonic()

    def wait(self) -> None:
        time.sleep(max(0.0, self._next_start - time.monotonic()))
        self._next_start = time.monotonic() + self._delay


def write_to_table(
    stream_df: DataFrame, path: str, *, follow: bool = False
) -> StreamingQuery:
    """Append every row to a Parquet table exactly once."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(writer, _get_checkpoint_path(path), follow)


def write_to_console(
    stream_df: DataFrame, checkpoint: str, *, follow: bool = False
) -> StreamingQuery:
    """Print the first rows of every batch. Unlike Spark's console sink, collect only those rows."""

    def show_batch(batch_df: DataFrame, batch_no: int) -> None:
        print(f"Batch {batch_no}")
        batch_df.show()

    return _start_query(
        stream_df.writeStream.foreachBatch(show_batch), checkpoint, follow
    )


def write_to_topic(
    messages_df: DataFrame,
    broker: Broker,
    topic: str,
    checkpoint: str,
    *,
    limit: int = 0,
    delay: float = 0.0,
    follow: bool = False,
) -> StreamingQuery:
    """Publish every row's ``payload``, in batches that start at least ``delay`` seconds apart.

    A positive ``limit`` caps the total message count across batches and restarts. Unlike Spark's
    streaming limit, it does not shuffle the rows into a single partition.
    """
    rate_limiter = BatchRateLimiter(delay)
    publish = broker.publisher(topic)
    progress = ProgressStore(messages_df.sparkSession, checkpoint)

    def publish_batch(batch_df: DataFrame, batch_no: int) -> None:
        if (
            limit > 0
            and (batch_df := _apply_message_limit(batch_df, batch_no, limit, progress))
            is None
        ):
            return
        rate_limiter.wait()
        # The query ID is stored in the checkpoint, so a replayed batch gets the same delivery ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        publish(batch_df, f"{query_id}-{batch_no}")

    return _start_query(
        messages_df.writeStream.foreachBatch(publish_batch), checkpoint, follow
    )


def upsert_to_keyed_table(
    stream_df: DataFrame,
    table: KeyedTable,
    upsert_fn: Callable[[DataFrame, int], None],
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Call ``upsert_fn`` on each batch of new or updated rows, skipping committed batches."""

    def upsert_once(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no > table.last_batch_no:
            upsert_fn(batch_df, batch_no)
        else:
            # A streaming aggregation commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_once)
    return _start_query(writer, _get_checkpoint_path(table.path), follow)


def _apply_message_limit(
    batch_df: DataFrame, batch_no: int, limit: int, progress: ProgressStore
) -> DataFrame | None:
    """Truncate a batch to fit the overall limit, or return ``None`` if it was already reached."""
    prev_total = progress.get(f"arrived-{batch_no - 1}") or 0
    if prev_total >= limit:
        progress.decide(f"arrived-{batch_no}", lambda: prev_total)
        return None
    total = progress.decide(
        f"arrived-{batch_no}", lambda: prev_total + batch_df.count()
    )
    return (
        batch_df
        if total <= limit
        else limit_rows(batch_df, limit - prev_total, key="payload")
    )


def _get_checkpoint_path(table_path: str) -> str:
    return f"{table_path}/_checkpoint"


def _start_query(
    writer: DataStreamWriter, checkpoint: str, follow: bool
) -> StreamingQuery:
    writer = writer.queryName(f"flowscope {checkpoint}").option(
        "checkpointLocation", checkpoint
    )
    return (writer if follow else writer.trigger(availableNow=True)).start()
