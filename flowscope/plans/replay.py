"""Replay job: publish a stored dataset to a topic to simulate live traffic."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowscope.functions.columns import quoted
from flowscope.functions.hashing import DEFAULT_SEED, seeded_hash
from flowscope.functions.record_text import check_format
from flowscope.operators.messages import encode
from flowscope.operators.ordering import NumberedRows
from flowscope.operators.partitioning import repartition_for_parallelism
from flowscope.operators.sampling import limit_rows, sample_with_replacement
from flowscope.operators.validation import drop_columns
from flowscope.sources.csv_files import CsvOptions
from flowscope.sources.datasets import read_dataset, stream_dataset
from flowscope.sources.schemas import load_schema
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import Broker, connect_broker
from flowscope.streaming.progress import ProgressStore
from flowscope.streaming.sinks import BatchRateLimiter, write_to_topic


def replay(
    spark: SparkSession,
    dataset: str,
    brokers: str | Sequence[str] | Broker,
    topic: str,
    *,
    schema: str | StructType | None = None,
    header: bool = False,
    multiline: bool = False,
    text_format: str = "csv",
    json_nulls: bool = False,
    drop: Sequence[str] = (),
    limit: int = 0,
    with_replacement: bool = False,
    batch_size: int = 0,
    delay: float = 1.0,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
    checkpoint: str | None = None,
) -> None:
    """Publish a CSV or Parquet dataset's rows, valid or not, without the ``drop`` columns.

    By default the existing files are streamed as is, and a ``checkpoint`` lets a later run
    process only new files. Three options publish the rows in a seeded random order instead:

    * ``limit`` publishes only that many rows; 0 or less means all.
    * ``with_replacement`` samples rows independently, so ``limit`` may exceed the row count.
    * ``batch_size`` publishes that many rows at a time. With a ``checkpoint``, the order is
      persisted there, and an interrupted replay resumes from the first unfinished batch.

    Batches start at least ``delay`` seconds apart. The random order is based on a hash of the
    ``key`` column, or of the whole record. ``header`` and ``multiline`` configure ``CsvOptions``.
    """
    check_format(text_format)
    broker = connect_broker(spark, brokers)
    csv_options = CsvOptions(header, multiline)
    df = read_dataset(spark, dataset, load_schema(spark, schema), csv_options)
    payload_cols = [quoted(name) for name in drop_columns(df, drop).columns]

    def encode_messages(records_df: DataFrame) -> DataFrame:
        return encode(
            records_df.select(*payload_cols), text_format, json_nulls=json_nulls
        )

    if limit <= 0 and batch_size <= 0 and not with_replacement:
        stream_df = encode_messages(
            stream_dataset(spark, dataset, df.schema, layout=csv_options)
        )
        checkpoint = checkpoint or new_scratch_path(spark, "replay-progress")
        write_to_topic(
            stream_df, broker, topic, checkpoint, delay=delay
        ).awaitTermination()
        return

    if checkpoint and batch_size <= 0:
        raise ValueError(
            "A random replay in one batch cannot continue from a checkpoint"
        )
    if key is None:
        df, key = df.withColumn("_key", xxhash64(to_json(struct("*")))), "_key"
    sort_key = seeded_hash(key, seed)
    if with_replacement:
        df = sample_with_replacement(df, key, limit if limit > 0 else None, seed)
        sort_key, limit = col("draw_no"), 0
    if batch_size <= 0:
        broker.publish(encode_messages(limit_rows(df, limit, key, seed)), topic)
        return

    checkpoint = checkpoint or new_scratch_path(spark, "replay-progress")
    rate_limiter = BatchRateLimiter(delay)
    publish = broker.publisher(topic)
    numbered = NumberedRows(df, sort_key, f"{checkpoint}/order")
    progress = ProgressStore(spark, checkpoint)
    for batch_df, delivery_id in _iter_pending_batches(
        numbered, limit, batch_size, progress
    ):
        rate_limiter.wait()
        publish(encode_messages(batch_df), delivery_id)


def forward_files(
    spark: SparkSession,
    folder: str,
    brokers: str | Sequence[str] | Broker,
    topic: str,
    schema: str | StructType,
    checkpoint: str,
    *,
    header: bool = False,
    multiline: bool = False,
    text_format: str = "csv",
    limit: int = 0,
    follow: bool = False,
) -> StreamingQuery:
    """Publish up to ``limit`` rows from files as they land in a folder.

    The limit applies across batches and restarts; 0 or less means all rows.
    """
    csv_options = CsvOptions(header, multiline)
    records_df = stream_dataset(
        spark, folder, load_schema(spark, schema), layout=csv_options
    )
    messages_df = encode(records_df, text_format)
    broker = connect_broker(spark, brokers)
    return write_to_topic(
        messages_df, broker, topic, checkpoint, limit=limit, follow=follow
    )


def _iter_pending_batches(
    numbered: NumberedRows, limit: int, batch_size: int, progress: ProgressStore
) -> Iterator[tuple[DataFrame, str]]:
    """Yield each pending batch with a stable delivery id. Advancing the iterator commits it."""
    replay_id = progress.decide("id", lambda: uuid.uuid4().hex)
    if progress.decide("batch-size", lambda: batch_size) != batch_size:
        raise ValueError("A replay must go on with the batch size that it began with")
    n_rows = min(limit, numbered.n_rows) if limit > 0 else numbered.n_rows
    for offset in range(progress.count("finished-") * batch_size, n_rows, batch_size):
        end = min(offset + batch_size, n_rows)
        yield repartition_for_parallelism(
            numbered.between(offset + 1, end), end - offset
        ), f"{replay_id}-{end}"
        progress.decide(f"finished-{end}", lambda: True)
