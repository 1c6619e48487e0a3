"""Archive job: persist a topic's raw messages to a table, beyond the broker's retention period."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.streaming import StreamingQuery

from flowscope.sources.topics import Broker, connect_broker
from flowscope.streaming import sinks


def archive_topic(
    spark: SparkSession,
    brokers: str | Sequence[str] | Broker,
    topic: str,
    output: str,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Append every raw message from the earliest offset, with its payload size in ``n_bytes``.

    The archive table can be passed to any job in place of the broker.
    """
    messages_df = connect_broker(spark, brokers).stream(topic)
    archive_df = messages_df.withColumn("n_bytes", octet_length("payload"))
    return sinks.write_to_table(archive_df, output, follow=follow)
