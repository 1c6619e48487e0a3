"""Tests for message brokers and dataset replay. All addresses and messages are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, collect_list, sort_array
from pyspark.sql.types import StructType

from flowscope.operators.sampling import limit_rows
from flowscope.plans.archive import archive_topic
from flowscope.plans.replay import forward_files, replay
from flowscope.sources.filesystem import Folder
from flowscope.sources.topics import FileBroker, KafkaBroker, connect_broker
from flowscope.streaming import sinks
from tests.brute_force import keyed_hash
from tests.comparing import assert_same_rows


@pytest.fixture
def broker(spark, tmp_path):
    return FileBroker.create(spark, str(tmp_path / "broker"))


@pytest.fixture
def dataset(tmp_path):
    dataset_dir = tmp_path / "flows.csv"
    dataset_dir.mkdir()
    (dataset_dir / "first").write_text(
        "id,label\n" + "".join(f"{i},1\n" for i in range(10))
    )
    return dataset_dir


def read_deliveries(broker):
    """Return the sorted payloads of each batch published to the `flows` topic, in delivery order."""
    sorted_payloads = sort_array(collect_list(col("payload").cast("string")))
    batches_df = broker.read("flows").groupBy(broker.delivery_no()).agg(sorted_payloads)
    return [payloads for _, payloads in sorted(batches_df.collect())]


def test_connect_broker_infers_broker_type_from_location(spark, tmp_path):
    assert isinstance(
        connect_broker(spark, ["one.example:9092", "two.example:9092"]), KafkaBroker
    )
    assert isinstance(
        connect_broker(spark, "one.example:9092,two.example:9092"), KafkaBroker
    )
    assert isinstance(connect_broker(spark, [f"file://{tmp_path}"]), FileBroker)


def test_kafka_reads_from_earliest_offset_into_common_schema(spark, table, broker):
    sent_at = datetime(2025, 3, 9, 2, 30)
    kafka_df = table(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [(None, b"1,x", "flows", 2, 17, sent_at.replace(tzinfo=UTC))],
    )
    with (
        mock.patch.object(DataFrameReader, "load", return_value=kafka_df),
        mock.patch.object(
            DataFrameReader, "options", return_value=spark.read
        ) as mock_options,
    ):
        messages_df = connect_broker(
            spark, ["one.example:9092", "two.example:9092"]
        ).read("flows", "more")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "flows,more",
        "startingOffsets": "earliest",
    }
    assert messages_df.dtypes == broker.read("flows").dtypes
    assert_same_rows(messages_df.collect(), [("flows", 2, 17, sent_at, b"1,x")])


def test_kafka_publishes_binary_values_without_keys(spark, table):
    with mock.patch.object(DataFrameWriter, "options", autospec=True) as mock_options:
        connect_broker(spark, "one.example:9092").publish(
            table("payload string", [("1,x",)]), "flows"
        )
    (writer,) = mock_options.call_args.args
    assert writer._df.dtypes == [("value", "binary")]
    assert mock_options.call_args.kwargs["topic"] == "flows"


def test_file_broker_isolates_topics_and_deduplicates_by_delivery_id(table, broker):
    messages_df = table("payload string", [("é",), ("b",), (None,)]).repartition(2)
    broker.publish(messages_df, "flows", delivery_id="job-0")
    broker.publish(messages_df, "flows", delivery_id="job-0")
    broker.publish(messages_df, "flows", delivery_id="job-1")
    broker.publish(messages_df, "other")
    records = broker.read("flows").collect()
    assert Counter(row.payload for row in records) == {
        "é".encode(): 2,
        b"b": 2,
        None: 2,
    }
    assert len({(row.partition_no, row.msg_offset) for row in records}) == 6
    assert abs(records[0].sent_at - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=10
    )


def test_topic_partitioned_archive_serves_as_read_only_broker(
    spark, table, broker, tmp_path
):
    for topic in ("flows", "other"):
        broker.publish(table("payload string", [(topic,)]), topic)
    archive_path = str(tmp_path / "archive")
    copy_path = str(tmp_path / "copy")
    broker.read("flows", "other").write.partitionBy("topic").parquet(archive_path)
    archive_topic(spark, archive_path, "flows", copy_path).awaitTermination()
    assert (
        connect_broker(spark, copy_path).read("flows", "other").collect()
        == broker.read("flows").collect()
    )
    with pytest.raises(ValueError, match="archive"):
        connect_broker(spark, copy_path).publish(
            table("payload string", [("late",)]), "flows"
        )


def test_consumer_can_start_on_empty_topic(spark, table, broker, tmp_path):
    archive_path = str(tmp_path / "copy")
    query = archive_topic(spark, broker, "flows", archive_path, follow=True)
    try:
        for payload in ("first", "second"):
            broker.publish(table("payload string", [(payload,)]), "flows")
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_deliveries(connect_broker(spark, archive_path)) == [
        ["first"],
        ["second"],
    ]


def test_checkpointed_replay_publishes_only_new_files(spark, dataset, broker, tmp_path):
    options = {
        "drop": ["label"],
        "text_format": "json",
        "checkpoint": str(tmp_path / "progress"),
    }
    replay(spark, str(dataset), broker, "flows", **options)
    (dataset / "second").write_text("id,label\n77,0\n")
    replay(spark, str(dataset), broker, "flows", **options)
    assert read_deliveries(broker) == [
        [f'{{"id":{i}}}' for i in range(10)],
        ['{"id":77}'],
    ]


def test_throttled_replay_respects_order_limit_and_delay(spark, dataset, broker):
    replay(
        spark, str(dataset), broker, "flows", key="id", limit=7, batch_size=3, delay=1.5
    )
    expected = [f"{i},1" for i in sorted(range(10), key=keyed_hash)]
    assert read_deliveries(broker) == [
        sorted(expected[:3]),
        sorted(expected[3:6]),
        expected[6:7],
    ]
    first, second, third = sorted(
        {row.sent_at for row in broker.read("flows").collect()}
    )
    assert min(second - first, third - second) > timedelta(seconds=1.49)


def test_replay_with_replacement_can_exceed_dataset_size(spark, dataset, broker):
    options = {"with_replacement": True, "limit": 100, "batch_size": 60, "delay": 0}
    replay(spark, str(dataset), broker, "flows", **options)
    first_batch, second_batch = read_deliveries(broker)
    assert (len(first_batch), len(second_batch)) == (60, 40)
    assert set(first_batch + second_batch) == {f"{i},1" for i in range(10)}


def test_replay_of_partitioned_dataset_uses_schema_column_order(
    spark, table, broker, tmp_path
):
    df = table("site string, id int", [("plant", 1)])
    path = str(tmp_path / "flows.parquet")
    df.write.partitionBy("site").parquet(path)
    replay(spark, path, broker, "flows", schema=df.schema)
    replay(spark, path, broker, "flows", schema=df.schema, limit=1)
    assert read_deliveries(broker) == [["plant,1"], ["plant,1"]]


@pytest.mark.parametrize(
    "mistake",
    [
        {"text_format": "xml"},
        {"drop": ["lable"]},
        {"delay": -1},
        {"limit": 1, "checkpoint": "c"},
    ],
)
def test_replay_rejects_invalid_options_before_publishing(
    spark, dataset, broker, mistake
):
    with pytest.raises(ValueError):
        replay(spark, str(dataset), broker, "flows", **mistake)
    assert read_deliveries(broker) == []


@pytest.mark.parametrize("with_replacement", [False, True])
def test_interrupted_throttled_replay_resumes_without_duplicates(
    spark, dataset, broker, tmp_path, with_replacement
):
    options = {"batch_size": 2, "delay": 0, "with_replacement": with_replacement}
    baseline_broker = FileBroker.create(spark, str(tmp_path / "undisturbed"))
    replay(spark, str(dataset), baseline_broker, "flows", **options)

    def make_failing_publisher(topic):
        def publish(messages_df, delivery_id):
            FileBroker.publisher(broker, topic)(messages_df, delivery_id)
            if len(read_deliveries(broker)) == 3:
                raise KeyboardInterrupt

        return publish

    options["checkpoint"] = str(tmp_path / "progress")
    with (
        mock.patch.object(broker, "publisher", make_failing_publisher),
        pytest.raises(KeyboardInterrupt),
    ):
        replay(spark, str(dataset), broker, "flows", **options)
    with pytest.raises(ValueError, match="batch size"):
        replay(spark, str(dataset), broker, "flows", **options | {"batch_size": 3})
    for _ in range(2):
        replay(spark, str(dataset), broker, "flows", **options)
        assert read_deliveries(broker) == read_deliveries(baseline_broker)


def test_throttled_replay_lists_log_dir_once(spark, dataset, broker):
    with mock.patch.object(
        Folder, "names", autospec=True, side_effect=Folder.names
    ) as listing_spy:
        replay(spark, str(dataset), broker, "flows", batch_size=2, delay=0)
    assert (len(read_deliveries(broker)), listing_spy.call_count) == (5, 1)


def test_streaming_limit_applies_across_batches(spark, dataset, broker, tmp_path):
    schema = StructType.fromDDL("id int, label int")
    checkpoint = str(tmp_path / "progress")
    for i in range(3):
        query = forward_files(
            spark, str(dataset), broker, "flows", schema, checkpoint, limit=13
        )
        query.awaitTermination()
        (dataset / f"more{i}").write_text("77,0\n" * 5)
    assert read_deliveries(broker) == [[f"{i},1" for i in range(10)], 3 * ["77,0"]]


def test_limit_rows_caps_streaming_output(spark, dataset, tmp_path):
    limited_df = limit_rows(spark.readStream.text(str(dataset)), 5)
    sinks.write_to_table(limited_df, str(tmp_path / "table")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5
