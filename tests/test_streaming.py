"""Check that streaming results are unaffected by batching, late data, restarts and reprocessing."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowscope.plans import detect
from flowscope.queries import streams_sql
from flowscope.queries.tables import TOPIC_FORMATS, TableCatalog
from flowscope.session import overriding
from flowscope.sources.topics import FileBroker
from flowscope.streaming.episodes import AlertSessionMonitor
from flowscope.streaming.feed import MessageFeed
from flowscope.streaming.keyed_table import KeyedTable
from flowscope.streaming.monitors import (
    HourlyAlertMonitor,
    LatestPredictionMonitor,
    ConfusionMatrixMonitor,
)
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import LOGIN_ATTACK, START, as_csv, make_flow, make_message


class FakeMessageLog:
    """Append-only message log for tests. Each `deliver` call produces one micro-batch."""

    def __init__(self, catalog, folder):
        folder.mkdir()
        self._folder = folder
        self._sample = catalog.path("topic_messages")
        broker = FileBroker(catalog.spark, str(folder), batch_bytes=1)
        self.feed = MessageFeed(broker, TOPIC_FORMATS, catalog.schema())

    def deliver(self, *messages):
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        made_up.write_with_sample_schema(
            self._sample, list(messages), self._folder / f"_{filename}"
        )
        (self._folder / f"_{filename}").rename(self._folder / filename)


@pytest.fixture
def log(spark, small_dir, tmp_path):
    return FakeMessageLog(TableCatalog(spark, small_dir), tmp_path / "log")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return TableCatalog(spark, small_dir).model()


def make_attack_message(offset, minutes):
    record = make_flow(
        offset, LOGIN_ATTACK, started_at=START + timedelta(minutes=minutes)
    )
    return make_message(offset, as_csv(record))


def delete_checkpoint_commit(checkpoint, batch_id):
    """Delete a batch's commit files to simulate a crash between writing and committing it."""
    for commit_file in (checkpoint / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(HourlyAlertMonitor, streams_sql.HOURLY_COUNTS, id="hourly"),
        pytest.param(
            ConfusionMatrixMonitor, streams_sql.CONFUSION_BY_TOPIC, id="confusion"
        ),
        pytest.param(
            LatestPredictionMonitor, streams_sql.LATEST_PREDICTIONS, id="verdicts"
        ),
        pytest.param(AlertSessionMonitor, streams_sql.ALERT_SESSIONS, id="episodes"),
    ],
)
def test_monitors_handle_out_of_order_messages_and_reprocessed_batch(
    spark, odd_dir, log, model, tmp_path, kind, sql
):
    messages = made_up.make_edge_case_tables()["topic_messages"]
    random.Random(1).shuffle(messages)
    path = tmp_path / "table"
    log.deliver(*messages[0::3])
    log.deliver(*messages[1::3])
    kind(spark, str(path)).start(log.feed, model).awaitTermination()

    delete_checkpoint_commit(path / "_checkpoint", 1)
    log.deliver(*messages[2::3])
    monitor = kind(spark, str(path))
    monitor.start(log.feed, model).awaitTermination()
    assert_matches_sql(monitor.read(), sql, odd_dir)


def test_small_state_store_uses_few_shuffle_partitions(spark, log, model, tmp_path):
    log.deliver(make_attack_message(1, 0))
    with overriding(spark, "spark.sql.shuffle.partitions", 2000):
        query = ConfusionMatrixMonitor(spark, str(tmp_path / "table")).start(
            log.feed, model
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions < 10


def test_late_alert_merges_two_sessions_in_running_stream(spark, log, model, tmp_path):
    monitor = AlertSessionMonitor(spark, str(tmp_path / "episodes"))

    def process_and_get_sessions(*alerts):
        log.deliver(*alerts)
        query.processAllAvailable()
        minute = timedelta(minutes=1)
        return sorted(
            (
                (row.first_at - START) / minute,
                (row.last_at - START) / minute,
                row.n_alerts,
            )
            for row in monitor.read().collect()
        )

    query = monitor.start(log.feed, model, follow=True)
    try:
        initial = process_and_get_sessions(
            make_attack_message(1, 0),
            make_attack_message(2, 20),
            make_attack_message(3, 30.5),
        )
        merged = process_and_get_sessions(make_attack_message(4, 10))
    finally:
        query.stop()
    assert initial == [(0, 0, 1), (20, 20, 1), (30.5, 30.5, 1)]
    assert merged == [(0, 20, 3), (30.5, 30.5, 1)]


def test_detection_writes_predictions_exactly_once_across_restarts(
    spark, log, model, tmp_path
):
    output = tmp_path / "predictions"

    def run_detection(run_no):
        extra_cols = [lit(run_no).alias("run_no")]
        detect.start_detection_stream(
            log.feed, model, output=str(output), keep=extra_cols
        ).awaitTermination()

    log.deliver(make_message(1, as_csv(make_flow(1))), make_message(2, "not a flow"))
    run_detection(1)
    delete_checkpoint_commit(output / "_checkpoint", 0)
    log.deliver(make_attack_message(3, 0))
    run_detection(2)
    run_detection(3)
    predictions_df = spark.read.parquet(str(output)).select(
        "msg_offset", "prediction", "run_no"
    )
    assert_same_rows(predictions_df.collect(), [(1, 0, 1), (3, 1, 2)])


def test_landed_files_are_scored_once(spark, small_dir, model, tmp_path):
    landing_dir = tmp_path / "inbox.csv"
    output = str(tmp_path / "predictions")
    landing_dir.mkdir()
    schema = TableCatalog(spark, small_dir).schema()
    for record in (make_flow(1), make_flow(2, LOGIN_ATTACK)):
        (landing_dir / str(record["flow_id"])).write_text(
            f"{as_csv(record)}\nnot a flow\n"
        )
        detect.detect_in_files(
            spark, model, str(landing_dir), schema, output=output, keep=["flow_id"]
        ).awaitTermination()
    predictions_df = spark.read.parquet(output).select("flow_id", "prediction")
    assert_same_rows(predictions_df.collect(), [(1, 0), (2, 1)])


def test_reprocessed_batch_does_not_duplicate_alerts(
    spark, small_dir, log, model, tmp_path
):
    alert_broker = FileBroker(spark, str(tmp_path / "alerts"))
    checkpoint = tmp_path / "progress"
    family_model = TableCatalog(spark, small_dir).model("family_tree")
    job_args = (log.feed, model, family_model, alert_broker, "alerts", str(checkpoint))
    log.deliver(make_attack_message(1, 0), make_message(2, as_csv(make_flow(2))))
    detect.publish_alerts(*job_args).awaitTermination()
    delete_checkpoint_commit(checkpoint, 0)
    detect.publish_alerts(*job_args).awaitTermination()
    assert alert_broker.read("alerts").count() == 1


def test_keyed_table_compacts_batches_and_deletes_only_dirs_it_created(
    spark, table, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(
            F.sum("n").alias("n"), F.max("batch_no").alias("batch_no")
        )

    def upsert_batches(batch_ids):
        counts_table = KeyedTable(spark, str(tmp_path), sum_by_key)
        for batch_id in batch_ids:
            counts_table.upsert(
                table("key int, n bigint", [(batch_id % 2, 1)]), batch_id
            )
        return counts_table

    upsert_batches(range(2))
    assert_same_rows(upsert_batches(range(1, 17)).read().collect(), [(0, 9), (1, 8)])
    batch_ranges = {
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.glob("batches-*")
    }
    assert {(0, 7), (8, 15), (16, 16), (0, 0), (1, 1)} <= batch_ranges
    assert not any((batch_id, batch_id) in batch_ranges for batch_id in range(2, 7))
