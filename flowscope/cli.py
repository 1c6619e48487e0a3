"""Command-line interface: ``python -m flowscope <job> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import StreamingQuery

from flowscope.flows import FEATURES
from flowscope.functions.record_text import FORMATS
from flowscope.models import explanations, setups
from flowscope.models.conversion import export_trees
from flowscope.models.loading import load_model
from flowscope.operators.validation import InvalidRowPolicy
from flowscope.plans.archive import archive_topic
from flowscope.plans.detect import detect, detect_in_files, publish_alerts, quarantine
from flowscope.plans.evaluate import evaluate
from flowscope.plans.ingest import ingest_lines
from flowscope.plans.replay import forward_files, replay
from flowscope.plans.score import score_dataset
from flowscope.plans.train import train
from flowscope.session import create_spark_session
from flowscope.sources.csv_files import CsvOptions
from flowscope.sources.datasets import read_dataset, write_parquet
from flowscope.sources.schemas import load_schema
from flowscope.sources.scratch import remove_scratch
from flowscope.streaming.episodes import AlertSessionMonitor
from flowscope.streaming.feed import MessageFeed
from flowscope.streaming.monitors import (
    HourlyAlertMonitor,
    LatestPredictionMonitor,
    ConfusionMatrixMonitor,
)

MODEL_PRESETS = {
    "tree": setups.decision_tree,
    "forest": setups.random_forest,
    "boosted": setups.boosted_trees,
    "logistic": setups.logistic_regression,
}
MONITORS = {
    "hourly": HourlyAlertMonitor,
    "confusion": ConfusionMatrixMonitor,
    "verdicts": LatestPredictionMonitor,
    "episodes": AlertSessionMonitor,
}
EXPLANATIONS = {
    "alerts": explanations.alert_reasons,
    "importances": explanations.permutation_importances,
}

_MODEL_HELP = "a saved MLlib pipeline, or <folder>#<name> for a model in a tree store"
_BROKERS_HELP = (
    "Kafka addresses as host:port, or one folder that stands in for the broker"
)
_KEEP_HELP = "record fields to keep with each prediction"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session and clean up its scratch space afterwards."""
    job = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flowscope").setLevel(logging.INFO)
    with create_spark_session("flowscope") as spark:
        try:
            job(spark)
        finally:
            remove_scratch(spark)


def parse_command(argv: Sequence[str] | None) -> Callable[[SparkSession], None]:
    """Parse the command line into a runnable job. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(prog="flowscope")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job: Callable, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        return subparser

    _add_dataset_commands(add_command)
    _add_model_commands(add_command)
    _add_streaming_commands(add_command)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")

    def run_job(spark: SparkSession) -> None:
        result = job(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()

    return run_job


def _add_dataset_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_arg = add_command(
        "ingest", _ingest, "Turn CSV files into a validated Parquet dataset"
    ).add_argument
    add_arg("files")
    add_arg("--schema", required=True)
    add_arg("-d", "--dataset", required=True, help="where the accepted records go")
    add_arg("--rejected", required=True, help="where the rejected lines go")
    _add_csv_options(add_arg)

    add_arg = add_command(
        "replay", replay, "Publish a CSV or Parquet dataset to a topic"
    ).add_argument
    add_arg("-d", "--dataset", required=True)
    add_arg("-b", "--brokers", nargs="+", required=True, help=_BROKERS_HELP)
    add_arg("-t", "--topic", required=True)
    add_arg("--schema")
    add_arg("-f", "--format", dest="text_format", choices=FORMATS)
    add_arg("--json-nulls", action="store_true", help="spell out null fields in JSON")
    add_arg("--drop-columns", dest="drop", nargs="+")
    add_arg("-n", "--limit", type=int, help="rows to publish (default: 0, all)")
    add_arg(
        "--with-replacement", action="store_true", help="draw every row independently"
    )
    add_arg("--batch-size", type=int, help="rows to publish at a time")
    add_arg("--delay", type=float, help="seconds between batches (default: 1)")
    add_arg("--seed", type=int)
    add_arg(
        "--key",
        help="column whose hash gives the random order (default: the whole record)",
    )
    add_arg(
        "--checkpoint",
        help="progress folder, to go on next time where this run stopped",
    )
    _add_csv_options(add_arg)


def _add_csv_options(add_arg: Callable) -> None:
    add_arg(
        "--header",
        action="store_true",
        help="CSV files start with a header, in any spelling",
    )
    add_arg(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )


def _add_model_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_arg = add_command(
        "setup", _setup, "Save an unfitted setup for the train job"
    ).add_argument
    add_arg("kind", choices=MODEL_PRESETS)
    add_arg("-o", "--output", required=True)
    add_arg("--features", nargs="+")
    add_arg(
        "--grid", type=json.loads, help='values to search, such as {"maxDepth": [4, 8]}'
    )

    add_arg = add_command(
        "train", train, "Fit a saved pipeline or parameter search"
    ).add_argument
    add_arg("-s", "--setup", required=True)
    add_arg("-d", "--dataset", required=True)
    add_arg("--schema")
    add_arg("-o", "--output", help="where to save the model")
    add_arg("-f", "--folds", type=int, help="folds of a search (default: 2)")
    add_arg(
        "-p", "--parallelism", type=int, help="fits at a time in a search (default: 1)"
    )
    add_arg(
        "--classes",
        dest="n_classes",
        type=int,
        help="skip labels of this number or more",
    )
    add_arg(
        "--partitions",
        type=int,
        help="tasks of a fit (default: one per 250,000 rows, at least 8)",
    )

    add_arg = add_command(
        "export", export_trees, "Save a tree or forest as node tables"
    ).add_argument
    add_arg("model", help="a saved MLlib pipeline")
    add_arg("-o", "--output", required=True, help="the folder of the new tree store")
    add_arg("--name", required=True)

    add_arg = add_command(
        "evaluate", _evaluate, "Report how a saved model does on a dataset"
    ).add_argument
    add_arg("model", help=_MODEL_HELP)
    add_arg("-d", "--dataset", required=True)
    add_arg("--schema")
    add_arg("--test-ratio", type=float, help="share of the rows to use (default: 1.0)")
    add_arg("--seed", type=int)

    add_arg = add_command(
        "score", score_dataset, "Store a model's predictions for a dataset"
    ).add_argument
    add_arg("model", help=_MODEL_HELP)
    add_arg("-d", "--dataset", required=True)
    add_arg("--schema")
    add_arg("-o", "--output", required=True)
    add_arg("--keep", nargs="+", help=_KEEP_HELP)
    add_arg(
        "--unusable",
        choices=get_args(InvalidRowPolicy),
        help="unscorable rows (default: skip)",
    )

    add_arg = add_command(
        "explain", _explain, "Store the inputs behind a model's verdicts"
    ).add_argument
    add_arg("model", help=_MODEL_HELP)
    add_arg(
        "--kind",
        choices=EXPLANATIONS,
        required=True,
        help="alerts needs a model in a tree store",
    )
    add_arg("-d", "--dataset", required=True)
    add_arg("-o", "--output", required=True)


def _add_streaming_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    def add_stream_command(
        name: str, job: Callable, summary: str, *, model=True, topic=True
    ) -> Callable:
        add_arg = add_command(name, job, summary).add_argument
        add_arg(
            "--once",
            dest="follow",
            action="store_false",
            default=True,
            help="stop when caught up",
        )
        if model:
            add_arg("model", help=_MODEL_HELP)
            add_arg("--schema", required=True)
        if topic:
            add_arg("-b", "--brokers", nargs="+", required=True, help=_BROKERS_HELP)
            add_arg("-t", "--topic", required=True)
        if model and topic:
            add_arg("-f", "--format", dest="text_format", choices=FORMATS)
        return add_arg

    add_arg = add_stream_command(
        "detect", detect, "Score a topic's messages as they arrive"
    )
    add_arg("-o", "--output", help="table of predictions (default: print them)")
    add_arg("--keep", nargs="+", help=_KEEP_HELP)

    add_arg = add_stream_command(
        "watch", detect_in_files, "Score files as they land in a folder", topic=False
    )
    add_arg("--folder", required=True, help="its name ends in .csv or .parquet")
    add_arg("-o", "--output", help="table of predictions (default: print them)")
    add_arg("--keep", nargs="+", help=_KEEP_HELP)

    add_arg = add_stream_command(
        "alert", _alert, "Publish an alert for every message classified as an attack"
    )
    add_arg(
        "--family-model", required=True, help="the model that names the attack family"
    )
    add_arg("--alert-topic", required=True)
    add_arg("--checkpoint", required=True, help="progress folder")

    add_arg = add_stream_command(
        "quarantine", _quarantine, "Keep the messages that cannot be scored"
    )
    add_arg("-o", "--output", required=True)

    add_arg = add_stream_command(
        "monitor", _monitor, "Keep a table of a deployed model's results up to date"
    )
    add_arg("--kind", choices=MONITORS, required=True)
    add_arg("-o", "--output", required=True)

    add_arg = add_command(
        "report", _report, "Print a monitor's table, or copy it as Parquet"
    ).add_argument
    add_arg("table", help="the output folder of a monitor")
    add_arg("--kind", choices=MONITORS, required=True)
    add_arg(
        "-o", "--output", help="where the copy goes (default: print the first rows)"
    )

    add_arg = add_stream_command(
        "forward", forward_files, "Publish files as they land in a folder", model=False
    )
    add_arg("--folder", required=True, help="its name ends in .csv or .parquet")
    add_arg("--schema", required=True)
    add_arg("--checkpoint", required=True, help="progress folder")
    add_arg("-f", "--format", dest="text_format", choices=FORMATS)
    add_arg(
        "-n", "--limit", type=int, help="rows to publish in all (default: 0, every row)"
    )
    _add_csv_options(add_arg)

    add_arg = add_stream_command(
        "archive", archive_topic, "Keep a topic's raw messages in a table", model=False
    )
    add_arg("-o", "--output", required=True)


def _ingest(
    spark: SparkSession, files: str, schema: str, dataset: str, rejected: str, **layout
) -> None:
    record_schema = load_schema(spark, schema)
    lines_df = CsvOptions(**layout).record_texts(spark.read, files, len(record_schema))
    ingest_lines(
        lines_df.withColumn("source_file", input_file_name()),
        record_schema,
        dataset,
        rejected,
    )


def _explain(
    spark: SparkSession, model: str, kind: str, dataset: str, output: str
) -> None:
    explain = EXPLANATIONS[kind]
    write_parquet(
        explain(load_model(spark, model), read_dataset(spark, dataset)), output
    )


def _report(
    spark: SparkSession, table: str, kind: str, output: str | None = None
) -> None:
    report_df = MONITORS[kind](spark, table).read()
    if output is None:
        report_df.show(truncate=False)
    else:
        write_parquet(report_df, output)


def _setup(
    spark: SparkSession,
    kind: str,
    output: str,
    features: Sequence[str] = FEATURES,
    grid: dict[str, list] | None = None,
) -> None:
    pipeline = MODEL_PRESETS[kind](features)
    setups.save_estimator(
        spark, setups.grid_search(pipeline, grid) if grid else pipeline, output
    )


def _evaluate(spark: SparkSession, **arguments) -> None:
    report = evaluate(spark, **arguments, show=print)
    print("Confusion matrix")
    matrix_df = report.confusion_matrix()
    matrix_df.orderBy("label").show(len(matrix_df.columns))
    print("Rates by label")
    report.positive_rates().orderBy("label").show(len(matrix_df.columns))
    print("Metrics")
    report.metrics().show(vertical=True, truncate=False)


def _alert(
    spark: SparkSession,
    model: str,
    family_model: str,
    alert_topic: str,
    checkpoint: str,
    follow: bool,
    **source,
) -> StreamingQuery:
    feed = MessageFeed.of_topic(spark, **source)
    models = load_model(spark, model), load_model(spark, family_model)
    return publish_alerts(
        feed, *models, feed.broker, alert_topic, checkpoint, follow=follow
    )


def _quarantine(
    spark: SparkSession, model: str, output: str, follow: bool, **source
) -> StreamingQuery:
    feed = MessageFeed.of_topic(spark, **source)
    return quarantine(feed, load_model(spark, model), output, follow=follow)


def _monitor(
    spark: SparkSession, model: str, kind: str, output: str, follow: bool, **source
) -> StreamingQuery:
    feed = MessageFeed.of_topic(spark, **source)
    return MONITORS[kind](spark, output).start(
        feed, load_model(spark, model), follow=follow
    )
