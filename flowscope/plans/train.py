"""Training job: fit an estimator on a labelled dataset and save the model."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope.models.pipelines import PipelineClassifier
from flowscope.models.setups import TrainingEstimator, load_estimator
from flowscope.models.training import Fit, fit, with_search_settings
from flowscope.sources.datasets import read_parquet
from flowscope.sources.schemas import load_schema

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    setup: str | TrainingEstimator,
    dataset: str,
    *,
    schema: str | StructType | None = None,
    output: str | None = None,
    folds: int = 2,
    parallelism: int = 1,
    n_classes: int | None = None,
    partitions: int | None = None,
) -> Fit:
    """Fit an estimator on all valid rows of a Parquet dataset and optionally save the model.

    The estimator, ``setup``, defines the label and feature columns. A hyperparameter search runs
    with ``folds`` folds and ``parallelism`` concurrent fits, and only the refitted best model is
    kept. Rows whose label is negative or at least ``n_classes`` are excluded. ``partitions`` sets
    the number of tasks per fit.
    """
    setup = with_search_settings(load_estimator(spark, setup), folds, parallelism)
    df = read_parquet(spark, dataset, load_schema(spark, schema))
    return train_and_save(df, setup, output, n_classes, partitions)


def train_and_save(
    df: DataFrame,
    setup: TrainingEstimator,
    output: str | None = None,
    n_classes: int | None = None,
    partitions: int | None = None,
) -> Fit:
    """Fit a model, log the training results and optionally save it.

    If ``output`` is set, the result holds the model reloaded from that path, so any later
    evaluation reflects the model that gets deployed.
    """
    result = fit(setup, df, n_classes, partitions)
    for candidate in result.candidates:
        suffix = " (best)" if candidate.is_best else ""
        log.info(
            "Candidate %s scores %.6f%s", candidate.params, candidate.metric, suffix
        )
    if output is not None:
        result.model.save(output)
        result = replace(result, model=PipelineClassifier.load(df.sparkSession, output))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Fitted on %d rows and skipped %d",
            result.n_rows,
            df.count() - result.n_rows,
        )
        log.info("Model: %s", result.model.summary(df))
    return result
