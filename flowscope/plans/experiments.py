"""Experiment jobs: train on part of a dataset and evaluate on the holdout set.

Flows are split by a hash of their id, so duplicates never leak between the train and test sets.
"""

import itertools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from flowscope.flows import FLOW_KEY
from flowscope.functions.columns import quoted, sum_where
from flowscope.functions.hashing import (
    DEFAULT_SEED,
    hash_to_unit_interval,
    hash_to_long,
)
from flowscope.models.classifier import score_with_models
from flowscope.models.setups import TrainingEstimator
from flowscope.models.training import (
    Fit,
    EmptyTrainingSetError,
    fit,
    get_possible_inputs,
    filter_training_rows,
)
from flowscope.operators.confusion import attack_f1, outcome_counts
from flowscope.plans.evaluate import Evaluation
from flowscope.plans.train import train_and_save
from flowscope.sources.datasets import read_parquet, write_parquet
from flowscope.sources.filesystem import Folder
from flowscope.sources.scratch import new_scratch_path

HOLDOUT_FRACTION = 0.25

# Maximum concurrent fits. While one waits for its next level to be planned, others use the cores.
CONCURRENT_FITS = 4


class Holdout:
    """A train/test split of a dataset's valid rows into ``training`` and ``held_out`` flows."""

    def __init__(
        self,
        flows_df: DataFrame,
        setup: TrainingEstimator,
        n_classes: int | None = 2,
        seed: int = DEFAULT_SEED,
    ):
        self._setup = setup
        self._n_classes = n_classes
        self._seed = seed
        self._rows = filter_training_rows(setup, flows_df, n_classes)
        self._is_held_out = hash_to_unit_interval(FLOW_KEY, seed) < HOLDOUT_FRACTION
        self.held_out = self._rows.filter(self._is_held_out)
        self.training = self._rows.filter(~self._is_held_out)

    def train(self, output: str) -> Fit:
        """Fit on the training set, save the model to ``output`` and reload it."""
        return train_and_save(self.training, self._setup, output, self._n_classes)

    def train_then_evaluate(self, output: str) -> Evaluation:
        """Train and save a model, then evaluate it on the holdout set."""
        return Evaluation(self.train(output).model, self.held_out)

    def learning_curve(self, sizes: Sequence[int] = (1, 4, 16)) -> DataFrame:
        """Compute the attack F1 of models fitted on nested samples of the training set.

        ``sizes`` are in sixteenths of the training set. Each model is evaluated on its own sample
        and on the full holdout set.
        """
        # The first hash digit determines the split, so sample on the independent second digit.
        bucket = hash_to_long(FLOW_KEY, self._seed, digits=1, start=2)
        partitioned_df = self._stored_by(bucket)
        is_test, bucket = col("_is_test"), col("_part")
        fits = self._fit_each(
            {size: partitioned_df.filter(~is_test & (bucket < size)) for size in sizes}
        )
        n_rows = expr("tn + fp + fn + tp")
        return (
            _score_all_models(fits, partitioned_df, "sixteenths")
            .filter(is_test | (bucket < col("sixteenths")))
            .groupBy("sixteenths", is_test)
            .agg(*outcome_counts(lit(1)))
            .groupBy("sixteenths")
            .agg(
                sum_where(~is_test, n_rows).alias("n_train"),
                sum_where(is_test, n_rows).alias("n_test"),
                sum_where(~is_test, attack_f1()).alias("train_f1"),
                sum_where(is_test, attack_f1()).alias("test_f1"),
            )
        )

    def across_groups(self, group_col: str) -> DataFrame:
        """Fit one model per group and count its alerts on every group's holdout set.

        Intended for groups such as monitored networks, since each needs its own distributed fit.
        Flows with a null group are excluded.
        """
        spark = self._rows.sparkSession
        partitioned_df = self._stored_by(xxhash64(group_col), group_col).dropna(
            subset=group_col
        )
        groups = (
            partitioned_df.filter("NOT _is_test")
            .select(group_col, "_part")
            .distinct()
            .toLocalIterator()
        )
        results_dir = Folder(spark, new_scratch_path(spark, "pairs"))
        # Process groups in batches to bound the number of models held in memory.
        for batch in itertools.batched(groups, CONCURRENT_FITS):
            self._test_everywhere(partitioned_df, group_col, batch).write.mode(
                "append"
            ).parquet(results_dir.path)
        if not results_dir.exists():
            raise EmptyTrainingSetError(f"No training flow has a {group_col}")
        return spark.read.parquet(results_dir.path)

    def _stored_by(self, partition_expr: Column, *keep: str) -> DataFrame:
        """Materialize the dataset in one pass, partitioned by ``_is_test`` and ``_part``.

        Partition pruning then lets each fit read only the data it needs.
        """
        cols = dict.fromkeys(
            [FLOW_KEY, *keep, *get_possible_inputs(self._setup, self._rows)]
        )
        partition_cols = self._is_held_out.alias("_is_test"), partition_expr.alias(
            "_part"
        )
        df = self._rows.select(*map(quoted, cols), *partition_cols)
        path = new_scratch_path(df.sparkSession, "parts")
        write_parquet(df, path, partition_by=["_is_test", "_part"])
        return read_parquet(df.sparkSession, path, df.schema)

    def _test_everywhere(
        self, partitioned_df: DataFrame, group_col: str, groups: Sequence[Row]
    ) -> DataFrame:
        """Fit a model for each of ``groups`` and evaluate them on the holdout set in one pass."""
        train_df = partitioned_df.filter("NOT _is_test")
        fits = self._fit_each(
            {
                group: train_df.filter(
                    (col("_part") == partition) & (col(group_col) == group)
                )
                for group, partition in groups
            }
        )
        test_df = partitioned_df.filter("_is_test").withColumn(
            f"test_{group_col}", col(group_col)
        )
        scored_df = _score_all_models(fits, test_df, f"train_{group_col}")
        key_cols = [f"train_{group_col}", f"test_{group_col}", "n_train"]
        return (
            scored_df.groupBy(*key_cols)
            .agg(*outcome_counts(lit(1)))
            .selectExpr(
                *key_cols,
                "tn + fp + fn + tp AS n_test",
                "fn + tp AS n_attacks",
                "tp",
                "fp",
            )
        )

    def _fit_each(self, samples: Mapping[object, DataFrame]) -> dict[object, Fit]:
        """Fit the estimator on each non-empty sample concurrently."""

        def fit_sample(df: DataFrame) -> Fit | None:
            try:
                return fit(self._setup.copy(), df, self._n_classes)
            except EmptyTrainingSetError:
                return None

        with_session = inheritable_thread_target(self.training.sparkSession)
        with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
            futures = [
                pool.submit(with_session(fit_sample), df) for df in samples.values()
            ]
        if fits := {
            name: future.result()
            for name, future in zip(samples, futures)
            if future.result()
        }:
            return fits
        raise EmptyTrainingSetError("None of the samples has a row")


def _score_all_models(
    fits: Mapping[object, Fit], df: DataFrame, name_col: str
) -> DataFrame:
    """Score in one pass, emitting ``n_train`` and ``prediction`` per input row and model."""
    models = {f"model{idx}": result.model for idx, result in enumerate(fits.values())}
    prediction_structs = (
        struct(
            lit(name).alias(name_col),
            lit(result.n_rows).cast("bigint").alias("n_train"),
            col(f"{alias}_prediction").alias("prediction"),
        )
        for alias, (name, result) in zip(models, fits.items(), strict=True)
    )
    return score_with_models(df, models, "skip").select(
        "*", inline(array(*prediction_structs))
    )
