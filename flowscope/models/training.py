"""Train MLlib pipelines and run hyperparameter searches."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    TrainValidationSplitModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from flowscope.flows import FLOW_KEY
from flowscope.functions.columns import all_valid, column, quoted
from flowscope.models import stages
from flowscope.models.guards import add_stage_validators, remove_row_filters
from flowscope.models.pipelines import PipelineClassifier
from flowscope.models.setups import SearchEstimator, TrainingEstimator, get_pipeline
from flowscope.operators.partitioning import laid_out
from flowscope.sources.reports import create_report_df
from flowscope.sources.scratch import cached

# MLlib samples split candidates and bootstrap weights per partition, so the partition count
# affects the model, just as the seed does. By default it depends only on the row count.
PARTITIONS_SETTING = "spark.flowscope.fit.partitions"
DEFAULT_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000

_FOLD_COLUMN = "_fold"
_TRAINING_PARAMS = (
    "featuresCol",
    "labelCol",
    "weightCol",
    "validationIndicatorCol",
    "foldCol",
)


class EmptyTrainingSetError(ValueError):
    """Raised when no row has both a label and valid inputs."""


class Candidate(NamedTuple):
    """A hyperparameter combination and its mean validation metric."""

    params: dict[str, object]
    metric: float
    is_best: bool


@dataclass(frozen=True)
class Fit:
    """A fitted model, its training row count, and any hyperparameter search candidates."""

    model: PipelineClassifier
    n_rows: int
    candidates: list[Candidate]

    def search_report(self, spark: SparkSession) -> DataFrame:
        """Return each candidate's ``params`` (as text), ``n_rows``, ``mean_metric``, ``is_best``."""
        rows = (
            (
                {name: str(value) for name, value in params.items()},
                self.n_rows,
                metric,
                is_best,
            )
            for params, metric, is_best in self.candidates
        )
        schema = "params map<string, string>, n_rows bigint, mean_metric double, is_best boolean"
        return create_report_df(spark, rows, schema)


def with_search_settings(
    setup: TrainingEstimator, folds: int = 2, parallelism: int = 1
) -> TrainingEstimator:
    """Copy a search estimator and set its folds and parallelism. Return a pipeline unchanged."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    if parallelism < 1:
        raise ValueError(f"The parallelism must be at least 1, not {parallelism}")
    if not isinstance(setup, SearchEstimator):
        return setup
    search = setup.copy().setParallelism(parallelism)
    return search.setNumFolds(folds) if isinstance(search, CrossValidator) else search


def filter_training_rows(
    setup: TrainingEstimator, df: DataFrame, n_classes: int | None = None
) -> DataFrame:
    """Return the rows with valid inputs and a valid class label.

    Inputs that a stage derives or may impute are validated later, during training.
    Numeric labels start at 0 and must be less than ``n_classes``, if given.
    """
    pipeline_stages = get_pipeline(setup).getStages()
    df = df.filter(all_valid(df, stages.get_strict_input_columns(pipeline_stages, df)))
    label_col = stages.get_label_column(pipeline_stages)
    label_type = {name.lower(): dtype for name, dtype in df.dtypes}.get(
        label_col.lower()
    )
    if label_type is None:
        # The label column is derived by a pipeline stage.
        return df
    df = df.filter(all_valid(df, [label_col]))
    if label_type == "string" or stages.find_label_indexer(pipeline_stages):
        return df
    if n_classes is None:
        return df.filter(column(label_col) >= 0)
    # Label metadata saves MLlib a pass over the data and keeps classes with no rows in the model.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return df.filter(column(label_col).isin(*range(n_classes))).withMetadata(
        label_col, metadata
    )


def get_possible_inputs(setup: TrainingEstimator, df: DataFrame) -> list[str]:
    """Return the columns that the estimator may read.

    If any stage declares no outputs, such as a SQL stage, return all columns.
    """
    pipeline_stages = get_pipeline(setup).getStages()
    if not all(map(stages.declared_outputs, pipeline_stages)):
        return df.columns
    declared_cols = [
        name
        for stage in pipeline_stages
        for name in stages.get_declared_inputs(stage, df)
    ]
    declared_cols += [
        stages.get_label_column(pipeline_stages),
        *_get_training_columns(setup),
    ]
    input_cols = {name.lower() for name in declared_cols}
    return [name for name in df.columns if name.lower() in input_cols]


def fit(
    setup: TrainingEstimator,
    df: DataFrame,
    n_classes: int | None = None,
    partitions: int | None = None,
) -> Fit:
    """Fit an estimator on the valid rows. A search refits its best candidate on all of them.

    Rows are repartitioned by content into ``partitions`` partitions, defaulting to the value of
    ``PARTITIONS_SETTING``. If neither is set, use one partition per ``ROWS_PER_PARTITION`` rows,
    with a minimum of ``DEFAULT_PARTITIONS``. The same data, seed and partition count produce the
    same model on any cluster.
    """
    df = filter_training_rows(setup, df, n_classes)
    if df.isEmpty():
        raise EmptyTrainingSetError("No row has both a label and usable inputs")

    applied_stages, training_df, estimator = _apply_preprocessing(setup, df)
    with cached(
        laid_out(training_df, partitions or _get_fit_partition_count(training_df))
    ) as training_df:
        if not (n_rows := training_df.count()):
            raise EmptyTrainingSetError(
                "The setup's stages leave no row with usable inputs"
            )
        model = estimator.fit(training_df)

    candidates = []
    if isinstance(setup, SearchEstimator):
        model, candidates = model.bestModel, _get_search_candidates(setup, model)
    model_stages = model.stages if isinstance(model, PipelineModel) else [model]
    pipeline = PipelineModel(remove_row_filters([*applied_stages, *model_stages]))
    return Fit(PipelineClassifier(df.sparkSession, pipeline), n_rows, candidates)


def _get_fit_partition_count(training_df: DataFrame) -> int:
    """Return the session's configured partition count, or one that bounds rows per partition."""
    if configured_count := training_df.sparkSession.conf.get(PARTITIONS_SETTING, None):
        return int(configured_count)
    return max(DEFAULT_PARTITIONS, math.ceil(training_df.count() / ROWS_PER_PARTITION))


def _apply_preprocessing(
    setup: TrainingEstimator, df: DataFrame
) -> tuple[list[Transformer], DataFrame, Estimator]:
    """Return the stages applied up front, their output, and the remaining estimator to fit.

    MLlib scans its input several times per fit and would otherwise recompute the feature vectors.
    """
    *preprocessing_stages, classifier = add_stage_validators(
        get_pipeline(setup).getStages()
    )
    preprocessor = Pipeline(stages=preprocessing_stages).fit(df)
    training_cols = [quoted(name) for name in _get_training_columns(setup)]
    if _must_search_whole_pipeline(setup):
        input_cols = stages.get_upstream_columns(
            lambda raw_df: preprocessor.transform(raw_df).select(training_cols), df
        )
        applied_stages = []
        estimator = Pipeline(stages=[*preprocessing_stages, classifier])
        columns = [quoted(name) for name in input_cols]
    else:
        applied_stages = preprocessor.stages
        estimator = classifier
        df = preprocessor.transform(df)
        columns = training_cols

    if isinstance(setup, SearchEstimator):
        estimator = setup.copy().setEstimator(estimator)
    if isinstance(setup, CrossValidator) and not setup.getFoldCol():
        estimator.setFoldCol(_FOLD_COLUMN)
        columns = [
            *columns,
            _fold(setup, [FLOW_KEY] if FLOW_KEY in df.columns else columns),
        ]
    return applied_stages, df.select(columns), estimator


def _fold(search: CrossValidator, key: list[str]) -> Column:
    """Assign folds by hashing the key, so duplicate flows cannot leak across folds."""
    fold_index = pmod(xxhash64(lit(search.getSeed()), *key), search.getNumFolds())
    return fold_index.cast("int").alias(_FOLD_COLUMN)


def _must_search_whole_pipeline(setup: TrainingEstimator) -> bool:
    """Return whether preprocessing is tuned or learns from data, and so must be refit per fold."""
    if not isinstance(setup, SearchEstimator):
        return False
    tuned_uids = {
        param.parent for params in setup.getEstimatorParamMaps() for param in params
    }
    preprocessing_stages = get_pipeline(setup).getStages()[:-1]
    return any(
        isinstance(stage, Estimator) or stage.uid in tuned_uids
        for stage in preprocessing_stages
    )


def _get_training_columns(setup: TrainingEstimator) -> list[str]:
    components = [get_pipeline(setup).getStages()[-1]]
    if isinstance(setup, SearchEstimator):
        components += [setup, setup.getEvaluator()]
    names = (
        name
        for component in components
        for name in stages.get_param_values(component, *_TRAINING_PARAMS)
    )
    return list(dict.fromkeys(names))


def _get_search_candidates(
    search: SearchEstimator, model: CrossValidatorModel | TrainValidationSplitModel
) -> list[Candidate]:
    is_cv_model = isinstance(model, CrossValidatorModel)
    metrics = list(
        map(float, model.avgMetrics if is_cv_model else model.validationMetrics)
    )
    best_index = metrics.index(
        max(metrics) if search.getEvaluator().isLargerBetter() else min(metrics)
    )
    return [
        Candidate(
            {param.name: value for param, value in params.items()},
            metrics[i],
            i == best_index,
        )
        for i, params in enumerate(search.getEstimatorParamMaps())
    ]
