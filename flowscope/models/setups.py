"""Training estimators: unfitted MLlib pipelines, or hyperparameter searches over one.

An estimator defines the features, preprocessing, classifier and seed, and can be saved to reproduce
a training run. The builders here cover common cases; any other saved pipeline or search also works.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import SparkSession

from flowscope.flows import FEATURES
from flowscope.functions.columns import quoted
from flowscope.functions.hashing import DEFAULT_SEED
from flowscope.sources.filesystem import Folder

SearchEstimator = CrossValidator | TrainValidationSplit
TrainingEstimator = Pipeline | SearchEstimator

DEFAULT_BINS = 32


def build_pipeline(
    classifier: Estimator,
    features: Sequence[str] = FEATURES,
    categories: Sequence[str] = (),
) -> Pipeline:
    """Build a classification pipeline over numeric ``features`` and nominal ``categories``.

    Category indices are learned in training and saved with the model. Null and unseen values share
    one extra index. A tree's ``maxBins`` must exceed the cardinality of each categorical column.
    """
    index_cols = [f"{name}_code" for name in categories]
    numeric_cols = [name for name in features if name not in categories]
    stages = [
        VectorAssembler(inputCols=numeric_cols + index_cols, outputCol="features"),
        classifier,
    ]
    if categories:
        indexer = StringIndexer(
            inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
        )
        stages.insert(0, indexer)
    return Pipeline(stages=stages)


def decision_tree(
    features: Sequence[str] = FEATURES,
    *,
    categories: Sequence[str] = (),
    max_depth: int = 8,
    max_bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
) -> Pipeline:
    """Build a decision tree pipeline using Gini impurity. This is the most interpretable model.

    ``max_bins`` limits both the candidate thresholds per numeric feature and the cardinality of
    each categorical feature.
    """
    tree = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return build_pipeline(tree, features, categories)


def random_forest(
    features: Sequence[str] = FEATURES,
    *,
    n_trees: int = 20,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> Pipeline:
    """Build a random forest pipeline that averages class probabilities over bootstrapped trees."""
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    return build_pipeline(forest, features)


def boosted_trees(
    features: Sequence[str] = FEATURES,
    *,
    n_trees: int = 20,
    max_depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> Pipeline:
    """Build a gradient boosting pipeline with shallow trees and logistic loss."""
    gbt = GBTClassifier(
        lossType="logistic", maxIter=n_trees, maxDepth=max_depth, seed=seed
    )
    return build_pipeline(gbt, features)


def logistic_regression(
    features: Sequence[str] = FEATURES, *, l2: float = 0.01
) -> Pipeline:
    """Build a baseline logistic regression pipeline on log-transformed features.

    The ln(1 + x) transform reduces the skew of heavy-tailed byte and packet counts. Negative values
    are clipped to 0. The penalty is ``l2 / 2`` times the sum of the squared weights.
    """
    log_cols = [f"log_{name}" for name in features]
    projection_sql = ", ".join(
        f"log1p(greatest(double({quoted(name)}), 0D)) AS {quoted(log_col)}"
        for name, log_col in zip(features, log_cols)
    )
    log_transformer = SQLTransformer(
        statement=f"SELECT *, {projection_sql} FROM __THIS__"
    )
    regression = LogisticRegression(
        family="binomial", regParam=l2, standardization=False, maxIter=1000
    )
    return Pipeline(
        stages=[log_transformer, *build_pipeline(regression, log_cols).getStages()]
    )


def with_text_label(pipeline: Pipeline, label: str) -> Pipeline:
    """Return a pipeline that also indexes a string label; class names are saved with the model."""
    *preprocessing, classifier = pipeline.getStages()
    indexer = StringIndexer(
        inputCol=label, outputCol=f"{label}_no", stringOrderType="alphabetAsc"
    )
    updated_classifier = classifier.copy({classifier.labelCol: indexer.getOutputCol()})
    return Pipeline(stages=[*preprocessing, indexer, updated_classifier])


def grid_search(
    pipeline: Pipeline, param_grid: Mapping[str, Sequence], seed: int = DEFAULT_SEED
) -> CrossValidator:
    """Build a grid search over the classifier's parameters, scored by area under the PR curve.

    Rows are ranked by attack probability. Ties go to the earlier parameter combination, and the
    first parameter varies slowest.
    """
    classifier = pipeline.getStages()[-1]
    builder = ParamGridBuilder()
    for name, values in param_grid.items():
        builder.addGrid(classifier.getParam(name), list(values))
    evaluator = BinaryClassificationEvaluator(
        labelCol=classifier.getLabelCol(),
        rawPredictionCol=classifier.getProbabilityCol(),
        metricName="areaUnderPR",
        numBins=0,
    )
    return CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=builder.build(),
        evaluator=evaluator,
        seed=seed,
    )


def get_pipeline(estimator: TrainingEstimator) -> Pipeline:
    """Return the underlying pipeline of a training estimator."""
    base = (
        estimator.getEstimator()
        if isinstance(estimator, SearchEstimator)
        else estimator
    )
    return base if isinstance(base, Pipeline) else Pipeline(stages=[base])


def save_estimator(
    spark: SparkSession, estimator: TrainingEstimator, path: str
) -> None:
    """Save an estimator to ``path``, overwriting any existing contents."""
    with Folder(spark, path).writing(replace=True) as staging_path:
        estimator.save(staging_path)


def load_estimator(
    spark: SparkSession, source: str | TrainingEstimator
) -> TrainingEstimator:
    """Load a saved pipeline or search from a path. An estimator instance is returned unchanged."""
    if not isinstance(source, str):
        return source
    saved_class = json.loads(spark.read.text(f"{source}/metadata").first().value)[
        "class"
    ]
    for estimator_cls in (Pipeline, CrossValidator, TrainValidationSplit):
        if saved_class.endswith(f".{estimator_cls.__name__}"):
            return estimator_cls.load(source)
    raise ValueError(
        f"{source} holds a {saved_class}, not an unfitted pipeline or search"
    )
