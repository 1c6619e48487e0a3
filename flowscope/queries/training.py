"""Queries that train MLlib classifiers on the labelled dataset.

Models are saved, and query results come from the reloaded copy. Queries that use a holdout set
reserve a quarter of the flows, selected by hashing the flow ID.
"""

import functools
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, when

from flowscope.flows import FEATURES, FLOW_KEY, filter_labelled, filter_trainable
from flowscope.functions.columns import normalize_label
from flowscope.functions.hashing import DEFAULT_SEED
from flowscope.models import inspection, setups
from flowscope.models.classifier import (
    Classifier,
    predicted_class_name,
    score_with_models,
)
from flowscope.models.conversion import convert_to_tree_store, export_trees
from flowscope.models.guards import count_categories
from flowscope.models.loading import load_model
from flowscope.models.training import Fit, EmptyTrainingSetError, fit
from flowscope.models.trees import TreeStore
from flowscope.operators.confusion import Confusion, attack_f1
from flowscope.operators.validation import filter_required
from flowscope.operators.verdicts import confidence, p_attack
from flowscope.plans.detect import detect
from flowscope.plans.experiments import Holdout
from flowscope.plans.train import train, train_and_save
from flowscope.queries.tables import TableCatalog
from flowscope.sources.reports import create_report_df
from flowscope.sources.scratch import materialize, new_scratch_path
from flowscope.sources.topics import MESSAGE_KEY

Query = Callable[[SparkSession, str], DataFrame]

CATEGORICAL_COLUMNS = ("capture", "protocol", "l7_proto", "tcp_flags", "dns_query_type")
SEARCH_PARALLELISM = 3
END_OF_FIRST_WEEK = "2025-03-10 00:00:00"

_PREDICTION_SCHEMA = "flow_id bigint, label int, p_attack double, prediction int"


def _with_output_schema(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with ``schema`` when there is no data to train on."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str, **options) -> DataFrame:
            try:
                return query(spark, data_dir, **options)
            except EmptyTrainingSetError:
                return create_report_df(spark, [], schema)

        return wrapper

    return decorator


@_with_output_schema(_PREDICTION_SCHEMA)
def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on a saved decision tree estimator and score the training flows."""
    tables = TableCatalog(spark, data_dir)
    result = _train_from_saved_config(tables, setups.decision_tree())
    return _predict_flows(result.model, filter_labelled(tables.flows()))


@_with_output_schema(
    "max_depth int, impurity string, n_rows bigint, "
    "mean_area_pr double, is_best boolean, refit_f1 double"
)
def train_cross_validated(
    spark: SparkSession, data_dir: str, *, parallelism: int = SEARCH_PARALLELISM
) -> DataFrame:
    """Run a saved grid search over depth and impurity and return one row per candidate.

    The best candidate's row includes its F1 on all flows after refitting on them. Each of the
    ``parallelism`` concurrent fits holds a binned copy of its fold.
    """
    tables = TableCatalog(spark, data_dir)
    param_grid = {"maxDepth": [2, 5, 8], "impurity": ["gini", "entropy"]}
    search = setups.grid_search(setups.decision_tree(), param_grid)
    result = _train_from_saved_config(tables, search, parallelism)
    confusion_counts = Confusion.of(
        result.model.score(filter_labelled(tables.flows()))
    ).outcomes()
    (refit_f1,) = confusion_counts.select(attack_f1()).first()
    return result.search_report(spark).select(
        col("params.maxDepth").cast("int").alias("max_depth"),
        col("params.impurity").alias("impurity"),
        "n_rows",
        col("mean_metric").alias("mean_area_pr"),
        "is_best",
        when(col("is_best"), refit_f1).alias("refit_f1"),
    )


@_with_output_schema(
    "params string, n_rows bigint, mean_metric double, is_best boolean"
)
def train_custom_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on a custom MLlib estimator and return its grid search report.

    The estimator defines its own derived columns, one-hot encoding, parameter grid and metric.
    The job loads all of these from the saved estimator's directory.
    """
    derived_features_sql = """
        SELECT *, in_bytes / greatest(in_pkts, 1) AS in_pkt_size,
               out_bytes / greatest(out_pkts, 1) AS out_pkt_size
        FROM __THIS__
    """
    input_cols = [
        "in_pkt_size",
        "out_pkt_size",
        "dst_port",
        "duration_ms",
        "tcp_flags",
        "network",
    ]
    tree = DecisionTreeClassifier(maxDepth=6, seed=DEFAULT_SEED)
    stages = [
        SQLTransformer(statement=derived_features_sql),
        StringIndexer(inputCol="capture", outputCol="capture_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="capture_no", outputCol="network", handleInvalid="keep"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        tree,
    ]
    search = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(tree.minInstancesPerNode, [1, 50])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        seed=DEFAULT_SEED,
    )
    report = _train_from_saved_config(
        TableCatalog(spark, data_dir), search
    ).search_report(spark)
    return report.withColumn("params", to_json("params"))


@_with_output_schema(_PREDICTION_SCHEMA)
def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a new tree to node tables, reload it and score all flows, labelled or not."""
    flows = TableCatalog(spark, data_dir).flows()
    model_path = new_scratch_path(spark, "model")
    store_path = new_scratch_path(spark, "store")
    fit(setups.decision_tree(), flows, n_classes=2).model.save(model_path)
    export_trees(spark, model_path, store_path, "new_tree")
    return _predict_flows(load_model(spark, f"{store_path}#new_tree"), flows)


@_with_output_schema("feature string, feature_no int, n_splits int, importance double")
def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all labelled flows and return its feature importances."""
    importances = _fit_tree(TableCatalog(spark, data_dir)).importances()
    return importances.select(
        "feature", "feature_no", col("n_splits").cast("int"), "importance"
    )


@_with_output_schema(inspection.RULES_SCHEMA)
def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all labelled flows and return its decision rules, one row per node."""
    return inspection.tree_rules(_fit_tree(TableCatalog(spark, data_dir)), "tree")


@_with_output_schema("term string, coefficient double, n_rows bigint, objective double")
def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression as an interpretable baseline and return its weights."""
    flows = filter_trainable(TableCatalog(spark, data_dir).flows())
    if flows.select("label").distinct().count() < 2:
        raise EmptyTrainingSetError("With one label only, the objective has no minimum")
    model_path = new_scratch_path(spark, "model")
    result = train_and_save(
        flows, setups.logistic_regression(), model_path, n_classes=2
    )
    return inspection.logistic_terms(result.model, flows, FEATURES)


@_with_output_schema("label int, n_rows bigint, predicted_0 bigint, predicted_1 bigint")
def train_then_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree and return its confusion matrix on the holdout set."""
    holdout = Holdout(TableCatalog(spark, data_dir).flows(), setups.decision_tree())
    matrix = holdout.train_then_evaluate(
        new_scratch_path(spark, "model")
    ).confusion_matrix()
    return matrix.select("label", "n_rows", "predicted_0", "predicted_1")


@_with_output_schema(_PREDICTION_SCHEMA)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the holdout set."""
    return _predict_holdout(TableCatalog(spark, data_dir), setups.random_forest())


@_with_output_schema(_PREDICTION_SCHEMA)
def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the holdout set."""
    return _predict_holdout(TableCatalog(spark, data_dir), setups.boosted_trees())


@_with_output_schema(_PREDICTION_SCHEMA)
def train_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree with categorical network and protocol features and score the holdout set.

    ``max_bins`` covers every value of the highest-cardinality column, plus one for unseen values.
    """
    tables = TableCatalog(spark, data_dir)
    train_df = Holdout(tables.flows(), setups.decision_tree()).training
    max_bins = max(
        setups.DEFAULT_BINS,
        1 + max(count_categories(train_df, CATEGORICAL_COLUMNS).values()),
    )
    return _predict_holdout(
        tables, setups.decision_tree(categories=CATEGORICAL_COLUMNS, max_bins=max_bins)
    )


@_with_output_schema(f"{_PREDICTION_SCHEMA}, best_depth int")
def tune_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth by 4-fold cross-validation and score the holdout set with the best model."""
    search = setups.grid_search(setups.decision_tree(), {"maxDepth": [3, 6, 9]})
    holdout = Holdout(
        TableCatalog(spark, data_dir).flows(), search.setNumFolds(4).setParallelism(5)
    )
    model = holdout.train(new_scratch_path(spark, "model")).model
    best_depth = lit(model.classifier.getMaxDepth())
    return _predict_flows(model, holdout.held_out).withColumn("best_depth", best_depth)


@_with_output_schema(
    "flow_id bigint, attack_family string, predicted_family string, confidence double"
)
def train_attack_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on the string labels and predict the attack family of each holdout flow."""
    flows = (
        TableCatalog(spark, data_dir)
        .flows()
        .withColumn("attack_family", normalize_label(col("attack")))
    )
    estimator = setups.with_text_label(setups.decision_tree(), "attack_family")
    holdout = Holdout(flows, estimator, n_classes=None)
    model = holdout.train(new_scratch_path(spark, "model")).model
    return model.score(holdout.held_out).select(
        FLOW_KEY,
        "attack_family",
        predicted_class_name(model).alias("predicted_family"),
        confidence().alias("confidence"),
    )


@_with_output_schema(
    "train_capture string, test_capture string, "
    "n_train bigint, n_test bigint, n_attacks bigint, tp bigint, fp bigint"
)
def train_across_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one tree per network capture and evaluate it on every capture's holdout set."""
    return Holdout(
        TableCatalog(spark, data_dir).flows(), setups.decision_tree()
    ).across_groups("capture")


@_with_output_schema(
    "sixteenths int, n_train bigint, n_test bigint, train_f1 double, test_f1 double"
)
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test F1 for trees fitted on 1/16, 1/4 and all of the training flows."""
    return Holdout(
        TableCatalog(spark, data_dir).flows(), setups.decision_tree()
    ).learning_curve()


@_with_output_schema(f"partition_no bigint, msg_offset bigint, {_PREDICTION_SCHEMA}")
def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tree, then run the detection job to load it and score the CSV topic."""
    tables = TableCatalog(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "predictions")
    fit(setups.decision_tree(), tables.flows(), n_classes=2).model.save(model_path)
    passthrough_cols = (FLOW_KEY, "label")
    detect(
        spark,
        model_path,
        tables.broker(),
        "flows_csv",
        tables.schema(),
        output=output_path,
        keep=passthrough_cols,
    ).awaitTermination()
    return spark.read.parquet(output_path).select(
        "partition_no",
        "msg_offset",
        *passthrough_cols,
        p_attack().alias("p_attack"),
        "prediction",
    )


@_with_output_schema(
    "topic string, partition_no bigint, msg_offset bigint, "
    "label int, old_prediction int, p_attack double, prediction int"
)
def retrain_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the first week's labelled messages and score later ones with both models."""
    tables = TableCatalog(spark, data_dir)
    feed = tables.feed()
    # Materialize the messages so they are decoded only once for training and scoring.
    messages = materialize(
        filter_trainable(filter_required(feed.read(), feed.schema)).select(
            *MESSAGE_KEY, "sent_at", "label", *FEATURES
        )
    )
    is_first_week = col("sent_at") < lit(END_OF_FIRST_WEEK).cast("timestamp_ntz")
    model_path = new_scratch_path(spark, "model")
    retrained = train_and_save(
        messages.filter(is_first_week), setups.decision_tree(), model_path, n_classes=2
    )
    test_df = score_with_models(
        messages.filter(~is_first_week), {"old": tables.model()}
    )
    return retrained.model.score(test_df).select(
        *MESSAGE_KEY,
        "label",
        "old_prediction",
        p_attack().alias("p_attack"),
        "prediction",
    )


def _train_from_saved_config(
    tables: TableCatalog, estimator: setups.TrainingEstimator, parallelism: int = 1
) -> Fit:
    spark = tables.spark
    estimator_path = new_scratch_path(spark, "setup")
    setups.save_estimator(spark, estimator, estimator_path)
    return train(
        spark,
        estimator_path,
        tables.dataset,
        schema=tables.schema(),
        output=new_scratch_path(spark, "model"),
        parallelism=parallelism,
        n_classes=2,
    )


def _fit_tree(tables: TableCatalog) -> TreeStore:
    flows = tables.flows()
    model_path = new_scratch_path(tables.spark, "model")
    model = train_and_save(flows, setups.decision_tree(), model_path, n_classes=2).model
    return convert_to_tree_store(tables.spark, model, "tree")


def _predict_holdout(
    tables: TableCatalog, estimator: setups.TrainingEstimator
) -> DataFrame:
    holdout = Holdout(filter_trainable(tables.flows()), estimator)
    return _predict_flows(
        holdout.train(new_scratch_path(tables.spark, "model")).model, holdout.held_out
    )


def _predict_flows(model: Classifier, flows: DataFrame) -> DataFrame:
    return model.score(flows).select(
        FLOW_KEY, "label", p_attack().alias("p_attack"), "prediction"
    )
