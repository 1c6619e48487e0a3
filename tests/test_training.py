"""Tests for the training and evaluation jobs with user-defined estimators and schemas."""

import math
import random
from unittest import mock

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import (
    Binarizer,
    Imputer,
    RFormula,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit

from flowscope.models import guards, setups, training
from flowscope.models.classifier import SCORE_COLUMNS
from flowscope.models.conversion import convert_to_tree_store, export_trees
from flowscope.models.loading import load_model
from flowscope.models.training import EmptyTrainingSetError, fit
from flowscope.plans.evaluate import Evaluation, evaluate
from flowscope.plans.train import train
from flowscope.queries.training import train_custom_setup
from flowscope.streaming import sinks
from tests.comparing import assert_same_rows, get_physical_plan

COLUMNS = "id int, size int, rate double, site string, verdict int, family string"
N_CLEAN = 300


@pytest.fixture
def rows(table):
    """Build rows labelled as attacks if size and rate exceed 3, plus five with invalid features or labels."""
    rng = random.Random(2)
    records = []
    for i in range(N_CLEAN):
        size, rate = rng.randrange(10), float(rng.randrange(10))
        label = int(size > 3 and rate > 3)
        family = ("dos" if size > 6 else "scan") if label else "benign"
        records.append((i, size, rate, f"site{i % 50}", label, family))
    invalid_features = [(None, 1.0), (1, math.nan), (1, math.inf)]
    records += [(-1, size, rate, None, 0, "benign") for size, rate in invalid_features]
    records += [(-2, 1, 1.0, None, label, None) for label in (None, -1)]
    return table(COLUMNS, records)


@pytest.fixture
def dataset(rows, tmp_path):
    rows.coalesce(1).write.parquet(str(tmp_path / "dataset"))
    return str(tmp_path / "dataset")


@pytest.fixture
def saved(spark, tmp_path):
    def save(estimator):
        setups.save_estimator(spark, estimator, str(tmp_path / "setup"))
        return str(tmp_path / "setup")

    return save


def make_tree_config(**options):
    tree = DecisionTreeClassifier(labelCol="verdict", **options)
    return setups.build_pipeline(tree, ["rate", "size"])


def test_saved_model_uses_mllib_format_and_keeps_custom_columns(
    spark, dataset, saved, tmp_path
):
    model_path = str(tmp_path / "model")
    train(spark, saved(make_tree_config(maxDepth=0)), dataset, output=model_path)
    estimator_path = saved(
        make_tree_config(predictionCol="guess", probabilityCol="odds")
    )
    result = train(spark, estimator_path, dataset, output=model_path)

    assert result.n_rows == N_CLEAN
    assert PipelineModel.load(model_path).stages[-1].depth == 2
    assert result.model.summary(spark.read.parquet(dataset)) == {
        "classifier": "DecisionTreeClassificationModel",
        "input_cols": ["rate", "size"],
        "label_col": "verdict",
        "prediction_col": "guess",
        "n_classes": 2,
        "depth": 2,
        "n_nodes": 5,
    }
    report = evaluate(spark, model_path, dataset)
    metrics = report.metrics().first()
    assert (metrics.tn + metrics.tp, metrics.accuracy, metrics.pr_probability) == (
        N_CLEAN,
        1,
        1,
    )
    assert [row.feature for row in report.importances().collect()] == ["rate", "size"]
    assert report.preview().count() == 20


def test_grid_search_selects_first_best_candidate_on_tie(spark, dataset, saved):
    estimator_path = saved(
        setups.grid_search(make_tree_config(), {"maxDepth": [0, 2, 4]})
    )
    result = train(spark, estimator_path, dataset, folds=3, parallelism=3)
    assert [candidate.is_best for candidate in result.candidates] == [
        False,
        True,
        False,
    ]
    assert result.model.classifier.getMaxDepth() == 2


def test_rejects_single_fold_before_reading_dataset(spark):
    with pytest.raises(ValueError, match="at least 2 folds"):
        train(
            spark,
            setups.grid_search(make_tree_config(), {"maxDepth": [1]}),
            "missing",
            folds=1,
        )


@pytest.mark.parametrize("kind", [CrossValidator, TrainValidationSplit])
def test_grid_search_can_tune_preprocessing_and_minimise_metric(
    spark, dataset, saved, kind
):
    binarizer = Binarizer(inputCol="rate", outputCol="is_fast")
    assembler = VectorAssembler(inputCols=["is_fast", "size"], outputCol="features")
    validator = kind(
        estimator=Pipeline(
            stages=[binarizer, assembler, DecisionTreeClassifier(labelCol="verdict")]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(binarizer.threshold, [8.0, 3.0])
        .build(),
        evaluator=MulticlassClassificationEvaluator(
            labelCol="verdict", metricName="hammingLoss"
        ),
        seed=1,
    )
    result = train(spark, saved(validator), dataset, parallelism=2)
    assert result.candidates[1] == ({"threshold": 3.0}, 0.0, True)
    assert result.model.pipeline.stages[0].getThreshold() == 3.0


def test_model_without_probabilities_or_importances_is_evaluated_on_raw_predictions(
    rows,
):
    stages = [
        Imputer(inputCol="size", outputCol="known_size"),
        VectorAssembler(inputCols=["known_size", "rate"], outputCol="plain"),
        StandardScaler(inputCol="plain", outputCol="scaled"),
        LinearSVC(featuresCol="scaled", labelCol="verdict", maxIter=5),
    ]
    result = fit(Pipeline(stages=stages), rows)
    assert result.n_rows == N_CLEAN + 1

    report = Evaluation(result.model, rows)
    metrics = report.metrics().first()
    scored_df = result.model.pipeline.transform(
        rows.filter("verdict >= 0 AND rate < 99")
    )
    mllib_auc = BinaryClassificationEvaluator(labelCol="verdict").evaluate(scored_df)
    assert metrics.roc_raw == pytest.approx(mllib_auc)
    assert metrics.roc_probability is None and report.importances() is None


@pytest.mark.parametrize("target", ["verdict", "family"])
def test_rformula_defines_label_and_feature_columns(rows, target):
    pipeline = Pipeline(
        stages=[RFormula(formula=f"{target} ~ size + rate"), DecisionTreeClassifier()]
    )
    result = fit(pipeline, rows)
    assert (result.n_rows, result.model.label_col) == (N_CLEAN, target)
    assert Evaluation(result.model, rows).metrics().first().accuracy == 1


def test_pipeline_stage_can_derive_label(rows):
    label_stage = SQLTransformer(
        statement="SELECT *, int(family = 'dos') AS is_dos FROM __THIS__"
    )
    tree = setups.build_pipeline(
        DecisionTreeClassifier(labelCol="is_dos"), ["rate", "size"]
    )
    model = fit(Pipeline(stages=[label_stage, *tree.getStages()]), rows).model
    assert Evaluation(model, rows).metrics().first().accuracy == 1


def test_saved_model_keeps_class_names_and_handles_unseen_labels(
    spark, table, rows, tmp_path
):
    fit(setups.with_text_label(make_tree_config(), "family"), rows).model.save(
        str(tmp_path / "model")
    )
    model = load_model(spark, str(tmp_path / "model"))
    assert (model.label_col, model.class_names) == ("family", ["benign", "dos", "scan"])
    unseen_df = table(
        COLUMNS, [(1, 9, 9.0, None, None, "worm"), (2, 5, 9.0, None, None, None)]
    )
    assert [row.prediction for row in model.score(unseen_df).collect()] == [1, 2]
    assert [row.f1 for row in Evaluation(model, rows).by_class().collect()] == [1, 1, 1]


@pytest.mark.parametrize("build", [setups.decision_tree, setups.random_forest])
def test_exported_model_scores_match_original(spark, rows, tmp_path, build):
    original = fit(
        setups.with_text_label(build(["rate", "size", "id"]), "family"), rows
    ).model
    original.save(str(tmp_path / "model"))
    export_trees(spark, str(tmp_path / "model"), str(tmp_path / "store"), "families")
    exported = load_model(spark, f"{tmp_path}/store#families")

    assert (exported.label_col, exported.class_names) == (
        original.label_col,
        original.class_names,
    )
    assert_same_rows(
        exported.importances(rows).collect(), original.importances(rows).collect()
    )
    assert_same_rows(
        exported.score(rows).select("id", *SCORE_COLUMNS).collect(),
        original.score(rows).select("id", *SCORE_COLUMNS).collect(),
    )


def test_export_rejects_model_with_preprocessing(spark, rows):
    tree = setups.decision_tree(["rate"], categories=["site"], max_bins=64)
    pipeline = setups.with_text_label(tree, "family")
    with pytest.raises(ValueError, match="plain columns"):
        convert_to_tree_store(spark, fit(pipeline, rows).model, "families")


def test_scoring_handles_high_cardinality_null_and_unseen_categories(table, rows):
    classifier = DecisionTreeClassifier(labelCol="verdict", maxBins=64)
    model = fit(
        setups.build_pipeline(classifier, ["rate", "size"], ["site", "size"]), rows
    ).model
    unseen_df = table(
        COLUMNS, [(1, 9, 9.0, "new", 1, None), (2, 77, 0.0, None, 0, None)]
    )
    assert [row.prediction for row in model.score(unseen_df).collect()] == [1, 0]


def test_invalid_rows_can_be_kept_with_null_predictions(rows):
    model = fit(
        setups.build_pipeline(LogisticRegression(labelCol="verdict"), ["rate"]), rows
    ).model
    unscored_df = model.score(rows, "keep").filter("prediction IS NULL")
    assert sorted(str(row.rate) for row in unscored_df.collect()) == ["inf", "nan"]


def test_model_trained_without_attacks_has_both_classes(rows):
    model = fit(make_tree_config(), rows.filter("verdict = 0"), n_classes=2).model
    assert model.score(rows).first().probability == [1.0, 0.0]


def test_column_resolution_is_case_insensitive(rows):
    pipeline = setups.build_pipeline(
        DecisionTreeClassifier(labelCol="verdict"), ["RATE", "SIZE"]
    )
    assert (
        fit(pipeline, rows.toDF(*map(str.upper, rows.columns)), n_classes=2).n_rows
        == N_CLEAN
    )


def test_fit_is_independent_of_input_partitioning(spark):
    train_df = spark.range(30_000, numPartitions=1).selectExpr(
        "rand(1) AS x", "rand(2) AS y", "int(rand(1) + rand(3) > 1) AS label"
    )
    pipeline = setups.random_forest(["x", "y"], n_trees=3, max_depth=3)
    models = (fit(pipeline, df).model for df in (train_df, train_df.repartition(11)))
    expected, actual = (model.score(train_df.limit(200)).collect() for model in models)
    assert expected == actual


@pytest.mark.parametrize(
    ("rows_per_partition", "setting", "argument", "expected"),
    [(28, None, None, 11), (1000, None, None, 8), (28, "3", None, 3), (28, "3", 2, 2)],
)
def test_fit_scales_partitions_with_row_count_unless_overridden(
    spark, rows, monkeypatch, request, rows_per_partition, setting, argument, expected
):
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", rows_per_partition)
    if setting:
        spark.conf.set(training.PARTITIONS_SETTING, setting)
        request.addfinalizer(lambda: spark.conf.unset(training.PARTITIONS_SETTING))
    with mock.patch.object(
        training, "laid_out", side_effect=training.laid_out
    ) as repartition_spy:
        assert fit(make_tree_config(), rows, partitions=argument).n_rows == N_CLEAN
    assert repartition_spy.call_args.args[1] == expected


def test_fit_raises_when_no_rows_are_valid(rows):
    with pytest.raises(EmptyTrainingSetError):
        fit(make_tree_config(), rows.filter("id < 0"))


@pytest.fixture
def fit_inputs():
    """Yield a callable that returns the DataFrames repartitioned for training during the test."""
    with mock.patch.object(
        training, "laid_out", side_effect=training.laid_out
    ) as repartition_spy:
        yield lambda: [call.args[0] for call in repartition_spy.call_args_list]


def test_null_handling_pipeline_fits_and_scores_same_rows_as_mllib(
    spark, rows, dataset, tmp_path
):
    fill_sql = "SELECT *, int(site IS NOT NULL) AS has_site, coalesce(size, 0) AS filled FROM __THIS__"
    tree = setups.build_pipeline(
        DecisionTreeClassifier(labelCol="verdict"), ["has_site", "filled"]
    )
    result = fit(
        Pipeline(stages=[SQLTransformer(statement=fill_sql), *tree.getStages()]), rows
    )
    assert result.n_rows == rows.filter("verdict >= 0").count()

    expected = (
        result.model.pipeline.transform(rows)
        .selectExpr("id", "int(prediction)")
        .collect()
    )
    assert_same_rows(
        result.model.score(rows).select("id", "prediction").collect(), expected
    )
    stream_df = result.model.score(
        spark.readStream.schema(rows.schema).parquet(dataset)
    )
    sinks.write_to_table(
        stream_df.select("id", "prediction"), str(tmp_path / "live")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "live")).collect(), expected)


def test_derived_feature_is_validated_after_transformation(rows):
    feature_stage = SQLTransformer(
        statement="SELECT *, try_divide(rate, size) AS speed FROM __THIS__"
    )
    tree = setups.build_pipeline(DecisionTreeClassifier(labelCol="verdict"), ["speed"])
    model = fit(Pipeline(stages=[feature_stage, *tree.getStages()]), rows).model
    n_valid = rows.filter("size > 0 AND rate < 99").count()
    assert model.score(rows).count() == n_valid
    counts = (
        model.score(rows, "keep").selectExpr("count(*)", "count(prediction)").first()
    )
    assert counts == (rows.count(), n_valid)


def test_rformula_over_all_columns_skips_invalid_rows(rows):
    pipeline = Pipeline(
        stages=[RFormula(formula="verdict ~ ."), DecisionTreeClassifier()]
    )
    result = fit(pipeline, rows.select("size", "rate", "verdict"))
    assert (result.n_rows, result.model.score(rows).count()) == (N_CLEAN, N_CLEAN + 2)


def test_accepts_preassembled_features_as_vector_or_array(rows):
    assembler = VectorAssembler(inputCols=["rate", "size"], outputCol="features")
    features_df = (
        assembler.setHandleInvalid("keep").transform(rows).select("features", "verdict")
    )
    result = fit(
        Pipeline(stages=[DecisionTreeClassifier(labelCol="verdict")]), features_df
    )
    scored_df = result.model.score(features_df)
    assert (result.n_rows, scored_df.count()) == (N_CLEAN, rows.count())
    assert_same_rows(result.model.score(scored_df).collect(), scored_df.collect())


def test_metrics_for_reindexed_labels_match_mllib(rows):
    mostly_attacks_df = rows.filter("id >= 0").selectExpr(
        "rate", "size", "1 - verdict AS label"
    )
    tree = setups.build_pipeline(DecisionTreeClassifier(labelCol="class_no"), ["rate"])
    indexer = StringIndexer(inputCol="label", outputCol="class_no")
    model = fit(Pipeline(stages=[indexer, *tree.getStages()]), mostly_attacks_df).model
    assert (model.class_names, model.benign_class) == (["1", "0"], 1)

    metrics = Evaluation(model, mostly_attacks_df).metrics().first()
    scored_df = model.pipeline.transform(mostly_attacks_df)
    metric_names = {
        "accuracy": "accuracy",
        "weighted_f1": "f1",
        "tpr_class0": "truePositiveRateByLabel",
    }
    for metric_col, mllib_metric in metric_names.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="class_no", metricName=mllib_metric
        )
        assert metrics[metric_col] == pytest.approx(evaluator.evaluate(scored_df))
    mllib_auc = BinaryClassificationEvaluator(labelCol="class_no").evaluate(scored_df)
    assert metrics.roc_raw == pytest.approx(mllib_auc)
    assert metrics.fn + metrics.tp == mostly_attacks_df.filter("label = 1").count()


def test_benign_prediction_raises_no_alert_regardless_of_class_index(rows):
    relabelled_df = rows.replace("dos", "backdoor", "family")
    model = fit(
        setups.with_text_label(make_tree_config(), "family"), relabelled_df
    ).model
    assert model.class_names == ["backdoor", "benign", "scan"]
    actual_df = model.score(relabelled_df.dropna()).select(
        "family", model.is_alert(), model.p_attack()
    )
    expected = [("backdoor", True, 1.0), ("benign", False, 0.0), ("scan", True, 1.0)]
    assert_same_rows(actual_df.distinct().collect(), expected)


def test_evaluation_job_reports_feature_importances_and_preview(spark, rows, dataset):
    outputs = []
    evaluate(spark, fit(make_tree_config(), rows).model, dataset, show=outputs.append)
    importances, preview = (text.splitlines() for text in outputs)
    assert sorted(line.split()[0] for line in importances[2:]) == ["rate", "size"]
    assert (
        preview[1] == "features | probability | prediction | label"
        and len(preview[2:]) == 20
    )


def test_grid_search_with_fifty_categories_keeps_duplicates_in_same_fold(
    rows, fit_inputs
):
    flows_df = rows.selectExpr(
        "id AS flow_id", "rate", "size", "site", "verdict AS label"
    )
    tree = setups.decision_tree(["rate", "size"], categories=["site"], max_bins=64)
    result = fit(
        setups.grid_search(tree, {"maxDepth": [0, 3]}).setNumFolds(2),
        flows_df.union(flows_df),
    )
    assert [candidate.is_best for candidate in result.candidates] == [False, True]
    (train_df,) = fit_inputs()
    assert train_df.groupBy(train_df.columns).count().filter("count % 2 = 1").isEmpty()


def test_rejects_too_many_categories_before_collecting_them(rows, monkeypatch):
    monkeypatch.setattr(guards, "MAX_CATEGORIES", 49)
    pipeline = setups.build_pipeline(
        LogisticRegression(labelCol="verdict"), ["rate"], ["site"]
    )
    with pytest.raises(ValueError, match="site has 50 categories"):
        fit(pipeline, rows)


def test_grid_search_over_full_pipeline_prunes_unused_columns(
    spark, small_dir, fit_inputs
):
    train_custom_setup(spark, small_dir)
    (train_df,) = fit_inputs()
    assert "capture" in get_physical_plan(
        train_df
    ) and "app_info" not in get_physical_plan(train_df)
