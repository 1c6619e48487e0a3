"""Check metrics against MLlib's evaluators, which compute one metric per pass."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from flowscope.operators.confusion import Confusion
from flowscope.operators.curves import Curve
from flowscope.operators.verdicts import compute_losses
from tests.brute_force import compute_roc_auc


@pytest.fixture
def verdicts(table):
    """Return predictions where class 3 is never predicted and class 4 is never the true label."""
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        prediction = (
            label if label != 3 and rng.random() < 0.7 else rng.choice([0, 1, 4])
        )
        confidence = rng.choice([0.6, 1.0])
        probabilities = [
            confidence if i == prediction else (1 - confidence) / 4 for i in range(5)
        ]
        rows.append((label, prediction, probabilities))
    return table("label int, prediction int, probability array<double>", rows)


def mllib_metric(verdicts, name, **options):
    predictions_df = verdicts.select(
        "label",
        col("prediction").cast("double"),
        array_to_vector("probability").alias("probability"),
    )
    evaluator = MulticlassClassificationEvaluator(metricName=name, **options)
    return pytest.approx(evaluator.evaluate(predictions_df))


@pytest.mark.parametrize("beta", [1.0, 2.0])
def test_weighted_metrics(verdicts, beta):
    summary = Confusion.of(verdicts).summary(beta).first()
    assert summary.accuracy == mllib_metric(verdicts, "accuracy")
    assert summary.weighted_precision == mllib_metric(verdicts, "weightedPrecision")
    assert summary.weighted_recall == mllib_metric(verdicts, "weightedTruePositiveRate")
    assert summary.weighted_fpr == mllib_metric(verdicts, "weightedFalsePositiveRate")
    assert summary.weighted_f_measure == mllib_metric(
        verdicts, "weightedFMeasure", beta=beta
    )


@pytest.mark.parametrize("label", [0, 3])
def test_metrics_by_label(verdicts, label):
    row = (
        Confusion.of(verdicts).by_label(beta=0.5).filter(col("label") == label).first()
    )
    options = {"metricLabel": float(label)}
    assert row.class_precision == mllib_metric(verdicts, "precisionByLabel", **options)
    assert row.class_recall == mllib_metric(
        verdicts, "truePositiveRateByLabel", **options
    )
    assert row.false_positive_rate == mllib_metric(
        verdicts, "falsePositiveRateByLabel", **options
    )
    assert row.f_measure == mllib_metric(
        verdicts, "fMeasureByLabel", beta=0.5, **options
    )


def test_losses(verdicts):
    row = compute_losses(verdicts, by=[]).first()
    assert row.log_loss == mllib_metric(verdicts, "logLoss")
    assert row.hamming_loss == mllib_metric(verdicts, "hammingLoss")


@pytest.mark.parametrize("decimals", [1, 12])
def test_exact_auc_with_many_range_partitions_and_tied_scores(
    table, many_partitions, decimals
):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    pairs = [(label, round(rng.gauss(label, 1), decimals)) for label in labels]
    scores_df = table("label int, score double", pairs).withColumn(
        "grp", lit(None).cast("string")
    )

    areas = Curve.exact(scores_df, ["grp"], rows_per_range=10).areas().first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderPR", numBins=0
    )
    assert areas.area_under_roc == pytest.approx(compute_roc_auc(pairs))
    assert areas.area_under_pr == pytest.approx(evaluator.evaluate(scores_df))
    for ungrouped in (
        Curve.exact(scores_df, rows_per_range=10),
        Curve.thinned(scores_df),
    ):
        assert ungrouped.areas().first().area_under_roc == pytest.approx(
            compute_roc_auc(pairs)
        )


def test_downsampled_auc_approximates_exact_with_class_imbalance_and_ties(spark):
    scores_df = (
        spark.range(240_000, numPartitions=6)
        .selectExpr(
            "element_at(array('even', 'rare', 'tied', NULL), int(id % 4) + 1) AS grp"
        )
        .selectExpr(
            "*",
            "int(rand(1) < if(grp = 'rare', 0.003, if(isnull(grp), 0, 0.4))) AS label",
        )
        .selectExpr(
            "*",
            "if(grp = 'tied' AND rand(2) < 0.5, 0.7, randn(3) + 2 * label) AS score",
        )
    )
    exact = {row.grp: row for row in Curve.exact(scores_df, ["grp"]).areas().collect()}
    downsampled = Curve.thinned(scores_df, ["grp"]).areas().collect()
    assert len(downsampled) == 4
    for row in downsampled:
        assert row.n_scores <= 1001
        assert (row.n_attacks, row.n_benign) == (
            exact[row.grp].n_attacks,
            exact[row.grp].n_benign,
        )
        assert row.area_under_roc == pytest.approx(
            exact[row.grp].area_under_roc, abs=0.002
        )
        assert row.area_under_pr == pytest.approx(
            exact[row.grp].area_under_pr, abs=0.002
        )
