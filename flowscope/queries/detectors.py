"""Metrics for external detectors, computed from their prediction log without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from flowscope.flows import ATTACK
from flowscope.operators import verdicts
from flowscope.operators.confusion import Confusion
from flowscope.operators.curves import Curve
from flowscope.queries.tables import TableCatalog

BY_DETECTOR = ("detector",)

# Benign traffic and seven attack families.
N_CLASSES = 8


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's confusion matrix, with one column per predicted class."""
    return _confusion(spark, data_dir).matrix(N_CLASSES)


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's square confusion matrix over its labels, one row per cell."""
    return _confusion(spark, data_dir).square()


def accuracy_and_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 per detector."""
    summary = _confusion(spark, data_dir).summary()
    return summary.selectExpr(
        "detector", "n_rows", "accuracy", "weighted_f_measure AS weighted_f1"
    )


def positive_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true-positive and false-positive rates per detector and class."""
    rates = ("class_recall AS true_positive_rate", "false_positive_rate")
    return (
        _confusion(spark, data_dir)
        .by_label()
        .selectExpr("detector", "label", "n_rows", *rates)
    )


def precision_recall_by_label(
    spark: SparkSession, data_dir: str, beta: float = 1.0
) -> DataFrame:
    """Compute precision, recall and F-measure per detector and class."""
    return (
        _confusion(spark, data_dir)
        .by_label(beta)
        .drop("n_correct", "false_positive_rate")
    )


def weighted_metrics(
    spark: SparkSession, data_dir: str, beta: float = 1.0
) -> DataFrame:
    """Compute support-weighted precision, recall, FPR and F-measure per detector."""
    return _confusion(spark, data_dir).summary(beta).drop("accuracy", "n_rows")


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Hamming loss per detector."""
    return verdicts.compute_losses(
        TableCatalog(spark, data_dir).detector_log(), BY_DETECTOR
    )


def daily_detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily detection and false-alarm rates per detector, to show when to retrain."""
    detector_log = TableCatalog(spark, data_dir).detector_log()
    dated_log = detector_log.withColumn("scored_on", col("scored_at").cast("date"))
    return verdicts.compute_detection_metrics(dated_log, [*BY_DETECTOR, "scored_on"])


def detector_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each detector's probability calibration before applying a shared threshold."""
    return verdicts.compute_calibration(
        TableCatalog(spark, data_dir).detector_log(), BY_DETECTOR
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each binary detector."""
    areas = _build_probability_curve(spark, data_dir).areas()
    return areas.select("detector", "n_attacks", "n_benign", "area_under_roc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each binary detector."""
    areas = _build_probability_curve(spark, data_dir).areas()
    return areas.select("detector", "n_attacks", "n_scores", "area_under_pr")


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC and PR AUC from raw scores, on curves downsampled to about 1,000 points."""
    areas = Curve.thinned(
        _load_attack_scores(spark, data_dir, "raw_scores"), BY_DETECTOR
    ).areas()
    return areas.selectExpr(
        "detector", "n_attacks + n_benign AS n_rows", "area_under_roc", "area_under_pr"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC and PR points per binary detector, for plotting and threshold selection."""
    return _build_probability_curve(spark, data_dir).rates()


def threshold_for_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest thresholds with at most 1, 10 and 50 false alarms per 1,000 benign flows."""
    return _build_probability_curve(spark, data_dir).thresholds_within([1, 10, 50])


def _confusion(spark: SparkSession, data_dir: str) -> Confusion:
    return Confusion.of(TableCatalog(spark, data_dir).detector_log(), BY_DETECTOR)


def _build_probability_curve(spark: SparkSession, data_dir: str) -> Curve:
    return Curve.exact(_load_attack_scores(spark, data_dir, "probability"), BY_DETECTOR)


def _load_attack_scores(
    spark: SparkSession, data_dir: str, score_col: str
) -> DataFrame:
    binary_log = (
        TableCatalog(spark, data_dir).detector_log().filter(size(score_col) == 2)
    )
    return binary_log.select(
        *BY_DETECTOR, "label", get(score_col, ATTACK).alias("score")
    )
