"""Batch scoring and evaluation of saved tree models on the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from flowscope.flows import ATTACK, BENIGN, FLOW_KEY, filter_labelled
from flowscope.functions.columns import normalize_label
from flowscope.models import explanations
from flowscope.models.classifier import score_with_models
from flowscope.operators import validation, verdicts
from flowscope.operators.verdicts import p_attack
from flowscope.plans.evaluate import evaluate, evaluate_by_group
from flowscope.plans.score import score_dataset
from flowscope.queries.tables import TableCatalog
from flowscope.sources.scratch import new_scratch_path

SUMMARY_METRICS = (
    "accuracy",
    "weighted_f1",
    "tpr_class0",
    "fpr_class0",
    "roc_raw",
    "pr_raw",
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each flow's feature vector for the forest and flag whether it can be scored."""
    tables = TableCatalog(spark, data_dir)
    input_cols = tables.model("attack_forest").input_cols
    assembled = validation.assemble_features(
        tables.flows(), input_cols, unusable="keep"
    )
    return assembled.select(FLOW_KEY, "label", "features", "is_scorable")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's leaf counts, probability and class per flow; null if unscorable."""
    tables = TableCatalog(spark, data_dir)
    scored = tables.model().score(tables.flows(), unusable="keep")
    return scored.select(
        FLOW_KEY,
        "label",
        get("raw_scores", BENIGN).cast("bigint").alias("raw_benign"),
        get("raw_scores", ATTACK).cast("bigint").alias("raw_attack"),
        p_attack().alias("p_attack"),
        "prediction",
    )


def score_batch_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved forest's predictions for all scorable flows to a table and read it back."""
    tables = TableCatalog(spark, data_dir)
    keep_cols = (FLOW_KEY, "label")
    output = new_scratch_path(spark, "predictions")
    score_dataset(
        spark, tables.model("attack_forest"), tables.dataset, output, keep=keep_cols
    )
    score_cols = get("raw_scores", ATTACK).alias("raw_attack"), p_attack().alias(
        "p_attack"
    )
    return spark.read.parquet(output).select(*keep_cols, *score_cols, "prediction")


def select_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, class probabilities, prediction and label of each evaluated flow."""
    tables = TableCatalog(spark, data_dir)
    return evaluate(spark, tables.model(), tables.dataset, show=None).predictions(
        FLOW_KEY
    )


def saved_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances and split counts of each saved model."""
    return TableCatalog(spark, data_dir).models().importances().drop("feature_no")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's confusion counts, accuracy, F1, class rates and AUCs in one row.

    The job also logs the feature importances and a preview of the predictions.
    """
    tables = TableCatalog(spark, data_dir)
    metrics = evaluate(spark, tables.model(), tables.dataset).metrics()
    return metrics.select(
        "tn", "fp", "fn", "tp", *SUMMARY_METRICS, "roc_probability", "pr_probability"
    )


def evaluate_model_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved tree's six summary metrics from a seeded 20% sample.

    The metrics are null if the sample is missing either class, since they would be meaningless.
    """
    tables = TableCatalog(spark, data_dir)
    report = evaluate(
        spark, tables.model(), tables.dataset, schema=tables.schema(), test_ratio=0.2
    )
    metric_exprs = (
        f"if(tn + fp > 0 AND fn + tp > 0, {name}, NULL) AS {name}"
        for name in SUMMARY_METRICS
    )
    return report.metrics().selectExpr("tn + fp + fn + tp AS n_scored", *metric_exprs)


def evaluate_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved forest on each monitored network."""
    tables = TableCatalog(spark, data_dir)
    return evaluate_by_group(tables.model("attack_forest"), tables.flows(), "capture")


def evaluate_family_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved family model's precision, recall and F1 per attack family."""
    tables = TableCatalog(spark, data_dir)
    return evaluate(spark, tables.model("family_tree"), tables.dataset).by_class()


def detection_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree's detection rate per family (false-alarm rate for benign flows)."""
    tables = TableCatalog(spark, data_dir)
    flows = tables.flows().withColumn("attack_family", normalize_label(col("attack")))
    scored = tables.model().score(flows.filter(col("attack_family").isNotNull()))
    return verdicts.compute_alert_rates(scored, ["attack_family"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the saved tree and forest before replacing one with the other."""
    tables = TableCatalog(spark, data_dir)
    models = {
        "tree": tables.model("attack_tree"),
        "forest": tables.model("attack_forest"),
    }
    return verdicts.compute_model_agreement(
        score_with_models(filter_labelled(tables.flows()), models), *models
    )


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's top 20 false positives and top 20 false negatives by confidence."""
    tables = TableCatalog(spark, data_dir)
    scored = tables.model().score(filter_labelled(tables.flows()))
    return verdicts.get_top_misclassifications(
        scored, FLOW_KEY, ["src_addr", "dst_addr", "attack"]
    )


def alerts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved tree's alerts by source address to identify hosts to investigate."""
    tables = TableCatalog(spark, data_dir)
    return verdicts.aggregate_alerts_by_source(tables.model().score(tables.flows()))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to the probability of each alert from the saved forest."""
    tables = TableCatalog(spark, data_dir)
    return explanations.alert_reasons(tables.model("attack_forest"), tables.flows())


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the saved forest's accuracy when each feature is permuted."""
    tables = TableCatalog(spark, data_dir)
    return explanations.permutation_importances(
        tables.model("attack_forest"), tables.flows()
    )
