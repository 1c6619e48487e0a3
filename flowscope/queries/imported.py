"""Queries that apply externally trained MLlib pipelines without modification."""

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowscope.flows import FLOW_KEY
from flowscope.models.classifier import predicted_class_name
from flowscope.models.loading import load_model
from flowscope.operators.validation import assemble_features
from flowscope.plans.detect import detect
from flowscope.plans.evaluate import evaluate
from flowscope.plans.score import predict_with_labels
from flowscope.queries.scoring import SUMMARY_METRICS
from flowscope.queries.tables import TableCatalog
from flowscope.sources.scratch import new_scratch_path


def evaluate_saved_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a pipeline that fills missing values and applies its own label indexing.

    All metrics use the pipeline's class indices; ``class0_label`` is the original label of class 0.
    """
    tables = TableCatalog(spark, data_dir)
    report = evaluate(spark, tables.restore_pipeline("filling_tree"), tables.dataset)
    class0_label = lit(int(float(report.model.class_names[0]))).alias("class0_label")
    return report.metrics().select(
        class0_label, "n_00", "n_01", "n_10", "n_11", *SUMMARY_METRICS
    )


def score_imported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flows with two pipelines that preprocess their inputs and one that does not."""
    tables = TableCatalog(spark, data_dir)
    flows = tables.flows()
    assembled = assemble_features(
        flows, tables.model("attack_forest").input_cols, "skip"
    )
    vectors = assembled.select(
        FLOW_KEY, array_to_vector(col("features")).alias("features")
    )
    datasets = {
        "filling_tree": flows,
        "imputing_families": flows,
        "bare_forest": vectors,
    }

    def score_with_pipeline(name: str) -> DataFrame:
        scored = predict_with_labels(
            tables.restore_pipeline(name), datasets[name], [FLOW_KEY]
        )
        return scored.select(lit(name).alias("pipeline_name"), "*")

    return reduce(DataFrame.unionByName, map(score_with_pipeline, datasets))


def score_stream_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each CSV message's family with a pipeline that imputes nulls, and flag attacks."""
    tables = TableCatalog(spark, data_dir)
    model = load_model(spark, tables.restore_pipeline("imputing_families"))
    derived_cols = {
        "predicted_family": predicted_class_name(model),
        "is_alert": model.is_alert(),
    }
    keep_cols = [
        FLOW_KEY,
        *(column.alias(name) for name, column in derived_cols.items()),
    ]
    output = new_scratch_path(spark, "predictions")
    detect(
        spark,
        model,
        tables.broker(),
        "flows_csv",
        tables.schema(),
        output=output,
        keep=keep_cols,
    ).awaitTermination()
    score_cols = ("features", "probability", "prediction")
    predictions = spark.read.parquet(output)
    return predictions.select(
        "partition_no", "msg_offset", FLOW_KEY, *score_cols, *derived_cols
    )
