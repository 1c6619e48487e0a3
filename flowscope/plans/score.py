"""Batch scoring job: generate predictions for a stored dataset with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope.models.classifier import Classifier, predicted_class_name
from flowscope.models.loading import load_model
from flowscope.operators.validation import InvalidRowPolicy
from flowscope.sources.datasets import read_parquet, write_parquet
from flowscope.sources.filesystem import Folder
from flowscope.sources.schemas import load_schema


def predict_with_labels(
    model: str | Classifier, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each scored row's ``keep`` columns, probabilities, predicted class index and label."""
    model = load_model(df.sparkSession, model)
    predicted_label = predicted_class_name(model).alias("predicted_label")
    return model.score(df).select(*keep, "probability", "prediction", predicted_label)


def score_dataset(
    spark: SparkSession,
    model: str | Classifier,
    dataset: str,
    output: str,
    *,
    schema: str | StructType | None = None,
    keep: Sequence[str] = (),
    unusable: InvalidRowPolicy = "skip",
) -> None:
    """Write each row's ``keep`` columns and scores to a table, overwriting any existing one."""
    df = read_parquet(spark, dataset, load_schema(spark, schema))
    scored_df = load_model(spark, model).score(df, unusable)
    with Folder(spark, output).writing(replace=True) as staging_path:
        write_parquet(
            scored_df.select(*keep, "raw_scores", "probability", "prediction"),
            staging_path,
        )
