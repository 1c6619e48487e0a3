"""Load a model from a saved MLlib pipeline or a tree store."""

from pyspark.sql import SparkSession

from flowscope.models.classifier import Classifier
from flowscope.models.pipelines import PipelineClassifier
from flowscope.models.trees import TreeStore


def load_model(spark: SparkSession, source: str | Classifier) -> Classifier:
    """Load an MLlib pipeline from ``<path>``, or a tree store model from ``<path>#<name>``.

    An already loaded model is returned unchanged.
    """
    if isinstance(source, Classifier):
        return source
    if "#" in source:
        store_path, model_name = source.rsplit("#", 1)
        return TreeStore.open(spark, store_path).model(model_name)
    return PipelineClassifier.load(spark, source)
