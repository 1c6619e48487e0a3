"""Convert a saved MLlib decision tree or random forest to node tables.

Node tables can be queried like any other table and score faster, because no feature vector
has to be assembled per row.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get, lit, raise_error, when, zeroifnull

from flowscope.models import stages
from flowscope.models.pipelines import PipelineClassifier
from flowscope.models.trees import MODELS_SCHEMA, TreeStore
from flowscope.sources.reports import create_report_df

_TREE_MODELS = (DecisionTreeClassificationModel, RandomForestClassificationModel)


def convert_to_tree_store(
    spark: SparkSession, model: PipelineClassifier, name: str
) -> TreeStore:
    """Return a tree store containing the model under ``name``.

    The model must have been loaded from a saved path, and must be an unweighted decision tree or
    random forest trained directly on numeric columns.
    """
    model_row = (
        name,
        model.label_col,
        _get_raw_input_columns(model),
        model.class_names,
    )
    raw_nodes_df = spark.read.parquet(
        f"{model.path}/stages/*_{model.classifier.uid}/data"
    )
    if isinstance(model.classifier, RandomForestClassificationModel):
        raw_nodes_df = raw_nodes_df.select("treeID", "nodeData.*")
    else:
        raw_nodes_df = raw_nodes_df.withColumn("treeID", lit(0))
    threshold = when(
        col("split.numCategories") < 0, get("split.leftCategoriesOrThreshold", 0)
    ).otherwise(raise_error("A split on categories has no threshold"))
    nodes_df = raw_nodes_df.select(
        lit(name).alias("model_name"),
        col("treeID").cast("bigint").alias("tree_no"),
        col("id").cast("bigint").alias("node_no"),
        col("split.featureIndex").alias("feature_no"),
        zeroifnull(threshold).alias("threshold"),
        col("leftChild").cast("bigint").alias("left_no"),
        col("rightChild").cast("bigint").alias("right_no"),
        col("impurityStats").cast("array<bigint>").alias("class_counts"),
    )
    return TreeStore(create_report_df(spark, [model_row], MODELS_SCHEMA), nodes_df)


def export_trees(spark: SparkSession, model: str, output: str, name: str) -> None:
    """Export the model at path ``model`` to a tree store, loadable as ``<output>#<name>``."""
    convert_to_tree_store(spark, PipelineClassifier.load(spark, model), name).save(
        output
    )


def _get_raw_input_columns(model: PipelineClassifier) -> list[str]:
    *preprocessing, classifier = model.pipeline.stages
    indexer = stages.find_label_indexer(model.pipeline.stages)
    assembler, *extra_stages = [
        stage for stage in preprocessing if stage is not indexer
    ] or [None]
    if (
        not isinstance(classifier, _TREE_MODELS)
        or stages.get_param_values(classifier, "weightCol")
        or not isinstance(assembler, VectorAssembler)
        or len(assembler.getInputCols()) != classifier.numFeatures
        or extra_stages
    ):
        raise ValueError(
            "Only an unweighted tree or forest over plain columns fits in node tables"
        )
    return assembler.getInputCols()
