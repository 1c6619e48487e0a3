"""Gini feature importances for tree models, computed from their node table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    try_divide,
    zeroifnull,
)

from flowscope.functions.columns import ratio_or_zero

# A split's decrease in row-weighted Gini impurity, from its children's class counts. Written as a
# sum of squares, it is never negative, and exactly 0 when both have the same class distribution.
_GAIN_SQL = """
    n_left * n_right / (n_left + n_right) * aggregate(
        zip_with(sides[0], sides[1], (l, r) -> pow(l / n_left - r / n_right, 2)),
        0D, (total, square) -> total + square
    )
"""


def tree_importances(models_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return one row per model and feature, with ``feature_no``, ``importance`` and ``n_splits``.

    Split gains are normalised within each tree, so all trees are weighted equally.
    A model's importances sum to 1, or are all 0 if none of its splits has a positive gain.
    """
    tree_keys = ["model_name", "tree_no"]
    children_df = nodes_df.filter(col("feature_no") >= 0).select(
        *tree_keys,
        "feature_no",
        col("node_no").alias("parent_no"),
        explode(array("left_no", "right_no")).alias("node_no"),
    )
    splits_df = (
        children_df.join(
            nodes_df.select(*tree_keys, "node_no", "class_counts"),
            [*tree_keys, "node_no"],
        )
        .groupBy(*tree_keys, "parent_no", "feature_no")
        .agg(collect_list("class_counts").alias("sides"))
        .selectExpr(
            "*",
            "aggregate(sides[0], 0D, (total, n) -> total + n) AS n_left",
            "aggregate(sides[1], 0D, (total, n) -> total + n) AS n_right",
        )
        .withColumn("gain", expr(_GAIN_SQL))
    )
    tree_gain = F.sum("gain").over(Window.partitionBy(*tree_keys))
    feature_gains_df = (
        splits_df.withColumn("share", try_divide("gain", tree_gain))
        .groupBy("model_name", "feature_no")
        .agg(F.sum("share").alias("share"), count("*").alias("n_splits"))
    )
    model_total = F.sum("share").over(Window.partitionBy("model_name"))
    return (
        models_df.select(
            "model_name", posexplode("input_cols").alias("feature_no", "feature")
        )
        .join(feature_gains_df, ["model_name", "feature_no"], "left")
        .select(
            "model_name",
            "feature",
            "feature_no",
            ratio_or_zero("share", model_total).alias("importance"),
            zeroifnull("n_splits").alias("n_splits"),
        )
    )
