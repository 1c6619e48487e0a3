"""Decision trees and splits computed from exact counts, so results are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.flows import FEATURES, FLOW_KEY, filter_trainable
from flowscope.models import exact_tree, splits
from flowscope.queries.tables import TableCatalog


def best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each feature that best separates attacks from benign flows."""
    return splits.find_best_splits(
        filter_trainable(TableCatalog(spark, data_dir).flows()), FEATURES
    )


def train_exact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree of maximum depth 4 with power-of-two thresholds and return its nodes."""
    return exact_tree.grow_tree(
        filter_trainable(TableCatalog(spark, data_dir).flows()), FEATURES, max_depth=4
    )


def cross_validate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact tree's two-fold cross-validation accuracy at depths 0 to 3."""
    flows = filter_trainable(TableCatalog(spark, data_dir).flows())
    return exact_tree.cross_validate_depth(flows, FEATURES, FLOW_KEY, max_depth=3)
