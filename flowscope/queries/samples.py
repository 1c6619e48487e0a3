"""Seeded sampling and shuffling of the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.flows import FLOW_KEY
from flowscope.operators import sampling
from flowscope.queries.tables import TableCatalog


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set from a deterministic 80/20 train/test split of the flows."""
    sample, _ = sampling.split_by_key(
        TableCatalog(spark, data_dir).flows(), FLOW_KEY, ratio=0.2
    )
    return sample


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flow with its ``row_no`` in a seeded random order."""
    return sampling.shuffle_rows(TableCatalog(spark, data_dir).flows(), FLOW_KEY).all()


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 flows from the whole dataset, for inspection."""
    return sampling.limit_rows(TableCatalog(spark, data_dir).flows(), 20, FLOW_KEY)


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bootstrap sample with the same row count as the dataset."""
    return sampling.sample_with_replacement(
        TableCatalog(spark, data_dir).flows(), FLOW_KEY
    )
