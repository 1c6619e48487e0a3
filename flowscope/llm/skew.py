"""Skew-aware joins and selections for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
)

MAX_BROADCAST_ROWS = 100_000

_MIN_HOT_ROWS = 100
_BINS_PER_DOUBLING = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Left-join to a materialized lookup table with unique keys, without shuffling hot keys.

    The lookup's ``count_col`` holds the number of rows in ``df`` for each key. A hot key has more
    than ``1 / MAX_BROADCAST_ROWS`` of the total, so there are fewer than ``MAX_BROADCAST_ROWS`` of
    them. Rows with a hot or null key use a broadcast join, and the rest use a shuffle join.
    """
    total = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    hot_keys_df = lookup_df.filter(
        col(count_col) > max(total / MAX_BROADCAST_ROWS, _MIN_HOT_ROWS)
    )
    hot_or_null_df = df.join(broadcast(hot_keys_df), join_key, "left").filter(
        isnotnull(count_col) | isnull(join_key)
    )
    remaining_df = df.filter(isnotnull(join_key)).join(
        broadcast(hot_keys_df.select(join_key)), join_key, "anti"
    )
    return hot_or_null_df.unionByName(remaining_df.join(lookup_df, join_key, "left"))


def select_most_frequent(
    counts_df: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows per group with the highest count ``n`` in a materialized table.

    The cutoff comes from a histogram of the counts, which avoids sorting the rows. Ties are kept or
    dropped together, and a row is never dropped while one with a lower count is kept.
    """
    binned_df = counts_df.withColumn("band", floor(log2("n") * _BINS_PER_DOUBLING))
    desc_window = Window.partitionBy(*by or [lit(0)]).orderBy(desc("band"))
    histogram_df = binned_df.groupBy(*by, "band").count()
    top_bins_df = histogram_df.withColumn("so_far", F.sum("count").over(desc_window))
    top_bins_df = top_bins_df.filter(col("so_far") <= limit)
    return binned_df.join(broadcast(top_bins_df), [*by, "band"], "semi").drop("band")
