"""Repartitioning for compute-heavy stages.

Spark splits files by size and flows compress well, so a scan may produce too few partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    count,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from flowscope.functions.columns import quoted

# Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 8_000

# Duplicate rows are distributed in chunks of this size to avoid partition skew.
_COPIES_PER_CHUNK = 1_000


def repartition_for_parallelism(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition to use idle cores. Only for work whose result is independent of partitioning."""
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    # A shuffle is only worthwhile if it at least doubles the task count.
    return (
        rows.repartition(n_partitions)
        if n_partitions >= 2 * max(rows.rdd.getNumPartitions(), 1)
        else rows
    )


def laid_out(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition rows and sort them within partitions by a hash of their content.

    The layout is deterministic regardless of input files, core count or task retries.
    """
    columns = [quoted(name) for name in rows.columns]
    chunk_hash = xxhash64(*columns, "_left")
    remaining_counts = sequence("_copies", lit(1), lit(-_COPIES_PER_CHUNK))
    chunk = array_repeat(lit(0), least("_left", lit(_COPIES_PER_CHUNK)).cast("int"))
    return (
        rows.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .select(*columns, explode(remaining_counts).alias("_left"))
        .repartition(n_partitions, chunk_hash)
        .sortWithinPartitions(chunk_hash)
        .select(*columns, explode(chunk).alias("_copy"))
        .drop("_copy")
    )
