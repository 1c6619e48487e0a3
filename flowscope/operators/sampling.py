"""Seeded sampling, splitting and shuffling.

Functions that take a ``key`` are deterministic regardless of the cluster or file layout.
"""

from pyspark.sql import DataFrame

from flowscope.functions.columns import column
from flowscope.functions.hashing import (
    DEFAULT_SEED,
    hash_to_unit_interval,
    hash_to_long,
    seeded_hash,
)
from flowscope.operators.ordering import NumberedRows

# For an ordered limit, Spark merges the top rows of all partitions in one task. These constants
# bound that task's input; larger limits fall back to a full sort.
MAX_TOP_ROWS = 1_000
_MAX_TOP_PARTITIONS = 8_192


def split_by_key(
    df: DataFrame, key: str, ratio: float = 1.0, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into about ``ratio`` of the keys and the rest. Rows sharing a key stay together."""
    _check_ratio(ratio)
    is_sampled = hash_to_unit_interval(key, seed) < ratio
    return df.filter(is_sampled), df.filter(~is_sampled)


def sample_rows(
    df: DataFrame, ratio: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability ``ratio``."""
    _check_ratio(ratio)
    return df if ratio == 1 else df.sample(float(ratio), seed)


def shuffle_rows(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> NumberedRows:
    """Assign row numbers in a seeded random order."""
    return NumberedRows(df, seeded_hash(key, seed))


def limit_rows(
    df: DataFrame, limit: int, key: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first ``limit`` rows by seeded hash of ``key``, or all rows if ``limit <= 0``.

    Without a key this is a plain limit, which also works on a stream, across micro-batches.
    """
    if limit <= 0:
        return df
    if key is None:
        return df.limit(limit)
    if limit <= MAX_TOP_ROWS:
        return (
            df.coalesce(_MAX_TOP_PARTITIONS)
            .orderBy(seeded_hash(key, seed))
            .limit(limit)
        )
    return shuffle_rows(df, key, seed).between(1, limit).drop("row_no")


def sample_with_replacement(
    df: DataFrame, key: str, draws: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows uniformly with replacement. ``draws`` defaults to the input row count.

    Rows are numbered by ``key``; each zero-based ``draw_no`` is hashed to select a row number.
    """
    if draws is not None and draws < 0:
        raise ValueError(f"The number of draws must not be negative, but is {draws}")
    numbered = NumberedRows(df, column(key))
    sampled_row_no = (
        hash_to_long("draw_no", seed, digits=15) % max(numbered.n_rows, 1) + 1
    )
    draws_df = df.sparkSession.range(numbered.n_rows if draws is None else draws).toDF(
        "draw_no"
    )
    return (
        draws_df.withColumn("row_no", sampled_row_no)
        .join(numbered.all(), "row_no")
        .drop("row_no")
    )


def _check_ratio(ratio: float) -> None:
    if not 0 <= ratio <= 1:
        raise ValueError(f"The ratio must lie between 0 and 1, but is {ratio}")
