"""Exact search for the split that best separates attacks from benign flows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, struct, try_divide

from flowscope.functions.columns import array_literal
from flowscope.operators.ordering import ROWS_PER_RANGE, with_running_totals
from flowscope.operators.validation import feature_array
from flowscope.sources.scratch import materialize

# Costs within this relative tolerance are tied, so rounding error never decides between splits.
COST_TOLERANCE = 1e-12


def gini_cost(n_rows: Column, n_attacks: Column) -> Column:
    """Compute ``attacks * benign / rows``, which is half the row-weighted Gini impurity."""
    return try_divide(n_attacks.cast("double") * (n_rows - n_attacks), n_rows)


def split_cost() -> Column:
    """Sum the Gini costs of the left child (running counts) and right child (the remainder)."""
    left_rows = col("running_rows")
    left_attacks = col("running_attacks")
    return gini_cost(left_rows, left_attacks) + gini_cost(
        col("total_rows") - left_rows, col("total_attacks") - left_attacks
    )


def is_min_cost(cost: Column, min_cost: Column) -> Column:
    """Check whether ``cost`` is at most ``min_cost``, within ``COST_TOLERANCE``."""
    return cost <= min_cost * (1 + COST_TOLERANCE)


def find_best_splits(
    df: DataFrame, features: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Find each feature's best threshold among its distinct values, taking the smallest on ties.

    ``df`` must have a ``label`` of 0 or 1 and finite features. Rows at or below the threshold
    (``cut``) go left. ``is_best`` marks the best feature, taking the first on ties.
    """
    value_counts_df = (
        df.select(
            posexplode(feature_array(features)).alias("feature_no", "cut"), "label"
        )
        .groupBy("feature_no", "cut")
        .agg(count("*").alias("rows"), F.sum("label").alias("attacks"))
    )
    cumulative_df = with_running_totals(
        value_counts_df,
        ["feature_no"],
        "cut",
        ["rows", "attacks"],
        rows_per_range=rows_per_range,
    )
    candidates_df = cumulative_df.filter("running_rows < total_rows").withColumn(
        "split_cost", split_cost()
    )
    candidates_df = materialize(candidates_df)
    # Only one cost per feature is collected to the driver.
    min_costs = dict(candidates_df.groupBy("feature_no").min("split_cost").collect())
    min_cost_array = array_literal(
        [min_costs.get(i) for i in range(len(features))], "double"
    )
    cost_cutoff = min(min_costs.values(), default=0.0) * (1 + COST_TOLERANCE)
    best_feature_no = min(
        (i for i, cost in min_costs.items() if cost <= cost_cutoff), default=-1
    )

    n_right = col("total_rows") - col("running_rows")
    split_struct = struct(
        "cut",
        "split_cost",
        col("running_rows").alias("n_left"),
        n_right.alias("n_right"),
        expr("running_attacks / running_rows").alias("p_left"),
        (expr("total_attacks - running_attacks") / n_right).alias("p_right"),
    )
    return (
        candidates_df.filter(
            is_min_cost(col("split_cost"), min_cost_array[col("feature_no")])
        )
        .groupBy("feature_no")
        .agg(F.min(split_struct).alias("split"))
        .select(
            array_literal(features, "string")[col("feature_no")].alias("feature"),
            "split.*",
            (col("feature_no") == best_feature_no).alias("is_best"),
        )
    )
