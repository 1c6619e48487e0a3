"""Binary decision trees that are deterministic across clusters and file layouts.

MLlib samples its candidate thresholds, so its trees vary with partitioning. Here the candidates
are fixed, ``feature < 2^k``, and splits are chosen from exact counts. Each level takes one pass
that shuffles only a histogram, whose size depends on the tree and not on the data volume.

Rows must have a ``label`` of 0 or 1 and finite features. Node 1 is the root, and node j has
children 2j (left) and 2j + 1 (right).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    posexplode,
    row_number,
)

from flowscope.functions.binning import magnitude
from flowscope.functions.hashing import DEFAULT_SEED, hash_to_long
from flowscope.models.splits import gini_cost, split_cost, is_min_cost
from flowscope.sources.reports import create_report_df
from flowscope.sources.scratch import cached


@dataclass(frozen=True)
class FittedNode:
    """A tree node's row counts and optional split. Rows with feature < 2^exponent go left."""

    n_rows: int
    n_attacks: int
    feature_no: int | None = None
    exponent: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature_no is None

    @property
    def prediction(self) -> int:
        return int(2 * self.n_attacks > self.n_rows)


FittedTree = dict[int, FittedNode]


def grow_tree(df: DataFrame, features: Sequence[str], max_depth: int = 4) -> DataFrame:
    """Fit a single unpruned tree and return one row per node."""
    with cached(_bin_features(df, features, lit(0))) as binned_df:
        tree = _grow_fold_trees(binned_df, len(features), max_depth).get(0, {})
    node_rows = (
        (
            node_no,
            None if node.is_leaf else features[node.feature_no],
            None if node.is_leaf else 2**node.exponent,
            node.n_rows,
            node.n_attacks,
            node.prediction,
        )
        for node_no, node in sorted(tree.items())
    )
    return create_report_df(
        df.sparkSession,
        node_rows,
        "node_no int, feature string, cut bigint, n_rows bigint, n_attacks bigint, prediction int",
    )


def cross_validate_depth(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the two-fold cross-validation accuracy for each depth up to ``max_depth``.

    ``is_best`` breaks ties in favour of the shallower tree. Folds are assigned by hashing ``key``,
    so duplicate flows cannot leak between training and test data. Both folds' trees are fitted in
    the same passes, and shallower trees are evaluated by truncating the deepest one.
    """
    depths = range(max_depth + 1)
    accuracies = []
    with cached(
        _bin_features(df, features, hash_to_long(key, seed, digits=8) % 2)
    ) as binned_df:
        trees = _grow_fold_trees(binned_df, len(features), max_depth)
        if len(trees) == 2:
            eval_trees = {0: trees[1], 1: trees[0]}
            is_correct_exprs = [
                _build_leaf_expr(eval_trees, depth, lambda _, node: node.prediction)
                == col("label")
                for depth in depths
            ]
            accuracy_df = binned_df.groupBy("fold").agg(
                *(avg(expr.cast("int")) for expr in is_correct_exprs)
            )
            accuracies = [
                sum(pair) / 2 for pair in zip(*accuracy_df.drop("fold").collect())
            ]
    best_depth = accuracies.index(max(accuracies)) if accuracies else None
    return create_report_df(
        df.sparkSession,
        (
            (depth, accuracy, depth == best_depth)
            for depth, accuracy in enumerate(accuracies)
        ),
        "max_depth int, mean_accuracy double, is_best boolean",
    )


def _bin_features(df: DataFrame, features: Sequence[str], fold: Column) -> DataFrame:
    """Encode each feature as a one-byte bin: the smallest exponent k with feature < 2^k."""
    bins = (magnitude(name).alias(f"bin_{i}") for i, name in enumerate(features))
    return df.select(fold.cast("int").alias("fold"), "label", *bins)


def _grow_fold_trees(
    binned_df: DataFrame, n_features: int, max_depth: int
) -> dict[int, FittedTree]:
    """Fit one tree per non-empty fold."""
    trees: dict[int, FittedTree] = {}
    for depth in range(max(max_depth, 1)):
        node_no = (
            _build_leaf_expr(trees, depth, lambda leaf_no, _: leaf_no)
            if trees
            else lit(1)
        )
        frontier_df = binned_df.withColumn("node_no", node_no).filter(
            col("node_no") >= 2**depth
        )
        has_new_splits = False
        for split in _find_best_node_splits(frontier_df, n_features).collect():
            tree = trees.setdefault(split.fold, {})
            node = tree[split.node_no] = FittedNode(
                split.total_rows, split.total_attacks
            )
            if split.improves and depth < max_depth:
                has_new_splits = True
                left = FittedNode(split.running_rows, split.running_attacks)
                right = FittedNode(
                    node.n_rows - left.n_rows, node.n_attacks - left.n_attacks
                )
                tree[split.node_no] = replace(
                    node, feature_no=split.feature_no, exponent=split.bin
                )
                tree[2 * split.node_no], tree[2 * split.node_no + 1] = left, right
        if not has_new_splits:
            break
    return trees


def _find_best_node_splits(df: DataFrame, n_features: int) -> DataFrame:
    """Return the lowest-cost split per fold and node; ``improves`` flags a drop in impurity."""
    node_window = Window.partitionBy("fold", "node_no")
    feature_window = Window.partitionBy("fold", "node_no", "feature_no")
    bins = array(*(f"bin_{i}" for i in range(n_features)))
    cost = col("cost")
    has_min_cost = is_min_cost(cost, F.min(cost).over(node_window))
    rank_window = node_window.orderBy(desc("is_cheapest"), "feature_no", "bin")
    parent_cost = gini_cost(col("total_rows"), col("total_attacks"))
    return (
        df.select(
            "fold", "node_no", "label", posexplode(bins).alias("feature_no", "bin")
        )
        .groupBy("fold", "node_no", "feature_no", "bin")
        .agg(count("*").alias("rows"), F.sum("label").alias("attacks"))
        .repartition("fold", "node_no")
        .withColumns(
            {
                "running_rows": F.sum("rows").over(feature_window.orderBy("bin")),
                "running_attacks": F.sum("attacks").over(feature_window.orderBy("bin")),
                "total_rows": F.sum("rows").over(feature_window),
                "total_attacks": F.sum("attacks").over(feature_window),
            }
        )
        # The cost is null at a feature's last bin, where the right child would be empty.
        .withColumn("cost", split_cost())
        .withColumn("is_cheapest", has_min_cost)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .withColumn("improves", ~is_min_cost(parent_cost, cost))
    )


def _build_leaf_expr(
    trees: Mapping[int, FittedTree],
    depth: int,
    value_fn: Callable[[int, FittedNode], int],
) -> Column:
    """Map each row to ``value_fn(node_no, node)`` for the node reached within ``depth`` splits."""

    def subtree_to_sql(tree: FittedTree, node_no: int) -> str:
        node = tree[node_no]
        if node.is_leaf or node_no >= 2**depth:
            return str(value_fn(node_no, node))
        left = subtree_to_sql(tree, 2 * node_no)
        right = subtree_to_sql(tree, 2 * node_no + 1)
        return f"if(bin_{node.feature_no} <= {node.exponent}, {left}, {right})"

    cases = " ".join(
        f"WHEN {fold} THEN {subtree_to_sql(tree, 1)}" for fold, tree in trees.items()
    )
    return F.expr(f"CASE fold {cases} END")
