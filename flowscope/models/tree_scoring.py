"""Score rows with decision trees, without a join or a shuffle.

Typical models become nested ``if`` expressions that Spark compiles. Larger ones would take too
long to compile, so they are broadcast as arrays and evaluated on Arrow batches.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode

from flowscope.functions.columns import quoted
from flowscope.operators.validation import feature_array

MAX_COMPILED_NODES = 10_000
MAX_COMPILED_TREES = 64
MAX_COMPILED_DEPTH = 32


class Node(NamedTuple):
    feature_no: int
    threshold: float
    left_no: int
    right_no: int
    class_counts: Sequence[float]

    @property
    def is_leaf(self) -> bool:
        return self.feature_no < 0


@dataclass(frozen=True)
class Tree:
    """A decision tree with nodes keyed by node number. Node 0 is the root."""

    nodes: Mapping[int, Node]

    def walk(self) -> Iterator[tuple[int, Node]]:
        """Yield (heap index, node) in preorder. The root is 1; k has children 2k and 2k + 1."""
        stack = [(1, self.nodes[0])]
        while stack:
            heap_idx, node = stack.pop()
            yield heap_idx, node
            if not node.is_leaf:
                stack.append((2 * heap_idx + 1, self.nodes[node.right_no]))
                stack.append((2 * heap_idx, self.nodes[node.left_no]))

    @property
    def leaf_nos(self) -> list[int]:
        return sorted(node_no for node_no, node in self.nodes.items() if node.is_leaf)

    @property
    def depth(self) -> int:
        return max(heap_idx for heap_idx, _ in self.walk()).bit_length() - 1


def with_raw_scores(
    rows: DataFrame, inputs: Sequence[str], trees: Sequence[Tree]
) -> DataFrame:
    """Add ``raw_scores``, each row's per-class leaf votes summed over all trees."""
    is_compilable = (
        len(trees) <= MAX_COMPILED_TREES
        and sum(len(tree.nodes) for tree in trees) <= MAX_COMPILED_NODES
        and max(tree.depth for tree in trees) <= MAX_COMPILED_DEPTH
    )
    return (_score_with_sql if is_compilable else _score_with_udf)(rows, inputs, trees)


def _compute_leaf_vote(node: Node, n_trees: int) -> list[float]:
    """Return the leaf's class counts, normalized in a forest so that trees have equal weight."""
    total = 1.0 if n_trees == 1 else sum(node.class_counts)
    return [count / total for count in node.class_counts]


def _score_with_sql(
    rows: DataFrame, inputs: Sequence[str], trees: Sequence[Tree]
) -> DataFrame:
    leaves_sql = ", ".join(map(_leaf_sql, trees))
    # The higher-order function keeps this projection out of whole-stage code generation, which
    # would put all trees into one method, too large for the JIT compiler. On its own, Spark
    # compiles the projection as many small methods.
    leaves_sql = f"if(exists(array(true), always -> always), array({leaves_sql}), NULL)"
    n_classes = len(trees[0].nodes[0].class_counts)
    raw_scores = [
        F.expr(_raw_score_sql(trees, class_no)) for class_no in range(n_classes)
    ]
    input_casts = {f"_x{i}": f"double({quoted(name)})" for i, name in enumerate(inputs)}
    return (
        rows.selectExpr(
            "*", *(f"{expr} AS {alias}" for alias, expr in input_casts.items())
        )
        .withColumn("_leaves", F.expr(leaves_sql))
        # The generator stops the optimizer from inlining the trees into downstream filters.
        .withColumn("_leaves", explode(array("_leaves")))
        .withColumn("raw_scores", array(*raw_scores))
        .drop("_leaves", *input_casts)
    )


def _leaf_sql(tree: Tree) -> str:
    """Build SQL that maps the inputs ``_x0``, ``_x1``, ... to a leaf index in ``tree.leaf_nos``."""
    leaf_indices = {node_no: i for i, node_no in enumerate(tree.leaf_nos)}

    def build_subtree_sql(node_no: int) -> str:
        node = tree.nodes[node_no]
        if node.is_leaf:
            return str(leaf_indices[node_no])
        goes_left = f"_x{node.feature_no} <= {_double_sql(node.threshold)}"
        return f"if({goes_left}, {build_subtree_sql(node.left_no)}, {build_subtree_sql(node.right_no)})"

    return build_subtree_sql(0)


def _raw_score_sql(trees: Sequence[Tree], class_no: int) -> str:
    """Build SQL that sums the votes for a class, given each tree's leaf index in ``_leaves``."""
    terms = []
    for tree_no, tree in enumerate(trees):
        votes = json.dumps(
            [
                _compute_leaf_vote(tree.nodes[leaf_no], len(trees))[class_no]
                for leaf_no in tree.leaf_nos
            ]
        )
        terms.append(
            f"get(from_json('{votes}', 'array<double>'), get(_leaves, {tree_no}))"
        )
    return " + ".join(terms)


def _double_sql(value: float) -> str:
    return f"{value!r}D" if np.isfinite(value) else f"double('{value}')"


def _score_with_udf(
    rows: DataFrame, inputs: Sequence[str], trees: Sequence[Tree]
) -> DataFrame:
    tree_arrays = [tree_to_arrays(tree, len(trees)) for tree in trees]
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(tree_arrays)
    n_inputs = len(inputs)

    @arrow_udf("array<double>")
    def raw_scores(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, n_inputs)
        scores = 0.0
        for feature_no, threshold, children, votes in broadcast_trees.value:
            node_indices = np.zeros(len(values), dtype=np.int32)
            active_rows = np.flatnonzero(feature_no[node_indices] >= 0)
            while len(active_rows):
                nodes = node_indices[active_rows]
                goes_left = values[active_rows, feature_no[nodes]] <= threshold[nodes]
                node_indices[active_rows] = children[nodes, np.where(goes_left, 0, 1)]
                active_rows = active_rows[feature_no[node_indices[active_rows]] >= 0]
            scores = scores + votes[node_indices]
        offsets = np.arange(len(values) + 1, dtype=np.int32) * scores.shape[1]
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    # Wrap the UDF in a generator so that downstream filters do not re-evaluate it.
    return rows.withColumn(
        "raw_scores", explode(array(raw_scores(feature_array(inputs))))
    )


def tree_to_arrays(tree: Tree, n_trees: int) -> tuple[np.ndarray, ...]:
    """Convert a tree to dense feature, threshold, child and vote arrays, with the root at 0."""
    node_indices = {node_no: i for i, node_no in enumerate(sorted(tree.nodes))}
    nodes = [tree.nodes[node_no] for node_no in node_indices]
    children = [
        (node_indices.get(node.left_no, 0), node_indices.get(node.right_no, 0))
        for node in nodes
    ]
    return (
        np.array([node.feature_no for node in nodes], dtype=np.int32),
        np.array([node.threshold for node in nodes]),
        np.array(children, dtype=np.int32),
        np.array([_compute_leaf_vote(node, n_trees) for node in nodes]),
    )
