"""Tests for tree models stored as node tables and trees trained from exact counts."""

import math
import random

import pytest

from flowscope.models import exact_tree, splits, tree_scoring
from flowscope.models.classifier import predicted_class_name
from flowscope.models.loading import load_model
from flowscope.models.tree_scoring import Node
from flowscope.models.trees import MODELS_SCHEMA, NODES_SCHEMA, TreeStore
from tests.brute_force import find_leaf
from tests.comparing import assert_same_rows, get_physical_plan

INPUTS = ["in.rate", "size"]
CLASSES = ["benign", "Scan", "dos"]
COLUMNS = "id int, size bigint, `in.rate` double, kind string"


def make_leaf(*counts):
    return Node(-1, 0.0, -1, -1, list(counts))


def make_random_tree(rng, depth, balanced=True):
    """Build a random tree with non-contiguous node IDs. An unbalanced tree is one long branch."""
    nodes = {}

    def build_subtree(levels):
        node_id = 3 * len(nodes)
        nodes[node_id] = make_leaf(*(rng.randrange(1, 4) for _ in CLASSES))
        if levels:
            left = build_subtree(levels - 1 if balanced else 0)
            right = build_subtree(levels - 1)
            counts = list(
                map(sum, zip(nodes[left].class_counts, nodes[right].class_counts))
            )
            threshold = float(rng.randrange(-5, 5) if balanced else -levels)
            nodes[node_id] = Node(rng.randrange(2), threshold, left, right, counts)
        return node_id

    build_subtree(depth)
    return nodes


@pytest.fixture
def store_of(table):
    def build_store(trees):
        nodes = [
            ("m", tree_id, node_id, *node)
            for tree_id, tree in enumerate(trees)
            for node_id, node in tree.items()
        ]
        model_row = ("m", "kind", INPUTS, CLASSES)
        return TreeStore(
            table(MODELS_SCHEMA, [model_row]), table(NODES_SCHEMA, nodes[::-1])
        )

    return build_store


@pytest.mark.parametrize(
    ("n_trees", "depth", "bushy", "in_jvm"),
    [
        (1, 0, True, True),
        (1, 5, True, True),
        (1, tree_scoring.MAX_COMPILED_DEPTH, False, True),
        (tree_scoring.MAX_COMPILED_TREES, 3, True, True),
        (1, 200, False, False),
        (tree_scoring.MAX_COMPILED_TREES + 1, 2, True, False),
        (2, 12, True, False),
    ],
)
def test_scores_match_reference_tree_traversal(
    table, store_of, n_trees, depth, bushy, in_jvm
):
    rng = random.Random(depth)
    trees = [make_random_tree(rng, depth, bushy) for _ in range(n_trees)]
    valid_rows = [
        (i, rng.randint(-6, 6), rng.randint(-12, 12) / 2, None) for i in range(99)
    ]
    invalid_rows = [
        (-1, None, 0.0, None),
        (-2, 0, math.nan, None),
        (-3, 0, -math.inf, None),
    ]
    df = table(COLUMNS, valid_rows + invalid_rows).repartition(2)

    scored_df = store_of(trees).model("m").score(df, "keep")
    assert ("Python" not in get_physical_plan(scored_df)) == in_jvm
    by_id = {row.id: row for row in scored_df.collect()}
    for row_id, size, rate, _ in valid_rows:
        leaves = [find_leaf(tree, [rate, size]).class_counts for tree in trees]
        probs = [
            sum(counts[c] / sum(counts) for counts in leaves) / n_trees
            for c in range(3)
        ]
        assert by_id[row_id].features == [rate, size]
        assert by_id[row_id].probability == pytest.approx(probs)
        assert probs[by_id[row_id].prediction] == pytest.approx(max(probs))
    for i, *_ in invalid_rows:
        assert (
            by_id[i].raw_scores is by_id[i].probability is by_id[i].prediction is None
        )


def test_single_tree_returns_counts_and_breaks_ties_by_lowest_class_index(
    table, store_of
):
    model = store_of([{0: make_leaf(1, 4, 4)}]).model("m")
    scored_df = model.score(table(COLUMNS, [(1, 0, 0.0, None), (2, None, 0.0, None)]))
    predictions_df = scored_df.select("id", "raw_scores", predicted_class_name(model))
    assert_same_rows(predictions_df.collect(), [(1, [1.0, 4.0, 4.0], "Scan")])


def test_string_labels_match_classes_case_insensitively(table, store_of):
    labels = [" scan", "DOS ", "worm", "", None]
    df = table(COLUMNS, [(i, 0, 0.0, label) for i, label in enumerate(labels)])
    labeled_df = store_of([{0: make_leaf(1, 1, 1)}]).model("m").with_known_label(df)
    assert_same_rows(labeled_df.select("id", "label").collect(), [(0, 1), (1, 2)])


def test_zero_gain_tree_adds_no_feature_importance(store_of):
    zero_gain = {
        0: Node(0, 0.0, 1, 2, [4, 8, 12]),
        1: make_leaf(1, 2, 3),
        2: make_leaf(3, 6, 9),
    }
    high_gain = {
        0: Node(1, 0.0, 1, 2, [5, 5, 0]),
        1: make_leaf(5, 0, 0),
        2: make_leaf(0, 5, 0),
    }

    def importances(trees):
        return (
            store_of(trees)
            .importances()
            .select("feature", "importance", "n_splits")
            .collect()
        )

    assert_same_rows(importances([zero_gain]), [("in.rate", 0.0, 1), ("size", 0.0, 0)])
    assert_same_rows(
        importances([zero_gain, high_gain]), [("in.rate", 0.0, 1), ("size", 1.0, 1)]
    )


def test_loads_stored_model_by_directory_and_name(spark, small_dir):
    assert load_model(spark, f"{small_dir}#family_tree").label_col == "attack"
    with pytest.raises(LookupError, match="no_such_model"):
        load_model(spark, f"{small_dir}#no_such_model")


def test_best_splits_break_ties_by_lowest_threshold_and_first_feature(
    table, many_partitions
):
    rows = [(x, x, 7, int(10 <= x < 30)) for x in range(40)]
    df = table("first int, twin int, constant int, label int", rows)
    best_df = splits.find_best_splits(
        df, ["first", "twin", "constant"], rows_per_range=7
    )
    expected = (9.0, 20 * 10 / 30, 10, 30, 0.0, 2 / 3)
    assert_same_rows(
        best_df.collect(), [("first", *expected, True), ("twin", *expected, False)]
    )


@pytest.mark.parametrize(
    ("benign", "attack", "cut"),
    [(-3.0, 1.0, 1), (0.999, 900.0, 1), (7.999, 8.0, 8), (2.0**40 - 1, 1e300, 2**40)],
)
def test_exact_tree_splits_at_smallest_separating_power_of_two(
    table, benign, attack, cut
):
    df = table("x double, label int", [(benign, 0), (attack, 1), (attack, 1)])
    assert_same_rows(
        exact_tree.grow_tree(df, ["x"]).collect(),
        [(1, "x", cut, 3, 2, 1), (2, None, None, 1, 0, 0), (3, None, None, 2, 2, 1)],
    )


def test_exact_tree_does_not_split_without_gain(table):
    df = table("x int, label int", [(0, 0), (0, 1), (9, 0), (9, 1)])
    assert_same_rows(
        exact_tree.grow_tree(df, ["x"]).collect(), [(1, None, None, 4, 2, 0)]
    )
