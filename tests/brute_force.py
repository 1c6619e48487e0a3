"""Brute-force reference implementations for computing expected test results."""

import hashlib
import itertools


def keyed_hash(key, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def f1(predictions) -> float:
    """Compute the F1 score of class 1 from rows with a ``label`` and a ``prediction``."""
    true_positives = sum(row.label == row.prediction == 1 for row in predictions)
    return 2 * true_positives / sum(row.label + row.prediction for row in predictions)


def compute_roc_auc(scores) -> float:
    """Compute ROC AUC from ``(label, score)`` tuples by comparing every attack-benign pair."""
    attacks, benign = (
        [score for label, score in scores if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (a > b) + (a == b) / 2 for a, b in itertools.product(attacks, benign)
    )
    return concordant_pairs / len(attacks) / len(benign)


def find_leaf(nodes, features):
    """Traverse a decision tree and return the leaf for the given feature values."""
    node = nodes[0]
    while node.feature_no >= 0:
        node = nodes[
            (
                node.left_no
                if features[node.feature_no] <= node.threshold
                else node.right_no
            )
        ]
    return node
