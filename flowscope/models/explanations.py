"""Model explanations: per-alert feature contributions and dataset-level permutation importance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    get,
    pmod,
    posexplode,
    struct,
    when,
)

from flowscope.flows import FLOW_KEY
from flowscope.functions.columns import array_literal, column
from flowscope.functions.hashing import DEFAULT_SEED
from flowscope.models.classifier import Classifier
from flowscope.models.tree_scoring import tree_to_arrays
from flowscope.models.trees import TreeModel
from flowscope.operators.sampling import shuffle_rows

# Contributions that cancel out leave floating-point errors far below this threshold.
MIN_CONTRIBUTION = 1e-9


def alert_reasons(model: TreeModel, flows: DataFrame, key: str = FLOW_KEY) -> DataFrame:
    """Return each feature's signed contribution to the attack probability of each distinct alert.

    Each split on the decision path attributes the change in attack probability to its feature.
    ``contribution`` is averaged over the trees, so an alert's contributions plus the mean root
    probability sum to its ``p_attack``.
    """
    alerts_df = model.score(flows).filter(model.is_alert())
    alerts_df = alerts_df.select(
        key, "features", model.p_attack().alias("p_attack")
    ).distinct()
    contributions = posexplode(_compute_contributions(model, alerts_df)).alias(
        "feature_no", "contribution"
    )
    return (
        alerts_df.select("*", contributions)
        .filter(F.abs("contribution") > MIN_CONTRIBUTION)
        .select(
            key,
            get(array_literal(model.input_cols, "string"), "feature_no").alias(
                "feature"
            ),
            get("features", "feature_no").alias("feature_value"),
            "contribution",
            "p_attack",
        )
    )


def permutation_importances(
    model: Classifier, flows: DataFrame, key: str = FLOW_KEY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the accuracy drop on labelled flows when each input column is permuted in turn.

    The flows are put in a seeded random order, and each takes the value from the next row, wrapping
    around at the end. A single self-join on the row number and one scoring pass cover all inputs.
    """
    input_cols = model.inputs(flows)
    baseline_df = model.with_known_label(model.score(flows)).select(
        column(key).alias("key"),
        struct(*map(column, input_cols)).alias("own"),
        col("label").alias("_label"),
        col("prediction").alias("_before"),
    )
    shuffled = shuffle_rows(baseline_df, "key", seed)
    prev_row_no = pmod(col("row_no") - 2, max(shuffled.n_rows, 1)) + 1
    shifted_df = shuffled.all().select(
        prev_row_no.alias("row_no"), col("own").alias("next")
    )
    trials_df = shuffled.all().join(shifted_df, "row_no")
    trials_df = trials_df.withColumn(
        "_feature", explode(array_literal(input_cols, "string"))
    )

    def permute_column(name: str) -> Column:
        is_permuted = col("_feature") == name
        return (
            when(is_permuted, col("next")[name]).otherwise(col("own")[name]).alias(name)
        )

    trials_df = trials_df.select(
        "_feature", "_label", "_before", *map(permute_column, input_cols)
    )
    return (
        model.score(trials_df, unusable="keep")
        .groupBy(col("_feature").alias("feature"))
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(_before = _label) AS n_correct"),
            expr("count_if(prediction = _label) AS n_correct_shuffled"),
            expr("count_if(NOT prediction <=> _before) AS n_changed"),
        )
        .withColumn("accuracy_drop", expr("(n_correct - n_correct_shuffled) / n_rows"))
    )


def _compute_contributions(model: TreeModel, alerts_df: DataFrame) -> Column:
    """Compute a contribution per ``features`` entry by traversing the trees over Arrow batches."""

    def with_attack_probs(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
        *structure, votes = arrays
        return *structure, np.delete(votes, model.benign_class, 1).sum(
            axis=1
        ) / votes.sum(axis=1)

    trees = [
        with_attack_probs(*tree_to_arrays(tree, n_trees=1)) for tree in model.trees
    ]
    broadcast_trees = alerts_df.sparkSession.sparkContext.broadcast(trees)
    n_inputs = len(model.input_cols)

    @arrow_udf("array<double>")
    def contributions(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, n_inputs)
        totals = np.zeros(values.shape)
        for feature_no, threshold, children, p_attack in broadcast_trees.value:
            row_indices = np.arange(len(values))
            nodes = np.zeros(len(values), np.int32)
            while (is_internal := feature_no[nodes] >= 0).any():
                row_indices = row_indices[is_internal]
                parents = nodes[is_internal]
                goes_left = (
                    values[row_indices, feature_no[parents]] <= threshold[parents]
                )
                nodes = children[parents, np.where(goes_left, 0, 1)]
                totals[row_indices, feature_no[parents]] += (
                    p_attack[nodes] - p_attack[parents]
                )
        offsets = np.arange(len(values) + 1, dtype=np.int32) * n_inputs
        return pa.ListArray.from_arrays(
            offsets, totals.ravel() / len(broadcast_trees.value)
        )

    return contributions("features")
