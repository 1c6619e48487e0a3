"""Report the decision rules and coefficients of fitted models for analyst review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    greatest,
    inline,
    lit,
    log1p,
    struct,
)

from flowscope.flows import ATTACK
from flowscope.models.pipelines import PipelineClassifier
from flowscope.models.trees import TreeStore
from flowscope.sources.reports import create_report_df

RULES_SCHEMA = (
    "node_no int, depth int, feature string, threshold double, "
    "n_rows bigint, n_attacks bigint, prediction int"
)


def tree_rules(store: TreeStore, name: str) -> DataFrame:
    """Return one row per node of a single binary tree.

    Node 1 is the root; node k has children 2k and 2k + 1.
    """
    model = store.model(name)
    (tree,) = model.trees
    rules = (
        (
            node_no,
            node_no.bit_length() - 1,
            None if node.is_leaf else model.input_cols[node.feature_no],
            None if node.is_leaf else node.threshold,
            sum(node.class_counts),
            node.class_counts[ATTACK],
            node.class_counts.index(max(node.class_counts)),
        )
        for node_no, node in tree.walk()
    )
    return create_report_df(store.nodes.sparkSession, rules, RULES_SCHEMA)


def logistic_terms(
    model: PipelineClassifier, df: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return the coefficients of a binary, L2-regularised logistic regression, named by ``terms``.

    Every row also includes ``n_rows`` and the ``objective`` evaluated on ``df``: the mean log loss
    plus the L2 penalty.
    """
    weights = model.classifier.coefficients.toArray()
    penalty = model.classifier.getRegParam() / 2 * float(weights @ weights)
    # The margin for the true label. This form of ln(1 + exp(-margin)) cannot overflow.
    margin = get("raw_scores", col(model.label_col).cast("int"))
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    term_weights = [
        *zip(terms, weights.tolist(), strict=True),
        ("intercept", model.classifier.intercept),
    ]
    coefficients = array(
        *(
            struct(lit(term).alias("term"), lit(w).alias("coefficient"))
            for term, w in term_weights
        )
    )
    return (
        model.score(df)
        .agg(count("*").alias("n_rows"), (avg(loss) + penalty).alias("objective"))
        .select(inline(coefficients), "n_rows", "objective")
    )
