"""ROC and precision-recall curves, AUC and threshold selection for binary classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from flowscope.flows import ATTACK, BENIGN, filter_labelled
from flowscope.functions.columns import array_literal, group_key, sum_where
from flowscope.operators.ordering import ROWS_PER_RANGE, with_running_totals
from flowscope.operators.profiling import MAX_SKETCHES
from flowscope.sources.scratch import materialize

# 32 MB of doubles. Above this limit (thousands of groups), fall back to a shuffle join.
MAX_BROADCAST_THRESHOLDS = 4_000_000


@dataclass(frozen=True)
class Curve:
    """Per-group ROC and precision-recall curves, with one point per distinct score.

    Each point flags the rows that score at or above its ``threshold``. Besides the ``by`` columns,
    ``points`` has the counts at exactly that threshold (``attacks``, ``benign``), the cumulative
    counts (``tp``, ``fp``), the group totals (``n_attacks``, ``n_benign``) and the point's rank
    (``point_no``).
    """

    points: DataFrame
    by: Sequence[str]

    @classmethod
    def exact(
        cls,
        scores_df: DataFrame,
        by: Sequence[str] = (),
        weight: str | None = None,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> Self:
        """Compute the exact curve from rows with a ``score`` and a ``label`` of 0 or 1.

        Rows are weighted by the ``weight`` column, if given.
        """
        row_weight = lit(1) if weight is None else col(weight)
        counts_df = (
            filter_labelled(scores_df)
            .filter(col("score").isNotNull())
            .groupBy(*by, col("score").alias("threshold"))
            .agg(
                sum_where(col("label") == ATTACK, row_weight).alias("attacks"),
                sum_where(col("label") == BENIGN, row_weight).alias("benign"),
                lit(1).alias("points"),
            )
        )
        value_cols = ["attacks", "benign", "points"]
        totals_df = with_running_totals(
            counts_df,
            by,
            "threshold",
            value_cols,
            descending=True,
            rows_per_range=rows_per_range,
        )
        points_df = totals_df.select(
            *by,
            col("running_points").alias("point_no"),
            "threshold",
            "attacks",
            "benign",
            col("running_attacks").alias("tp"),
            col("running_benign").alias("fp"),
            col("total_attacks").alias("n_attacks"),
            col("total_benign").alias("n_benign"),
        )
        return cls(points_df, by)

    @classmethod
    def thinned(
        cls, scores_df: DataFrame, by: Sequence[str] = (), n_points: int = 1000
    ) -> Self:
        """Approximate the curve by binning the scores into about ``n_points`` points.

        Only that many counts per group are shuffled, regardless of score cardinality. The bin
        edges are quantiles of the attack scores: both curves depend on recall, so they stay
        accurate even when attacks are rare. The resulting thresholds are bin ranks, not scores.
        """
        n_edges = max(n_points // 2, 2)
        probabilities = array_literal(
            [i / (n_edges - 1) for i in range(n_edges)], "double"
        )
        scores_df = scores_df.select(
            *by, "label", "score", group_key(by).alias("_group")
        )
        edges_df = materialize(
            scores_df.filter(col("label") == ATTACK)
            .coalesce(MAX_SKETCHES)
            .groupBy("_group")
            .agg(percentile_approx("score", probabilities, 10 * n_edges).alias("_cuts"))
        )
        if edges_df.count() * n_edges <= MAX_BROADCAST_THRESHOLDS:
            edges_df = broadcast(edges_df)
        ranked_df = scores_df.join(edges_df, "_group", "left").withColumn(
            "_below", lit(0)
        )
        n_below, score = col("_below"), col("score")
        # Binary search for the number of bin edges below the score.
        for step in (2**power for power in reversed(range(n_edges.bit_length()))):
            exceeds_edge = get("_cuts", n_below + (step - 1)) < score
            ranked_df = ranked_df.withColumn(
                "_below", when(exceeds_edge, n_below + step).otherwise(n_below)
            )
        # Many rows may be tied at an edge, so each edge value gets its own bin.
        rank = 2 * n_below + get("_cuts", n_below).eqNullSafe(score).cast("int")
        ranked_df = ranked_df.filter(score.isNotNull()).withColumn(
            "score", rank.cast("double")
        )
        return cls.exact(ranked_df, by)

    def rates(self) -> DataFrame:
        """Return the recall, false-positive rate and precision at each point, for plotting."""
        return self.points.select(
            *self.by,
            "point_no",
            "threshold",
            "tp",
            "fp",
            try_divide("tp", "n_attacks").alias("recall"),
            try_divide("fp", "n_benign").alias("false_positive_rate"),
            expr("tp / (tp + fp)").alias("alert_precision"),
        )

    def areas(self) -> DataFrame:
        """Compute ROC and PR AUC by the trapezoidal rule; null unless a group has both labels.

        The ROC curve starts at the origin, the precision-recall curve at recall 0 with the
        precision of its first point.
        """
        tp = col("tp")
        fp = col("fp")
        attacks = col("attacks")
        benign = col("benign")
        precision = tp / (tp + fp)
        prev_precision = coalesce(
            try_divide(tp - attacks, tp + fp - attacks - benign), precision
        )
        sums_df = self.points.groupBy(*self.by).agg(
            F.sum(benign * (tp - attacks / 2)).alias("roc"),
            F.sum(attacks * (prev_precision + precision) / 2).alias("pr"),
            F.sum("attacks").alias("n_attacks"),
            F.sum("benign").alias("n_benign"),
            count("*").alias("n_scores"),
        )
        has_both_labels = expr("n_attacks > 0 AND n_benign > 0")
        return sums_df.select(
            *self.by,
            "n_attacks",
            "n_benign",
            "n_scores",
            when(has_both_labels, expr("roc / n_attacks / n_benign")).alias(
                "area_under_roc"
            ),
            when(has_both_labels, expr("pr / n_attacks")).alias("area_under_pr"),
        )

    def thresholds_within(self, budgets_per_mille: Sequence[int]) -> DataFrame:
        """Find the lowest threshold within each budget of false positives per 1,000 benign rows.

        If even the highest threshold exceeds the budget, it is null and nothing is flagged.
        """
        budget = explode(array_literal(list(budgets_per_mille), "int"))
        within_budget = expr("1000 * fp <= budget_per_mille * n_benign")
        # Counts only grow as the threshold falls, so the lowest threshold has the largest ones.
        tp, fp = (
            F.max(when(within_budget, col(name)).otherwise(0)) for name in ("tp", "fp")
        )
        return (
            self.points.withColumn("budget_per_mille", budget)
            .groupBy(*self.by, "budget_per_mille")
            .agg(
                F.min(when(within_budget, col("threshold"))).alias("threshold"),
                tp.alias("tp"),
                fp.alias("fp"),
                try_divide(tp, F.max("n_attacks")).alias("detection_rate"),
            )
        )
