"""Confusion matrices and the classification metrics derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from flowscope.flows import BENIGN
from flowscope.functions.columns import ratio_or_zero, sum_where


def outcome_counts(weight: Column | str, benign_label: int = BENIGN) -> list[Column]:
    """Build ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. Any non-benign class is positive."""
    is_attack = col("label") != benign_label
    is_flagged = col("prediction") != benign_label
    return [
        sum_where(~is_attack & ~is_flagged, weight).alias("tn"),
        sum_where(~is_attack & is_flagged, weight).alias("fp"),
        sum_where(is_attack & ~is_flagged, weight).alias("fn"),
        sum_where(is_attack & is_flagged, weight).alias("tp"),
    ]


def alarm_rates() -> list[Column]:
    """Compute ``detection_rate`` and ``false_alarm_rate`` from outcome counts; null if undefined."""
    return [
        expr("try_divide(tp, tp + fn)").alias("detection_rate"),
        expr("try_divide(fp, fp + tn)").alias("false_alarm_rate"),
    ]


def attack_f1() -> Column:
    """Compute the attack F1 score from outcome counts; 0 if no attack is present or predicted."""
    return ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn"))


@dataclass(frozen=True)
class Confusion:
    """Per-group confusion matrices and the metrics derived from them.

    ``cells`` has the ``by`` columns, ``label``, ``prediction`` and ``n_rows``. Computing it is
    the only pass over the data; all downstream steps work on one row per pair of classes.
    """

    cells: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        predictions_df: DataFrame,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Self:
        """Count the predictions with a non-null ``label``, weighted by ``weight`` if given."""
        n_rows = count("*") if weight is None else F.sum(weight)
        labelled_df = predictions_df.filter(col("label").isNotNull())
        return cls(
            labelled_df.groupBy(*by, "label", "prediction").agg(n_rows.alias("n_rows")),
            by,
        )

    def matrix(self, n_classes: int) -> DataFrame:
        """Pivot to one row per observed label, with a ``predicted_<class>`` column per class."""
        return self.cells.groupBy(*self.by, "label").agg(
            *(
                sum_where(col("prediction") == class_no, "n_rows").alias(
                    f"predicted_{class_no}"
                )
                for class_no in range(n_classes)
            ),
            F.sum("n_rows").alias("n_rows"),
        )

    def square(self) -> DataFrame:
        """Return the square matrix of observed labels in long format, including zero counts.

        The collected lists have only one entry per class.
        """
        prediction_counts = map_from_entries(
            collect_list(struct("prediction", "n_rows"))
        )
        classes = collect_list("actual").over(Window.partitionBy(*self.by))
        return (
            self.cells.groupBy(*self.by, col("label").alias("actual"))
            .agg(prediction_counts.alias("predictions"))
            .withColumn("classes", classes)
            .withColumn("predicted", explode("classes"))
            .withColumn(
                "n_rows", zeroifnull(try_element_at("predictions", "predicted"))
            )
            .select(*self.by, "actual", "predicted", "n_rows")
        )

    def outcomes(self, benign_label: int = BENIGN) -> DataFrame:
        """Return ``tn``, ``fp``, ``fn`` and ``tp`` for each group."""
        return self.cells.groupBy(*self.by).agg(*outcome_counts("n_rows", benign_label))

    def class_counts(self) -> DataFrame:
        """Return ``n_actual``, ``n_predicted`` and ``n_correct`` per actual or predicted class."""
        unpivot_sql = """
            inline(array(
                struct(label AS class_no, n_rows AS n_actual, 0L AS n_predicted,
                       if(label = prediction, n_rows, 0L) AS n_correct),
                struct(prediction AS class_no, 0L AS n_actual, n_rows AS n_predicted,
                       0L AS n_correct)
            ))
        """
        return (
            self.cells.select(*self.by, expr(unpivot_sql))
            .groupBy(*self.by, "class_no")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_actual", "n_predicted", "n_correct")
                )
            )
        )

    def by_label(self, beta: float = 1.0) -> DataFrame:
        """Return one-vs-rest metrics for each observed label.

        The ``false_positive_rate`` is null where no other label occurs.
        """
        n_negatives = F.sum("n_actual").over(Window.partitionBy(*self.by)) - col(
            "n_actual"
        )
        false_positives = col("n_predicted") - col("n_correct")
        return (
            self.class_counts()
            .filter(col("n_actual") > 0)
            .select(
                *self.by,
                col("class_no").alias("label"),
                col("n_actual").alias("n_rows"),
                "n_predicted",
                "n_correct",
                *class_scores(beta),
                try_divide(false_positives, n_negatives).alias("false_positive_rate"),
            )
        )

    def summary(self, beta: float = 1.0) -> DataFrame:
        """Return each group's accuracy and support-weighted averages of its per-label metrics."""

        def weighted_avg(metric: str) -> Column:
            return F.sum(col(metric) * col("n_rows")) / F.sum("n_rows")

        return (
            self.by_label(beta)
            .groupBy(*self.by)
            .agg(
                (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"),
                weighted_avg("class_precision").alias("weighted_precision"),
                weighted_avg("class_recall").alias("weighted_recall"),
                weighted_avg("false_positive_rate").alias("weighted_fpr"),
                weighted_avg("f_measure").alias("weighted_f_measure"),
                F.sum("n_rows").alias("n_rows"),
            )
        )


def class_scores(beta: float = 1.0) -> list[Column]:
    """Compute ``class_precision``, ``class_recall`` and ``f_measure`` from class counts.

    Undefined metrics are 0. The F-measure weights recall ``beta`` times as much as precision.
    """
    if beta <= 0:
        raise ValueError(f"beta must be positive, but is {beta}")
    f_measure = ratio_or_zero(
        (1 + beta**2) * col("n_correct"), beta**2 * col("n_actual") + col("n_predicted")
    )
    return [
        ratio_or_zero("n_correct", "n_predicted").alias("class_precision"),
        ratio_or_zero("n_correct", "n_actual").alias("class_recall"),
        f_measure.alias("f_measure"),
    ]
