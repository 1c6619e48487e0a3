"""Evaluation job: measure a saved model's performance on a labelled dataset."""

import logging
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, posexplode
from pyspark.sql.types import StructType

from flowscope.flows import ATTACK
from flowscope.functions.columns import array_literal
from flowscope.functions.hashing import DEFAULT_SEED
from flowscope.models.classifier import Classifier
from flowscope.models.loading import load_model
from flowscope.operators.confusion import Confusion, alarm_rates, class_scores
from flowscope.operators.curves import Curve
from flowscope.operators.sampling import sample_rows
from flowscope.operators.verdicts import p_attack
from flowscope.sources.datasets import read_parquet
from flowscope.sources.schemas import load_schema
from flowscope.sources.scratch import materialize

log = logging.getLogger(__name__)


class Evaluation:
    """Evaluation reports for a model, over rows with a known label and valid inputs.

    All metrics come from a single scoring pass, whose counts are materialized on first use.
    """

    def __init__(self, model: Classifier, df: DataFrame):
        self.model = model
        self._rows = df
        self._is_binary = len(model.class_names) == 2
        self.scored = model.with_known_label(model.score(df))

    def importances(self) -> DataFrame | None:
        """Return the model's feature importances by name, if available."""
        return self.model.importances(self._rows)

    def predictions(self, *keep: str) -> DataFrame:
        """Return each row's ``keep`` columns, features, probabilities, prediction and label."""
        return self.scored.select(
            *keep, "features", "probability", "prediction", "label"
        )

    def preview(self, n_rows: int = 20) -> DataFrame:
        """Return a few predictions as a sanity check of the model's input."""
        return self.predictions().limit(n_rows)

    def describe(self, show: Callable[[str], None]) -> None:
        """Format the feature importances and the preview as text and pass them to ``show``."""
        if (importances_df := self.importances()) is not None:
            show(
                _format_report(
                    "Feature importances", importances_df.orderBy(desc("importance"))
                )
            )
        show(_format_report("Predictions", self.preview()))

    def confusion_matrix(self) -> DataFrame:
        """Return a matrix with one row per actual class and one column per predicted class."""
        return self._confusion.matrix(len(self.model.class_names))

    def positive_rates(self) -> DataFrame:
        """Return the true-positive and false-positive rates for each observed label."""
        rate_exprs = ("class_recall AS true_positive_rate", "false_positive_rate")
        return self._confusion.by_label().selectExpr("label", "n_rows", *rate_exprs)

    def by_class(self) -> DataFrame:
        """Return counts, precision, recall and F1 per class, including classes with no rows."""
        class_names = array_literal(self.model.class_names, "string")
        classes_df = self._rows.sparkSession.range(1).select(
            posexplode(class_names).alias("class_no", "class_name")
        )
        counts_df = classes_df.join(
            self._confusion.class_counts(), "class_no", "left"
        ).fillna(0)
        return counts_df.select("*", *class_scores()).withColumnRenamed(
            "f_measure", "f1"
        )

    def metrics(self) -> DataFrame:
        """Return one row of confusion counts, accuracy, weighted F1 and class 0's TPR and FPR.

        ``tn``, ``fp``, ``fn`` and ``tp`` are one-vs-rest counts with the benign class as negative.
        ``n_00`` to ``n_11`` are the equivalent for class 0, indexed by actual then predicted class.

        For a binary model, the row also has ROC and precision-recall AUC, ranked once by the raw
        score of class 1 and once by its probability. For a single tree these differ substantially,
        because a large benign leaf can contain more attacks than a small pure one.
        """
        metric_dfs = [
            self._confusion.outcomes(self.model.benign_class),
            self._confusion.outcomes(0).toDF("n_00", "n_01", "n_10", "n_11"),
            self._confusion.summary().selectExpr(
                "accuracy", "weighted_f_measure AS weighted_f1"
            ),
        ]
        if self._is_binary:
            metric_dfs.append(self._areas())
        # The DataFrames have disjoint columns and at most one row each.
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
        )
        return union_df.agg(
            *(F.max(name).alias(name) for name in union_df.columns)
        ).selectExpr(
            "*",
            "try_divide(n_00, n_00 + n_01) AS tpr_class0",
            "try_divide(n_10, n_10 + n_11) AS fpr_class0",
        )

    @cached_property
    def _counts(self) -> DataFrame:
        score_cols = [
            get("raw_scores", ATTACK).alias("raw"),
            p_attack().alias("probability"),
        ]
        group_cols = ["label", "prediction", *(score_cols if self._is_binary else [])]
        return materialize(self.scored.groupBy(*group_cols).count())

    @property
    def _confusion(self) -> Confusion:
        return Confusion.of(self._counts, weight="count")

    def _areas(self) -> DataFrame:
        score_cols = ("raw", "probability")
        scores_df = self._counts.unpivot(
            ["label", "count"], score_cols, "ranking", "score"
        )
        auc_df = Curve.exact(scores_df, ["ranking"], weight="count").areas()
        return auc_df.selectExpr(
            *(
                f"max(area_under_{curve}) FILTER (WHERE ranking = '{score_col}') AS {curve}_{score_col}"
                for score_col in score_cols
                for curve in ("roc", "pr")
            )
        )


def evaluate(
    spark: SparkSession,
    model: str | Classifier,
    dataset: str,
    *,
    schema: str | StructType | None = None,
    test_ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
    show: Callable[[str], None] | None = log.info,
) -> Evaluation:
    """Evaluate a saved model on a Parquet dataset, or on a seeded ``test_ratio`` sample of it.

    The feature importances and a preview of the predictions are passed to ``show`` immediately.
    """
    df = sample_rows(
        read_parquet(spark, dataset, load_schema(spark, schema)), test_ratio, seed
    )
    evaluation = Evaluation(load_model(spark, model), df)
    if show is not None:
        evaluation.describe(show)
    return evaluation


def evaluate_by_group(model: Classifier, df: DataFrame, group_col: str) -> DataFrame:
    """Compute a binary model's confusion counts, alarm rates and ROC AUC per group.

    Null is treated as its own group. Probabilities are rounded to 9 decimals before ranking, so
    the order in which a forest sums its votes cannot break a tie.
    """
    scored_df = model.with_known_label(model.score(df))
    counts_df = materialize(
        scored_df.groupBy(
            group_col, "label", "prediction", p_attack().alias("score")
        ).count()
    )
    confusion = Confusion.of(counts_df, [group_col], weight="count")
    outcomes_df = confusion.outcomes(model.benign_class).alias("outcomes")
    scores_df = counts_df.withColumn("score", F.round("score", 9))
    auc_df = Curve.exact(scores_df, [group_col], weight="count").areas().alias("areas")
    join_condition = col(f"outcomes.{group_col}").eqNullSafe(col(f"areas.{group_col}"))
    return outcomes_df.join(auc_df, join_condition).select(
        "outcomes.*", *alarm_rates(), "area_under_roc"
    )


def _format_report(title: str, df: DataFrame) -> str:
    lines = (" | ".join(map(str, row)) for row in [df.columns, *df.collect()])
    return "\n".join([title, *lines])
