"""The common interface for fitted models, regardless of how they were trained or stored."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    nullifzero,
    when,
)
from pyspark.sql.types import NumericType

from flowscope.flows import BENIGN
from flowscope.functions.columns import array_literal, normalize_label, column
from flowscope.operators import verdicts
from flowscope.operators.validation import InvalidRowPolicy

SCORE_COLUMNS = ("features", "raw_scores", "probability", "prediction")

# Lowercase label values that denote benign traffic.
BENIGN_NAMES = ("benign", "normal", "0", "0.0", "false")


class Classifier(ABC):
    """A fitted model that predicts ``label_col`` as an index into ``class_names``."""

    label_col: str
    class_names: list[str]

    @abstractmethod
    def inputs(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` that the scores depend on."""

    def required_inputs(self, df: DataFrame) -> list[str]:
        """Return the input columns that must be non-null and finite for a row to be scored."""
        return self.inputs(df)

    @abstractmethod
    def importances(self, df: DataFrame) -> DataFrame | None:
        """Return the ``importance`` of each ``feature`` derived from ``df``, if available."""

    @abstractmethod
    def score(self, df: DataFrame, unusable: InvalidRowPolicy = "skip") -> DataFrame:
        """Score a batch or streaming DataFrame without a shuffle.

        Adds the ``features`` array, the per-class arrays ``raw_scores`` and ``probability``, and
        the class index ``prediction``. Depending on ``unusable``, invalid rows are skipped, fail
        the job, or are kept with null scores.
        """

    @property
    def benign_class(self) -> int:
        """The index of the benign class, matched by name and defaulting to the first class."""
        names = [name.strip().lower() for name in self.class_names]
        return next(
            (names.index(name) for name in BENIGN_NAMES if name in names), BENIGN
        )

    def is_alert(self) -> Column:
        """Return a column that is true where the model predicted any attack class."""
        return verdicts.is_alert(self.benign_class)

    def p_attack(self) -> Column:
        """Return the total predicted probability of all attack classes."""
        attack_classes = (
            i for i in range(len(self.class_names)) if i != self.benign_class
        )
        return sum((get("probability", i) for i in attack_classes), lit(0.0))

    def with_known_label(self, df: DataFrame) -> DataFrame:
        """Filter to rows in one of the model's classes and add the class index as ``label``.

        Numeric labels match class names by value, and are treated as indices only if no name is
        numeric. Other labels match exactly or, failing that, ignoring case and surrounding spaces.
        """
        label = column(self.label_col)
        names = array_literal(self.class_names, "string")
        if isinstance(df.select(label).schema[0].dataType, NumericType):
            values = names.try_cast("array<double>")
            value_position = array_position(values, label.cast("double"))
            position = when(array_max(values).isNull(), label + 1).otherwise(
                value_position
            )
        else:
            normalized_names = array_literal(
                [name.strip(" ").lower() for name in self.class_names], "string"
            )
            exact_position = nullifzero(array_position(names, label.cast("string")))
            position = coalesce(
                exact_position,
                array_position(normalized_names, normalize_label(label.cast("string"))),
            )
        is_known = position.isin(*range(1, len(self.class_names) + 1))
        return df.filter(is_known).withColumn("label", (position - 1).cast("int"))


def score_with_models(
    df: DataFrame, models: Mapping[str, Classifier], unusable: InvalidRowPolicy = "keep"
) -> DataFrame:
    """Add ``<name>_prediction`` and ``<name>_probability`` for each model, in one pass."""
    for name, model in models.items():
        renames = {field: f"{name}_{field}" for field in ("prediction", "probability")}
        df = model.score(df, unusable).withColumnsRenamed(renames).drop(*SCORE_COLUMNS)
    return df


def predicted_class_name(
    model: Classifier, prediction_col: str = "prediction"
) -> Column:
    """Return the name of the predicted class."""
    return get(array_literal(model.class_names, "string"), prediction_col)
