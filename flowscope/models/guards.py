"""Validation stages inserted before each pipeline stage for fitting, never saved with a model."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import RFormula, StringIndexer
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from flowscope.functions.columns import all_valid, column
from flowscope.models import stages

# MLlib collects a categorical column's distinct values in one process, and trees keep a bin each.
MAX_CATEGORIES = 10_000


class ValidRowFilter(Transformer):
    """Keeps only the rows that are valid training input for a stage."""

    def __init__(self, stage: Params):
        super().__init__()
        self._stage = stage

    def _transform(self, df: DataFrame) -> DataFrame:
        is_valid = stages.valid_input_condition(self._stage, df)
        label_cols = set(stages.get_param_values(self._stage, "labelCol")) & set(
            df.columns
        )
        df = df if is_valid is None else df.filter(is_valid)
        return df.filter(all_valid(df, list(label_cols))) if label_cols else df


class StageValidator(Estimator):
    """Checks the cardinality of a stage's categorical inputs and produces a ``ValidRowFilter``."""

    def __init__(self, stage: Params):
        super().__init__()
        self._stage = stage

    def _fit(self, df: DataFrame) -> ValidRowFilter:
        for name, cardinality in count_categories(df, self._categories(df)).items():
            if cardinality > MAX_CATEGORIES:
                raise ValueError(
                    f"{name} has {cardinality} categories, but at most {MAX_CATEGORIES} can be "
                    "indexed; group the rare ones, or use a FeatureHasher"
                )
        return ValidRowFilter(self._stage)

    def _categories(self, df: DataFrame) -> list[str]:
        if isinstance(self._stage, StringIndexer):
            return stages.get_declared_inputs(self._stage, df)
        if isinstance(self._stage, RFormula):
            terms = stages.get_declared_inputs(self._stage, df)
            formula_cols = {*terms, stages.get_label_column([self._stage])}
            return [
                name
                for name, dtype in df.dtypes
                if name in formula_cols and dtype == "string"
            ]
        return []


def add_stage_validators(pipeline_stages: Sequence[Params]) -> list[Params]:
    """Return the stages with a ``StageValidator`` inserted before each one."""
    return [
        stage
        for original in pipeline_stages
        for stage in (StageValidator(original), original)
    ]


def remove_row_filters(fitted_stages: Sequence[Transformer]) -> list[Transformer]:
    """Return the fitted stages with every ``ValidRowFilter`` removed."""
    return [stage for stage in fitted_stages if not isinstance(stage, ValidRowFilter)]


def count_categories(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Count the distinct values in each of the given columns."""
    if not cols:
        return {}
    return dict(
        zip(cols, df.agg(*(count_distinct(column(name)) for name in cols)).first())
    )
