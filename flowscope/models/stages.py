"""Inspect MLlib pipeline stages to determine which columns they read and write.

Both fitted and unfitted stages are supported. The last stage is assumed to be the classifier.
"""

import functools
import itertools
import operator
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import (
    FeatureHasher,
    Imputer,
    ImputerModel,
    RFormula,
    RFormulaModel,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, expr, forall, isnan
from pyspark.sql.types import StructField

from flowscope.functions.columns import array_literal, column, is_floating, usable_sql

_INPUT_PARAMS = ("inputCol", "inputCols", "featuresCol")
_OUTPUT_PARAMS = (
    "outputCol",
    "outputCols",
    "rawPredictionCol",
    "probabilityCol",
    "predictionCol",
)
_FORMULA_STAGE_TYPES = (RFormula, RFormulaModel)


def get_param_values(stage: Params, *params: str) -> list[str]:
    """Return the stage's non-empty string values for the given params as a flat list."""
    values = []
    for param in params:
        if stage.hasParam(param) and stage.isDefined(param):
            value = stage.getOrDefault(param)
            values += [value] if isinstance(value, str) else value
    return [value for value in values if value]


def find_label_indexer(
    stages: Sequence[Params],
) -> StringIndexer | StringIndexerModel | None:
    """Return the stage that encodes labels as the classifier's class indices, if any."""
    for stage in stages[:-1]:
        is_indexer = isinstance(stage, (StringIndexer, StringIndexerModel))
        if is_indexer and stage.getOutputCol() == stages[-1].getLabelCol():
            return stage
    return None


def get_label_column(stages: Sequence[Params]) -> str:
    """Return the name of the label column in the input data."""
    if indexer := find_label_indexer(stages):
        return indexer.getInputCol()
    for stage in stages:
        for formula in get_param_values(stage, "formula"):
            if target := formula.partition("~")[0].strip():
                return target
    return stages[-1].getLabelCol()


def get_fitted_class_names(stages: Sequence[Params]) -> list[str] | None:
    """Return the class names in index order, or ``None`` if no fitted stage indexes the label."""
    if indexer := find_label_indexer(stages):
        return indexer.labels
    for stage in stages:
        if isinstance(stage, RFormulaModel):
            # RFormula's internal pipeline ends in an indexer that the Python API does not expose.
            last_stage = stage._java_obj.pipelineModel().stages()[-1]
            if last_stage.getClass().getSimpleName() == StringIndexerModel.__name__:
                return list(last_stage.labels())
    return None


def get_declared_inputs(stage: Params, df: DataFrame) -> list[str]:
    """Return a stage's declared input columns for ``df``. ``SQLTransformer`` declares none."""
    if not isinstance(stage, _FORMULA_STAGE_TYPES):
        return get_param_values(stage, *_INPUT_PARAMS)
    # The Python API does not expose which columns a formula such as "label ~ ." resolves to.
    if isinstance(stage, RFormulaModel):
        formula = stage._java_obj.resolvedFormula()
    else:
        parser = df.sparkSession._jvm.org.apache.spark.ml.feature.RFormulaParser
        formula = parser.parse(stage.getFormula()).resolve(df._jdf.schema())
    return list(
        dict.fromkeys(
            name
            for term in _scala_seq_to_list(formula.terms())
            for name in _scala_seq_to_list(term)
        )
    )


def declared_outputs(stage: Params) -> list[str]:
    """Return a stage's declared output columns. ``SQLTransformer`` declares none."""
    params = (
        ["featuresCol"] if isinstance(stage, _FORMULA_STAGE_TYPES) else _OUTPUT_PARAMS
    )
    return get_param_values(stage, *params)


def valid_input_condition(stage: Params, df: DataFrame) -> Column | None:
    """Build a predicate for a stage's valid input rows, or return ``None`` if all rows are valid.

    A stage that imputes or keeps invalid values accepts every row. One that skips them rejects only
    the rows it would skip. All other stages require non-null, finite inputs and known categories.
    """
    policy = _get_handle_invalid(stage)
    conditions = []
    for i, name in enumerate(get_declared_inputs(stage, df)):
        field = _find_field(df, name)
        if policy == "keep" or field is None:
            continue
        if policy == "skip" and is_floating(field):
            conditions.append(column(name).isNotNull() & ~isnan(column(name)))
        else:
            conditions.append(expr(usable_sql(field)))
        if isinstance(stage, StringIndexerModel):
            known_categories = array_literal(list(stage.labelsArray[i]), "string")
            conditions.append(
                array_contains(known_categories, column(name).cast("string"))
            )
        if isinstance(stage, Estimator) and isinstance(field.dataType, VectorUDT):
            values = vector_to_array(column(name))
            conditions.append(forall(values, lambda value: F.abs(value) < float("inf")))
    return functools.reduce(operator.and_, conditions) if conditions else None


def get_strict_input_columns(stages: Sequence[Params], df: DataFrame) -> list[str]:
    """Return the columns passed unchanged to a stage that requires non-null, finite values."""
    raw_cols = {name.lower(): name for name in df.columns}
    strict_cols = []
    raw_cols.pop(get_label_column(stages).lower(), None)
    # A stage with no declared outputs, such as SQLTransformer, may have cleaned any column.
    for stage in itertools.takewhile(declared_outputs, stages):
        if _get_handle_invalid(stage) == "error":
            strict_cols += filter(
                None,
                (raw_cols.get(name.lower()) for name in get_declared_inputs(stage, df)),
            )
        for name in declared_outputs(stage):
            raw_cols.pop(name.lower(), None)
    return list(dict.fromkeys(strict_cols))


def get_upstream_columns(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> list[str]:
    """Return the columns of ``df`` referenced in the optimized logical plan of ``transform``."""
    spark = df.sparkSession
    empty_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), df.schema.toNullable()
    )
    referenced_cols = set()
    stack = [transform(empty_df)._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        referenced_cols.update(
            attr.name() for attr in _scala_seq_to_list(node.references().toSeq())
        )
        stack += _scala_seq_to_list(node.children())
    return [name for name in df.columns if name in referenced_cols]


def _get_handle_invalid(stage: Params) -> str:
    if isinstance(stage, (Imputer, ImputerModel, FeatureHasher)):
        return "keep"
    return "".join(get_param_values(stage, "handleInvalid")) or "error"


def _find_field(df: DataFrame, name: str) -> StructField | None:
    return next(
        (field for field in df.schema if field.name.lower() == name.lower()), None
    )


def _scala_seq_to_list(scala_sequence) -> list:
    return [scala_sequence.apply(i) for i in range(scala_sequence.size())]
