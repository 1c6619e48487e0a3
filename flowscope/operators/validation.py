"""Validation rules for the records and columns passed to a model or published to a topic."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from flowscope.functions.columns import (
    all_null,
    all_not_null,
    all_valid,
    column,
    first_matching_condition,
    quoted,
    usable_sql,
)
from flowscope.sources.schemas import get_required_fields

# How to handle a row in which a model input is null, NaN or infinite.
InvalidRowPolicy = Literal["keep", "skip", "error"]


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names because a typo could leak a label."""
    if unknown := [name for name in cols if name not in df.columns]:
        raise ValueError(
            f"Cannot drop unknown columns {unknown}; there are {df.columns}"
        )
    return df.drop(*cols) if cols else df


def filter_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep the records that have a value for every non-nullable field in the schema."""
    return df.filter(all_not_null(get_required_fields(schema)))


def handle_invalid_rows(
    df: DataFrame, is_valid: Column, unusable: InvalidRowPolicy, error_message: str
) -> DataFrame:
    """Keep, skip or fail on rows that do not satisfy ``is_valid``."""
    if unusable == "keep":
        return df
    if unusable == "skip":
        return df.filter(is_valid)
    if unusable == "error":
        return df.filter(assert_true(is_valid, lit(error_message)).isNull())
    raise ValueError(f"unusable must be 'keep', 'skip' or 'error', not {unusable!r}")


def handle_invalid_inputs(
    df: DataFrame, input_cols: Sequence[str], unusable: InvalidRowPolicy
) -> DataFrame:
    """Keep, skip or fail on the rows in which one of the inputs is null, NaN or infinite."""
    error_message = (
        f"A row has a null, NaN or infinite value in one of {list(input_cols)}"
    )
    return handle_invalid_rows(df, all_valid(df, input_cols), unusable, error_message)


def feature_array(input_cols: Sequence[str]) -> Column:
    """Build an array of doubles from the input columns, in order, replacing null with NaN."""
    values = (f"coalesce(double({quoted(name)}), double('NaN'))" for name in input_cols)
    return expr(f"array({', '.join(values)})")


def assemble_features(
    df: DataFrame, input_cols: Sequence[str], unusable: InvalidRowPolicy = "error"
) -> DataFrame:
    """Add the ``features`` array and ``is_scorable``, which is true if all inputs are finite."""
    return handle_invalid_inputs(df, input_cols, unusable).withColumns(
        {
            "features": feature_array(input_cols),
            "is_scorable": all_valid(df, input_cols),
        }
    )


def get_rejected_records(
    df: DataFrame,
    schema: StructType,
    input_cols: Sequence[str],
    is_scored: Column | None = None,
) -> DataFrame:
    """Return the records that cannot be scored, with ``reason`` and ``field_name`` columns.

    The reason is the first that applies: ``unreadable`` if all fields are null,
    ``missing_required``, or ``unusable_input``. The field is the first to fail, in schema order.
    ``is_scored`` also catches invalid derived inputs, which cannot be attributed to a single field.
    """
    required_cols = get_required_fields(schema)
    input_fields = [
        field for field in schema if field.name.lower() in map(str.lower, input_cols)
    ]
    missing_field = first_matching_condition(
        {name: column(name).isNull() for name in required_cols}
    )
    invalid_field = first_matching_condition(
        {field.name: expr(f"NOT {usable_sql(field)}") for field in input_fields}
    )
    reason = first_matching_condition(
        {
            "unreadable": all_null(schema.names),
            "missing_required": ~all_not_null(required_cols),
            "unusable_input": ~(
                all_valid(df, input_cols) if is_scored is None else is_scored
            ),
        }
    )
    field_name = when(
        col("reason") != "unreadable", coalesce(missing_field, invalid_field)
    )
    return (
        df.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("field_name", field_name)
    )
