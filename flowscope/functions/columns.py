"""Column helpers for quoting identifiers, validating values and computing ratios."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    lower,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, which can hold NaN and infinities."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def usable_sql(field: StructField) -> str:
    """Build a SQL predicate that the field is not null, NaN or infinite. It never yields null."""
    name = quoted(field.name)
    if not is_floating(field):
        return f"({name} IS NOT NULL)"
    # Spark orders NaN above infinity. Plain comparisons allow predicate pushdown to Parquet.
    return (
        f"({name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf'))"
    )


def all_valid(df: DataFrame, column_names: Sequence[str]) -> Column:
    """True where none of the named columns is null, NaN or infinite; never null."""
    schema = df.selectExpr(*map(quoted, column_names)).schema
    return _all_of(map(usable_sql, schema))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where none of the columns is null. NaN and empty strings count as non-null."""
    return _all_of(f"{quoted(name)} IS NOT NULL" for name in column_names)


def all_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the columns are null."""
    return _all_of(f"{quoted(name)} IS NULL" for name in column_names)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    matched_names = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*matched_names, lit(None).cast("string"))


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a string label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def group_key(group_columns: Sequence[str]) -> Column:
    """Combine the grouping columns into one non-null join key, so null groups match in a join."""
    return struct(*group_columns) if group_columns else lit(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, counts: Column | str) -> Column:
    """Sum ``counts`` over the rows that match the condition, returning 0 if none match."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(when(condition, counts)), lit(0))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array as one literal in the query plan, not one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _all_of(conditions: Iterable[str]) -> Column:
    return expr(" AND ".join(conditions) or "true")
