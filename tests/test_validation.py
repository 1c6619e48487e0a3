"""Tests for model input validation, rejection reasons and field profiling."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from flowscope.operators import profiling, validation
from tests.comparing import assert_same_rows

COLUMNS = "id int, `in.rate` double, note string, size bigint"
SCHEMA = (
    StructType()
    .add("id", "integer", nullable=False)
    .add("in.rate", "double", nullable=False)
    .add("note", "string")
    .add("size", "long")
)
INPUTS = ["size", "in.rate"]


@pytest.fixture
def records(table):
    return table(
        COLUMNS,
        [
            (1, -1.5, None, 0),
            (2, math.nan, "", 5),
            (3, None, "x", None),
            (4, -math.inf, "x", None),
            (5, 2.0, "x", None),
            (None, None, None, None),
        ],
    )


def collect_ids(df):
    return [row.id for row in df.collect()]


def test_filter_required_drops_only_rows_with_null_required_fields(records):
    assert collect_ids(validation.filter_required(records, SCHEMA)) == [1, 2, 4, 5]


def test_filter_required_keeps_all_rows_for_nullable_schema(records):
    assert validation.filter_required(records, SCHEMA.toNullable()).count() == 6


def test_drop_columns_raises_on_unknown_column(records):
    assert validation.drop_columns(records, ["in.rate", "note"]).columns == [
        "id",
        "size",
    ]
    with pytest.raises(ValueError, match="lable"):
        validation.drop_columns(records, ["note", "lable"])


def test_assemble_features_keeps_skips_or_raises_on_invalid_inputs(records):
    df = validation.assemble_features(records, INPUTS, "keep").select(
        "features", "is_scorable"
    )
    assert_same_rows(
        df.take(3),
        [([0.0, -1.5], True), ([5.0, math.nan], False), ([math.nan] * 2, False)],
    )
    assert collect_ids(validation.assemble_features(records, INPUTS, "skip")) == [1]
    assert collect_ids(
        validation.assemble_features(records.limit(1), INPUTS, "error")
    ) == [1]
    with pytest.raises(SparkRuntimeException, match="null, NaN or infinite"):
        validation.assemble_features(records, INPUTS, "error").collect()
    with pytest.raises(ValueError, match="ignore"):
        validation.assemble_features(records, INPUTS, "ignore")


def test_rejected_records_report_first_reason_and_first_field_in_schema_order(records):
    rejected_df = validation.get_rejected_records(records, SCHEMA, INPUTS)
    assert_same_rows(
        rejected_df.select("id", "reason", "field_name").collect(),
        [
            (2, "unusable_input", "in.rate"),
            (3, "missing_required", "in.rate"),
            (4, "unusable_input", "in.rate"),
            (5, "unusable_input", "size"),
            (None, "unreadable", None),
        ],
    )


def test_audit_counts_rejections_caused_solely_by_each_field(records):
    assert_same_rows(
        profiling.audit_fields(records, SCHEMA, INPUTS).collect(),
        [
            ("id", True, 1, 0, 0, 1, 0),
            ("in.rate", True, 2, 1, 1, 4, 1),
            ("note", False, 2, 0, 0, 0, 0),
            ("size", False, 4, 0, 0, 4, 1),
        ],
    )


def test_quantile_boundaries_are_within_rank_error(spark):
    df = spark.range(20_000, numPartitions=7).selectExpr(
        "if(id % 10 = 0, double('nan'), pow(id * 7919 % 20011, 2)) AS spread",
        "if(id % 3 = 0, id, 0) AS mostly_zero",
        "double('inf') AS never_finite",
    )
    boundaries = profiling.compute_quantile_boundaries(df, df.columns).collect()
    assert len(boundaries) == 2 * 31
    pandas_df = df.toPandas()
    for feature, idx, n_values, boundary in boundaries:
        values = pandas_df[feature].dropna()
        assert n_values == len(values) and (values == boundary).any()
        assert (
            (values < boundary).mean() - 0.001
            <= idx / 32
            <= (values <= boundary).mean() + 0.001
        )
