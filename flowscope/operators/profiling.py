"""Data profiling before training, and feature drift detection against later traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    lit,
    log,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from flowscope.functions.binning import magnitude
from flowscope.functions.columns import (
    array_literal,
    is_floating,
    quoted,
    sum_where,
    usable_sql,
)
from flowscope.operators.validation import feature_array

# A quantile sketch is built per partition and merged in one task per group. Coalescing the input
# to at most this many partitions bounds the cost of that merge.
MAX_SKETCHES = 8_192


def audit_fields(
    df: DataFrame, schema: StructType, input_cols: Sequence[str]
) -> DataFrame:
    """Count each field's nulls, NaNs and infinities, and the records it invalidates.

    A field invalidates a record if it is required and null, or is in the model's ``input_cols`` and
    not a finite number. ``n_blocked_alone`` counts the records where it is the only invalid field.
    """

    def is_invalid_sql(field: StructField) -> str:
        if field.name in input_cols:
            return f"NOT {usable_sql(field)}"
        return "false" if field.nullable else f"{quoted(field.name)} IS NULL"

    def field_stats_sql(idx: int, field: StructField) -> str:
        value = quoted(field.name)
        float_value = value if is_floating(field) else "0D"
        return f"""struct(
            {not field.nullable} AS is_required,
            count(*) - count({value}) AS n_null,
            count(if(isnan({float_value}), 1, NULL)) AS n_nan,
            count(if(abs({float_value}) = double('inf'), 1, NULL)) AS n_infinite,
            count(if(_blocks_{idx} = 1, 1, NULL)) AS n_blocked,
            count(if(_blocks_{idx} = 1 AND _blockers = 1, 1, NULL)) AS n_blocked_alone
        )"""

    fields = list(enumerate(schema))
    return (
        df.selectExpr(
            "*",
            *(
                f"int({is_invalid_sql(field)}) AS _blocks_{idx}"
                for idx, field in fields
            ),
        )
        .withColumn(
            "_blockers", expr(" + ".join(f"_blocks_{idx}" for idx, _ in fields))
        )
        .agg(
            array(*(expr(field_stats_sql(idx, field)) for idx, field in fields)).alias(
                "findings"
            )
        )
        .select(posexplode("findings").alias("no", "counts"))
        .select(
            get(array_literal(schema.names, "string"), "no").alias("field_name"),
            "counts.*",
        )
    )


def compute_quantile_boundaries(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate boundaries of ``n_bins`` equal-frequency bins per feature, in one pass.

    Null, NaN and infinite values are excluded. A boundary's rank error is at most
    ``relative_error`` times the number of values.
    """
    percentiles = array_literal([i / n_bins for i in range(1, n_bins)], "double")
    return (
        df.select(posexplode(feature_array(feature_cols)).alias("feature_no", "value"))
        .filter(F.abs("value") < float("inf"))
        .coalesce(MAX_SKETCHES)
        .groupBy("feature_no")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", percentiles, int(1 / relative_error)).alias(
                "cuts"
            ),
        )
        .select("*", posexplode("cuts").alias("position", "cut"))
        .select(
            array_literal(feature_cols, "string")[col("feature_no")].alias("feature"),
            (col("position") + 1).alias("cut_no"),
            "n_values",
            "cut",
        )
    )


def compute_feature_drift(
    before_df: DataFrame, after_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Measure each feature's distribution drift between two DataFrames of finite values.

    Values are counted in power-of-two bins. ``moved_share`` is the total variation distance: the
    fraction of rows that would have to change bins for the distributions to match.
    ``stability_index`` is the population stability index (PSI), smoothed by adding 0.5 to each
    observed bin; above 0.25 is commonly taken as a reason to retrain. Both metrics are null if
    either DataFrame is empty.
    """

    def bin_features(df: DataFrame, is_after: bool) -> DataFrame:
        bins = posexplode(array(*map(magnitude, feature_cols))).alias(
            "feature_no", "bin"
        )
        return df.select(bins, lit(is_after).alias("is_after"))

    def bin_fraction(count_col: str, smoothing: float = 0.0) -> Column:
        smoothed = col(count_col) + smoothing
        return try_divide(
            smoothed, F.sum(smoothed).over(Window.partitionBy("feature_no"))
        )

    p_before = bin_fraction("n_before", smoothing=0.5)
    p_after = bin_fraction("n_after", smoothing=0.5)
    return (
        bin_features(before_df, False)
        .unionByName(bin_features(after_df, True))
        .groupBy("feature_no", "bin")
        .agg(
            sum_where(~col("is_after"), lit(1)).alias("n_before"),
            sum_where(col("is_after"), lit(1)).alias("n_after"),
        )
        .withColumn(
            "moved", F.abs(bin_fraction("n_after") - bin_fraction("n_before")) / 2
        )
        .withColumn("instability", (p_after - p_before) * log(p_after / p_before))
        .groupBy("feature_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_before", "n_after", "moved", "instability")
            )
        )
        .select(
            get(array_literal(feature_cols, "string"), "feature_no").alias("feature"),
            "n_before",
            "n_after",
            col("moved").alias("moved_share"),
            when(col("moved").isNotNull(), col("instability")).alias("stability_index"),
        )
    )
