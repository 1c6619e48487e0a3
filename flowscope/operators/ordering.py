"""Running totals and row numbers that avoid moving a whole table or group to one partition.

Both range-partition the data by sort key, process the ranges in parallel, and offset each by the
total of the preceding ranges.
"""

import bisect
import itertools
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from flowscope.functions.columns import array_literal, group_key, quoted
from flowscope.sources.scratch import read_or_materialize, materialize

ROWS_PER_RANGE = 100_000

# Cap the range count to keep the boundary list small. Beyond the cap, ranges grow instead.
_MAX_RANGES = 50_000
_SAMPLED_ROWS_PER_RANGE = 50

# monotonically_increasing_id() is the partition ID followed by this many bits of row number.
_PLACE_BITS = 33


def with_running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a cumulative ``running_<name>`` and a group ``total_<name>`` for each value column.

    ``counts_df`` must be aggregated to one row per group and value of the numeric, non-null
    ``order_col``. This removes ties, so a frequent value cannot skew its range.
    """
    counts_df = materialize(counts_df)
    boundaries = _estimate_range_boundaries(counts_df, order_col, rows_per_range)
    direction = desc if descending else asc

    def add_window_sums(
        df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(direction(sort_col))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )

    if not boundaries:
        return add_window_sums(counts_df, by, order_col)

    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range", handleInvalid="keep"
    )
    # The join keys match the window's partition keys, so the join needs no extra shuffle.
    range_key = {"_range": col("_range").cast("int"), "_group": group_key(by)}
    bucketed_df = bucketizer.transform(counts_df).withColumns(range_key)
    range_sums_df = bucketed_df.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    local_totals_df = add_window_sums(bucketed_df, list(range_key), order_col).alias(
        "local"
    )
    range_totals_df = add_window_sums(range_sums_df, ["_group"], "_range").alias(
        "ranges"
    )
    return local_totals_df.join(range_totals_df, list(range_key)).selectExpr(
        *(f"local.{name}" for name in counts_df.columns),
        *(
            f"ranges.running_{name} - ranges.{name} + local.running_{name} AS running_{name}"
            for name in value_cols
        ),
        *(f"ranges.total_{name}" for name in value_cols),
    )


def _estimate_range_boundaries(
    counts_df: DataFrame, order_col: str, rows_per_range: int
) -> list[float]:
    """Estimate boundaries for evenly sized ranges. They affect load balance, never the result."""
    n_rows = counts_df.count()
    n_ranges = min(math.ceil(n_rows / rows_per_range), _MAX_RANGES)
    if n_ranges <= 1:
        return []
    sample_df = counts_df.sample(
        min(1.0, n_ranges * _SAMPLED_ROWS_PER_RANGE / n_rows), seed=0
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sample_df.approxQuantile(
        order_col, probabilities, relativeError=0.1 / n_ranges
    )
    return sorted({boundary for boundary in boundaries if math.isfinite(boundary)})


class NumberedRows:
    """A sorted, materialized table with consecutive row numbers starting at 1.

    Materializing keeps the numbers stable across actions, even after executor loss. Tied rows get
    consecutive numbers. If ``path`` is given, the sorted table is persisted there and reused by
    later runs.
    """

    def __init__(self, df: DataFrame, sort_key: Column, path: str | None = None):
        self._columns = [quoted(name) for name in df.columns]
        # Break ties by source partition to spread a skewed sort key over several ranges.
        sorted_df = (
            df.withColumns({"_order": sort_key, "_source": spark_partition_id()})
            .orderBy("_order", "_source")
            .select(*self._columns, monotonically_increasing_id().alias("_slot"))
        )
        self._stored = (
            materialize(sorted_df)
            if path is None
            else read_or_materialize(path, sorted_df)
        )
        # Collect only one summary row per file, regardless of file size.
        self._files = sorted(
            self._stored.groupBy("_metadata.file_name")
            .agg(F.min("_slot").alias("first_slot"), count("*").alias("n_rows"))
            .collect(),
            key=lambda file: file.first_slot,
        )
        *self._rows_before_file, self.n_rows = itertools.accumulate(
            (file.n_rows for file in self._files), initial=0
        )

    def all(self) -> DataFrame:
        """Return all rows, with ``row_no`` as the first column."""
        return self._numbered(self._stored)

    def between(self, first: int, last: int) -> DataFrame:
        """Return rows ``first`` to ``last`` inclusive, reading only the matching row groups."""
        first = max(first, 1)
        last = min(last, self.n_rows)
        if first > last:
            return self.all().limit(0)
        (first_file_idx, first_slot), (last_file_idx, last_slot) = self._locate(
            first
        ), self._locate(last)
        file_names = [
            file.file_name for file in self._files[first_file_idx : last_file_idx + 1]
        ]
        pruned_df = self._stored.filter(col("_metadata.file_name").isin(file_names))
        return self._numbered(
            pruned_df.filter(col("_slot").between(first_slot, last_slot))
        )

    def _locate(self, row_no: int) -> tuple[int, int]:
        """Return the file index and monotonic ID (``_slot``) for a row number."""
        file_idx = bisect.bisect_left(self._rows_before_file, row_no) - 1
        offset_in_file = row_no - 1 - self._rows_before_file[file_idx]
        return file_idx, self._files[file_idx].first_slot + offset_in_file

    def _numbered(self, stored_df: DataFrame) -> DataFrame:
        # IDs are consecutive within a range, so one offset per range converts them to row numbers.
        offsets = {
            file.first_slot >> _PLACE_BITS: rows_before + 1 - file.first_slot
            for file, rows_before in zip(
                self._files, self._rows_before_file, strict=True
            )
        }
        offset_lookup = [
            offsets.get(range_idx) for range_idx in range(max(offsets, default=0) + 1)
        ]
        range_idx = shiftright("_slot", _PLACE_BITS).cast("int")
        row_no = col("_slot") + array_literal(offset_lookup, "bigint")[range_idx]
        return stored_df.select(row_no.alias("row_no"), *self._columns)
