"""Read and write CSV datasets.

Exports are often concatenated from several files, so header lines may appear anywhere. Unless
quoted fields can contain line breaks, files are read line by line, which lets Spark split even a
single large file across many tasks.
"""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    every,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_csv,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flowscope.functions.columns import sum_where
from flowscope.functions.record_text import CSV_OPTIONS, parse_record, parse_time
from flowscope.sources.filesystem import glob_for_file

LINES_PER_CHUNK = 1_000

_SPARK_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DOUBLE_PATTERN = (
    r"^([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    With ``header``, the first record of each file is treated as a header regardless of its content.
    Lines that repeat the column names are always skipped. With ``multiline``, quoted fields may
    contain line breaks, but each file is read by a single task.
    """

    header: bool = False
    multiline: bool = False

    def record_texts(
        self, reader: DataFrameReader | DataStreamReader, path: str, n_fields: int
    ) -> DataFrame:
        """Read one ``line_text`` row per record, using a batch or streaming reader."""
        reader = reader.option("recursiveFileLookup", True)
        if self.multiline:
            fields_df = reader.options(**CSV_OPTIONS).csv(
                path, _build_string_schema(n_fields), header=self.header, multiLine=True
            )
            return fields_df.select(to_csv(struct("*"), CSV_OPTIONS).alias("line_text"))
        if self.header:
            # This separator never occurs within a line, so the reader only drops each file's header.
            return reader.csv(
                path, "line_text string", header=True, sep="\r\r", quote=""
            )
        return reader.text(path).toDF("line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line_text`` column, one row per line."""
    return spark.read.option("recursiveFileLookup", True).text(path).toDF("line_text")


def write_csv_records(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header in each file. Records may span multiple lines."""
    df.write.options(**CSV_OPTIONS).csv(path, header=True)


def write_lines_to_files(lines_df: DataFrame, path: str) -> None:
    """Write ``(file_id, line_no, line_text)`` rows to one file per ``file_id``, in line order.

    Lines are sorted and concatenated into chunks in parallel. The write task only appends chunks.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    (
        lines_df.groupBy(
            "file_id", expr(f"line_no div {LINES_PER_CHUNK}").alias("piece_no")
        )
        .agg(array_join(sorted_lines, "\n").alias("piece"))
        .repartition("file_id")
        .sortWithinPartitions("file_id", "piece_no")
        .select("file_id", "piece")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id")
        .text(path)
    )


def read_header(lines_df: DataFrame) -> list[str]:
    """Return the column names from the first non-empty input file of ``read_lines``, if any."""
    for file in sorted(lines_df.inputFiles()):
        file_df = lines_df.sparkSession.read.text(glob_for_file(unquote(file)))
        if line := file_df.filter("_metadata.file_block_start = 0").first():
            return next(csv.reader([line.value]))
    return []


def filter_record_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter out header lines, empty lines and lines containing only spaces."""
    headers = [
        _format_csv_line(columns, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    line = col("line_text")
    return lines_df.filter(~line.isin(headers) & (trim(line) != ""))


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse CSV lines into the schema's fields by position, retaining the ``keep`` columns."""
    record = parse_record(col("line_text"), schema, "csv")
    return filter_record_lines(lines_df, schema.names).select(
        *keep, inline(array(record))
    )


def profile_columns(
    spark: SparkSession, path: str, layout: CsvOptions = CsvOptions()
) -> DataFrame:
    """Infer each header column's type from all of its values, in one pass.

    The type is the first of integer, double, timestamp and string that fits every value. Nulls
    are ignored, and a column with no non-null values defaults to string.
    """
    columns = read_header(read_lines(spark, path))
    string_schema = _build_string_schema(len(columns) or 1)
    lines_df = layout.record_texts(spark.read, path, len(string_schema))
    record = parse_record(col("line_text"), string_schema, "csv")
    type_counts_df = (
        filter_record_lines(lines_df, columns)
        .select(inline(array(record)))
        .select(posexplode(array(*string_schema.names)).alias("position", "text"))
        .groupBy("position", _infer_value_type(col("text")).alias("kind"))
        .count()
    )
    header_df = spark.range(1).select(
        posexplode(lit(columns).cast("array<string>")).alias("position", "column_name")
    )
    has_value = col("kind").isNotNull()
    return (
        header_df.join(type_counts_df, "position", "left")
        .groupBy("column_name", (col("position") + 1).alias("column_no"))
        .agg(
            when(every(col("kind") == "integer"), "integer")
            .when(every(col("kind").isin("integer", "double")), "double")
            .when(every(col("kind") == "timestamp"), "timestamp")
            .otherwise("string")
            .alias("inferred_type"),
            sum_where(has_value, "count").alias("n_values"),
            sum_where(~has_value, "count").alias("n_nulls"),
        )
    )


def infer_schema(
    spark: SparkSession, path: str, layout: CsvOptions = CsvOptions()
) -> StructType:
    """Infer a schema from the header and values of CSV files."""
    columns = sorted(
        profile_columns(spark, path, layout).collect(), key=lambda row: row.column_no
    )
    if not columns:
        raise ValueError(f"{path} has no header to infer a schema from")
    return StructType(
        [
            StructField(row.column_name, _SPARK_TYPES[row.inferred_type])
            for row in columns
        ]
    )


def _build_string_schema(n_fields: int) -> StructType:
    return StructType([StructField(f"c{i}", StringType()) for i in range(n_fields)])


def _format_csv_line(fields: Sequence[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _infer_value_type(text: Column) -> Column:
    return (
        when(text.isNull(), None)
        .when(
            text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            "integer",
        )
        .when(text.rlike(_DOUBLE_PATTERN), "double")
        .when(parse_time(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
