"""Batch and streaming I/O for flow datasets stored as Parquet or CSV."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowscope.functions.columns import quoted
from flowscope.sources import csv_files
from flowscope.sources.csv_files import CsvOptions
from flowscope.sources.filesystem import Folder, glob_for_file

FILE_FORMATS = ("csv", "parquet")

# A backlog is processed in micro-batches of this many bytes per core, checkpointing after each.
BATCH_BYTES_PER_CORE = 2**30

# A row group is read by one task. Flows compress so well that a byte limit alone would let a
# row group grow to millions of rows.
ROWS_PER_ROW_GROUP = 100_000

# By default Spark ignores a new file whose timestamp is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def infer_file_format(path: str) -> str:
    """Infer the format from the extension of a file, directory or glob. Raise if unsupported."""
    suffix = posixpath.splitext(path.rstrip("/"))[1].removeprefix(".").lower()
    if suffix not in FILE_FORMATS:
        raise ValueError(f"The name of {path!r} must end in one of {FILE_FORMATS}")
    return suffix


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files with the given schema, or with their stored schema if none is given.

    Fields are resolved by name, regardless of case or position. Their types may be wider than the
    stored types, and fields missing from the files are null.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema.toNullable()).parquet(path)
    # Spark moves partition columns to the end, which would shift the fields of CSV messages.
    return df.selectExpr(*map(quoted, schema.names))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, capping row group size so that reads split evenly across tasks."""
    writer = df.write.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    layout: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a dataset in the format given by its extension. Infer the CSV schema if omitted."""
    if infer_file_format(path) == "parquet":
        return read_parquet(spark, path, schema)
    if schema is None:
        schema = csv_files.infer_schema(spark, path, layout)
    return csv_files.parse_lines(
        layout.record_texts(spark.read, path, len(schema)), schema
    )


def stream_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = None,
    layout: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a dataset file, or the files arriving in a directory, as a stream."""
    if infer_file_format(path) == "parquet":
        return stream_parquet(spark, path, schema, batch_bytes)
    reader = _file_stream_reader(spark, batch_bytes)
    lines_df = layout.record_texts(reader, _to_stream_path(spark, path), len(schema))
    return csv_files.parse_lines(lines_df, schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, regardless of the path's extension."""
    reader = _file_stream_reader(spark, batch_bytes).schema(schema.toNullable())
    return reader.parquet(_to_stream_path(spark, path)).selectExpr(
        *map(quoted, schema.names)
    )


def _file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, as file streams only accept directories and globs."""
    return glob_for_file(path) if Folder(spark, path).is_file() else path
