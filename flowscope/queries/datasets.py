"""Queries that read, validate and prepare flow datasets."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.flows import FEATURES, LABEL_COLUMNS, filter_valid_features
from flowscope.operators import profiling, validation
from flowscope.plans.ingest import ingest_lines
from flowscope.queries.tables import TableCatalog
from flowscope.sources import csv_files
from flowscope.sources.datasets import read_dataset, read_parquet, stream_dataset
from flowscope.sources.scratch import new_scratch_path
from flowscope.streaming import sinks


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled dataset using the schema stored in its Parquet files."""
    return read_dataset(spark, TableCatalog(spark, data_dir).dataset)


def scan_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset with an external schema that omits, widens and adds fields."""
    tables = TableCatalog(spark, data_dir)
    df = read_dataset(spark, tables.dataset, tables.schema("flow_slim"))
    return df.toDF(*(name.lower() for name in df.columns))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, taking column names from the header and inferring types."""
    return read_dataset(spark, TableCatalog(spark, data_dir).restore_exports())


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the null and non-null counts of each CSV export column."""
    return csv_files.profile_columns(
        spark, TableCatalog(spark, data_dir).restore_exports()
    )


def stream_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's files incrementally into a table, using the declared schema."""
    tables = TableCatalog(spark, data_dir)
    return _load_incrementally(tables, tables.dataset)


def stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports incrementally into a typed table, including malformed records."""
    tables = TableCatalog(spark, data_dir)
    return _load_incrementally(tables, tables.restore_exports())


def ingest_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into a validated Parquet dataset, quarantining invalid lines."""
    tables = TableCatalog(spark, data_dir)
    dataset = new_scratch_path(spark, "dataset.parquet")
    lines = tables.export_lines().select("file_id", "line_no", "line_text")
    ingest_lines(
        lines, tables.schema(), dataset, new_scratch_path(spark, "quarantine.parquet")
    )
    return read_dataset(spark, dataset)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the label columns so the dataset matches a flow collector's output."""
    return validation.drop_columns(TableCatalog(spark, data_dir).flows(), LABEL_COLUMNS)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows that have a value for every required field in the schema."""
    tables = TableCatalog(spark, data_dir)
    return validation.filter_required(tables.flows(), tables.schema())


def audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-finite values per field that would exclude rows from training."""
    tables = TableCatalog(spark, data_dir)
    return profiling.audit_fields(tables.flows(), tables.schema(), FEATURES)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 31 quantile boundaries per feature: the candidate splits of a 32-bin tree."""
    return profiling.compute_quantile_boundaries(
        TableCatalog(spark, data_dir).flows(), FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the dataset and live traffic. No labels are required."""
    tables = TableCatalog(spark, data_dir)
    baseline = filter_valid_features(tables.flows())
    live = filter_valid_features(tables.feed().read(only=FEATURES))
    return profiling.compute_feature_drift(baseline, live, FEATURES)


def _load_incrementally(tables: TableCatalog, source_path: str) -> DataFrame:
    spark, schema = tables.spark, tables.schema()
    table_path = new_scratch_path(spark, "flows")
    sinks.write_to_table(
        stream_dataset(spark, source_path, schema), table_path
    ).awaitTermination()
    return read_parquet(spark, table_path, schema)
