"""Ingest job: convert raw CSV export lines into a validated, typed Parquet dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowscope.functions.columns import column, first_matching_condition
from flowscope.sources.csv_files import parse_lines
from flowscope.sources.datasets import write_parquet
from flowscope.sources.filesystem import Folder
from flowscope.sources.schemas import get_required_fields


def ingest_lines(
    lines_df: DataFrame, schema: StructType, dataset_path: str, quarantine_path: str
) -> None:
    """Parse each ``line_text``, writing valid records to the dataset and quarantining the rest.

    Headers and blank lines are skipped. A line missing a required field is quarantined with its
    text and the first ``missing_field``. Both outputs keep the remaining lineage columns of
    ``lines_df``, and overwrite earlier outputs only after both writes complete.
    """
    spark = lines_df.sparkSession
    missing_field = first_matching_condition(
        {name: column(name).isNull() for name in get_required_fields(schema)}
    )
    parsed_df = parse_lines(lines_df, schema, keep=lines_df.columns).withColumn(
        "missing_field", missing_field
    )
    # Each output parses the lines separately, which is cheaper than caching the parsed records.
    valid_df = parsed_df.filter("missing_field IS NULL").drop(
        "line_text", "missing_field"
    )
    rejected_df = parsed_df.filter("missing_field IS NOT NULL").select(
        *lines_df.columns, "missing_field"
    )
    with (
        Folder(spark, dataset_path).writing(replace=True) as dataset_staging_path,
        Folder(spark, quarantine_path).writing(replace=True) as quarantine_staging_path,
    ):
        write_parquet(valid_df, dataset_staging_path)
        write_parquet(rejected_df, quarantine_staging_path)
