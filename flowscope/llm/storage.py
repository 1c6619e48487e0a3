"""Materialization of intermediate results to truncate lineage between an operator's steps."""

from pyspark.sql import DataFrame

from flowscope.session import overriding
from flowscope.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder so it survives executor loss.

    Upstream shuffle files are cleaned up immediately, since nothing will read them again.
    """
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)
