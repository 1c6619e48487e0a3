"""Scratch storage for intermediate tables, topics, models and streaming checkpoints.

Data is stored in the shared directory set by ``spark.checkpoint.dir``, so it survives executor loss.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowscope.sources.datasets import read_parquet, write_parquet
from flowscope.sources.filesystem import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SCRATCH_DIR_NAME = f"flowscope-{uuid.uuid4().hex}"
_scratch_dirs: set[str] = set()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that ends in ``name`` and is accessible to all executors."""
    scratch_dir = f"{_get_shared_dir(spark)}/{_SCRATCH_DIR_NAME}"
    _scratch_dirs.add(scratch_dir)
    return f"{scratch_dir}/{uuid.uuid4().hex[:12]}-{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, to avoid recomputing them per pass."""
    path = new_scratch_path(rows.sparkSession, "table")
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_or_materialize(path: str, rows: DataFrame) -> DataFrame:
    """Read the table at ``path``, first writing ``rows`` to it if it does not exist."""
    table_dir = Folder(rows.sparkSession, path)
    if not table_dir.exists():
        with table_dir.writing() as staging_path:
            write_parquet(rows, staging_path)
    return read_parquet(rows.sparkSession, path, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating DataFrames that read from them."""
    while _scratch_dirs:
        Folder(spark, _scratch_dirs.pop()).remove()


def _get_shared_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir().name
    raise RuntimeError(
        f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
    )


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flowscope-", ignore_cleanup_errors=True)
