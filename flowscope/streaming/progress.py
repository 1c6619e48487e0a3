"""Job state stored alongside Spark's checkpoint, used to resume after a restart."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from flowscope.sources.filesystem import Folder


class ProgressStore:
    """A file-backed, write-once key-value store for small JSON values."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = Folder(spark, checkpoint).child("progress")

    def get(self, key: str) -> object | None:
        """Return the value stored under ``key``, or ``None`` if it is missing."""
        file = self._folder.child(key)
        return json.loads(file.read_bytes()) if file.exists() else None

    def decide[T](self, key: str, compute_fn: Callable[[], T]) -> T:
        """Return the value stored under ``key``, first computing and persisting it if missing."""
        if (value := self.get(key)) is None:
            value = compute_fn()
            self._folder.child(key).write_bytes(json.dumps(value).encode())
        return value

    def count(self, prefix: str) -> int:
        """Count the stored keys that start with ``prefix``."""
        return self._folder.count(f"{prefix}*")
