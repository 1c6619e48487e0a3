"""Directory operations on any file system that Spark can read, such as HDFS or a shared mount."""

import posixpath
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def glob_for_file(path: str) -> str:
    """Return a glob that matches only this file, escaping special characters in its name."""
    parent, name = posixpath.split(path)
    return posixpath.join(parent, "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) + "}")


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matching(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matching(pattern))

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a new file at this path."""
        staging_file = self._sibling(".{name}.draft")
        with closing(self._files.create(staging_file._hadoop_path, False)) as stream:
            stream.write(content)
        staging_file.rename(self)

    def rename(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created."""
        self._files.delete(self._hadoop_path, True)

    @contextmanager
    def writing(self, *, replace: bool = False) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to this path once the block succeeds.

        Readers never see partial output, and a failed job leaves the previous output intact. With
        ``replace``, existing data is moved to a sibling ``_<name>.replaced-<time>-<id>`` backup, so
        a bad model or dataset can be rolled back.
        """
        staging_dir = self._sibling(".{name}.draft")
        try:
            yield staging_dir.path
        except Exception:
            staging_dir.remove()
            raise
        if replace and self.exists():
            self.rename(self._sibling("_{name}.replaced"))
        staging_dir.rename(self)

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self.child(pattern)._hadoop_path) or []

    def _sibling(self, template: str) -> "Folder":
        parent, name = posixpath.split(self.path)
        suffix = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        return Folder(
            self.spark, posixpath.join(parent, f"{template.format(name=name)}-{suffix}")
        )
