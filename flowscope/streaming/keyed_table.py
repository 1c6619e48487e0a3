"""A merge-on-read Parquet table for streaming upserts."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from flowscope.sources.filesystem import Folder

_DIRS_PER_MERGE = 8


def get_latest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest batch."""
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(max_by(values, "batch_no").alias("newest"))
    return latest_df.select(*key_cols, "newest.*")


class KeyedTable:
    """A table in which rows with the same key are combined by a merge function.

    The function must return one row per key, preserve the columns, and be associative and
    commutative. Each row stores the ``batch_no`` that wrote it.

    Each batch appends one directory, so write cost scales with batch size rather than table size.
    Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on, so
    readers only have a few directories to merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._merge = merge_fn
        self._written: set[str] = set()
        self.path = self._folder.path

    @property
    def last_batch_no(self) -> int:
        """The latest committed batch number, or -1 if there is none."""
        return max((last for _, last in self._live().values()), default=-1)

    def read(
        self, predicate: str = "true", among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key. At least one batch must have been written.

        ``predicate`` filters the stored rows before they are merged, which enables file skipping.
        ``among`` is a DataFrame of key columns that filters them further with a semi join.
        """
        if not (active_dirs := self._live()):
            raise LookupError(f"No batch has been written to {self.path}")
        df = self._read(list(active_dirs)).filter(predicate)
        if among is not None:
            df = df.join(among, among.columns, "semi")
        return (self._merge(df) if len(active_dirs) > 1 else df).drop("batch_no")

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Upsert a batch with at most one row per key. Replaying a committed batch is a no-op."""
        if batch_no <= self.last_batch_no:
            return
        n_batches = 1
        while (batch_no + 1) % (n_batches * _DIRS_PER_MERGE) == 0:
            n_batches *= _DIRS_PER_MERGE
        first = batch_no + 1 - n_batches

        active_dirs = self._live()
        df = updates_df.withColumn("batch_no", lit(batch_no).cast("bigint"))
        if dirs_to_compact := [
            name for name, (start, _) in active_dirs.items() if start >= first
        ]:
            df = self._merge(df.unionByName(self._read(dirs_to_compact)))
            self._remove_own_folders(keep=active_dirs)
        name = f"batches-{first:012d}-{batch_no:012d}"
        with self._folder.child(name).writing() as path:
            df.write.parquet(path)
        self._written.add(name)

    def _live(self) -> dict[str, tuple[int, int]]:
        """Return the first and last batch number of each directory not superseded by compaction."""
        names = self._folder.names("batches-*")
        batch_ranges = {name: tuple(map(int, name.split("-")[1:])) for name in names}
        active_dirs, covered_from = {}, float("inf")
        for name, (first, last) in sorted(
            batch_ranges.items(), key=lambda item: -item[1][1]
        ):
            if last < covered_from:
                active_dirs[name], covered_from = (first, last), first
        return active_dirs

    def _read(self, dir_names: Sequence[str]) -> DataFrame:
        return self._spark.read.parquet(*(f"{self.path}/{name}" for name in dir_names))

    def _remove_own_folders(self, keep: Collection[str]) -> None:
        """Delete directories written by this run and superseded by an earlier compaction.

        Deferring deletion until the next compaction gives in-flight readers time to finish.
        """
        for name in self._written.difference(keep):
            self._folder.child(name).remove()
        self._written.intersection_update(keep)
