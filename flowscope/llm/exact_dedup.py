"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. In each shuffle, groups of partitions combine their
runs and repartition them by digest range, so each range is merged along a binomial tree and no
level has fewer tasks than the first. Each merge keeps one entry per distinct text, so even a
text with a billion duplicates costs each task a single entry.
"""

import functools
import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from flowscope.llm.batches import Batches, binary_to_numpy, numpy_to_binary
from flowscope.llm.documents import text_bytes
from flowscope.llm.skew import skew_aware_left_join, get_shuffle_partitions
from flowscope.llm.storage import store

FAN_IN = 32
ENTRIES_PER_MERGE = 250_000

_DIGEST_BYTES = 32
_KEY_BYTES = _DIGEST_BYTES + 16
_ENTRY = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("id", "<i8"), ("n_ids", "<i8"), ("n_rows", "<i8")]
)
_RUN_SCHEMA = "holder long, key_range long, run binary"


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = FAN_IN,
    entries_per_merge: int = ENTRIES_PER_MERGE,
) -> DataFrame:
    """Group documents with identical text and mark the smallest or largest id as the one to keep.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. To guard against collisions, texts with equal SHA-256 digests must also match
    on length and a second, independent hash. The texts themselves are never shuffled.

    Null text is treated as empty. Duplicate rows count towards ``group_size`` and get the same
    result. A null id is kept only if its group has no non-null id. Extra columns are ignored, and
    empty input returns empty output. ``fan_in`` and ``entries_per_merge`` do not affect the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Bitwise NOT reverses the order of all 64-bit integers and is its own inverse.
    order_key = bitwise_not if keep == "largest" else col
    text = text_bytes()
    checksums = (
        lpad(F.hex(value), 16, "0") for value in (length(text), xxhash64(text))
    )
    key = unhex(concat(sha2(text, 256), *checksums))
    keyed_docs = store(docs.select(col("doc_id").cast("long"), key.alias("key")))

    entries = keyed_docs.select("key", order_key("doc_id").alias("id"))
    duplicate_groups = store(find_duplicate_keys(entries, fan_in, entries_per_merge))
    keep_id = coalesce(order_key("id"), "doc_id")
    return skew_aware_left_join(keyed_docs, duplicate_groups, "key", "n_rows").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex(substring("key", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


def find_duplicate_keys(
    entries: DataFrame, fan_in: int = FAN_IN, entries_per_merge: int = ENTRIES_PER_MERGE
) -> DataFrame:
    """Return each duplicate ``key`` (digest and checksums), its minimum ``id`` and ``n_rows``."""
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    min_partitions = math.ceil(entries.count() / entries_per_merge)
    n_partitions = max(min_partitions, get_shuffle_partitions(entries.sparkSession))
    # Repartition by id to spread duplicates and size the initial runs regardless of file layout.
    entries = entries.repartition(n_partitions, "id", "key")
    entries = entries.withColumn("holder", spark_partition_id() % n_partitions)

    fan_ins = _plan_fan_ins(n_partitions, fan_in)
    build_runs = functools.partial(_build_initial_runs, fan_in=fan_ins[0])
    runs = entries.mapInArrow(build_runs, _RUN_SCHEMA)
    n_ranges = fan_ins[0]
    for level_fan_in in fan_ins[1:]:
        n_ranges *= level_fan_in
        runs = _merge_level(runs, level_fan_in, n_ranges)
    grouped_runs = runs.groupBy("holder", "key_range")
    return grouped_runs.applyInArrow(
        _merge_final_runs, "key binary, id long, n_rows long"
    )


def _plan_fan_ins(n_partitions: int, fan_in: int) -> list[int]:
    """Return balanced per-level fan-ins that merge all partitions in the fewest shuffles."""
    n_levels = 1
    while fan_in**n_levels < n_partitions:
        n_levels += 1
    balanced_fan_in = next(
        size for size in range(1, fan_in + 1) if size**n_levels >= n_partitions
    )
    return [balanced_fan_in] * n_levels


def _build_initial_runs(batches: Batches, fan_in: int) -> Batches:
    runs, partition_id = [], None
    for batch in batches:
        run = np.empty(len(batch), _ENTRY)
        run["key"] = binary_to_numpy(batch["key"], _ENTRY["key"])
        run["id"] = batch["id"].fill_null(np.iinfo(np.int64).max)
        run["n_ids"] = batch["id"].is_valid().cast(pa.int64())
        run["n_rows"] = 1
        runs.append(_merge_entries(run))
        partition_id = batch["holder"][0].as_py()
    if runs:
        yield from _partition_run(
            _merge_entries(np.concatenate(runs)), partition_id // fan_in, fan_in
        ).to_batches()


def _merge_level(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    def merge(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(received), received["holder"][0].as_py() // fan_in, n_ranges
        )

    return runs.groupBy("holder", "key_range").applyInArrow(merge, _RUN_SCHEMA)


def _merge_final_runs(received: pa.Table) -> pa.Table:
    run = _merge_runs(received)
    run = run[run["n_rows"] > 1]
    keys = numpy_to_binary(run["key"], np.ones(len(run), np.int64))
    ids = pa.array(run["id"], mask=run["n_ids"] == 0)
    return pa.table({"key": keys, "id": ids, "n_rows": pa.array(run["n_rows"])})


def _merge_runs(received: pa.Table) -> np.ndarray:
    return _merge_entries(binary_to_numpy(received["run"].combine_chunks(), _ENTRY))


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run with one entry per key. NumPy's stable sort merges presorted runs."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = np.flatnonzero(
        np.r_[True, entries["key"][1:] != entries["key"][:-1]]
    )
    run = entries[group_starts]
    run["id"] = np.minimum.reduceat(entries["id"], group_starts)
    for count_field in ("n_ids", "n_rows"):
        run[count_field] = np.add.reduceat(entries[count_field], group_starts)
    return run


def _partition_run(run: np.ndarray, group_id: int, n_ranges: int) -> pa.Table:
    """Split a run into ``n_ranges`` equal digest ranges, keyed by merge group and range."""
    key_prefixes = run["key"].astype("S4").view(">u4").astype(np.int64)
    key_ranges, lengths = np.unique(key_prefixes * n_ranges >> 32, return_counts=True)
    group_ids = np.full(len(key_ranges), group_id)
    return pa.table(
        {
            "holder": group_ids,
            "key_range": key_ranges,
            "run": numpy_to_binary(run, lengths),
        }
    )
