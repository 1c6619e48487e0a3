"""Format conversations for fine-tuning, with a loss mask validated by parsing the output."""

import hashlib
import itertools
from collections.abc import Callable, Collection, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowscope.llm.batches import Batches, split_batches
from flowscope.llm.chat_template import ChatTemplate
from flowscope.llm.skew import broadcast_if_small
from flowscope.llm.storage import store

TURNS_PER_SECTION = 10_000
CHARS_PER_CHUNK = 2**22

_BYTES_PER_STEP = 2**22
_ROWS_PER_BATCH = 1000
_CHUNK_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_CHUNK_OR_DIGEST_SCHEMA = pa.unify_schemas([_CHUNK_SCHEMA, _DIGEST_SCHEMA])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    *,
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_piece: int = CHARS_PER_CHUNK,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows as text that round-trips exactly.

    Returns ``conv_id``, ``section``, ``piece``, the formatted ``text``, and ``loss_spans``: the
    half-open code point ranges (``start``, ``stop``) of content from ``trained_roles``. A typical
    conversation produces one row with ``is_whole`` set. An oversized one is split at turn
    boundaries into sections for separate tasks and then into size-bounded chunks. Concatenating
    them in ``section`` and ``piece`` order reconstructs the full text.

    Null roles and texts are treated as empty strings. Turns are sorted by number, nulls last, with
    ties broken by role and text. Duplicate rows are kept as repeated turns, and rows with a null
    id form one conversation. Extra columns are ignored, and empty input returns an empty DataFrame.
    """

    def render(batches: Batches) -> Iterator[dict]:
        for (conv_id, section, is_oversized), rows in _iter_groups(
            batches, "conv_id", "section", "is_huge"
        ):
            chunks = itertools.chain(
                _batch_rows(rows, chars_per_piece, turns_per_section), [None]
            )
            for chunk_idx, (chunk, next_chunk) in enumerate(itertools.pairwise(chunks)):
                is_whole = not is_oversized and chunk_idx == 0 and next_chunk is None
                text, parsed = template.round_trip(
                    [(row["role"], row["text"]) for row in chunk]
                )
                spans = [
                    (turn.start, turn.stop)
                    for turn in parsed
                    if turn.role in trained_roles
                ]
                yield dict(
                    zip(
                        _CHUNK_SCHEMA.names,
                        (conv_id, section, chunk_idx, is_whole, text, spans),
                    )
                )

    turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sections = _with_sections(turns, turns_per_section).repartition(
        "conv_id", "section"
    )
    sort_keys = ["conv_id", "section", asc_nulls_last("turn"), "role", "text"]
    return _map_partitions(
        sections.sortWithinPartitions(sort_keys), render, _CHUNK_SCHEMA
    )


def audit_conversations(
    chunks: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per conversation using only its formatted text and loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's newline-terminated role and
    text), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. Unsplit conversations are hashed before the shuffle. Hashing is sequential,
    so a split conversation streams through one task, with only a few chunks in memory at a time.
    """

    def hash_unsplit_conversations(batches: Batches) -> Iterator[dict]:
        for row in _rows(batches):
            if row["is_whole"]:
                row = {
                    "conv_id": row["conv_id"],
                    "is_whole": True,
                    **_compute_digests([row], template),
                }
            yield row

    def hash_split_conversations(batches: Batches) -> Iterator[dict]:
        for (conv_id, is_whole), rows in _iter_groups(batches, "conv_id", "is_whole"):
            yield from (
                rows
                if is_whole
                else [{"conv_id": conv_id, **_compute_digests(rows, template)}]
            )

    rows = _map_partitions(chunks, hash_unsplit_conversations, _CHUNK_OR_DIGEST_SCHEMA)
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return _map_partitions(sorted_rows, hash_split_conversations, _DIGEST_SCHEMA)


def _with_sections(turns: DataFrame, turns_per_section: int) -> DataFrame:
    """Split oversized conversations into sections covering equal-width ranges of turn numbers."""
    turns = turns.withColumn("conversation", struct("conv_id"))
    turn_number = col("turn").cast("double")
    turn_ranges = turns.groupBy("conversation").agg(
        ceil(count("*") / turns_per_section).alias("n_sections"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("width"),
    )
    oversized = broadcast_if_small(store(turn_ranges.where("n_sections > 1")))
    bucket = floor((turn_number - col("first")) / col("width") * col("n_sections"))
    section = coalesce(bucket, "n_sections", lit(0)).alias("section")
    turns = turns.join(oversized, "conversation", "left")
    is_oversized = isnotnull("n_sections").alias("is_huge")
    return turns.select("conv_id", section, is_oversized, "turn", "role", "text")


def _compute_digests(chunks: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for chunk in chunks:
        counts["formatted_chars"] += len(chunk["text"])
        for turn in template.parse(chunk["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in chunk["loss_spans"]:
            loss_text = template.unescape(chunk["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, "text", _BYTES_PER_STEP):
        yield from batch.to_pylist()


def _iter_groups(batches: Batches, *keys: str) -> Iterator[tuple]:
    """Lazily group the rows of pre-sorted batches by key."""
    return itertools.groupby(_rows(batches), itemgetter(*keys))


def _batch_rows(
    rows: Iterable[dict], max_chars: int, max_rows: int
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing after the row that reaches either limit."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row.get("text") or "")
        if n_chars >= max_chars or len(batch) >= max_rows:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _map_partitions(df: DataFrame, make_rows: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``make_rows`` to each partition and emit its rows in size-bounded Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        for rows in _batch_rows(make_rows(batches), _BYTES_PER_STEP, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
