"""Byte-level BPE encoding, with distinct words encoded by Spark's higher-order functions.

A word is represented as a byte array with a four-byte *code* per token, starting with one token
per byte. ``aggregate`` applies the merges: each step looks up all adjacent pairs in a literal rank
map and merges those with the lowest rank. A code is a single UTF-8 character, so codes sort by
rank and ``replace`` can only match complete codes.

Up to ``max_cached_words`` distinct words are encoded once and broadcast to all tasks. Less
frequent words are encoded locally with the same merges, which is cheaper than shuffling the corpus
for a join. Texts are therefore never shuffled between executors.

Spark interprets a lambda once per element, so the work that scales with the corpus (encoding
uncached words and decoding) is vectorized over Arrow batches.
"""

import base64
import io
import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    from_json,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from flowscope.llm.batches import (
    Batches,
    bounded_slices,
    binary_to_numpy,
    split_batches,
    get_value_lengths,
    lengths_to_offsets,
    prefer_small_batches,
)
from flowscope.llm.documents import text_or_empty
from flowscope.llm.skew import select_most_frequent, get_shuffle_partitions
from flowscope.llm.storage import store
from flowscope.llm.word_merging import MergeTable
from flowscope.llm.word_splitting import split_words
from flowscope.session import overriding

Splitter = Callable[[pa.Array], pa.ListArray]
Values = TypeVar("Values", Column, pa.Array)

MAX_CACHED_WORDS = 1_000_000

_MAX_CACHED_WORD_BYTES = 32
_BYTES_PER_STEP = 5_000_000
_IDS_PER_CHUNK = 2**18
_FIRST_CODE_POINT = 0x10000
_CODE_BYTES = 4
_N_MAPS = 2**14
_SPARK_HASH_SEED = 42
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


class Vocabulary:
    """A BPE vocabulary of byte strings ordered by rank, which is also the token id.

    ``split`` pre-tokenizes an array of texts into lists of words that are encoded independently.
    """

    def __init__(self, pieces: Sequence[bytes], split: Splitter = split_words):
        self.pieces = list(pieces)
        self.split = split
        self._piece_array = pa.array(self.pieces, pa.binary())
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._byte_codes = "".join(_code(ranks[bytes([byte])]) for byte in range(256))
        self._merges = {
            _find_merge_pair(piece, ranks): ranks[piece]
            for piece in ranks
            if len(piece) > 1
        }
        self.merge_table = MergeTable(ranks, self._merges)

    @classmethod
    def load(cls, path: str | Path, split: Splitter = split_words) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"The ranks in {path} must count from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))], split)

    def folding(
        self, build_expr: Callable[[Callable[[Column], Column]], Column]
    ) -> Column:
        """Build an expression by passing ``build_expr`` a function that encodes a word column.

        The rank map is bound at the outermost level because Spark copies a literal's text once per
        enclosing level whenever it converts a plan to a string.
        """
        return _evaluate_once(
            self._rank_map(),
            lambda ranks: build_expr(lambda word: self._fold(word, ranks)),
        )

    def decode(self, ids: Values) -> Values:
        """Decode token ids to bytes. Null input returns null, and an unknown id raises an error."""
        return concatenate_pieces(ids, self._piece_array)

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Encode a non-empty word as token ids."""
        # Latin-1 maps each byte to the code point with the same value.
        characters = F.decode(word.cast("binary"), "ISO-8859-1")
        codes = translate(
            characters, bytes(range(256)).decode("latin-1"), self._byte_codes
        )

        def merge_step(state: Column, _: Column) -> Column:
            codes = state.codes
            merged = _evaluate_once(
                _find_lowest_rank_merge(codes, rank_map),
                lambda merge: _apply_merge(merge, codes),
            )
            return when(state.done, state).otherwise(merged)

        def extract_ids(state: Column) -> Column:
            codes = F.split(state.codes.cast("string"), "")
            return transform(codes, lambda code: F.ascii(code) - _FIRST_CODE_POINT)

        iterations = array_repeat(lit(0), octet_length(word))
        return aggregate(
            iterations, _build_merge_state(codes, lit(False)), merge_step, extract_ids
        )

    def _rank_map(self) -> Column:
        """Build the lookup from a pair of codes to its merge entry: the rank's code plus the pair.

        Spark map lookups are linear scans, so the literal is an array of small hash-bucketed maps.
        """
        buckets = [{} for _ in range(_N_MAPS)]
        for (left, right), rank in self._merges.items():
            pair = _code(left) + _code(right)
            bucket_id = (
                xxhash.xxh64_intdigest(pair.encode(), _SPARK_HASH_SEED) % _N_MAPS
            )
            buckets[bucket_id][pair] = _code(rank) + pair
        json_literal = lit(
            json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
        )
        return from_json(json_literal, "array<map<string, string>>").cast(
            "array<map<binary, string>>"
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_cached_words: int = MAX_CACHED_WORDS,
    *,
    from_ids: Mapping[str, Callable[[pa.Array], pa.Array]] | None = None,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full ``text``, without special tokens.

    Null and empty texts produce no tokens. Row order and other columns are preserved, duplicate
    rows are encoded identically, and empty input returns an empty DataFrame. An existing
    ``token_ids`` column is overwritten, and invalid UTF-8 is read as U+FFFD. ``max_cached_words``
    limits the size of the broadcast word cache and does not affect the result.

    ``from_ids`` maps additional binary column names to functions that compute them from a batch of
    ids, such as ``vocabulary.decode``. Adding them later requires a second Python worker per task.

    Runtime is linear in text length. Long words are split at boundaries that no token can span,
    and each segment costs its length times its number of distinct merges. Pairs of equal rank are
    merged from left to right.
    """
    prefer_small_batches(docs.sparkSession)
    text = make_valid_utf8(text_or_empty()).alias("text")
    split = vocabulary.split
    cache_files = _build_word_cache(
        _count_words(docs.select(text), split), vocabulary, max_cached_words
    )
    cache_files = docs.sparkSession.sparkContext.broadcast(cache_files)
    merge_table, from_ids = vocabulary.merge_table, from_ids or {}
    udf_schema = StructType().add("token_ids", ArrayType(IntegerType()))
    for name in from_ids:
        udf_schema.add(name, BinaryType())

    def add_derived_columns(ids: pa.ListArray) -> Iterator[pa.Array]:
        for chunk in bounded_slices(get_value_lengths(ids), _IDS_PER_CHUNK):
            columns = [
                ids[chunk],
                *(derive(ids[chunk]) for derive in from_ids.values()),
            ]
            yield pa.StructArray.from_arrays(columns, udf_schema.names)

    @arrow_udf(udf_schema)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _WordCache(cache_files.value)
        for texts in batches:
            for chunk in bounded_slices(get_value_lengths(texts), _BYTES_PER_STEP):
                yield from add_derived_columns(
                    _encode_word_lists(split(texts[chunk]), cache, merge_table)
                )

    tokens = tokenize(text)
    return docs.withColumns({name: tokens[name] for name in udf_schema.names})


def concatenate_pieces(ids: Values, pieces: Sequence[bytes] | pa.Array) -> Values:
    """Look up each id in ``pieces`` and concatenate the results into one binary value per list.

    Accepts a Spark column or, inside a task, an Arrow array, and returns the same type.
    """
    piece_array = pa.array(pieces, pa.binary())

    def concatenate_batch(id_lists: pa.Array) -> pa.Array:
        return _concatenate_pieces_arrow(id_lists, piece_array)

    if isinstance(ids, pa.Array):
        return concatenate_batch(ids)
    return arrow_udf(concatenate_batch, "binary")(ids)


def _concatenate_pieces_arrow(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    _, offsets, data = pieces.take(ids.flatten()).buffers()
    row_offsets = np.frombuffer(offsets, np.int32)[
        lengths_to_offsets(get_value_lengths(ids))
    ]
    result = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(row_offsets), data]
    )
    return pc.if_else(ids.is_valid(), result, None) if ids.null_count else result


def _find_merge_pair(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Infer the ids of the two tokens that merge into ``piece``, since rank files omit them."""
    offsets = list(range(len(piece) + 1))
    while len(offsets) > 3:
        pair_ranks = [
            ranks.get(piece[start:stop], math.inf)
            for start, stop in zip(offsets, offsets[2:])
        ]
        if min(pair_ranks) > ranks[piece]:
            raise ValueError(
                f"The token {piece!r} is not a merge of two tokens of lower rank"
            )
        del offsets[pair_ranks.index(min(pair_ranks)) + 1]
    return ranks[piece[: offsets[1]]], ranks[piece[offsets[1] :]]


def _code(token_id: int) -> str:
    return chr(_FIRST_CODE_POINT + token_id)


def _evaluate_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse. Spark has no subexpression elimination inside lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, build_expr)


def _build_merge_state(codes: Column, done: Column) -> Column:
    return struct(codes.cast("binary").alias("codes"), done.alias("done"))


def _find_lowest_rank_merge(codes: Column, rank_map: Column) -> Column:
    """Return the lowest-rank merge entry among adjacent pairs, or null if none can be merged."""

    def lookup_merge(position: Column) -> Column:
        pair = substring(codes, position, 2 * _CODE_BYTES)
        return rank_map[xxhash64(pair).bitwiseAND(_N_MAPS - 1)][pair]

    positions = sequence(lit(1), length(codes), lit(_CODE_BYTES))
    return array_min(transform(positions, lookup_merge))


def _apply_merge(merge: Column, codes: Column) -> Column:
    """Apply a merge to every matching pair, from left to right, and return the new state.

    A merge only creates pairs of higher rank, so this is equivalent to merging one pair at a time,
    and a long run of one character takes a few steps instead of one per byte.
    """
    text = codes.cast("string")
    merged = replace(text, substring(merge, 2, 2), substring(merge, 1, 1))
    return _build_merge_state(coalesce(merged, text), merge.isNull())


def _count_words(texts: DataFrame, split: Splitter) -> DataFrame:
    """Materialize the count ``n`` of each distinct ``word`` that is short enough to cache."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BYTES_PER_STEP):
            words, counts = pc.value_counts(split(batch["text"]).flatten()).flatten()
            is_cacheable = get_value_lengths(words) <= _MAX_CACHED_WORD_BYTES
            yield pa.record_batch({"word": words, "n": counts}).filter(is_cacheable)

    partial_counts = texts.mapInArrow(count_words, "word string, n long")
    return store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _build_word_cache(
    counts: DataFrame, vocabulary: Vocabulary, limit: int
) -> list[bytes]:
    """Encode up to ``limit`` of the most frequent words and collect them as Parquet bytes."""
    top_words = select_most_frequent(counts, limit).select("word")
    # Materialize the shuffle first so that the query containing the rank map is planned only once.
    top_words = store(
        top_words.repartition(get_shuffle_partitions(counts.sparkSession))
    )
    encoded = top_words.withColumn(
        "ids", vocabulary.folding(lambda encode_word: encode_word(col("word")))
    )
    # Stop Spark from writing the full rank map into the plan descriptions that it retains.
    with (
        overriding(counts.sparkSession, "spark.sql.debug.maxToStringFields", 1),
        overriding(counts.sparkSession, "spark.sql.ui.explainMode", "simple"),
    ):
        return [
            row.file
            for row in encoded.mapInArrow(
                _serialize_to_parquet, "file binary"
            ).collect()
        ]


def _serialize_to_parquet(batches: Batches) -> Batches:
    for batch in batches:
        buffer = io.BytesIO()
        pq.write_table(
            pa.table(batch), buffer, compression="zstd", use_dictionary=False
        )
        yield pa.record_batch({"file": [buffer.getvalue()]})


class _WordCache:
    """A lookup from words to token ids, loaded from broadcast Parquet and indexed once per task."""

    def __init__(self, files: Sequence[bytes]):
        # The empty word, which has no ids, is a sentinel so that every search resolves to an entry.
        tables = [pa.table({"word": [""], "ids": [[]]}, _WORD_CACHE_SCHEMA)]
        for file in map(pq.ParquetFile, map(pa.BufferReader, files)):
            tables.append(file.read(use_threads=False).cast(_WORD_CACHE_SCHEMA))
        self._words, self._ids = (
            column.combine_chunks() for column in pa.concat_tables(tables)
        )
        keys = _hash_words(self._words)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if its hash does not resolve to an exact match."""
        keys = _hash_words(words)
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.int32)
        indices[sort_order] = self._order.take(
            self._keys.searchsorted(keys[sort_order]), mode="clip"
        )
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data = np.pad(binary_to_numpy(words), (0, 8))
    lengths = get_value_lengths(words)
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=1)
    starts = lengths_to_offsets(lengths)[:-1]
    shifts = 8 * np.maximum(8 - lengths, 0).astype(np.uint64)
    head = windows[starts] >> shifts
    tail = windows[starts + np.maximum(lengths - 8, 0)] >> shifts
    return (head * _HASH_MULTIPLIER + tail) * _HASH_MULTIPLIER + lengths.astype(
        np.uint64
    )


def _encode_word_lists(
    word_lists: pa.ListArray, cache: _WordCache, merge_table: MergeTable
) -> pa.ListArray:
    """Return the token ids for each word list, encoding each distinct uncached word only once."""
    words = word_lists.flatten().dictionary_encode()
    cached_ids = cache.ids_of(words.dictionary)
    miss_indices = np.flatnonzero(cached_ids.is_null().to_numpy(zero_copy_only=False))
    computed_ids = merge_table.encode(words.dictionary.take(miss_indices))
    indices = np.arange(len(cached_ids))
    indices[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))
    ids = pa.concat_arrays([cached_ids, computed_ids]).take(indices).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(lengths_to_offsets(get_value_lengths(word_lists))), ids.values
    )
