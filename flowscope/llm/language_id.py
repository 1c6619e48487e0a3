"""Language identification using prediction by partial matching (PPM).

Each language has a tree of variable-length byte contexts. A byte is encoded in the longest context
where it was observed, after an escape from each longer one (method C, with exclusions). Counts are
not updated during scoring, and the language that encodes a text in the fewest bits is predicted.

An *n-gram* is a byte and its preceding context, packed into one integer at nine bits per byte with
the last byte lowest. Byte values are offset by one, so n-grams of different lengths never collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    when,
)

from flowscope.llm.batches import (
    Batches,
    binary_to_numpy,
    get_value_lengths,
    lengths_to_offsets,
    prefer_small_batches,
)
from flowscope.llm.documents import text_bytes, text_or_empty
from flowscope.llm.skew import select_most_frequent
from flowscope.llm.storage import store

UNDETERMINED = "und"
ORDER = 4
MAX_NODES = 1_000_000
MIN_SCORE = 0.65

# A text that no model compresses below its raw size matches none of the trained languages.
MAX_BITS_PER_BYTE = 8.0

_SYMBOL_BITS = 9
_MAX_ORDER = 6
_BYTES_PER_STEP = 2**21

# Sum code lengths as fixed-point integers so that rounding does not depend on batching.
_UNITS_PER_BIT = 2**24


class ContextTree:
    """N-gram counts for one language. The counts must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(ngrams)
        self._grams = ngrams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, starts, self._n_symbols = np.unique(
            self._grams >> _SYMBOL_BITS, return_index=True, return_counts=True
        )
        self._mass = np.add.reduceat(self._counts, starts)
        # After an escape, a context's symbols are excluded from its parent context's total count.
        depths = sum(
            self._grams > _suffix_mask(length) for length in range(1, _MAX_ORDER + 1)
        )
        suffix_idx, found = _search_sorted_keys(
            self._grams, self._grams & _suffix_mask(depths)
        )
        self._mass_one_up = np.add.reduceat(self._counts[suffix_idx] * found, starts)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        excluded_mass, n_excluded = np.zeros((2, len(ngrams)), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for depth in range(order, -1, -1):
            idx = np.flatnonzero(is_pending & (ngrams > _suffix_mask(depth)))
            suffixes = ngrams[idx] & _suffix_mask(depth + 1)
            context_idx, has_context = _search_sorted_keys(
                self._contexts, suffixes >> _SYMBOL_BITS
            )
            idx = idx[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, found = _search_sorted_keys(self._grams, suffixes[has_context])
            escape_count = self._n_symbols[context_idx]
            total = self._mass[context_idx] - excluded_mass[idx] + escape_count
            bits[idx] += np.log2(
                total / np.where(found, self._counts[ngram_idx], escape_count)
            )
            excluded_mass[idx], n_excluded[idx] = (
                self._mass_one_up[context_idx],
                escape_count,
            )
            is_pending[idx[found]] = False
        bits[is_pending] += np.log2(256 - n_excluded[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, keyed and sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) under each language (column)."""
        scaled_bits = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, text_idx, starts in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            for lang_idx, tree in enumerate(self.trees.values()):
                lengths = np.rint(
                    tree.code_lengths(unique_ngrams, self.order) * _UNITS_PER_BIT
                )
                per_byte_lengths = lengths.astype(np.int64).take(indices)
                scaled_bits[text_idx, lang_idx] += np.add.reduceat(
                    per_byte_lengths, starts
                )
        return scaled_bits / _UNITS_PER_BIT


def fit(
    examples: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModels:
    """Train models with contexts of up to ``order`` bytes on rows with a ``text`` and a ``lang``.

    The trees keep at most ``max_nodes`` of the most frequent n-grams, split evenly across
    languages, to bound the data collected and broadcast. Rarer n-grams are handled by escapes.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _, _ in _iter_ngram_chunks(texts, order):
                    ngram, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngram, "n": n}
                    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    prefer_small_batches(examples.sparkSession)
    labelled = examples.filter("lang IS NOT NULL").select(
        "lang", text_bytes().alias("text")
    )
    full_ngrams = sum_counts(
        labelled.mapInArrow(count_ngrams, "lang string, gram long, n long")
    )
    suffixes = array(
        *(col("gram").bitwiseAND(_suffix_mask(i + 1)) for i in range(order + 1))
    )
    counts = store(
        sum_counts(full_ngrams.withColumn("gram", explode(array_distinct(suffixes))))
    )

    n_languages = counts.select("lang").distinct().count()
    if n_languages * 256 > max_nodes:
        raise ValueError(
            f"{n_languages} languages need more than max_nodes={max_nodes}"
        )
    top_ngrams = select_most_frequent(
        counts, max_nodes // max(n_languages, 1), by=["lang"]
    ).toArrow()
    trees = {}
    for lang in sorted(pc.unique(top_ngrams["lang"]).to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = ContextTree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["n"].to_numpy()
        )
    return LanguageModels(trees, order)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

    Each row is scored independently on its full text, so duplicates get the same result and no
    shuffle is needed. Ties resolve to the first language by name. Text that is null or has no
    letters gets ``und``, score 0 and null ``bits_per_byte``, as does all text if no language was
    trained. Existing columns with these names are overwritten. Empty input returns empty output.
    """
    prefer_small_batches(docs.sparkSession)
    prediction = _predict_language(models)
    output_columns = ("lang_pred", "score", "bits_per_byte")
    return docs.withColumns({name: prediction[name] for name in output_columns})


def filter_identified_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Return, unchanged, the rows ``identify_languages`` confidently assigns a trained language."""
    prefer_small_batches(docs.sparkSession)
    prediction = _predict_language(models)
    return docs.filter(
        (prediction.score >= min_score) & (prediction.bits_per_byte < max_bits_per_byte)
    )


def _predict_language(models: LanguageModels) -> Column:
    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_language_batch(texts, models)

    return predict(
        when(text_or_empty().rlike(r"\p{L}"), text_bytes()).otherwise(lit(b""))
    )


def _predict_language_batch(texts: pa.Array, models: LanguageModels) -> pa.StructArray:
    n_bytes = get_value_lengths(texts) * bool(models.trees)
    bits = models.code_lengths(texts) if models.trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    is_unknown = n_bytes == 0
    languages = pa.array([*models.trees, UNDETERMINED])
    columns = {
        "lang_pred": languages.take(
            np.where(is_unknown, len(models.trees), bits.argmin(axis=1))
        ),
        "score": np.where(
            is_unknown, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "bits_per_byte": pa.array(min_bits / np.maximum(n_bytes, 1), mask=is_unknown),
    }
    return pa.record_batch(columns).to_struct_array()


def _iter_ngram_chunks(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram ending at each byte of the texts, in chunks of bounded size.

    Each chunk also includes the indices of its texts and their start offsets within the chunk.
    """
    data = binary_to_numpy(texts)
    lengths = get_value_lengths(texts)
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(data), _BYTES_PER_STEP):
        stop = min(start + _BYTES_PER_STEP, len(data))
        symbols = data[max(start - order, 0) : stop].astype(np.uint16) + 1
        symbols = np.pad(symbols, (max(order - start, 0), 0))
        ngrams = np.zeros(stop - start, np.int64)
        for symbol_offset in range(order + 1):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[symbol_offset : symbol_offset + len(ngrams)]

        text_idx = np.flatnonzero(
            (lengths > 0) & (offsets[:-1] < stop) & (offsets[1:] > start)
        )
        text_starts = offsets[text_idx] - start
        for position in range(order):
            idx = text_starts + position
            ngrams[idx[(idx >= 0) & (idx < len(ngrams))]] &= _suffix_mask(position + 1)
        yield ngrams, text_idx, np.maximum(text_starts, 0)


def _suffix_mask(n_bytes: int | np.ndarray) -> int | np.ndarray:
    """Return the bitmask that selects the last ``n_bytes`` bytes of an n-gram."""
    return (1 << _SYMBOL_BITS * n_bytes) - 1


def _search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into the sorted keys for each value, and whether it is an exact match."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values
