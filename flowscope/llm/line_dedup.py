"""Boilerplate line removal using a log-template tree.

A fixed-depth tree routes each line to a *leaf* by its token count and leading tokens. Variable
fields are generalized in two steps. First, tokens containing a digit, ``@`` or ``/`` are masked.
Then each token's *support* is counted: the number of distinct lines in the leaf with that token at
the same position. Tokens with much lower support than most of their line become wildcards. The
result is the line's template.

Templates depend on counts rather than input order, so they are deterministic under any
partitioning, and a leaf of any size can be distributed across tasks.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from flowscope.llm.batches import (
    Batches,
    split_batches,
    get_value_lengths,
    lengths_to_offsets,
    prefer_small_batches,
    rebatch_by_key,
)
from flowscope.llm.documents import document_key, text_bytes, join_decisions
from flowscope.llm.skew import broadcast_if_small, skew_aware_left_join
from flowscope.llm.storage import store

MIN_DOCS = 3
MAX_LEAF_TOKENS = 1_000_000

_VARIABLE_TOKEN_PATTERN = re.compile(rb"[0-9@/]")
# The mask itself matches the variable pattern, so it cannot collide with a constant token.
_MASK_TOKEN = b"<0>"
_BYTES_PER_STEP = 2**22
_TOKENS_PER_CHUNK = 500_000
_VARIANT_SCHEMA = "leaf long, line long, n_rows long, tokens array<int>"


@dataclass(frozen=True)
class TemplateTree:
    """Rules for extracting templates from lines.

    ``leading_tokens`` is the tree depth below the token count. ``similarity`` is the minimum
    fraction of a line's tokens that its template keeps; it always keeps more than the leading ones.
    """

    leading_tokens: int = 2
    similarity: float = 0.65

    def __post_init__(self):
        if self.leading_tokens < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                "The depth cannot be negative, and the similarity must be in (0, 1]"
            )

    def tokens(self, line: bytes) -> list[bytes]:
        """Tokenize a line and mask variable tokens, unless most are variable (e.g. numeric rows)."""
        words = line.split()
        if not _VARIABLE_TOKEN_PATTERN.search(line):
            return words
        masked = [
            _MASK_TOKEN if _VARIABLE_TOKEN_PATTERN.search(word) else word
            for word in words
        ]
        return masked if 2 * masked.count(_MASK_TOKEN) <= len(words) else words

    def keys(self, tokens: list[bytes]) -> tuple[int, int]:
        """Return the hashes of a line's tree path and of the full line."""
        path = b" ".join([b"%d" % len(tokens), *tokens[: self.leading_tokens]])
        return _hash(path), _hash(b" ".join(tokens))

    def templates(self, variants: pa.RecordBatch, supports: np.ndarray) -> pa.Array:
        """Return each line's template hash given token supports, or null if it has no wildcards."""
        lengths = get_value_lengths(variants["tokens"])
        offsets = lengths_to_offsets(lengths)
        line_idx = np.repeat(np.arange(len(lengths)), lengths)
        min_constant_tokens = np.maximum(
            np.ceil(self.similarity * lengths), self.leading_tokens + 1
        )
        min_constant_tokens = np.minimum(min_constant_tokens.astype(np.int64), lengths)
        sorted_supports = np.sort(line_idx << 40 | supports) & (1 << 40) - 1
        reference_support = sorted_supports[offsets[1:] - min_constant_tokens]
        is_constant = 2 * supports > reference_support[line_idx]

        pattern = variants["tokens"].flatten().to_numpy() * is_constant
        leaves = variants["leaf"].to_numpy()
        templates = [None] * len(lengths)
        for i in np.unique(line_idx[~is_constant]):
            line_pattern = pattern[offsets[i] : offsets[i + 1]]
            templates[i] = _hash(leaves[i].tobytes() + line_pattern.tobytes())
        return pa.array(templates, pa.int64())


def remove_recurring_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = False,
    max_leaf_tokens: int = MAX_LEAF_TOKENS,
) -> DataFrame:
    """Drop every line whose template occurs in at least ``min_docs`` documents.

    Returns one row per input row: a ``row`` struct with all input columns and the cleaned ``text``,
    plus ``n_lines`` and ``n_dropped``. With ``keep_first``, each template's lines are kept in the
    document with the smallest id, so that heavily duplicated text is not removed entirely.

    Lines are split on line feeds and may be any length. Blank lines are always kept, and null text
    stays null and has no lines. Rows with the same id and text count as one document, rows tied on
    the smallest id all count as first, and null ids sort last. Empty input returns empty output.
    ``max_leaf_tokens`` is the token limit for processing a leaf in a single task, and does not
    affect the result.
    """
    prefer_small_batches(docs.sparkSession)
    lines = _assign_line_templates(docs, tree, max_leaf_tokens)
    template_stats = lines.groupBy("template").agg(
        count_distinct("doc").alias("n_docs"),
        count("*").alias("n_rows"),
        F.min("doc.doc_id").alias("first_id"),
    )
    recurring = store(template_stats.filter(col("n_docs") >= min_docs))
    dropped_lines = skew_aware_left_join(lines, recurring, "template", "n_rows").filter(
        "n_docs IS NOT NULL"
    )
    if keep_first:
        dropped_lines = dropped_lines.filter("NOT doc.doc_id <=> first_id")
    decisions = store(
        dropped_lines.groupBy("doc").agg(collect_set("line_no").alias("dropped"))
    )

    rows = join_decisions(docs, decisions).withColumn("lines", split("row.text", "\n"))
    retained_idx = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    cleaned_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    text = when(isnull("dropped"), col("row.text")).otherwise(cleaned_text)
    return rows.select(
        col("row").withField("text", text).alias("row"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
    )


def _assign_line_templates(
    docs: DataFrame, tree: TemplateTree, max_leaf_tokens: int
) -> DataFrame:
    """Materialize ``doc``, ``line_no`` and ``template`` for every non-blank line."""
    texts = docs.select(document_key(), text_bytes().alias("text"))
    lines = texts.mapInArrow(
        partial(_assign_line_keys, tree),
        f"doc {texts.schema['doc'].dataType.simpleString()}, "
        "line_no int, n_tokens int, leaf long, line long",
    )
    lines = store(lines)
    leaves = lines.groupBy("leaf").agg(
        (F.sum("n_tokens") > max_leaf_tokens).alias("is_large")
    )
    large_leaves = broadcast_if_small(store(leaves.filter("is_large")))

    # Each small leaf is processed in a single task. Large leaves are partitioned by line hash.
    variants = store(
        texts.select("text")
        .mapInArrow(partial(_count_line_variants, tree), _VARIANT_SCHEMA)
        .join(large_leaves, "leaf", "left")
        .withColumn("shard", when(col("is_large"), col("line")).otherwise(col("leaf")))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_generalize_small_leaves, tree), f"{_VARIANT_SCHEMA}, template long"
        )
    )
    columns = ["line", "n_rows", "template"]
    large_leaf_templates = _generalize_large_leaves(
        variants.filter("template IS NULL"), tree
    )
    templates = store(
        variants.select(columns)
        .union(large_leaf_templates)
        .filter("template IS NOT NULL")
    )
    lines = skew_aware_left_join(
        lines.select("doc", "line_no", "line"), templates, "line", "n_rows"
    )
    return store(
        lines.selectExpr("doc", "line_no", "coalesce(template, line) AS template")
    )


def _assign_line_keys(tree: TemplateTree, batches: Batches) -> Batches:
    for docs in split_batches(batches, "text", _BYTES_PER_STEP):
        records = [
            (i, line_no, len(tokens), *tree.keys(tokens))
            for i, text in enumerate(docs["text"].to_pylist())
            for line_no, tokens in enumerate(map(tree.tokens, text.split(b"\n")))
            if tokens
        ]
        row_idx, line_idx, n_tokens, leaves, lines = (
            np.array(records, np.int64).reshape(-1, 5).T
        )
        metadata = {
            "line_no": line_idx.astype(np.int32),
            "n_tokens": n_tokens.astype(np.int32),
        }
        keys = {"leaf": pa.array(leaves), "line": pa.array(lines)}
        yield pa.record_batch({"doc": docs["doc"].take(row_idx), **metadata, **keys})


def _count_line_variants(tree: TemplateTree, batches: Batches) -> Batches:
    """Yield the distinct lines in each chunk, with their counts and token hashes."""
    for docs in split_batches(batches, "text", _BYTES_PER_STEP):
        counts, lengths, hashes = Counter(), [], []
        for tokens in map(
            tree.tokens, b"\n".join(docs["text"].to_pylist()).split(b"\n")
        ):
            if tokens:
                counts[keys := tree.keys(tokens)] += 1
                if counts[keys] == 1:
                    lengths.append(len(tokens))
                    hashes += map(zlib.crc32, tokens)
        leaves, lines = np.array(list(counts), np.int64).reshape(-1, 2).T
        hashes = np.array(hashes, np.uint32).view(np.int32)
        variants = {
            "leaf": pa.array(leaves),
            "line": pa.array(lines),
            "n_rows": pa.array(counts.values(), pa.int64()),
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), hashes
            ),
        }
        yield pa.record_batch(variants)


def _generalize_small_leaves(tree: TemplateTree, batches: Batches) -> Batches:
    """Yield templates for small leaves, and distinct lines with null templates for large ones."""
    shards = rebatch_by_key(
        split_batches(batches, "tokens", _TOKENS_PER_CHUNK), "shard"
    )
    for variants in map(_deduplicate_variants, shards):
        large = variants.filter(variants["is_large"]).drop_columns("is_large")
        yield large.append_column("template", pa.nulls(len(large), pa.int64()))

        small = variants.filter(variants["is_large"].is_null())
        _, leaf_idx, leaf_sizes = np.unique(
            small["leaf"], return_inverse=True, return_counts=True
        )
        small = small.filter(leaf_sizes[leaf_idx] > 1)
        templates = tree.templates(small, _count_token_support(small))
        result = small.select(["leaf", "line", "n_rows"])
        result = result.append_column(
            "tokens", pa.nulls(len(small), small["tokens"].type)
        )
        yield result.append_column("template", templates).filter(templates.is_valid())


def _generalize_large_leaves(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``line``, ``n_rows`` and ``template``, aggregating token support across tasks."""

    def assign_templates(batches: Batches) -> Batches:
        for lines in batches:
            templates = tree.templates(lines, lines["supports"].flatten().to_numpy())
            yield lines.select(["line", "n_rows"]).append_column("template", templates)

    tokens = variants.select("*", posexplode("tokens").alias("place", "token"))
    tokens = tokens.select(
        "line", "n_rows", struct("leaf", "place", "token").alias("cell")
    )
    support_counts = (
        tokens.groupBy("cell").agg(count("*").alias("support")).filter("support > 1")
    )
    token_support = struct(
        "cell.place", "cell.token", coalesce("support", lit(1)).alias("n")
    )
    return (
        skew_aware_left_join(tokens, store(support_counts), "cell", "support")
        .groupBy("cell.leaf", "line", "n_rows")
        .agg(sort_array(collect_list(token_support)).alias("cells"))
        .selectExpr(
            "leaf", "line", "n_rows", "cells.token AS tokens", "cells.n AS supports"
        )
        .mapInArrow(assign_templates, "line long, n_rows long, template long")
    )


def _count_token_support(variants: pa.RecordBatch) -> np.ndarray:
    """Count lines sharing each token and position. Expects distinct lines of complete leaves."""
    lengths = get_value_lengths(variants["tokens"])
    starts = lengths_to_offsets(lengths)[:-1]
    _, first_idx, leaf_idx = np.unique(
        variants["leaf"], return_index=True, return_inverse=True
    )
    # Identify each (leaf, position) pair by its flattened token index in the leaf's first line.
    positions = np.arange(lengths.sum()) + np.repeat(
        starts[first_idx][leaf_idx] - starts, lengths
    )
    token_keys = positions << 32 | variants["tokens"].flatten().to_numpy().view(
        np.uint32
    )
    _, key_idx, counts = np.unique(token_keys, return_inverse=True, return_counts=True)
    return counts[key_idx]


def _deduplicate_variants(variants: pa.RecordBatch) -> pa.RecordBatch:
    _, first_idx, line_idx = np.unique(
        variants["line"], return_index=True, return_inverse=True
    )
    n_rows = np.bincount(line_idx, variants["n_rows"].to_numpy()).astype(np.int64)
    deduplicated = variants.select(["leaf", "line", "tokens", "is_large"]).take(
        first_idx
    )
    return deduplicated.add_column(2, "n_rows", pa.array(n_rows))


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63
