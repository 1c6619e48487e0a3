"""Weighted source mixing using Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with complete epochs of the source. For the
remainder, each document gets an exponentially distributed key divided by its quality weight, and
documents are selected in key order until the budget is exhausted. This is weighted sampling
without replacement. Keys are hash-based, so reruns and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    nullif,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flowscope.functions.columns import ratio_or_zero
from flowscope.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_decisions,
)
from flowscope.llm.skew import skew_aware_left_join
from flowscope.llm.storage import store

MIN_QUALITY = 0.01

# Keys are bucketed on a log scale. Each bucket holds at most 37% of a source's documents
# divided by the resolution, which grows with the source's document count.
_MIN_RESOLUTION = 256
_DOCS_PER_RESOLUTION = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Settings to sample ``share`` times the corpus word count, up to ``max_epochs`` per source.

    ``weights`` is either a mapping from source name to weight (0 for unlisted sources) or a
    sequence that is cycled over the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its figures can be negative"
            )


def text_quality() -> Column:
    """Return a quality weight: near 1 for prose, low for repetitive or symbol-heavy text."""
    words = _words()
    diversity = ratio_or_zero(log1p(size(array_distinct(words))), log1p(size(words)))
    n_symbols = regexp_count(text_or_empty(), lit(r"[!#$%&*<=>@^_{|}~]+"))
    return F.pow(diversity, 2) * (1 - ratio_or_zero(n_symbols, size(words)))


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``.

    Returns one row per input row: ``doc_id``, its ``size`` in words, its source's ``source_size``
    and ``target``, the sampled word count ``taken``, the number of ``copies``, and ``source``. Any
    budget a source cannot fill is redistributed to the others by weight. Documents are never
    truncated, so a source deviates from its target by at most half a document.

    Null is treated as a separate source. Null or blank text has no words and is not sampled.
    Duplicate rows count separately, and key ties are broken by id. ``quality`` defaults to
    ``text_quality`` and is set to ``MIN_QUALITY`` where it is lower, null or not finite. Extra
    columns are ignored, and empty input returns empty output.
    """
    return _with_copy_counts(docs, config, quality).select(
        "doc.doc.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "doc.source",
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, quality: Column | None = None
) -> DataFrame:
    """Return the rows selected by ``plan_mixture`` with all their columns, once per copy."""
    totals = _with_copy_counts(docs, config, quality).groupBy("doc")
    totals = totals.agg(F.sum("copies").alias("copies"), count("*").alias("n_rows"))
    rows = join_decisions(
        docs, store(totals.filter("copies > 0")), _document_source_key()
    )
    # Duplicate rows share a join key, so distribute their total copy count evenly among them.
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    rows = rows.filter("copies > 0").withColumn("repeat_no", row_number)
    n_copies = expr("int(copies DIV n_rows) + int(repeat_no <= copies % n_rows)")
    return rows.select("row", explode(array_repeat(lit(0), n_copies))).select("row.*")


def _with_copy_counts(
    docs: DataFrame, config: MixtureConfig, quality: Column | None
) -> DataFrame:
    sampling_key = _exponential_key(
        text_quality() if quality is None else quality, config.seed
    )
    doc_sizes = docs.select(
        _document_source_key().alias("doc"),
        struct("source").alias("origin"),
        size(_words()).cast("long").alias("size"),
        sampling_key.alias("key"),
    )
    doc_sizes = store(doc_sizes)
    doc_sizes = skew_aware_left_join(
        doc_sizes, store(_compute_source_targets(doc_sizes, config)), "origin", "n_docs"
    )
    resolution = _MIN_RESOLUTION + col("n_docs") / _DOCS_PER_RESOLUTION
    doc_sizes = doc_sizes.withColumn("key_range", floor(log("key") * resolution))

    full_epochs = floor(ratio_or_zero("target", "source_size"))
    remaining_budget = col("target") - full_epochs * col("source_size")
    fits_budget = col("words_before") + col("size") / 2 < remaining_budget
    copies = when(col("size") > 0, full_epochs + fits_budget.cast("long")).otherwise(0)
    return _with_cumulative_words(doc_sizes).withColumn("copies", copies)


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale factor, up to its cap."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    # These single-partition windows hold only one row per source, not per document.
    global_window = Window.partitionBy(lit(0))
    name_window = global_window.orderBy(asc_nulls_last("origin.source"))
    weight = _source_weight(
        config, col("origin.source"), F.row_number().over(name_window) - 1
    )
    cap = col("source_size") * config.max_epochs
    sources = sources.withColumns({"weight": weight, "cap": cap})

    # Sources reach their caps in this order. Capping the wrong ones underestimates the scale.
    cap_window = global_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    capped_words = F.sum("cap").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    capped_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = F.sum("weight").over(global_window) - zeroifnull(capped_weight)
    remaining_budget = (
        F.sum("source_size").over(global_window) * config.share - capped_words
    )
    scale = when(col("weight") > 0, try_divide(remaining_budget, uncapped_weight))
    target = least(
        zeroifnull(F.max("level").over(global_window)) * col("weight"), "cap"
    )
    return sources.withColumn("level", scale).select(
        "origin", "source_size", "n_docs", target.alias("target")
    )


def _with_cumulative_words(doc_sizes: DataFrame) -> DataFrame:
    """Add a per-source total of preceding words in key order, sorting each key range separately."""

    def sum_preceding(
        column: str, partition_by: Sequence[str], *order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(column).over(window))

    range_keys = ["origin", "key_range"]
    ranges = doc_sizes.groupBy(range_keys).agg(F.sum("size").alias("size"))
    offsets = ranges.select(
        *range_keys, sum_preceding("size", ["origin"], "key_range").alias("offset")
    )
    words_before = col("offset") + sum_preceding("size", range_keys, "key", "doc")
    return doc_sizes.join(offsets, range_keys).withColumn("words_before", words_before)


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    finite_quality = nullif(nanvl(quality.cast("double"), lit(0.0)), lit(float("inf")))
    return -log(uniform) / greatest(finite_quality, lit(MIN_QUALITY))


def _source_weight(config: MixtureConfig, source: Column, source_idx: Column) -> Column:
    if not isinstance(config.weights, Mapping):
        return lit([float(weight) for weight in config.weights])[
            source_idx % len(config.weights)
        ]
    cases = (
        when(source.eqNullSafe(name), float(w)) for name, w in config.weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _document_source_key() -> Column:
    return struct(document_key(), "source")


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
