"""Toxic passage detection using maximal-scoring segments of token log-odds.

A token's score is its log-odds of coming from a toxic text, smoothed by a Dirichlet prior, minus a
small penalty. One linear scan (Ruzzo and Tompa, 1999) finds all maximal segments of a text. In
clean text of ``n`` tokens, about ``K * n * exp(-lambda * S)`` segments reach a score ``S`` by
chance (Karlin and Altschul, 1990). That is a segment's E-value, and a passage is significant if it
is low. A text's evidence is the sum of ``-ln E`` over its passages, so a few toxic words are not
diluted by a long text, and length alone does not raise the score of a clean text.
"""

import dataclasses
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    explode_outer,
    lit,
    log,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    xxhash64,
)

from flowscope.llm.batches import (
    bounded_slices,
    get_value_lengths,
    lengths_to_offsets,
    prefer_small_batches,
)
from flowscope.llm.documents import text_or_empty
from flowscope.llm.skew import select_most_frequent
from flowscope.llm.storage import store

MAX_EXAMPLES = 100_000
MAX_VOCABULARY = 500_000
PRIOR_STRENGTH = 4.0
TOKEN_PENALTY = 1.0
MAX_E_VALUE = 0.5

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_TOKEN_BYTES = 64
_TOKENS_PER_CHUNK = 1_000_000

# Scores are fixed-point integers at this scale, so that ties between segments are exact.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class TokenOdds:
    """Document frequencies of each vocabulary token in toxic and clean examples."""

    tokens: pa.Array
    n_toxic: np.ndarray
    n_clean: np.ndarray
    prior_strength: float
    penalty: float

    def scores(self, held_out_label: int | None = None) -> np.ndarray:
        """Return each token's score, followed by the out-of-vocabulary score.

        If ``held_out_label`` is given, one example of that class is left out of the counts. Each
        class has a symmetric Dirichlet prior proportional to its size, so an unseen token has even
        odds.
        """
        toxic_share = (self.n_toxic.sum() + 1) / (
            self.n_toxic.sum() + self.n_clean.sum() + 2
        )
        toxic = (
            np.maximum(self.n_toxic - (held_out_label == 1), 0) / toxic_share
            + self.prior_strength
        )
        clean = (
            np.maximum(self.n_clean - (held_out_label == 0), 0) / (1 - toxic_share)
            + self.prior_strength
        )
        log_odds = np.append(np.log(toxic / clean), 0.0)
        return np.rint((log_odds - self.penalty) * _UNITS_PER_NAT).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Token odds, the null distribution of segment scores, and logistic calibration parameters."""

    odds: TokenOdds
    decay: float
    segments_per_token: float
    max_e_value: float
    slope: float = 0.0
    intercept: float = 0.0


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_vocabulary: int = MAX_VOCABULARY,
    prior_strength: float = PRIOR_STRENGTH,
    token_penalty: float = TOKEN_PENALTY,
    max_e_value: float = MAX_E_VALUE,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Uses up to ``max_examples`` labelled ids, sampled by hash, and up to ``max_vocabulary`` of the
    most frequent tokens. Identical texts are deduplicated and count as toxic if any copy is.
    Calibration uses leave-one-out scores. Unless both classes have examples, all texts get the same
    score, which is below 0.5 unless the examples are toxic.
    """
    prefer_small_batches(docs.sparkSession)
    examples = _select_training_examples(docs, labels, max_examples)
    odds = _fit_token_odds(examples, max_vocabulary, prior_strength, token_penalty)
    scan = _scan_segments(odds, _tokenize(), col("toxic"))
    scans_df = store(examples.select("toxic", scan.alias("scan")))

    n_segments, total_score, n_tokens = (
        scans_df.filter("toxic = 0")
        .selectExpr(
            "zeroifnull(sum(size(scan.segments)))",
            "zeroifnull(sum(aggregate(scan.segments.score, 0D, (total, score) -> total + score)))",
            "zeroifnull(sum(scan.n_tokens))",
        )
        .first()
    )
    # Maximum likelihood for an exponential tail, with one segment of one nat as a prior.
    decay = (n_segments + 1) / (total_score + 1)
    rate = (n_segments + 1) / (n_tokens + 1)
    model = ToxicityModel(odds, round(decay, 9), rate, max_e_value)

    evidence = _compute_evidence(_select_significant_segments(col("scan"), model))
    points = scans_df.select(evidence.alias("x"), "toxic").toArrow().sort_by("x")
    slope, intercept = _fit_logistic_curve(
        points["x"].to_numpy(), points["toxic"].to_numpy()
    )
    return dataclasses.replace(model, slope=slope, intercept=intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and toxic ``passages``.

    Each passage has ``start`` and ``stop`` token offsets, a ``score`` in nats, its ``words``, and
    its ``surprise``, which is ``-ln E``.

    Rows are scored independently and without truncation, so duplicates get the same result and no
    shuffle is needed. A null or empty text has no passages and the lowest score. Extra columns are
    ignored, and empty input produces empty output.
    """
    prefer_small_batches(docs.sparkSession)
    scans_df = docs.select(
        "doc_id", _scan_segments(model.odds, _tokenize(), lit(None)).alias("scan")
    )
    passages_df = scans_df.select(
        "doc_id", _select_significant_segments(col("scan"), model).alias("passages")
    )
    logit = model.intercept + model.slope * _compute_evidence(col("passages"))
    return passages_df.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "passages"
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return ``(start, stop, score)`` for every maximal-scoring segment (Ruzzo-Tompa).

    These are the highest-scoring segment and, recursively, the best ones on either side of it.
    """
    prefix_sums = np.cumsum(scores, dtype=np.int64)
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry holds start, stop, the prefix sum at both, and the index of the nearest previous
    # segment that starts at a lower prefix sum.
    segments: list[tuple[int, int, int, int, int]] = []
    for i, high, token_score in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        scores[positive_idx].tolist(),
    ):
        start, low, prev_idx = i, high - token_score, len(segments) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = segments[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((start, i + 1, low, high, prev_idx))
    return [(start, stop, high - low) for start, stop, low, high, _ in segments]


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Materialize each distinct ``text`` and its ``toxic`` label for up to ``limit`` ids."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = store(valid_labels.agg(F.max("toxic").cast("int").alias("toxic")))
    # Downsample first so that a single task does not have to merge every partition's top rows.
    stride = max(valid_labels.count() // (2 * limit), 1)
    sampled_df = valid_labels.filter(xxhash64("doc_id") % stride == 0)
    sampled_df = sampled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return store(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _fit_token_odds(
    examples: DataFrame, limit: int, prior: float, penalty: float
) -> TokenOdds:
    counts_df = (
        examples.select(
            "toxic", explode_outer(array_distinct(_tokenize())).alias("token")
        )
        .filter(octet_length("token") <= _MAX_TOKEN_BYTES)
        .groupBy("token")
        .agg(count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    )
    vocab = select_most_frequent(store(counts_df), limit).toArrow()
    n_toxic = vocab["n_toxic"].to_numpy()
    n_clean = vocab["n"].to_numpy() - n_toxic
    return TokenOdds(vocab["token"].combine_chunks(), n_toxic, n_clean, prior, penalty)


def _scan_segments(odds: TokenOdds, tokens: Column, held_out_label: Column) -> Column:
    """Compute a text's ``n_tokens`` and maximal ``segments``, scored leave-one-out if labelled."""

    @arrow_udf(
        "n_tokens long, segments array<struct<start: int, stop: int, score: double, words: string>>"
    )
    def scan_udf(texts: pa.Array, held_out_labels: pa.Array) -> pa.Array:
        scores = np.stack([odds.scores(label) for label in (0, 1, None)])
        row_idx = held_out_labels.fill_null(2).to_numpy()
        chunks = bounded_slices(get_value_lengths(texts), _TOKENS_PER_CHUNK)
        results = [
            _scan_segments_batch(texts[chunk], odds.tokens, scores, row_idx[chunk])
            for chunk in chunks
        ]
        return pa.concat_arrays(results)

    return scan_udf(tokens, held_out_label.cast("int"))


def _scan_segments_batch(
    texts: pa.Array, vocab: pa.Array, scores: np.ndarray, row_idx: np.ndarray
) -> pa.Array:
    """Find maximal segments in tokenized texts; ``row_idx`` picks each text's row of ``scores``."""
    tokens = texts.flatten()
    lengths = get_value_lengths(texts)
    token_ids = pc.index_in(tokens, value_set=vocab).fill_null(len(vocab)).to_numpy()
    offsets = lengths_to_offsets(lengths)
    scores_by_text = np.split(
        scores[np.repeat(row_idx, lengths), token_ids], offsets[1:-1]
    )
    segments_by_text = [
        find_maximal_segments(text_scores) for text_scores in scores_by_text
    ]

    counts = np.array([len(segments) for segments in segments_by_text])
    flat_segments = [segment for segments in segments_by_text for segment in segments]
    start, stop, scaled_scores = np.array(flat_segments, np.int64).reshape(-1, 3).T
    # Segments and the gaps between them alternate, so every second list of tokens is a segment.
    bounds = np.column_stack([start, stop]) + np.repeat(offsets[:-1], counts)[:, None]
    spans = pa.ListArray.from_arrays(
        np.append(bounds, len(tokens)).astype(np.int32), tokens
    )
    segments = {
        "start": start.astype(np.int32),
        "stop": stop.astype(np.int32),
        "score": scaled_scores / _UNITS_PER_NAT,
        "words": pc.binary_join(spans[::2], " "),
    }
    segments = pa.record_batch(segments).to_struct_array()
    segments = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), segments
    )
    return pa.record_batch(
        {"n_tokens": lengths, "segments": segments}
    ).to_struct_array()


def _select_significant_segments(scan: Column, model: ToxicityModel) -> Column:
    """Return the significant segments, each with its negative log E-value as ``surprise``."""
    log_expected_segments = log(model.segments_per_token * scan.n_tokens)

    def add_surprise(segment: Column) -> Column:
        return segment.withField(
            "surprise", model.decay * segment.score - log_expected_segments
        )

    threshold = -math.log(model.max_e_value)
    return F.filter(
        transform(scan.segments, add_surprise),
        lambda segment: segment.surprise > threshold,
    )


def _compute_evidence(passages: Column) -> Column:
    """Return ``log1p`` of the passages' total surprise, the input to the logistic calibration."""
    return log1p(
        aggregate(passages, lit(0.0), lambda acc, passage: acc + passage.surprise)
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method; weak L2 regularization keeps them finite."""
    n_toxic = int(labels.sum())
    intercept_only = 0.0, math.log((n_toxic + 0.5) / (len(labels) - n_toxic + 1))
    if n_toxic in (0, len(labels)):
        return intercept_only
    features = np.column_stack([evidence, np.ones(len(labels))])
    weights = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (labels - probs) - ridge * weights)
        weights += step / max(1.0, np.abs(step).max() / 2)
    return tuple(weights.round(9).tolist()) if weights[0] > 0 else intercept_only
