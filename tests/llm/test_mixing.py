import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from flowscope.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    plan_mixture,
    text_quality,
)
from flowscope.llm.queries import MIXTURE_CONFIG
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_COLUMNS, EDGE_CASE_DOCUMENTS, generate_text


def reference_targets(sizes):
    """Allocate target sizes by weight, redistributing excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: i % 3 + 1 for i, name in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= {name: 3 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_meets_targets(plan_rows, docs):
    word_counts = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in docs
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in plan_rows], word_counts
    )
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in reference_targets(sizes).items():
        rows = by_source[name]
        ((source_size, actual_target),) = {
            (row.source_size, row.target) for row in rows
        }
        assert (source_size, actual_target) == (sizes[name], pytest.approx(target))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target / max(sizes[name], 1)
        assert {row.copies for row in rows if row.size} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_sample_sources_meet_targets_regardless_of_partitioning(sample_documents):
    docs_df = sample_documents.select("doc_id", "text", "lang", "source")
    plan_rows = plan_mixture(docs_df, MIXTURE_CONFIG).collect()
    assert_meets_targets(plan_rows, docs_df.collect())
    assert_same_rows(
        plan_mixture(docs_df.repartition(5), MIXTURE_CONFIG).collect(), plan_rows
    )


def test_edge_case_rows_with_capped_sources(odd_documents):
    plan_rows = plan_mixture(odd_documents, MIXTURE_CONFIG).collect()
    assert_meets_targets(plan_rows, EDGE_CASE_DOCUMENTS)
    mixed_df = sample_mixture(odd_documents, MIXTURE_CONFIG)
    assert mixed_df.columns == odd_documents.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_downsampling_is_weighted_by_quality(documents):
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    sampled = sample_mixture(
        documents(20_000 * ["word"]), MixtureConfig({"web": 1}, share=0.05), quality
    ).collect()
    assert len(sampled) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(795, abs=45)


def test_splits_copies_across_duplicates_and_excludes_unconfigured_sources(table):
    rows = 4 * [(1, "a b", None, None)] + [(2, "c d", None, "other")]
    mixed_df = sample_mixture(
        table(DOCUMENT_COLUMNS, rows), MixtureConfig({None: 1}), lit(math.nan)
    )
    assert mixed_df.collect() == 5 * rows[:1]


def test_text_quality_scores_prose_above_spam(documents):
    texts = [
        generate_text(1, 80),
        "spam " * 80,
        generate_text(1, 80).replace(" ", "!! "),
    ]
    prose_score, *spam_scores = (
        score for (score,) in documents(texts).select(text_quality()).collect()
    )
    assert prose_score > 0.9 and max(spam_scores) < 0.1


def test_empty_input_and_null_text(no_documents, documents):
    assert plan_mixture(no_documents, MIXTURE_CONFIG).collect() == []
    assert plan_mixture(documents([None]), MIXTURE_CONFIG).collect() == [
        (0, 0, 0, 0.0, 0, 0, "web")
    ]
