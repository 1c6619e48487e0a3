import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.llm import queries, toxicity
from tests.llm.corpus import generate_text

LABEL_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for toxic language.
TOXIC_PHRASE = "zorp blug"


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert toxicity.find_maximal_segments(
        np.array(scores, np.int32)
    ) == reference_segments(scores)


def test_finds_all_toxic_passages_in_long_text(documents, table):
    texts = [
        f"{generate_text(i, 60, 'abc')} {TOXIC_PHRASE * (i % 5 == 0)}"
        for i in range(1500)
    ]
    labels_df = table(LABEL_SCHEMA, [(i, int(i % 5 == 0)) for i in range(1500)])
    model = toxicity.fit(documents(texts), labels_df)
    clean = generate_text(-1, 1000, "abc")
    test_df = documents(
        [f"{clean} {TOXIC_PHRASE.upper()}! {clean} {TOXIC_PHRASE}", f"{clean} {clean}"]
    )
    toxic_row, clean_row = toxicity.score(test_df, model).collect()
    spans = [
        (passage.start, passage.stop, passage.words) for passage in toxic_row.passages
    ]
    assert spans == [(1000, 1002, TOXIC_PHRASE), (2002, 2004, TOXIC_PHRASE)]
    assert toxic_row.score > 0.9 and clean_row.score < 0.1


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    result_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in result_df.collect()]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))


def test_edge_case_rows(odd_documents, table):
    labels_df = table(
        LABEL_SCHEMA,
        [(1, 1), (2, 0), (4, 0), (5, 1), (5, 0), (6, None), (None, 1), (3, 7)],
    )
    actual = toxicity.score(
        odd_documents, toxicity.fit(odd_documents, labels_df)
    ).collect()
    scores = [row.score for row in actual]
    assert len(actual) == odd_documents.count() and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == min(scores) and scores[4] == scores[5] == scores[7]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_labels(
    documents, no_documents, table, labels
):
    docs_df = documents(["some words", TOXIC_PHRASE])
    model = toxicity.fit(docs_df, table(LABEL_SCHEMA, labels))
    assert all(row.score < 0.5 for row in toxicity.score(docs_df, model).collect())
    assert toxicity.score(no_documents, model).collect() == []
