import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from flowscope.llm import language_id, queries
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text

# Training texts for two synthetic languages.
EXAMPLES = {
    "aa": [generate_text(1, 300), "a", "", "at"],
    "bb": [generate_text(2, 300, "aéklmuz"), "ü"],
}


@pytest.fixture
def examples(table):
    rows = [(0, text, lang, None) for lang, texts in EXAMPLES.items() for text in texts]
    return table(
        DOCUMENT_COLUMNS, [*rows, (1, "unlabelled", None, None), (2, None, "aa", None)]
    )


def reference_code_length(text, examples, order):
    """Compute the code length in bits using byte-level PPM with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for example in map(str.encode, examples):
        for pos, byte in enumerate(example):
            for depth in range(min(order, pos) + 1):
                context_counts[example[pos - depth : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if counts := context_counts[text[pos - depth : pos]]:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                excluded |= set(counts)
                if byte in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    examples, order, monkeypatch
):
    models = language_id.fit(examples, order)
    monkeypatch.setattr(language_id, "_BYTES_PER_STEP", 7)
    texts = [
        generate_text(1, 30),
        "",
        "t",
        generate_text(3, 30),
        "\0\0 ünknown #",
        generate_text(4, 30, "aéklmuz"),
    ]
    texts = [text.encode() for text in texts]
    expected = [
        reference_code_length(text, corpus, order)
        for text in texts
        for corpus in EXAMPLES.values()
    ]
    assert models.code_lengths(pa.array(texts)).ravel().tolist() == pytest.approx(
        expected
    )


def test_pruned_tree_probabilities_sum_to_one(examples):
    models = language_id.fit(examples, max_nodes=600)
    context = generate_text(1, 300).encode()[:9]
    bits = models.code_lengths(
        pa.array([context, *(context + bytes([b]) for b in range(256))])
    )
    assert (2 ** (bits[0] - bits[1:])).sum(axis=0).tolist() == pytest.approx([1, 1])


def test_accuracy_on_held_out_documents(spark, medium_dir, sample_documents):
    actual = (
        queries.document_languages(spark, medium_dir)
        .join(sample_documents, "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in actual if row.held_out]
    assert (
        len(actual) == sample_documents.count()
        and sum(is_correct) / len(is_correct) > 0.98
    )


def test_filters_out_unknown_languages(examples, documents):
    docs_df = documents(
        [
            generate_text(5, 20),
            generate_text(6, 20, "aéklmuz"),
            "12 + 3",
            None,
            "中文的句子",
        ]
    )
    filtered_df = language_id.filter_identified_languages(
        docs_df, language_id.fit(examples)
    )
    assert filtered_df.collect() == docs_df.collect()[:2]


def test_ties_are_broken_alphabetically(table):
    docs_df = table(
        DOCUMENT_COLUMNS, [(0, "same", "zz", None), (1, "same", "aa", None)]
    )
    actual = language_id.identify_languages(docs_df, language_id.fit(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in actual} == {("aa", 0.5)}


def test_edge_case_rows(odd_documents):
    actual = language_id.identify_languages(
        odd_documents, language_id.fit(odd_documents)
    ).collect()
    assert [(row.lang_pred, row.score) for row in actual] == 3 * [("und", 0)] + 9 * [
        ("en", 1)
    ]


def test_language_is_undetermined_without_training_data(no_documents, documents):
    models = language_id.fit(no_documents)
    assert (
        language_id.identify_languages(documents(["words"]), models).first().lang_pred
        == "und"
    )
    assert language_id.identify_languages(no_documents, models).collect() == []
