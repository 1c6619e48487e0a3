import math
import random
import re
from collections import Counter, defaultdict

import pytest

from flowscope.llm.line_dedup import remove_recurring_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text


def plain_tokens(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = [None if re.search("[0-9@/]", word) else word for word in words]
    return tuple(masked if masked.count(None) <= len(words) / 2 else words)


def reference_line_dedup(docs):
    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    distinct_lines = {
        plain_tokens(line) for _, text in docs for line in text.split("\n")
    } - {()}
    support = Counter(
        key for tokens in distinct_lines for key in get_token_keys(tokens)
    )
    templates = {}
    for tokens in distinct_lines:
        ranked_support = sorted(
            (support[key] for key in get_token_keys(tokens)), reverse=True
        )
        baseline = ranked_support[: max(math.ceil(0.65 * len(tokens)), 3)][-1]
        templates[tokens] = tuple(
            key for key in get_token_keys(tokens) if support[key] > baseline / 2
        )
    doc_ids_by_template = defaultdict(set)
    for doc_id, text in docs:
        for tokens in filter(None, map(plain_tokens, text.split("\n"))):
            doc_ids_by_template[templates[tokens]].add(doc_id)
    for doc_id, text in docs:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_template[templates.get(plain_tokens(line))]) < 3
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(docs_df, **options):
    result_df = remove_recurring_lines(docs_df, **options)
    return result_df.select("row.doc_id", "row.text", "n_lines", "n_dropped").collect()


def test_removes_templated_lines_and_preserves_prose(documents):
    # Synthetic bylines.
    city_by_author = {"ann": "oslo", "bo": "lima", "cy": "rome"}
    bodies = [f"It was {generate_text(i, 9)}\n\n{i} {i + 1} {i + 2}" for i in range(3)]
    bodies[0] += "\nshared by two" * 3
    bodies[1] += "\nshared by two"
    texts = [
        f"Posted by {author} in the {city} office\n{body}\n Page {i}  of 9\r"
        for i, (body, (author, city)) in enumerate(zip(bodies, city_by_author.items()))
    ]
    assert [row.text for row in sorted(run_line_dedup(documents(texts)))] == bodies
    keep_first_rows = sorted(run_line_dedup(documents(texts), keep_first=True))
    assert [row.text for row in keep_first_rows] == [texts[0], *bodies[1:]]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_leaf_tokens", [0, 400, 10**6])
def test_templates_are_independent_of_leaf_size_limit(documents, max_leaf_tokens):
    rng = random.Random(0)
    words = [*"abcdefghij", "7"]
    weights = [60, 20, 5, 3, 2, 1, 1, 1, 1, 1, 6]
    lines = [
        " ".join(rng.choices(words, weights, k=rng.randrange(11))) for _ in range(1200)
    ]
    texts = ["\n".join(lines[i::300]) for i in range(300)]
    actual = run_line_dedup(documents(texts), max_leaf_tokens=max_leaf_tokens)
    assert_same_rows(actual, reference_line_dedup(list(enumerate(texts))))


def test_sample_documents_match_reference(sample_documents):
    docs_df = sample_documents.select("doc_id", "text")
    assert_same_rows(run_line_dedup(docs_df), reference_line_dedup(docs_df.collect()))


def test_edge_case_rows(odd_documents):
    unchanged_df = remove_recurring_lines(odd_documents).select("row.*")
    assert_same_rows(unchanged_df.collect(), odd_documents.collect())
    duplicate_text = generate_text(1, 40)
    expected = [
        (doc_id, "" if text == duplicate_text else text)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        [row[:2] for row in run_line_dedup(odd_documents, min_docs=2)], expected
    )


def test_empty_input_and_blank_documents(no_documents, documents):
    assert run_line_dedup(no_documents) == []
    assert_same_rows(
        run_line_dedup(documents([None, "\n"])), [(0, None, 0, 0), (1, "\n", 2, 0)]
    )
