import hashlib

import pytest

from flowscope.llm import queries, queries_sql
from flowscope.llm.exact_dedup import find_exact_duplicates, find_duplicate_keys
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


def reference_groups(docs, choose):
    for doc_id, text, *_ in docs:
        ids = [
            other_id
            for other_id, other_text, *_ in docs
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(ids), doc_id == keep_id, digest


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.exact_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows(odd_documents, keep, choose):
    actual = find_exact_duplicates(odd_documents, keep).collect()
    assert_same_rows(actual, reference_groups(EDGE_CASE_DOCUMENTS, choose))


def test_deep_tree_aggregation_handles_hot_key(documents):
    texts = ["hot" if i % 3 == 0 else f"text {i % 170}" for i in range(600)]
    actual = find_exact_duplicates(
        documents(texts), fan_in=2, entries_per_merge=50
    ).collect()
    assert_same_rows(actual, reference_groups(list(enumerate(texts)), min))


def test_digest_collision_does_not_merge_distinct_keys(table):
    # Simulate a hash collision. The keys have trailing zero bytes, which must not be trimmed.
    key_a = bytes(32) + b"\1" + bytes(15)
    key_b = bytes(48)
    entries_df = table(
        "key binary, id long", [(key_a, 4), (key_b, 1), (key_a, 3), (key_b, 2)]
    )
    assert_same_rows(
        find_duplicate_keys(entries_df).collect(), [(key_a, 3, 2), (key_b, 1, 2)]
    )


def test_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []
