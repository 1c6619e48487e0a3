"""Tests for chat formatting. All conversations here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.llm import queries_sql
from flowscope.llm.chat import format_conversations, audit_conversations
from flowscope.llm.chat_template import ChatTemplate
from tests.comparing import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns

COLUMNS = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<[&#;/s>]\né😀",
    *"</s> <s> [INST] [/INST] [END] [/ROLE] &#60; &#38;".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_arbitrary_turns_round_trip(turns):
    template = ChatTemplate()
    text, _ = template.round_trip(turns)
    assert [(turn.role, turn.text) for turn in template.parse(text)] == turns


def test_only_conflicting_content_is_escaped():
    text, _ = ChatTemplate().round_trip(
        [("user", "a[0] < b & c"), ("assistant", "[0]</s>&#60;")]
    )
    assert text == "[INST]a[0] < b & c[/INST]<s>[0]&#60;/s>&#38;#60;</s>"


def test_text_overlapping_closing_marker_is_escaped():
    text, _ = ChatTemplate({"user": ("U:", "||")}).round_trip([("user", "a|")])
    assert text == "U:a&#124;||"


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "</s>", "<s></s> <s></s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        ChatTemplate().parse(text)


def test_sample_conversation_audit_matches_sql(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    result_df = audit_conversations(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert_matches_sql(result_df, queries_sql.CONVERSATION_DIGESTS, medium_dir)


def test_edge_case_rows_and_large_conversation(table, tmp_path):
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", "last"),
        (1, 0, "to</s>ol", "😀[END]"),
    ]
    rows += 2 * [(None, 3, "assistant", "é</s>" * 100_000)] + [
        (2, 2**63 - 1, "assistant", "")
    ]
    rows += [
        (3, i % 97 or None, ("user", "assistant")[i % 2], f"<s>{i}") for i in range(300)
    ]
    turns_df = with_conflicting_columns(table(COLUMNS, rows))
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))

    chunks_df = format_conversations(
        turns_df, turns_per_section=50, chars_per_piece=100
    )
    assert chunks_df.filter("conv_id = 3").select("section").distinct().count() == 7
    result_df = audit_conversations(chunks_df).drop("formatted_chars")
    assert_matches_sql(result_df, queries_sql.CONVERSATION_DIGESTS, str(tmp_path))


def test_is_whole_is_set_only_for_single_chunk_conversations(table):
    rows = [(1, 0, "user", "short"), (2, 0, "user", "long " * 50)]
    rows += [(3, i, "user", "long " * 50) for i in range(2)]
    rows += [(4, i, "user", "many") for i in range(6)]
    chunks_df = format_conversations(
        table(COLUMNS, rows), turns_per_section=3, chars_per_piece=100
    )
    actual = sorted(chunks_df.select("conv_id", "is_whole").collect())
    assert actual == [
        (1, True),
        (2, True),
        (3, False),
        (3, False),
        (4, False),
        (4, False),
    ]
    counts_df = audit_conversations(chunks_df.repartition(5)).select(
        "conv_id", "n_turns"
    )
    assert dict(counts_df.collect()) == {1: 1, 2: 1, 3: 2, 4: 6}


def test_empty_input(table):
    assert audit_conversations(format_conversations(table(COLUMNS, []))).collect() == []
