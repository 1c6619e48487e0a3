import itertools
import unicodedata

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.llm.word_splitting import SPLIT_PATTERN, split_words


def assert_split_matches_regex(texts, **options):
    expected = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert split_words(pa.array(texts, pa.string()), **options).to_pylist() == expected


def test_all_short_combinations_of_representative_characters():
    combinations = (
        itertools.product("'sl1. \n\u3000", repeat=length) for length in range(6)
    )
    texts = list(map("".join, itertools.chain(*combinations)))
    assert_split_matches_regex(texts)
    assert_split_matches_regex(["".join(texts)], bytes_per_step=50)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("'strevmld \t\x1c\xa0é٣中😀")), st.integers(1, 50))
def test_split_is_independent_of_other_texts_and_chunk_size(texts, bytes_per_step):
    assert_split_matches_regex(texts, bytes_per_step=bytes_per_step)


def test_contractions_within_and_across_text_boundaries():
    text = "it's don't we're I've I'm he'll she'd'll 'd ''s o'slo"
    assert_split_matches_regex(
        [part for i in range(60) for part in (text[:i], text[i:])]
    )


def test_all_assigned_unicode_characters_in_one_long_text():
    characters = map(chr, range(0x110000))
    assigned = (
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    )
    assert_split_matches_regex(
        ["", "".join(f"a{char}1{char}." for char in assigned), " end "]
    )


def test_empty_input():
    assert_split_matches_regex([])
