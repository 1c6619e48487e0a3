import hashlib
import random
import string
import struct

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from flowscope.llm import bpe, queries
from flowscope.llm.word_splitting import SPLIT_PATTERN
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

# Includes Unicode-only whitespace, and a letter and a digit added in Unicode 15.
FRAGMENTS = [
    *"ab eé0٣Ⅷ½'.-\n\r\t\x00\x1c\x85\xa0\u180e\u2003\u3000\ufeff\u0301中😀\U0001e4d0\U00011f50",
    *("'s", "'LL", "  ", "the", "aaa", "...", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library_encode(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_sample_document_token_ids_match_tiktoken(
    spark, medium_dir, sample_documents, library_encode
):
    def build_expected_row(doc):
        ids = library_encode(doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text = doc.text.encode()
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (packed, text)),
        )

    result_df = queries.token_round_trip(spark, medium_dir)
    # Detect exchanges by their plan ID, since the word "Exchange" is also in the vocabulary.
    assert "plan_id=" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.collect(), map(build_expected_row, sample_documents.collect())
    )


@pytest.mark.parametrize("max_shared_words", [0, 50, 100_000])
def test_shared_and_rare_words_encode_identically(
    documents, vocabulary, library_encode, max_shared_words
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=i % 40)) for i in range(600)]
    encoded_df = bpe.encode(documents(texts), vocabulary, max_shared_words)
    decoded_col = vocabulary.decode(col("token_ids")).alias("text")
    actual = encoded_df.select("token_ids", decoded_col).collect()
    assert actual == [(library_encode(text), text.encode()) for text in texts]


def test_chunked_encoding_of_long_words_matches_tiktoken(
    documents, vocabulary, library_encode
):
    rng = random.Random(1)
    cjk_chars = "".join(map(chr, range(0x4E00, 0x9FA0)))
    alphabets = {
        string.ascii_letters: 100_000,
        string.ascii_lowercase: 20_000,
        cjk_chars: 20_000,
    }
    alphabets |= {string.punctuation: 20_000, "😀🙂\x00": 2_000, "acgt": 2_000}
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, max_length in alphabets.items()
        for length in (32, 33, 34, max_length)
    ]
    actual = bpe.encode(documents(texts), vocabulary).collect()
    assert [row.token_ids for row in actual] == [library_encode(text) for text in texts]


def test_plan_encodes_once_without_lambda_functions(spark, documents, tmp_path):
    documents(["one text", "and another"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan = get_physical_plan(queries.token_round_trip(spark, str(tmp_path)))
    counts = [
        plan.count(name)
        for name in ("lambdafunction", "ArrowEvalPython (", "tokenized(")
    ]
    assert counts == [0, 1, 1]


@pytest.mark.parametrize("bytes_per_step", [1, 100, 100_000])
def test_batch_encoding_merges_equal_ranks_left_to_right(
    vocabulary, library_encode, bytes_per_step
):
    units = ("a", "ab", "aab", " ", ".", "0", "中", "😀")
    words = [unit * n for n in (*range(20), 1001) for unit in units]
    actual = vocabulary.merge_table.encode(
        pa.array(["skipped", *words])[1:], bytes_per_step
    )
    assert actual.to_pylist() == [library_encode(word) for word in words]


def test_words_with_same_prefix_and_suffix_do_not_collide(
    documents, vocabulary, library_encode
):
    texts = [f"internat{letter}onalised" for letter in "aeiou"]
    actual = bpe.encode(documents(texts), vocabulary).collect()
    assert [row.token_ids for row in actual] == [library_encode(text) for text in texts]


def test_skips_null_ids_and_rejects_unknown_ids(table):
    decoded_col = bpe.concatenate_pieces(col("ids"), [b"a", b"bc"])
    assert (
        table("ids array<int>", [[[1, None, 0]]]).select(decoded_col).first()[0]
        == b"bca"
    )
    for unknown_id in (2, -1):
        with pytest.raises(PySparkException, match="out of bounds"):
            table("ids array<int>", [[[unknown_id]]]).select(decoded_col).collect()


def test_edge_case_rows(odd_documents, vocabulary, library_encode):
    encoded_df = bpe.encode(odd_documents, vocabulary)
    assert encoded_df.columns == odd_documents.columns
    expected = [library_encode(text or "") for _, text, *_ in EDGE_CASE_DOCUMENTS]
    assert [row.token_ids for row in encoded_df.collect()] == expected


def test_invalid_utf8_is_encoded_as_replacement_character(
    table, vocabulary, library_encode
):
    # Deliberately invalid UTF-8.
    docs_df = table("data string", [["61ff2062"]]).selectExpr(
        "string(unhex(data)) AS text"
    )
    actual = bpe.encode(docs_df, vocabulary).select("token_ids").first()
    assert actual.token_ids == library_encode("a\ufffd b")


def test_partial_character_tokens_decode_to_raw_bytes(table, vocabulary):
    ids = [vocabulary.pieces.index(piece) for piece in (b"\xff", b"\xe4", b"a")]
    ids_df = table("ids array<int>", [[ids], [None], [[]]])
    decoded = ids_df.select(vocabulary.decode(col("ids")).alias("data")).collect()
    assert [row.data for row in decoded] == [b"\xff\xe4a", None, b""]


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        bpe.Vocabulary([*(bytes([byte]) for byte in range(256)), b"abc"])


def test_empty_input(no_documents, vocabulary):
    assert bpe.encode(no_documents, vocabulary).collect() == []
