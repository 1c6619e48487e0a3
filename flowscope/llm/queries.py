"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables, each
stored as ``<name>.parquet``.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    regexp_extract,
    sha2,
    size,
    zeroifnull,
)

from flowscope.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    simhash,
    toxicity,
    url_filter,
)
from flowscope.llm.skew import skew_aware_left_join
from flowscope.llm.storage import store
from flowscope.llm.url_filter import Rule

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIXTURE_CONFIG = mixing.MixtureConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % 5 == 0


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return bpe.Vocabulary.load(os.path.join(vocab_dir, RANK_FILE))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, cycling weights 1, 2, 3 over the sources."""
    return mixing.plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE_CONFIG)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and number of links at cosine similarity 0.9 or higher."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(tokenizer_dir)
    id_bytes = pa.array(
        [token.to_bytes(4, "little") for token in range(len(vocabulary.pieces))]
    )
    derived_columns = {
        "packed_ids": lambda ids: bpe.concatenate_pieces(ids, id_bytes),
        "decoded": vocabulary.decode,
    }
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, from_ids=derived_columns
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, fitting on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits its label from that document:
    it is bad if the document is toxic or low quality. Other pages are unlabelled.
    """
    url_doc_id = regexp_extract("url", r"://[^?#]*/([0-9]+)(\.html|/)?([?#]|\z)", 1)
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select("page_id", "url", url_doc_id.try_cast("long").alias("doc_id"))
    grouped_labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        expr("max(greatest(toxic = 1, quality = 0)) AS is_bad")
    )
    label_lookup = store(
        pages.groupBy("doc_id").count().join(doc_labels, "doc_id", "left")
    )
    return url_filter.classify_urls(
        skew_aware_left_join(pages, label_lookup, "doc_id", "count"), URL_RULES
    )


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines whose template occurs in 3 or more documents."""
    cleaned = line_dedup.remove_recurring_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("row.doc_id", "row.text", "n_lines", "n_dropped")
