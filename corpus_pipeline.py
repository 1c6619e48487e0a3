"""From raw documents to a tokenised training mix.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Intermediate results are written as Parquet
under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

All stages process texts without truncation and return empty output for empty input. All but the
last pass their input columns through, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from flowscope.llm import bpe, language_id, line_dedup, mixing, simhash
from flowscope.llm.documents import WORD_PATTERN, text_bytes
from flowscope.llm.queries import (
    MIXTURE_CONFIG,
    is_held_out,
    load_vocabulary,
    read_table,
)
from flowscope.llm.storage import store
from flowscope.session import create_spark_session
from flowscope.sources.scratch import remove_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified unambiguously as one of the corpus's labelled languages.

    Null texts, texts with no letters and ties between languages are dropped. A null ``lang`` only
    excludes a row from training. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_identified_languages(
        docs, language_id.fit(docs.filter(~is_held_out()))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that are left with no words.

    Boilerplate is kept in the first document that contains it. Otherwise a text with three copies
    would be removed entirely before the next stage could keep one. Null and blank texts pass
    through unchanged, and duplicate rows count as one document.
    """
    cleaned_df = line_dedup.remove_recurring_lines(docs, keep_first=True)
    has_words = col("row.text").rlike(WORD_PATTERN)
    filtered_df = cleaned_df.filter((col("n_dropped") == 0) | has_words).select("row.*")
    if "n_chars" not in filtered_df.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(filtered_df.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group.

    Identical rows count as duplicates, as do all null and blank texts. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    counted individually.
    """
    return mixing.sample_mixture(docs, MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode to the original text.

    Returns one row per input row, including duplicates. A null text is treated as empty and has
    no tokens.
    """
    vocabulary = load_vocabulary()
    token_ids = col("token_ids")
    return bpe.encode(docs, vocabulary, from_ids={"decoded": vocabulary.decode}).select(
        "doc_id",
        "lang",
        "source",
        size(token_ids).cast("long").alias("n_tokens"),
        token_ids,
        (col("decoded") == text_bytes()).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokenised mix")
    arguments = parser.parse_args()
    spark = create_spark_session("corpus-pipeline")
    run(spark, arguments.data_dir).write.parquet(arguments.output_dir)
    remove_scratch(spark)


if __name__ == "__main__":
    main()
