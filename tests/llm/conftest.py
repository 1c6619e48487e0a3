import pytest

from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(
        DOCUMENT_COLUMNS,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


@pytest.fixture
def odd_documents(table):
    return with_conflicting_columns(table(DOCUMENT_COLUMNS, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(table):
    return table(DOCUMENT_COLUMNS, [])


@pytest.fixture(scope="session")
def sample_documents(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/documents.parquet")
