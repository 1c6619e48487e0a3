"""Synthetic test documents and reference implementations of shared steps."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "key",
    "id",
    "n",
    "n_rows",
    "node",
    "root",
    "kept",
    "size",
    "copies",
    "line",
    "lines",
    "dropped",
    "word",
    "ids",
    "score",
    "scan",
    "toxic",
    "gram",
    "vector",
    "digest",
    "section",
    "host",
    "site",
    "verdict",
    "component_id",
    "token_ids",
    "with.dot",
)


def generate_text(seed: int, n_words: int, alphabet: str = "aehinorst") -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "One", "en", "web"),
    (5, generate_text(1, 40), "en", "web"),
    (5, generate_text(1, 40), "en", "web"),
    (5, generate_text(2, 40), "en", "books"),
    (None, generate_text(1, 40), None, "web"),
    (None, generate_text(3, 40), "en", None),
    (-(2**63), "Ünï\u00a0côdé \U0001f600 \x00 İ ß\u2028x", "en", "\U0001f600"),
    (2**63 - 1, generate_text(4, 120_000), "en", "\uffff"),
    (6, "a" * 300_000, "en", "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
