"""Find near-duplicate vectors by cosine similarity, using an error-bounded int8 prefilter.

A unit vector ``x`` is quantised as ``q = scale * codes``, with ``error = |x - q|``. By the
Cauchy-Schwarz inequality, ``x.y <= qx.qy + error_x + (1 + error_x) * error_y``. Only pairs whose
upper bound reaches the threshold are scored in double precision, with no false negatives.

Each pair of vector tiles is compared once. The search is exact, so its cost is quadratic in the
number of distinct vectors, but a task holds only two tiles at a time and emits match counts and a
spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from flowscope.llm.components import label_components, compute_star_edges
from flowscope.llm.skew import (
    broadcast_if_small,
    skew_aware_left_join,
    get_shuffle_partitions,
)
from flowscope.llm.storage import store

MIN_COSINE = 0.9
VALUES_PER_TILE = 2**19

_MAX_CODE = 127
_PRODUCTS_PER_CHUNK = 2**20

# Allows for rounding error in the few float32 operations that scale and compare the dot products.
_ROUNDING_MARGIN = 1e-5


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    values_per_tile: int = VALUES_PER_TILE,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows, matching pairs with cosine >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it directly
    matches), ``component_id`` (the minimum id in its connected component) and ``kept``.

    Vectors that are null, empty or all zeros, or contain null or non-finite values, never match,
    nor do vectors of different dimensions. Identical valid vectors, including duplicate rows,
    always match and are deduplicated before the search. ``component_id`` is null only if all ids in
    the component are null. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine threshold must be above 0 and at most 1")
    vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    rows = embeddings.select("vec_id", vector.alias("vector"))
    rows = rows.withColumn("digest", unhex(sha2(col("vector").cast("string"), 256)))
    distinct_vectors = (
        rows.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_rows"),
        )
    )
    # Materialize the generated ids so that they stay stable downstream, even after executor loss.
    distinct_vectors = store(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], vectors: pa.Table) -> pa.Table:
        _, low_tile, high_tile = key
        return _compare_tiles(vectors, low_tile.as_py(), high_tile.as_py(), min_cosine)

    tile_pairs = _assign_tile_pairs(distinct_vectors, values_per_tile).groupBy(
        "n_values", "low", "high"
    )
    matches = store(
        tile_pairs.applyInArrow(
            compare_tile_pair, "node long, parent long, n_links long"
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct_vectors.drop("vector").join(degrees, "node", "left")
    labelled = label_components(
        nodes, matches.filter("node != parent").select("node", "parent")
    )

    component_id = coalesce("component_id", "vec_id")
    n_links = coalesce("n_links", lit(0)) + coalesce(col("n_rows") - 1, lit(0))
    return skew_aware_left_join(
        store(rows.drop("vector")), labelled, "digest", "n_rows"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Tile:
    """A block of float64 vectors with their int8-quantised unit vectors and error bounds."""

    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, vectors: np.ndarray) -> "Tile":
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        values = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.linalg.norm(values, axis=1)
        unit_vectors = values / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(values, norms, codes, scales, errors)

    def candidates(
        self, other: "Tile", min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices into this tile and ``other`` for all pairs that may reach the threshold."""
        n_dims = self.codes.shape[1]
        # Integer dot products are exact in a wide enough float type, and BLAS is much faster.
        dtype = np.float32 if n_dims * _MAX_CODE**2 < 2**24 else np.float64
        other_codes = other.codes.T.astype(dtype)
        other_scales = other.scales.astype(dtype)
        max_errors = self.errors + (1 + self.errors) * other.errors.max()
        thresholds = (
            (min_cosine - _ROUNDING_MARGIN - max_errors) / self.scales
        ).astype(dtype)
        chunk_size = max(1, _PRODUCTS_PER_CHUNK // len(other.codes))
        for start in range(0, len(self.codes), chunk_size):
            products = (
                self.codes[start : start + chunk_size].astype(dtype) @ other_codes
            )
            products *= other_scales
            hits = np.flatnonzero(
                products >= thresholds[start : start + chunk_size, None]
            )
            left_idx, right_idx = np.divmod(hits, len(other.codes))
            left_idx += start
            error = (
                self.errors[left_idx]
                + (1 + self.errors[left_idx]) * other.errors[right_idx]
            )
            upper_bound = products.ravel()[hits] * self.scales[left_idx] + error
            is_candidate = upper_bound >= min_cosine - _ROUNDING_MARGIN
            yield left_idx[is_candidate], right_idx[is_candidate]

    def cosines(
        self, left_idx: np.ndarray, other: "Tile", right_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of the given pairs in double precision."""
        dot_products = np.empty(len(left_idx))
        chunk_size = max(1, _PRODUCTS_PER_CHUNK // (8 * self.values.shape[1]))
        for start in range(0, len(left_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = np.einsum(
                "ij,ij->i", self.values[left_idx[chunk]], other.values[right_idx[chunk]]
            )
        return dot_products / (self.norms[left_idx] * other.norms[right_idx])


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_tile_pairs(distinct_vectors: DataFrame, values_per_tile: int) -> DataFrame:
    """Hash vectors of equal dimension into tiles and replicate each to all of its tile's pairs."""
    vectors = distinct_vectors.select(
        "node", "n_rows", "vector", size("vector").alias("n_values")
    )
    n_tiles = ceil(F.sum("n_values") / values_per_tile).alias("n_tiles")
    tile_counts = broadcast_if_small(store(vectors.groupBy("n_values").agg(n_tiles)))
    n_partitions = get_shuffle_partitions(distinct_vectors.sparkSession)
    return (
        vectors.join(tile_counts, "n_values")
        .withColumn("tile", pmod(xxhash64("node"), col("n_tiles")))
        .withColumn("partner", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("n_tiles", "partner")
        .repartition(n_partitions, "n_values", "low", "high")
    )


def _compare_tiles(
    vectors: pa.Table, low_tile: int, high_tile: int, min_cosine: float
) -> pa.Table:
    """Return the matching row count and minimum reachable node per matched node in a tile pair."""
    nodes, n_rows, tile_ids = (
        vectors[name].to_numpy() for name in ("node", "n_rows", "tile")
    )
    values = (
        vectors["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left, right in _iter_similar_pairs(
        values, tile_ids, low_tile, high_tile, min_cosine
    ):
        np.add.at(n_links, left, n_rows[right])
        np.add.at(n_links, right, n_rows[left])
        roots_differ = root[left] != root[right]
        old_roots, new_roots = compute_star_edges(
            root[left[roots_differ]], root[right[roots_differ]]
        )
        root[old_roots] = new_roots
        root = root[root]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    result = pa.table({"node": nodes, "parent": min_nodes[root], "n_links": n_links})
    return result.filter(n_links > 0)


def _iter_similar_pairs(
    values: np.ndarray,
    tile_ids: np.ndarray,
    low_tile: int,
    high_tile: int,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of matching row index pairs between two tiles or within one tile."""
    left_rows = np.flatnonzero(tile_ids == low_tile)
    right_rows = np.flatnonzero(tile_ids == high_tile)
    if not len(left_rows) or not len(right_rows):
        return
    left = Tile.quantise(values[left_rows])
    right = Tile.quantise(values[right_rows])
    for left_idx, right_idx in left.candidates(right, min_cosine):
        if low_tile == high_tile:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        is_match = left.cosines(left_idx, right, right_idx) >= min_cosine
        yield left_rows[left_idx[is_match]], right_rows[right_idx[is_match]]
