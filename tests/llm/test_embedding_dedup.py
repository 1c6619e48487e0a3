import math

import numpy as np
import pytest

from flowscope.llm.embedding_dedup import Tile, group_similar_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns

COLUMNS = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_vectors, n_dims):
    """Generate five clusters of vectors, with enough noise to put many similarities near 0.9."""
    rng = np.random.default_rng(n_dims)
    centroids = rng.normal(size=(5, n_dims))[rng.integers(5, size=n_vectors)]
    return (centroids + rng.normal(scale=0.36, size=centroids.shape)).astype(np.float32)


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("n_values", [3, 64, 1536])
def test_int8_prefilter_keeps_all_matches_and_prunes_dissimilar_pairs(n_values):
    vectors = generate_clustered_vectors(400, n_values)
    tile = Tile.quantise(vectors)
    similarities = pairwise_cosine_similarity(vectors)
    is_candidate = np.zeros(similarities.shape, bool)
    for left_idx, right_idx in tile.candidates(tile, 0.9):
        is_candidate[left_idx, right_idx] = True
    assert tile.codes.dtype == np.int8
    assert (
        is_candidate[similarities >= 0.9].all()
        and not is_candidate[similarities < 0.85].any()
    )


@pytest.mark.parametrize("values_per_tile", [64 * 70, 2**19])
def test_groups_match_brute_force_search(table, values_per_tile):
    vectors = generate_clustered_vectors(450, 64)
    vectors[::3] = vectors[1]
    adjacency = pairwise_cosine_similarity(vectors) >= 0.9
    groups = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (i, int(adjacency[i].sum()) - 1, min(g), i == min(g)) for i, g in groups.items()
    ]
    embeddings_df = table(
        "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    assert_same_rows(
        group_similar_vectors(embeddings_df, 0.9, values_per_tile).collect(), expected
    )


def test_threshold_comparison_uses_double_precision(table):
    above, below = 0.9 + 1e-12, 0.9 - 1e-12
    vectors = [
        [1.0, 0.0],
        [above, math.sqrt(1 - above**2)],
        [below, -math.sqrt(1 - below**2)],
    ]
    actual = group_similar_vectors(table(COLUMNS, enumerate(vectors))).collect()
    assert_same_rows(actual, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_edge_case_rows(table):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(20, [1e300, 1e300]), (None, [1.0, 1.1])] + 2 * [
        (21, [5e-324, 5e-324])
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, -1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, None)
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows]
    result_df = group_similar_vectors(with_conflicting_columns(table(COLUMNS, rows)))
    assert_same_rows(result_df.collect(), expected)


def test_empty_input(table):
    assert group_similar_vectors(table(COLUMNS, [])).collect() == []
