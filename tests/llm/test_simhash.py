import itertools
import random
import re

import pytest
import xxhash

from flowscope.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    min_non_null,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_pairs(values, max_distance):
    pairs = itertools.combinations(sorted(set(values)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_groups(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    values = [value for _, value in fingerprints]
    groups = find_connected_components(values, reference_pairs(values, 2))
    for doc_id, value in fingerprints:
        keep_id = min_non_null(
            other_id for other_id, other in fingerprints if other in groups[value]
        )
        yield doc_id, f"{value:016x}", keep_id, doc_id == keep_id


def test_sample_documents_match_brute_force_search(sample_documents):
    edited_df = sample_documents.selectExpr(
        "-1 - doc_id AS doc_id", "text || ' again' AS text"
    )
    docs_df = sample_documents.select("doc_id", "text").union(
        edited_df.filter("doc_id % 5 = 0")
    )
    actual = find_near_duplicates(docs_df).collect()
    assert_same_rows(actual, reference_groups(docs_df.collect()))
    assert len({row.fingerprint for row in actual}) > sum(row.kept for row in actual)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(table, distance):
    rng, values = random.Random(distance), set()
    for base_value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for n_flips in [0, *rng.choices([1, 1, 2, 3], k=80)]:
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), n_flips))
            values.add((base_value ^ flip_mask) - 2**63)
    actual = find_hamming_pairs(table("value long", zip(values)), distance).collect()
    assert sorted(map(tuple, actual)) == reference_pairs(values, distance)


def test_edge_case_rows(odd_documents):
    assert_same_rows(
        find_near_duplicates(odd_documents).collect(),
        reference_groups(EDGE_CASE_DOCUMENTS),
    )


def test_deduplication_keeps_one_full_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 6, 8, 9, 10, 11)]
    assert_same_rows([row[:4] for row in deduplicated_df.collect()], expected)


def test_empty_input(no_documents):
    assert find_near_duplicates(no_documents).collect() == []
