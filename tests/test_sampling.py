"""Check sampling, shuffling and running totals against pure-Python reference results."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, input_file_name

from flowscope.operators import sampling
from flowscope.operators.ordering import NumberedRows, with_running_totals
from tests.brute_force import keyed_hash
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

# Skewed input: one hot key accounts for a third of all rows.
KEYS = [*range(1, 2001), *[777] * 1000]
SHUFFLED_KEYS = sorted(KEYS, key=keyed_hash)


@pytest.fixture
def rows(table):
    return table("key bigint", [(key,) for key in KEYS]).repartition(6)


def keys(df):
    return sorted(row.key for row in df.collect())


def test_split_by_key_uses_hash_and_preserves_all_rows(rows):
    sample_df, remaining_df = sampling.split_by_key(rows, "key", 0.2, seed=5)
    expected = [key for key in KEYS if int(keyed_hash(key, 5)[:8], 16) < 0.2 * 2**32]
    assert keys(sample_df) == sorted(expected)
    assert keys(sample_df.union(remaining_df)) == sorted(KEYS)


def test_null_keys_are_assigned_to_same_split(table):
    splits = sampling.split_by_key(table("key bigint", [(None,), (None,)]), "key", 0.5)
    assert sorted(split.count() for split in splits) == [0, 2]


def test_default_ratio_keeps_all_rows(rows):
    assert [split.count() for split in sampling.split_by_key(rows, "key")] == [
        len(KEYS),
        0,
    ]
    assert sampling.sample_rows(rows).count() == len(KEYS)


@pytest.mark.parametrize("ratio", [-0.1, 1.5, float("nan")])
def test_rejects_invalid_ratio(rows, ratio):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(rows, ratio)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.split_by_key(rows, "key", ratio)


def test_shuffle_assigns_row_numbers_and_supports_range_reads(rows):
    shuffled = sampling.shuffle_rows(rows, "key")
    expected = list(enumerate(SHUFFLED_KEYS, start=1))
    assert_same_rows(shuffled.all().collect(), expected)
    for first, last in [(1, 1), (300, 1700), (2990, 9999), (5000, 6000)]:
        assert_same_rows(
            shuffled.between(first, last).collect(), expected[first - 1 : last]
        )


def test_sort_distributes_hot_key_across_tasks(rows):
    hot_key_df = NumberedRows(rows, col("key")).all().filter("key = 777")
    assert hot_key_df.select(input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("limit", [-1, 0, 10, sampling.MAX_TOP_ROWS + 500, 10_000])
def test_limit_returns_first_rows_in_shuffled_order(rows, limit):
    expected = SHUFFLED_KEYS[:limit] if limit > 0 else SHUFFLED_KEYS
    assert keys(sampling.limit_rows(rows, limit, "key")) == sorted(expected)


def test_sample_with_replacement_can_exceed_row_count(rows):
    sorted_keys = sorted(KEYS)
    expected = [
        (i, sorted_keys[int(keyed_hash(i, 3)[:15], 16) % len(KEYS)])
        for i in range(5000)
    ]
    assert_same_rows(
        sampling.sample_with_replacement(rows, "key", 5000, 3).collect(), expected
    )


def test_sample_with_replacement_returns_no_rows_for_empty_input(rows):
    assert sampling.sample_with_replacement(rows.limit(0), "key", draws=5).isEmpty()


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("rows_per_range", [25, 10_000])
def test_running_totals_are_independent_of_range_partitioning(
    table, descending, rows_per_range
):
    rng = random.Random(1)
    sort_keys_by_group = {
        "wide": [float("-inf"), float("inf"), *(rng.gauss(0, 1e6) for _ in range(300))],
        "narrow": [0.5 + i * 1e-12 for i in range(300)],
        None: [0.5],
    }
    records, expected = [], []
    for group, sort_keys in sort_keys_by_group.items():
        group_rows = [
            (group, key, rng.randrange(9))
            for key in sorted(sort_keys, reverse=descending)
        ]
        sums = list(itertools.accumulate(amount for _, _, amount in group_rows))
        records += group_rows
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    counts_df = table("grp string, place double, n bigint", records)
    totals_df = with_running_totals(
        counts_df,
        ["grp"],
        "place",
        ["n"],
        descending=descending,
        rows_per_range=rows_per_range,
    )
    assert_same_rows(totals_df.collect(), expected)
