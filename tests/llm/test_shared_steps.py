import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, col, repeat

from flowscope.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    bounded_slices,
    prefer_small_batches,
    rebatch_by_key,
)
from flowscope.llm.components import label_components, compute_star_edges
from flowscope.llm.skew import skew_aware_left_join, select_most_frequent
from flowscope.session import overriding
from tests.comparing import assert_same_rows
from tests.llm.corpus import find_connected_components


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_point_to_smallest_node_in_component(edges):
    children, parents = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = find_connected_components(range(-20, 21), edges)
    assert dict(zip(children, parents)) == {
        n: min(c) for n, c in components.items() if n != min(c)
    }


@pytest.mark.usefixtures("many_partitions")
def test_long_chain_and_star_graph_each_form_one_component(table):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 900))]
    nodes_df = table(
        "node long, first_id long", [(node, -node) for node in range(1000)]
    )
    labelled_df = label_components(nodes_df, table("a long, b long", edges))
    expected = [
        (node, -max(component))
        for node, component in find_connected_components(range(1000), edges).items()
    ]
    assert_same_rows(labelled_df.select("node", "component_id").collect(), expected)


@pytest.mark.usefixtures("many_partitions")
def test_skew_aware_join_keeps_hot_key_spread_across_partitions(spark):
    skewed_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    counts_df = skewed_df.filter("key < 2000").groupBy("key").count()
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        actual = skew_aware_left_join(skewed_df, counts_df, "key", "count")
        actual = actual.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_same_rows(
        [row[:3] for row in actual], skewed_df.join(counts_df, "key", "left").collect()
    )
    assert len({row.task for row in actual if row.key == -1}) == 6


def test_select_most_frequent_keeps_or_drops_ties_together(table):
    counts_df = table("g string, n long", [("a", n) for n in (9, 5, 2, 2)] + [("b", 1)])
    assert_same_rows(
        select_most_frequent(counts_df, 3, ["g"]).collect(),
        [("a", 9), ("a", 5), ("b", 1)],
    )


def test_batches_are_split_at_key_boundaries_and_by_size():
    batches = [pa.record_batch({"k": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]
    assert list(bounded_slices(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_arrow_udf_receives_long_texts_in_small_batches(spark):
    @arrow_udf("long")
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    session = spark.newSession()
    prefer_small_batches(session)
    text_col = repeat(col("id").cast("string"), BATCH_BYTES // 2)
    batch_sizes_df = session.range(6, numPartitions=1).select(get_batch_size(text_col))
    assert batch_sizes_df.collect() == 6 * [(2,)]


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "123456")
    prefer_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "123456"
