"""Tests for the physical plan properties that determine how jobs scale."""

import re
from unittest import mock

import pytest

from flowscope.models import setups
from flowscope.operators.curves import Curve
from flowscope.operators.partitioning import (
    MIN_ROWS_PER_TASK,
    laid_out,
    repartition_for_parallelism,
)
from flowscope.plans.experiments import Holdout
from flowscope.queries import datasets, detectors, messages, scoring
from flowscope.session import overriding
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_batch,
        messages.decode_csv,
        messages.decode_json,
        messages.encode_csv,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search("Exchange|Python", get_physical_plan(query(spark, small_dir)))


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    pattern = r"PushedFilters: .*"
    assert re.search(
        pattern + "flows_csv", get_physical_plan(messages.decode_csv(spark, small_dir))
    )
    assert re.search(
        pattern + "in_rate",
        get_physical_plan(datasets.filter_required(spark, small_dir)),
    )
    assert re.search(
        pattern + "label",
        get_physical_plan(scoring.confident_mistakes(spark, small_dir)),
    )


def test_unused_columns_are_pruned(spark, small_dir):
    assert "app_info" not in get_physical_plan(
        scoring.alerts_by_source(spark, small_dir)
    )
    assert "probability" not in get_physical_plan(
        detectors.weighted_metrics(spark, small_dir)
    )


def test_two_models_share_one_scan(spark, small_dir):
    assert (
        get_physical_plan(scoring.compare_models(spark, small_dir)).count("ReadSchema")
        == 1
    )


def test_prediction_filter_does_not_reevaluate_tree(spark, small_dir):
    assert (
        get_physical_plan(scoring.confident_mistakes(spark, small_dir)).count("exists(")
        == 1
    )


def test_top_k_per_label_applies_partial_limit_before_shuffle(spark, small_dir):
    assert ", 20, Partial" in get_physical_plan(
        scoring.confident_mistakes(spark, small_dir)
    )


def test_repartitions_only_large_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, partitioned_df = (
        spark.range(cores * MIN_ROWS_PER_TASK, numPartitions=n) for n in (1, cores)
    )
    small_df = spark.range(10, numPartitions=1)
    assert (
        repartition_for_parallelism(
            single_partition_df, single_partition_df.count()
        ).rdd.getNumPartitions()
        == cores
    )
    assert (
        repartition_for_parallelism(partitioned_df, partitioned_df.count())
        is partitioned_df
        and repartition_for_parallelism(small_df, 10) is small_df
    )


def test_large_curve_windows_are_partitioned_by_score_range(spark):
    scores_df = spark.range(500).selectExpr(
        "'one' AS grp", "int(id % 2) AS label", "id / 7 AS score"
    )
    plan = get_physical_plan(Curve.exact(scores_df, ["grp"], rows_per_range=50).rates())
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*?)threshold", plan
    )
    assert window_partition_keys and all(
        "_range" in keys for keys in window_partition_keys
    )


def test_repartitioning_spreads_duplicates_and_is_independent_of_input_partitions(
    spark,
):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    repartitioned_dfs = (laid_out(skewed_df.repartition(n), 6) for n in (1, 5))
    first_df, second_df = (
        df.selectExpr("*", "spark_partition_id()") for df in repartitioned_dfs
    )
    assert first_df.collect() == second_df.collect() and first_df.count() == 60_000
    assert first_df.filter("value = -1").distinct().count() > 3


def test_curve_downsampling_does_not_shuffle_raw_scores(table):
    scores_df = table(
        "detector string, label int, score double", [("a", 1, 0.5), ("a", 0, 0.2)]
    )
    with (
        overriding(scores_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1),
        mock.patch.object(
            Curve, "exact", lambda ranked_df, by: get_physical_plan(ranked_df)
        ),
    ):
        assert "hashpartitioning" not in Curve.thinned(scores_df, ["detector"])


@pytest.mark.parametrize(
    "job", [Holdout.learning_curve, lambda holdout: holdout.across_groups("site")]
)
def test_multi_fit_experiments_read_source_once(spark, job):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        read_count.add(1)
        yield from batches

    flows_df = spark.range(400, numPartitions=1)
    flows_df = flows_df.selectExpr(
        "id AS flow_id", "id % 5 AS site", "id AS x", "int(id > 99) AS label"
    )
    stump = setups.decision_tree(["x"], max_depth=1)
    holdout = Holdout(flows_df.mapInArrow(count_reads, flows_df.schema), stump)
    assert job(holdout).count() in (3, 25) and read_count.value == 1
