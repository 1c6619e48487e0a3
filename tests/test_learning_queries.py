"""Test queries that have no single expected result, using invariants and held-out flows."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowscope.flows import FEATURES
from flowscope.plans.experiments import CONCURRENT_FITS
from flowscope.queries import (
    datasets,
    detectors,
    scoring,
    scoring_sql,
    shared_sql,
    training,
)
from tests import made_up
from tests.brute_force import f1, keyed_hash, compute_roc_auc
from tests.comparing import assert_same_rows, connect_duckdb


def fetch_sql_rows(data_dir, sql):
    return list(connect_duckdb(data_dir).execute(sql).df().itertuples(index=False))


def is_held_out(flow):
    return keyed_hash(flow.flow_id)[0] in "0123"


def count_id_label_pairs(rows):
    return Counter((row.flow_id, row.label) for row in rows)


def assert_predictions_consistent(predictions):
    for row in predictions:
        assert 0 <= row.p_attack <= 1 and row.prediction == (row.p_attack > 0.5)


@pytest.fixture(scope="module")
def flows(medium_dir):
    return fetch_sql_rows(medium_dir, f"FROM {shared_sql.TRAINABLE_FLOWS}")


@pytest.fixture
def run(spark, medium_dir, empty_dir):
    """Run a training query and check that empty input gives no rows with the same schema."""

    def collect(query):
        result_df = query(spark, medium_dir)
        empty_df = query(spark, empty_dir)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
        return result_df.collect()

    return collect


def test_tree_leaf_probabilities_match_attack_rates(run, flows):
    predictions = run(training.train_model)
    assert count_id_label_pairs(predictions) == count_id_label_pairs(flows)
    assert_predictions_consistent(predictions)
    labels_by_score = defaultdict(list)
    for row in predictions:
        labels_by_score[row.p_attack].append(row.label)
    assert len(labels_by_score) <= 256
    assert all(
        p == pytest.approx(np.mean(labels)) for p, labels in labels_by_score.items()
    )
    assert f1(predictions) >= 0.78


@pytest.mark.parametrize(
    ("query", "least_f1", "least_roc_area"),
    [
        (training.train_random_forest, 0.77, 0.92),
        (training.train_boosted_trees, 0.76, 0.91),
        (training.train_with_categories, 0.74, 0.8),
        (training.tune_then_score, 0.72, 0.8),
    ],
)
def test_models_score_holdout_set_and_meet_thresholds(
    run, flows, query, least_f1, least_roc_area
):
    predictions = run(query)
    assert count_id_label_pairs(predictions) == count_id_label_pairs(
        filter(is_held_out, flows)
    )
    assert_predictions_consistent(predictions)
    assert f1(predictions) >= least_f1
    assert (
        compute_roc_auc([(row.label, row.p_attack) for row in predictions])
        >= least_roc_area
    )


def test_saved_model_scores_labelled_and_unlabelled_flows(run, medium_dir):
    predictions = run(training.score_saved_model)
    expected_sql = (
        f"SELECT flow_id FROM flow_records WHERE {shared_sql.HAS_FINITE_FEATURES}"
    )
    assert_same_rows(
        [row[:1] for row in predictions], fetch_sql_rows(medium_dir, expected_sql)
    )
    assert_predictions_consistent(predictions)
    assert f1([row for row in predictions if row.label in (0, 1)]) >= 0.78


def test_holdout_confusion_matrix(run, flows):
    benign, attacks = sorted(run(training.train_then_evaluate))
    label_counts = Counter(flow.label for flow in flows if is_held_out(flow))
    assert (benign.n_rows, attacks.n_rows) == (label_counts[0], label_counts[1])
    assert benign.predicted_1 <= 0.06 * benign.n_rows
    predicted_positives = attacks.predicted_1 + benign.predicted_1
    assert 2 * attacks.predicted_1 / (attacks.n_rows + predicted_positives) >= 0.74


def test_grid_search_refits_only_best_candidate(run, flows):
    candidates = run(training.train_cross_validated)
    best, *others = sorted(
        candidates, key=lambda row: (-row.mean_area_pr, row.max_depth)
    )
    assert len({(row.max_depth, row.impurity) for row in candidates}) == 6
    assert best.is_best and best.n_rows == len(flows)
    assert best.mean_area_pr >= 0.7 and best.refit_f1 >= 0.7
    assert not any(row.is_best or row.refit_f1 is not None for row in others)


def test_custom_setup_selects_best_model_by_configured_metric(run):
    best, runner_up = sorted(
        run(training.train_custom_setup), key=lambda row: row.mean_metric
    )
    assert best.is_best and not runner_up.is_best
    assert best.mean_metric < 0.4


def test_feature_importances_sum_to_one_and_reflect_splits(run):
    rows = {row.feature: row for row in run(training.feature_importances)}
    assert [rows[name].feature_no for name in FEATURES] == list(range(len(FEATURES)))
    assert sum(row.importance for row in rows.values()) == pytest.approx(1)
    assert all((row.importance > 0) == (row.n_splits > 0) for row in rows.values())
    assert (
        sum(rows[name].importance for name in ("out_bytes", "out_pkts", "out_rate"))
        >= 0.25
    )
    assert rows["icmp_type"].importance <= 0.03


def test_model_summary_splits_reproduce_node_counts(run, flows):
    nodes = {row.node_no: row for row in run(training.model_summary)}
    labels_by_node = defaultdict(list)
    for flow in flows:
        node = nodes[1]
        labels_by_node[1].append(flow.label)
        while node.feature is not None:
            node = nodes[
                2 * node.node_no + (getattr(flow, node.feature) > node.threshold)
            ]
            labels_by_node[node.node_no].append(flow.label)
    for node_no, node in nodes.items():
        labels = labels_by_node[node_no]
        assert (node.n_rows, node.n_attacks) == (len(labels), sum(labels))
        assert node.prediction == (np.mean(labels) > 0.5)
        assert node.depth == int(math.log2(node_no))


def test_logistic_regression_objective_matches_newtons_method(run, flows):
    terms = {row.term: row for row in run(training.train_logistic)}
    log_features = np.log1p(
        np.maximum([[getattr(flow, name) for name in FEATURES] for flow in flows], 0)
    )
    x = np.c_[log_features, np.ones(len(flows))]
    y = np.array([flow.label for flow in flows])
    l2_penalty = np.r_[np.full(len(FEATURES), 0.01), 0]

    def objective(weights):
        return (
            np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + l2_penalty @ weights**2 / 2
        )

    newton_weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(l2_penalty)
        newton_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty * newton_weights
        )

    fitted_weights = np.array(
        [terms[name].coefficient for name in (*FEATURES, "intercept")]
    )
    assert terms["intercept"].n_rows == len(flows)
    assert terms["intercept"].objective == pytest.approx(
        objective(fitted_weights), rel=1e-9
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(newton_weights), rel=1e-5
    )


def test_attack_family_classifier_meets_accuracy_threshold(run, medium_dir):
    predictions = run(training.train_attack_families)
    families_sql = f"""
        SELECT flow_id, lower(trim(attack)) AS family FROM flow_records
        WHERE family <> '' AND {shared_sql.HAS_FINITE_FEATURES}
    """
    expected = filter(is_held_out, fetch_sql_rows(medium_dir, families_sql))
    assert_same_rows(
        [(row.flow_id, row.attack_family) for row in predictions], expected
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert (
        np.mean([row.attack_family == row.predicted_family for row in predictions])
        >= 0.91
    )


def test_cross_capture_evaluation_covers_all_pairs(run, flows):
    pairs = run(training.train_across_captures)
    capture_flows = [flow for flow in flows if flow.capture is not None]
    split_sizes = Counter((flow.capture, is_held_out(flow)) for flow in capture_flows)
    attack_counts = Counter(
        flow.capture for flow in capture_flows if is_held_out(flow) and flow.label == 1
    )
    assert len(pairs) == len({flow.capture for flow in capture_flows}) ** 2
    for row in pairs:
        assert row.n_train == split_sizes[row.train_capture, False]
        assert row.n_test == split_sizes[row.test_capture, True]
        assert row.n_attacks == attack_counts[row.test_capture]
        if row.n_train >= 1500 and row.n_test >= 300:
            assert 2 * row.tp / (row.n_attacks + row.tp + row.fp) >= 0.4


def test_learning_curve_uses_nested_samples(run, flows):
    points = sorted(run(training.learning_curve))
    buckets = [
        int(keyed_hash(flow.flow_id)[1], 16) for flow in flows if not is_held_out(flow)
    ]
    n_test = len(flows) - len(buckets)
    assert [point[:3] for point in points] == [
        (size, sum(bucket < size for bucket in buckets), n_test) for size in (1, 4, 16)
    ]
    assert min(points[-1].train_f1, points[-1].test_f1) >= 0.74


def test_newly_trained_model_scores_all_valid_messages(run, medium_dir):
    predictions = run(training.train_then_score_stream)
    expected_sql = f"""
        SELECT partition_no, msg_offset FROM {shared_sql.VALID_MESSAGES}
        WHERE topic = 'flows_csv' AND {shared_sql.HAS_FINITE_FEATURES}
    """
    assert_same_rows(
        [row[:2] for row in predictions], fetch_sql_rows(medium_dir, expected_sql)
    )
    assert_predictions_consistent(predictions)
    assert f1([row for row in predictions if row.label in (0, 1)]) >= 0.74


def test_retraining_compares_both_models_on_messages_after_cutoff(run, medium_dir):
    predictions = run(training.retrain_from_topics)
    expected_sql = f"""
        SELECT topic, partition_no, msg_offset, label, prediction
        FROM {shared_sql.scored_by("attack_tree", shared_sql.VALID_MESSAGES)}
        WHERE label IN (0, 1) AND sent_at >= '{training.END_OF_FIRST_WEEK}'
    """
    assert_same_rows(
        [row[:5] for row in predictions], fetch_sql_rows(medium_dir, expected_sql)
    )
    assert_predictions_consistent(predictions)
    assert f1(predictions) >= 0.55


def test_sampled_evaluation_approximates_full_evaluation(spark, medium_dir):
    sampled = scoring.evaluate_model_sampled(spark, medium_dir).first().asDict()
    (full,) = fetch_sql_rows(medium_dir, scoring_sql.TREE_EVALUATION)
    n_rows = full.tn + full.fp + full.fn + full.tp
    assert sampled.pop("n_scored") == pytest.approx(
        n_rows / 5, abs=2 * math.sqrt(n_rows)
    )
    for name, value in sampled.items():
        assert value == pytest.approx(getattr(full, name), abs=0.08)


def test_single_class_input_gives_null_metrics_and_no_coefficients(
    spark, small_dir, tmp_path
):
    benign_tables = {"flow_records": [made_up.make_flow(i) for i in range(100)]}
    data_dir = made_up.create_data_dir(tmp_path, small_dir, benign_tables)
    n_scored, *metrics = scoring.evaluate_model_sampled(spark, data_dir).first()
    assert n_scored > 0 and metrics == [None] * 6
    assert training.train_logistic(spark, data_dir).isEmpty()


def test_evaluates_all_pairs_when_captures_exceed_concurrency_limit(
    spark, small_dir, tmp_path
):
    captures = [f"site{i}" for i in range(CONCURRENT_FITS + 1)]
    templates = [made_up.WEB_FLOW, made_up.LOGIN_ATTACK]
    flows = [
        made_up.make_flow(i, templates[i % 2], capture=captures[i // 40])
        for i in range(40 * len(captures))
    ]
    data_dir = made_up.create_data_dir(tmp_path, small_dir, {"flow_records": flows})
    pairs = training.train_across_captures(spark, data_dir).collect()
    assert sorted(row[:2] for row in pairs) == list(
        itertools.product(captures, captures)
    )
    assert all((row.tp, row.fp) == (row.n_attacks, 0) for row in pairs)


def test_binned_auc_approximates_exact_auc(spark, medium_dir):
    scores_sql = """(
        SELECT detector AS grp, label, raw_scores[2] AS score
        FROM detector_log WHERE label IN (0, 1) AND len(raw_scores) = 2
    )"""
    exact_sql = f"""
        SELECT grp, n_attacks + n_benign, area_under_roc, area_under_pr
        FROM {shared_sql.curve_areas(scores_sql)} ORDER BY grp
    """
    binned = sorted(detectors.binned_curve_areas(spark, medium_dir).collect())
    for row, expected in zip(
        binned, connect_duckdb(medium_dir).sql(exact_sql).fetchall(), strict=True
    ):
        assert tuple(row) == pytest.approx(expected, abs=0.005)


def test_feature_quantiles_are_within_rank_tolerance(spark, odd_dir):
    records = connect_duckdb(odd_dir).execute("FROM flow_records").df()
    quantiles = datasets.feature_quantiles(spark, odd_dir).collect()
    assert len(quantiles) == 31 * len(FEATURES)
    for feature, cut_no, n_values, quantile in quantiles:
        values = records[feature].to_numpy(dtype=float, na_value=np.nan)
        values = values[np.isfinite(values)]
        assert n_values == len(values)
        assert (
            (values < quantile).sum() - 1
            <= cut_no / 32 * n_values
            <= (values <= quantile).sum() + 1
        )


def test_csv_schema_inference_preserves_columns_and_null_counts(spark, odd_dir):
    records = datasets.scan_csv(spark, odd_dir).toArrow()
    profile = sorted(
        datasets.scan_csv_inferred(spark, odd_dir).collect(), key=lambda row: row[1]
    )
    assert records.column_names == [row.column_name for row in profile]
    assert [column.null_count for column in records.columns] == [
        row.n_nulls for row in profile
    ]
