"""Check each deterministic query against its reference SQL on sample and edge-case tables."""

import pytest

from flowscope.queries import (
    datasets,
    datasets_sql,
    detectors,
    detectors_sql,
    exact_trees,
    exact_trees_sql,
    imported,
    imported_sql,
    messages,
    messages_sql,
    replays,
    replays_sql,
    samples,
    samples_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    datasets.scan_parquet: datasets_sql.ALL_FLOWS,
    datasets.scan_with_schema: datasets_sql.PROJECTED_FLOWS,
    datasets.scan_csv_inferred: datasets_sql.INFERRED_COLUMN_TYPES,
    datasets.stream_parquet: datasets_sql.ALL_FLOWS,
    datasets.stream_csv: datasets_sql.EXPORTED_RECORDS,
    datasets.ingest_csv_dataset: datasets_sql.INGESTED_RECORDS,
    datasets.drop_columns: datasets_sql.UNLABELLED_FLOWS,
    datasets.filter_required: datasets_sql.COMPLETE_FLOWS,
    datasets.audit_dataset: datasets_sql.FIELD_AUDIT,
    datasets.feature_drift: datasets_sql.DRIFT_BY_FEATURE,
    samples.sample_fraction: samples_sql.SAMPLED_FLOWS,
    samples.shuffle_rows: samples_sql.SHUFFLED_FLOWS,
    samples.limit_rows: samples_sql.FIRST_SHUFFLED_FLOWS,
    samples.sample_with_replacement: samples_sql.RESAMPLED_FLOWS,
    messages.read_topic: messages_sql.LANDED_MESSAGES,
    messages.write_topic: messages_sql.MIRRORED_PAYLOADS,
    messages.encode_csv: messages_sql.FLOWS_AS_CSV,
    messages.encode_json: messages_sql.FLOWS_AS_JSON,
    messages.decode_csv: messages_sql.DECODED_CSV,
    messages.decode_json: messages_sql.DECODED_JSON,
    replays.replay_dataset: messages_sql.FLOWS_AS_CSV,
    replays.publish_unlabelled: replays_sql.UNLABELLED_AS_JSON,
    replays.replay_csv_as_json: replays_sql.EXPORTS_AS_JSON,
    replays.replay_limited: replays_sql.LIMITED_REPLAY,
    replays.replay_paced: replays_sql.THROTTLED_BATCHES,
    replays.replay_with_replacement: replays_sql.RESAMPLED_AS_CSV,
    replays.replay_then_score: replays_sql.REPLAYED_PREDICTIONS,
    scoring.assemble_features: scoring_sql.FOREST_INPUTS,
    scoring.score_batch: scoring_sql.TREE_SCORES,
    scoring.score_batch_forest: scoring_sql.FOREST_SCORES,
    scoring.select_predictions: scoring_sql.LABELLED_PREDICTIONS,
    scoring.saved_model_importances: scoring_sql.MODEL_IMPORTANCES,
    scoring.evaluate_model: scoring_sql.TREE_EVALUATION,
    scoring.evaluate_by_capture: scoring_sql.FOREST_BY_CAPTURE,
    scoring.evaluate_family_model: scoring_sql.FAMILY_EVALUATION,
    scoring.detection_by_attack: scoring_sql.FLAGGED_BY_FAMILY,
    scoring.compare_models: scoring_sql.MODEL_AGREEMENT,
    scoring.confident_mistakes: scoring_sql.TOP_MISCLASSIFICATIONS,
    scoring.alerts_by_source: scoring_sql.SOURCE_ALERTS,
    scoring.explain_alerts: scoring_sql.ALERT_REASONS,
    scoring.permutation_importances: scoring_sql.PERMUTATION_IMPORTANCES,
    imported.evaluate_saved_pipeline: imported_sql.PIPELINE_EVALUATION,
    imported.score_imported_models: imported_sql.PIPELINE_PREDICTIONS,
    imported.score_stream_imported: imported_sql.TOPIC_FAMILIES,
    detectors.confusion_matrix: detectors_sql.CONFUSION_MATRIX,
    detectors.confusion_cells: detectors_sql.CONFUSION_CELLS,
    detectors.accuracy_and_weighted_f1: detectors_sql.ACCURACY_AND_WEIGHTED_F1,
    detectors.positive_rates_by_label: detectors_sql.POSITIVE_RATES,
    detectors.precision_recall_by_label: detectors_sql.PRECISION_AND_RECALL,
    detectors.weighted_metrics: detectors_sql.WEIGHTED_METRICS,
    detectors.loss_metrics: detectors_sql.LOSSES,
    detectors.daily_detector_quality: detectors_sql.DAILY_DETECTION_METRICS,
    detectors.detector_calibration: detectors_sql.CALIBRATION_BINS,
    detectors.area_under_roc: detectors_sql.ROC_AREAS,
    detectors.area_under_pr: detectors_sql.PR_AREAS,
    detectors.threshold_curve: detectors_sql.CURVE_POINTS,
    detectors.threshold_for_false_alarms: detectors_sql.THRESHOLDS_WITHIN_BUDGET,
    streams.score_stream_csv: streams_sql.CSV_TOPIC_PREDICTIONS,
    streams.score_stream_json: streams_sql.JSON_TOPIC_PREDICTIONS,
    streams.write_predictions: streams_sql.FAMILY_PREDICTIONS,
    streams.stream_quarantine: streams_sql.REJECTED_MESSAGES,
    streams.stream_publish_alerts: streams_sql.PUBLISHED_ALERTS,
    streams.stream_running_confusion: streams_sql.CONFUSION_BY_TOPIC,
    streams.stream_hourly_alerts: streams_sql.HOURLY_COUNTS,
    streams.stream_latest_verdicts: streams_sql.LATEST_PREDICTIONS,
    streams.stream_alert_episodes: streams_sql.ALERT_SESSIONS,
    exact_trees.best_splits: exact_trees_sql.BEST_SPLITS,
    exact_trees.train_exact_tree: exact_trees_sql.EXACT_TREE_NODES,
    exact_trees.cross_validate_exact: exact_trees_sql.ACCURACY_BY_DEPTH,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
