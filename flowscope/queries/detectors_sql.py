"""DuckDB reference SQL for ``flowscope.queries.detectors``."""

from flowscope.queries.shared_sql import curve_areas, curve_points

_LABELLED = "(FROM detector_log WHERE label IS NOT NULL)"

_BINARY_SCORES = """(
    SELECT detector AS grp, label, probability[2] AS score
    FROM detector_log WHERE label IN (0, 1) AND len(probability) = 2
)"""

_ONE_VS_REST = f"""(
    SELECT detector, classes.label, count(*) AS n,
           count(*) FILTER (log.label = classes.label AND prediction = classes.label) AS tp,
           count(*) FILTER (log.label = classes.label AND prediction <> classes.label) AS fn,
           count(*) FILTER (log.label <> classes.label AND prediction = classes.label) AS fp,
           tp + fn AS n_rows,
           tp / greatest(tp + fp, 1) AS class_precision,
           tp / n_rows AS class_recall,
           fp / nullif(n - n_rows, 0) AS false_positive_rate,
           2 * tp / (2 * tp + fp + fn) AS f_measure
    FROM (SELECT DISTINCT detector, label FROM {_LABELLED}) AS classes
    JOIN {_LABELLED} AS log USING (detector)
    GROUP BY detector, classes.label
)"""

CONFUSION_MATRIX = f"""
SELECT detector, label,
       {", ".join(f"count(*) FILTER (prediction = {i}) AS predicted_{i}" for i in range(8))},
       count(*) AS n_rows
FROM {_LABELLED} GROUP BY ALL
"""

CONFUSION_CELLS = f"""
SELECT detector, actual, predicted, count(entry_id) AS n_rows
FROM (SELECT DISTINCT detector, label AS actual FROM {_LABELLED})
JOIN (SELECT DISTINCT detector, label AS predicted FROM {_LABELLED}) USING (detector)
LEFT JOIN (SELECT detector, label AS actual, prediction AS predicted, entry_id FROM detector_log)
     USING (detector, actual, predicted)
GROUP BY ALL
"""

ACCURACY_AND_WEIGHTED_F1 = f"""
SELECT detector, any_value(n) AS n_rows, sum(tp / n) AS accuracy,
       sum(f_measure * (tp + fn) / n) AS weighted_f1
FROM {_ONE_VS_REST} GROUP BY detector
"""

POSITIVE_RATES = f"""
SELECT detector, label, n_rows, class_recall AS true_positive_rate, false_positive_rate
FROM {_ONE_VS_REST}
"""

PRECISION_AND_RECALL = f"""
SELECT detector, label, n_rows, tp + fp AS n_predicted, class_precision, class_recall, f_measure
FROM {_ONE_VS_REST}
"""

WEIGHTED_METRICS = f"""
SELECT detector,
       sum(class_precision * n_rows / n) AS weighted_precision,
       sum(class_recall * n_rows / n) AS weighted_recall,
       sum(false_positive_rate * n_rows / n) AS weighted_fpr,
       sum(f_measure * n_rows / n) AS weighted_f_measure
FROM {_ONE_VS_REST} GROUP BY detector
"""

LOSSES = """
SELECT detector, count(*) AS n_rows,
       avg(-ln(least(greatest(probability[label + 1], 1e-15), 1 - 1e-15))) AS log_loss,
       avg((prediction <> label)::INT) AS hamming_loss
FROM detector_log WHERE label >= 0 AND label < len(probability) GROUP BY detector
"""

DAILY_DETECTION_METRICS = """
SELECT detector, scored_at::DATE AS scored_on, count(*) AS n_scored, count(label) AS n_reviewed,
       avg((prediction <> 0)::INT) FILTER (label <> 0) AS detection_rate,
       avg((prediction <> 0)::INT) FILTER (label = 0) AS false_alarm_rate
FROM detector_log GROUP BY ALL
"""

CALIBRATION_BINS = """
SELECT detector, least(floor((1 - probability[1]) * 10), 9)::INT AS band_no, count(*) AS n_rows,
       avg(1 - probability[1]) AS mean_p_attack, avg((label > 0)::INT) AS attack_share
FROM detector_log WHERE label >= 0 GROUP BY ALL
"""

ROC_AREAS = f"""
SELECT grp AS detector, n_attacks, n_benign, area_under_roc FROM {curve_areas(_BINARY_SCORES)}
"""

PR_AREAS = f"""
SELECT grp AS detector, n_attacks, n_scores, area_under_pr FROM {curve_areas(_BINARY_SCORES)}
"""

CURVE_POINTS = f"""
SELECT grp AS detector, point_no, threshold, tp, fp, recall, false_positive_rate, alert_precision
FROM {curve_points(_BINARY_SCORES)}
"""

THRESHOLDS_WITHIN_BUDGET = f"""
WITH points AS {curve_points(_BINARY_SCORES)},
budgets AS (SELECT DISTINCT grp, n_attacks, unnest([1, 10, 50]) AS budget_per_mille FROM points)
SELECT b.grp AS detector, budget_per_mille, threshold, coalesce(p.tp, 0) AS tp,
       coalesce(p.fp, 0) AS fp, coalesce(p.tp, 0) / nullif(b.n_attacks, 0) AS detection_rate
FROM budgets b
LEFT JOIN points p ON p.grp = b.grp AND 1000 * p.fp <= budget_per_mille * n_benign
QUALIFY row_number() OVER (PARTITION BY b.grp, budget_per_mille ORDER BY threshold) = 1
"""
