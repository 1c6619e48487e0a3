"""DuckDB SQL equivalents of the queries in ``flowscope.queries.scoring``."""

from flowscope.flows import FEATURES
from flowscope.queries.shared_sql import (
    FIELDS,
    FLOW_HASH,
    LABELLED_FLOWS,
    CONFUSION_COUNTS,
    curve_areas,
    scored_by,
    with_features,
)

_FAMILY = "lower(trim(attack, ' '))"

FOREST_INPUTS = f"""
SELECT flow_id, label, features, is_scorable FROM {with_features("attack_forest", "flow_records")}
"""

TREE_SCORES = f"""
SELECT flow_id, label, leaf_counts[1] AS raw_benign, leaf_counts[2] AS raw_attack,
       p_attack, prediction
FROM {scored_by("attack_tree", "flow_records", "LEFT")}
"""

FOREST_SCORES = f"""
SELECT flow_id, label, shares[2] AS raw_attack, p_attack, prediction
FROM {scored_by("attack_forest", "flow_records")}
"""

LABELLED_PREDICTIONS = f"""
SELECT flow_id, features, probability, prediction, label
FROM {scored_by("attack_tree", LABELLED_FLOWS)}
"""

MODEL_IMPORTANCES = """
WITH costs AS (
    SELECT *, list_sum(class_counts)
              - list_sum(list_transform(class_counts, lambda n: n * n)) / list_sum(class_counts)
              AS cost
    FROM model_nodes
),
gains AS (
    SELECT p.model_name, p.feature_no, p.cost - l.cost - r.cost AS gain,
           gain / nullif(sum(gain) OVER (PARTITION BY p.model_name, p.tree_no), 0) AS share
    FROM costs p
    JOIN costs l ON (l.model_name, l.tree_no, l.node_no) = (p.model_name, p.tree_no, p.left_no)
    JOIN costs r ON (r.model_name, r.tree_no, r.node_no) = (p.model_name, p.tree_no, p.right_no)
),
inputs AS (
    SELECT model_name, unnest(input_cols) AS feature,
           generate_subscripts(input_cols, 1) - 1 AS feature_no
    FROM saved_models
)
SELECT model_name, feature,
       coalesce(sum(share) / sum(sum(share)) OVER (PARTITION BY model_name), 0) AS importance,
       count(gain) AS n_splits
FROM inputs LEFT JOIN gains USING (model_name, feature_no)
GROUP BY model_name, feature
"""

TREE_EVALUATION = f"""
WITH scored AS MATERIALIZED {scored_by("attack_tree", LABELLED_FLOWS)},
by_raw AS {curve_areas("(SELECT 0 AS grp, label, leaf_counts[2] AS score FROM scored)")},
by_probability AS {curve_areas("(SELECT 0 AS grp, label, p_attack AS score FROM scored)")}
SELECT tn, fp, fn, tp,
       (tn + tp) / nullif(n, 0) AS accuracy,
       (2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp)
        + 2 * tp / greatest(2 * tp + fp + fn, 1) * (fn + tp)) / nullif(n, 0) AS weighted_f1,
       tn / nullif(tn + fp, 0) AS tpr_class0,
       fn / nullif(fn + tp, 0) AS fpr_class0,
       (SELECT area_under_roc FROM by_raw) AS roc_raw,
       (SELECT area_under_pr FROM by_raw) AS pr_raw,
       (SELECT area_under_roc FROM by_probability) AS roc_probability,
       (SELECT area_under_pr FROM by_probability) AS pr_probability
FROM (SELECT {CONFUSION_COUNTS}, count(*) AS n FROM scored)
"""

FOREST_BY_CAPTURE = f"""
WITH scored AS MATERIALIZED {scored_by("attack_forest", LABELLED_FLOWS)}
SELECT capture, tn, fp, fn, tp, tp / nullif(tp + fn, 0) AS detection_rate,
       fp / nullif(fp + tn, 0) AS false_alarm_rate, area_under_roc
FROM (SELECT capture, {CONFUSION_COUNTS} FROM scored GROUP BY capture)
JOIN {curve_areas("(SELECT capture AS grp, label, round(p_attack, 9) AS score FROM scored)")}
  ON grp IS NOT DISTINCT FROM capture
"""

FAMILY_EVALUATION = f"""
WITH classes AS (
    SELECT generate_subscripts(class_names, 1)::INT - 1 AS class_no,
           unnest(class_names) AS class_name
    FROM saved_models WHERE model_name = 'family_tree'
),
scored AS (
    SELECT {_FAMILY} AS actual, predicted_name FROM {scored_by("family_tree", "flow_records")}
    WHERE actual IN (SELECT class_name FROM classes)
)
SELECT class_no, class_name,
       count(*) FILTER (actual = class_name) AS n_actual,
       count(*) FILTER (predicted_name = class_name) AS n_predicted,
       count(*) FILTER (actual = predicted_name) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(n_actual, 1) AS class_recall,
       2 * n_correct / greatest(n_actual + n_predicted, 1) AS f1
FROM classes LEFT JOIN scored ON class_name IN (actual, predicted_name)
GROUP BY class_no, class_name
"""

FLAGGED_BY_FAMILY = f"""
SELECT {_FAMILY} AS attack_family, count(*) AS n_flows,
       count(*) FILTER (prediction = 1) AS n_flagged, n_flagged / n_flows AS flagged_share,
       avg(p_attack) AS mean_p_attack
FROM {scored_by("attack_tree", "flow_records")}
WHERE attack_family <> '' GROUP BY attack_family
"""

_WITH_TREE_PREDICTIONS = f"""(
    SELECT {FIELDS}, prediction AS tree_prediction, p_attack AS tree_p_attack
    FROM {scored_by("attack_tree", LABELLED_FLOWS, "LEFT")}
)"""

MODEL_AGREEMENT = f"""
SELECT label, tree_prediction, prediction AS forest_prediction, count(*) AS n_flows,
       avg(abs(tree_p_attack - p_attack)) AS mean_gap
FROM {scored_by("attack_forest", _WITH_TREE_PREDICTIONS, "LEFT")}
GROUP BY ALL
"""

TOP_MISCLASSIFICATIONS = f"""
WITH mistakes AS (
    SELECT DISTINCT label, probability[prediction + 1] AS confidence,
                    flow_id, src_addr, dst_addr, attack
    FROM {scored_by("attack_tree", LABELLED_FLOWS)} WHERE prediction <> label
)
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY confidence DESC, flow_id))::INT AS rank_no,
       confidence, flow_id, src_addr, dst_addr, attack
FROM mistakes QUALIFY rank_no <= 20
"""

SOURCE_ALERTS = f"""
SELECT src_addr, count(*) AS n_flows, count(*) FILTER (prediction = 1) AS n_alerts,
       count(DISTINCT dst_addr) FILTER (prediction = 1) AS n_targets,
       min(started_at) FILTER (prediction = 1) AS first_at,
       max(started_at) FILTER (prediction = 1) AS last_at
FROM {scored_by("attack_tree", "flow_records")}
WHERE src_addr IS NOT NULL GROUP BY src_addr HAVING n_alerts > 0
"""

ALERT_REASONS = f"""
WITH RECURSIVE
alerts AS MATERIALIZED (
    SELECT DISTINCT flow_id, input_cols, features, p_attack
    FROM {scored_by("attack_forest", "flow_records")}
    JOIN saved_models ON model_name = 'attack_forest'
    WHERE prediction = 1
),
shares AS (
    SELECT *, class_counts[2] / list_sum(class_counts) AS share
    FROM model_nodes WHERE model_name = 'attack_forest'
),
steps AS (
    SELECT flow_id, tree_no, node_no, NULL::INT AS input_no, share AS share_before
    FROM alerts JOIN shares ON node_no = 0
    UNION ALL
    SELECT flow_id, tree_no, if(features[feature_no + 1] <= threshold, left_no, right_no),
           feature_no + 1, share
    FROM steps JOIN shares USING (tree_no, node_no) JOIN alerts USING (flow_id)
    WHERE feature_no >= 0
)
SELECT flow_id, input_cols[input_no] AS feature, features[input_no] AS feature_value,
       credit / (SELECT count(DISTINCT tree_no) FROM shares) AS contribution, p_attack
FROM (
    SELECT flow_id, input_no, sum(share - share_before) AS credit
    FROM steps JOIN shares USING (tree_no, node_no) GROUP BY ALL
) JOIN alerts USING (flow_id)
WHERE abs(credit) / (SELECT count(DISTINCT tree_no) FROM shares) > 1e-9
"""

_PERMUTED_FEATURES = ", ".join(
    f"if(feature = '{name}', donated, {name}) AS {name}" for name in FEATURES
)

PERMUTATION_IMPORTANCES = f"""
WITH used AS MATERIALIZED (
    SELECT {FIELDS}, prediction AS before, input_cols AS names,
           coalesce(lead(features) OVER shuffled, first(features) OVER shuffled) AS next
    FROM {scored_by("attack_forest", LABELLED_FLOWS)}
    JOIN saved_models ON model_name = 'attack_forest'
    WINDOW shuffled AS (ORDER BY {FLOW_HASH})
),
trials AS (
    SELECT * REPLACE ({_PERMUTED_FEATURES})
    FROM (SELECT *, unnest(names) AS feature, unnest(next) AS donated FROM used)
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (before = label) AS n_correct,
       count(*) FILTER (prediction = label) AS n_correct_shuffled,
       count(*) FILTER (prediction <> before) AS n_changed,
       (n_correct - n_correct_shuffled) / n_rows AS accuracy_drop
FROM {scored_by("attack_forest", "trials")} GROUP BY feature
"""
