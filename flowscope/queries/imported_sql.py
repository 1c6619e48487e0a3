"""DuckDB reference SQL for ``flowscope.queries.imported``.

Each pipeline's final stage uses the trees of a model in the node tables, so its stages are
reimplemented here in SQL.
"""

from flowscope.flows import FEATURES
from flowscope.queries.shared_sql import (
    CSV_MESSAGES,
    IS_VALID,
    CONFUSION_COUNTS,
    curve_areas,
    scored_by,
)

_ZERO_FILLED_FEATURES = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}, 0) AS {name}" for name in FEATURES
)
_IMPUTED = """
    coalesce(min_ttl, 64) AS min_ttl, coalesce(max_ttl, 64) AS max_ttl,
    coalesce(tcp_win_max, 65535) AS tcp_win_max
"""


def _score_with_class_order(model_name: str, relation: str, class_order: str) -> str:
    """Build scoring SQL that accepts infinite inputs and orders classes by ``class_order``."""
    return f"""(
        SELECT * REPLACE (own AS probability, best - 1 AS prediction, names[best] AS predicted_name)
        FROM (
            SELECT *, {class_order} AS names,
                   [probability[list_position(class_names, name)] FOR name IN {class_order}] AS own,
                   list_position(own, list_max(own)) AS best
            FROM {scored_by(model_name, relation, usable="NOT isnan(x)")}
            JOIN saved_models ON model_name = '{model_name}'
        )
    )"""


def _score_families(relation: str) -> str:
    imputed = f"(SELECT * REPLACE ({_IMPUTED}) FROM {relation})"
    return _score_with_class_order("family_tree", imputed, "list_sort(class_names)")


_ZERO_FILLED_FLOWS = f"(SELECT * REPLACE ({_ZERO_FILLED_FEATURES}) FROM flow_records)"
_ZERO_FILLED_SCORES = _score_with_class_order(
    "attack_tree", _ZERO_FILLED_FLOWS, "['1', '0']"
)
_PREDICTION_COLUMNS = (
    "flow_id, probability, prediction, predicted_name AS predicted_label"
)

PIPELINE_EVALUATION = f"""
WITH scored AS MATERIALIZED (
    SELECT 0 AS grp, 1 - label AS label, prediction, leaf_counts[1] AS score
    FROM {_ZERO_FILLED_SCORES} WHERE label IN (0, 1)
),
areas AS {curve_areas("scored")}
SELECT 1 AS class0_label, tn AS n_00, fp AS n_01, fn AS n_10, tp AS n_11,
       (tn + tp) / nullif(n, 0) AS accuracy,
       (2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp)
        + 2 * tp / greatest(2 * tp + fp + fn, 1) * (fn + tp)) / nullif(n, 0) AS weighted_f1,
       tn / nullif(tn + fp, 0) AS tpr_class0,
       fn / nullif(fn + tp, 0) AS fpr_class0,
       (SELECT area_under_roc FROM areas) AS roc_raw,
       (SELECT area_under_pr FROM areas) AS pr_raw
FROM (SELECT {CONFUSION_COUNTS}, count(*) AS n FROM scored)
"""

PIPELINE_PREDICTIONS = f"""
SELECT 'filling_tree' AS pipeline_name, {_PREDICTION_COLUMNS} FROM {_ZERO_FILLED_SCORES}
UNION ALL SELECT 'imputing_families', {_PREDICTION_COLUMNS} FROM {_score_families("flow_records")}
UNION ALL SELECT 'bare_forest', {_PREDICTION_COLUMNS} FROM {scored_by("attack_forest", "flow_records")}
"""

TOPIC_FAMILIES = f"""
SELECT partition_no, msg_offset, flow_id, features, probability, prediction,
       predicted_name AS predicted_family, predicted_name <> 'benign' AS is_alert
FROM {_score_families(f"(FROM {CSV_MESSAGES} WHERE {IS_VALID})")}
"""
