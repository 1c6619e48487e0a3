"""DuckDB batch queries that reproduce the final results of ``flowscope.queries.streams``."""

from flowscope.flows import FEATURES
from flowscope.queries.shared_sql import (
    CSV_MESSAGES,
    FIELD_TYPES,
    FIELDS,
    IS_VALID,
    JSON_MESSAGES,
    MESSAGES,
    CONFUSION_COUNTS,
    REQUIRED_FIELDS,
    VALID_MESSAGES,
    scored_by,
)

_SCORED = scored_by("attack_tree", VALID_MESSAGES)

CSV_TOPIC_PREDICTIONS = f"""
SELECT partition_no, msg_offset, flow_id, features, p_attack, prediction
FROM {scored_by("attack_tree", f"(FROM {CSV_MESSAGES} WHERE {IS_VALID})")}
"""

JSON_TOPIC_PREDICTIONS = f"""
SELECT partition_no, msg_offset, flow_id, features, p_attack, prediction
FROM {scored_by("attack_forest", f"(FROM {JSON_MESSAGES} WHERE {IS_VALID})")}
"""

FAMILY_PREDICTIONS = f"""
SELECT topic, partition_no, msg_offset, flow_id, features, probability, prediction
FROM {scored_by("family_tree", VALID_MESSAGES)}
"""

_FIRST_MISSING_FIELD = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_FIELDS
)
_FIRST_INVALID_FEATURE = " ".join(
    f"WHEN '{name}' IN input_cols AND isfinite({name}::DOUBLE) IS NOT TRUE THEN '{name}'"
    for name in FEATURES
)

REJECTED_MESSAGES = f"""
WITH faults AS (
    SELECT topic, partition_no, msg_offset,
           {" AND ".join(f"{name} IS NULL" for name in FIELD_TYPES)} AS unreadable,
           CASE {_FIRST_MISSING_FIELD} END AS missing, CASE {_FIRST_INVALID_FEATURE} END AS unusable
    FROM {MESSAGES} JOIN saved_models ON model_name = 'attack_tree'
)
SELECT topic, partition_no, msg_offset,
       CASE WHEN unreadable THEN 'unreadable'
            WHEN missing IS NOT NULL THEN 'missing_required'
            ELSE 'unusable_input' END AS reason,
       if(unreadable, NULL, coalesce(missing, unusable)) AS field_name
FROM faults WHERE coalesce(missing, unusable) IS NOT NULL
"""

_ATTACKS = f"""(
    SELECT topic, partition_no, msg_offset, {FIELDS}, p_attack AS tree_p_attack
    FROM {_SCORED} WHERE prediction = 1
)"""

PUBLISHED_ALERTS = f"""
SELECT topic, partition_no, msg_offset, flow_id, started_at, src_addr, dst_addr, dst_port,
       tree_p_attack AS p_attack, predicted_name AS predicted_family
FROM {scored_by("family_tree", _ATTACKS, "LEFT")}
"""

CONFUSION_BY_TOPIC = f"""
SELECT topic, {CONFUSION_COUNTS}, (tn + tp) / count(*) AS accuracy,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS attack_f1
FROM {_SCORED} WHERE label IN (0, 1) GROUP BY topic
"""

HOURLY_COUNTS = f"""
SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
       count(prediction) FILTER ({IS_VALID}) AS n_scored,
       count(*) FILTER ({IS_VALID} AND prediction = 1) AS n_alerts
FROM {scored_by("attack_tree", MESSAGES, "LEFT")} GROUP BY ALL
"""

LATEST_PREDICTIONS = f"""
SELECT flow_id, sent_at, p_attack, prediction, count(*) OVER (PARTITION BY flow_id) AS n_deliveries
FROM {_SCORED}
QUALIFY row_number() OVER (
    PARTITION BY flow_id ORDER BY sent_at DESC, topic DESC, partition_no DESC, msg_offset DESC
) = 1
"""

ALERT_SESSIONS = f"""
WITH alerts AS (
    SELECT src_addr, started_at, p_attack,
           started_at - lag(started_at) OVER (PARTITION BY src_addr ORDER BY started_at) AS gap
    FROM {_SCORED} WHERE prediction = 1 AND started_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES)
                  OVER (PARTITION BY src_addr ORDER BY started_at) AS episode_no
    FROM alerts
)
SELECT src_addr, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_alerts,
       max(p_attack) AS max_p_attack
FROM numbered GROUP BY src_addr, episode_no
"""
