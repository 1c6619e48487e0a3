"""DuckDB reference SQL for ``flowscope.queries.datasets``."""

from flowscope.queries.shared_sql import (
    EXPORTED_FLOWS,
    FEATURE_NAMES,
    FEATURE_VALUES,
    FIELD_TYPES,
    FIELDS,
    HAS_FINITE_FEATURES,
    MESSAGES,
    RECORD_LINES,
    REQUIRED_FIELDS,
    VALID_FLOWS,
    split_csv_fields,
    cast_or_null,
)

ALL_FLOWS = "SELECT * FROM flow_records"

PROJECTED_FLOWS = """
SELECT label, flow_id, in_bytes, dst_port::BIGINT AS dst_port, in_rate, NULL::INT AS vlan_id, attack
FROM flow_records
"""

UNLABELLED_FLOWS = "SELECT * EXCLUDE (label, attack) FROM flow_records"

COMPLETE_FLOWS = f"SELECT * FROM {VALID_FLOWS}"

EXPORTED_RECORDS = f"SELECT {FIELDS} FROM {EXPORTED_FLOWS}"

INGESTED_RECORDS = (
    f"SELECT * FROM {EXPORTED_FLOWS} WHERE COLUMNS({REQUIRED_FIELDS}) IS NOT NULL"
)

INFERRED_COLUMN_TYPES = f"""
WITH fields AS (
    SELECT unnest({list(FIELD_TYPES)}) AS column_name,
           unnest(range(1, {len(FIELD_TYPES) + 1}))::INT AS column_no,
           unnest({split_csv_fields("text")}[:{len(FIELD_TYPES)}]) AS field
    FROM {RECORD_LINES}
)
SELECT column_name, column_no,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count({cast_or_null("field", "BIGINT")}) THEN 'integer'
           WHEN count({cast_or_null("field", "DOUBLE")}) THEN 'double'
           WHEN count({cast_or_null("field", "TIMESTAMP")}) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_nulls
FROM fields GROUP BY ALL
"""

FIELD_AUDIT = f"""
WITH numbered AS (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM flow_records),
cells AS (
    SELECT row_id, field_name, text, field_name IN {FEATURE_NAMES} AS is_feature,
           if(text IS NULL, is_feature OR field_name IN {REQUIRED_FIELDS},
              is_feature AND text SIMILAR TO '-?(nan|inf)') AS blocks,
           sum(blocks::INT) OVER (PARTITION BY row_id) AS n_blockers
    FROM numbered UNPIVOT INCLUDE NULLS (text FOR field_name IN ({FIELDS}))
)
SELECT field_name, field_name IN {REQUIRED_FIELDS} AS is_required,
       count(row_id) - count(text) AS n_null,
       count(*) FILTER (is_feature AND text LIKE '%nan') AS n_nan,
       count(*) FILTER (is_feature AND text LIKE '%inf') AS n_infinite,
       count(*) FILTER (blocks) AS n_blocked,
       count(*) FILTER (blocks AND n_blockers = 1) AS n_blocked_alone
FROM (SELECT unnest({list(FIELD_TYPES)}) AS field_name) LEFT JOIN cells USING (field_name)
GROUP BY field_name
"""

DRIFT_BY_FEATURE = f"""
WITH flows AS (
    SELECT false AS is_live, {FEATURE_VALUES} AS x FROM flow_records WHERE {HAS_FINITE_FEATURES}
    UNION ALL
    SELECT true, {FEATURE_VALUES} FROM {MESSAGES} WHERE {HAS_FINITE_FEATURES}
),
bins AS (
    SELECT feature, len(list_filter(range(41), lambda k: 2 ^ k <= v)) AS bin,
           count(*) FILTER (NOT is_live) AS b, count(*) FILTER (is_live) AS a
    FROM (SELECT is_live, unnest({FEATURE_NAMES}) AS feature, unnest(x) AS v FROM flows)
    GROUP BY ALL
),
shares AS (
    SELECT *, a / nullif(sum(a) OVER own, 0) - b / nullif(sum(b) OVER own, 0) AS change,
           (b + 0.5) / sum(b + 0.5) OVER own AS p, (a + 0.5) / sum(a + 0.5) OVER own AS q
    FROM bins WINDOW own AS (PARTITION BY feature)
)
SELECT feature, sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after,
       sum(abs(change)) / 2 AS moved_share,
       sum((q - p) * ln(q / p)) FILTER (change IS NOT NULL) AS stability_index
FROM shares GROUP BY feature
"""
