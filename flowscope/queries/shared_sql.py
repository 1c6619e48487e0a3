"""Shared DuckDB SQL fragments for scoring, record parsing and formatting, and ROC/PR curves.

They are written for clarity on small tables and share no logic with the Spark code. SQL constants
and function results are subqueries usable after ``FROM``, unless documented as column expressions.
"""

from collections.abc import Callable, Iterable

from flowscope.flows import FEATURES, LABEL_COLUMNS

# Flow record fields in schema order, and the fields required by the schema document.
FIELD_TYPES = {
    "flow_id": "BIGINT",
    "started_at": "TIMESTAMP",
    **dict.fromkeys(("capture", "src_addr", "dst_addr"), "VARCHAR"),
    **dict.fromkeys(FEATURES, "INT"),
    **dict.fromkeys(
        ("in_bytes", "in_pkts", "out_bytes", "out_pkts", "duration_ms"), "BIGINT"
    ),
    **dict.fromkeys(("in_rate", "out_rate"), "DOUBLE"),
    "app_info": "VARCHAR",
    "label": "INT",
    "attack": "VARCHAR",
}
REQUIRED_FIELDS = "flow_id src_addr dst_addr src_port dst_port protocol in_bytes in_pkts in_rate".split()
UNLABELLED_FIELDS = [name for name in FIELD_TYPES if name not in LABEL_COLUMNS]

# Regular expressions for the accepted text format of each type.
TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity",
    "TIMESTAMP": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}",
}

# Column expressions and predicates on flow records.
FIELDS = ", ".join(FIELD_TYPES)
FLOW_HASH = "md5('42:' || flow_id)"
IS_VALID = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
HAS_FINITE_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
FEATURE_NAMES = str(list(FEATURES))
FEATURE_VALUES = f"[{', '.join(FEATURES)}]::DOUBLE[]"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""


def split_csv_fields(text: str) -> str:
    """Build an expression that splits CSV text into unquoted fields; empty fields become null."""
    return f"""list_transform(
        regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    )"""


def cast_or_null(text: str, sql_type: str) -> str:
    """Build an expression that casts text to ``sql_type``, or gives null if it is malformed."""
    matches_pattern = f"regexp_full_match({text}, '{TYPE_PATTERNS[sql_type]}')"
    return f"if({matches_pattern}, try_cast({text} AS {sql_type}), NULL)"


def _with_parsed_fields(
    relation: str, parts: str, parse_field: Callable[[str, str], str]
) -> str:
    fields = ", ".join(
        f"{parse_field(f'parts[{index}]', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(FIELD_TYPES.items(), start=1)
    )
    return f"""(
        WITH split AS MATERIALIZED (SELECT *, {parts} AS parts FROM {relation})
        SELECT * EXCLUDE (parts, text), {fields} FROM split
    )"""


def _from_csv(relation: str) -> str:
    def parse_field(part: str, sql_type: str) -> str:
        return part if sql_type == "VARCHAR" else cast_or_null(part, sql_type)

    return _with_parsed_fields(relation, split_csv_fields("text"), parse_field)


def _from_json(relation: str) -> str:
    def parse_field(part: str, sql_type: str) -> str:
        string_value = f"if(json_type({part}) = 'VARCHAR', {part} ->> '$', NULL)"
        if sql_type == "VARCHAR":
            return string_value
        if sql_type == "TIMESTAMP":
            return cast_or_null(string_value, sql_type)
        is_non_finite = f"{string_value} IN ('NaN', 'Infinity', '-Infinity')"
        return cast_or_null(
            f"if({is_non_finite}, {string_value}, {part}::VARCHAR)", sql_type
        )

    parts = f"json_extract(if(json_valid(text), text, NULL), {list(FIELD_TYPES)})"
    return _with_parsed_fields(relation, parts, parse_field)


def _select_topic(topic: str) -> str:
    # DuckDB decodes invalid UTF-8 as question marks, so temporarily escape literal question marks.
    text = r"decode(replace(payload::VARCHAR, '?', '\x01')::BLOB, 'replace')"
    repaired = f"translate({text}, '?' || chr(1), '\ufffd?')"
    return f"""(
        SELECT *, coalesce(try(decode(payload)), {repaired}) AS text
        FROM topic_messages WHERE topic = '{topic}'
    )"""


CSV_MESSAGES = _from_csv(_select_topic("flows_csv"))
JSON_MESSAGES = _from_json(_select_topic("flows_json"))
MESSAGES = f"(FROM {CSV_MESSAGES} UNION ALL FROM {JSON_MESSAGES})"
VALID_MESSAGES = f"(FROM {MESSAGES} WHERE {IS_VALID})"
VALID_FLOWS = f"(FROM flow_records WHERE {IS_VALID})"
LABELLED_FLOWS = "(FROM flow_records WHERE label IN (0, 1))"
TRAINABLE_FLOWS = f"(FROM {LABELLED_FLOWS} WHERE {HAS_FINITE_FEATURES})"
RECORD_LINES = f"""(
    SELECT file_id, line_no, line_text AS text FROM export_lines
    WHERE line_text <> '{",".join(FIELD_TYPES)}' AND trim(line_text, ' ') <> ''
)"""
EXPORTED_FLOWS = _from_csv(RECORD_LINES)


def _format_double(name: str) -> str:
    if FIELD_TYPES[name] == "TIMESTAMP":
        return f"strftime({name}, '%Y-%m-%dT%H:%M:%S.%f')"
    if FIELD_TYPES[name] != "DOUBLE":
        return f"{name}::VARCHAR"
    digits = f"trim(regexp_replace({name}::VARCHAR, 'e.*|[-.]', '', 'g'), '0')"
    return f"""CASE
        WHEN isnan({name}) THEN 'NaN'
        WHEN isinf({name}) THEN if({name} < 0, '-Infinity', 'Infinity')
        WHEN {name} = 0 OR (abs({name}) >= 1e-3 AND abs({name}) < 1e7) THEN {name}::VARCHAR
        ELSE if({name} < 0, '-', '') || {digits}[1]
             || '.' || coalesce(nullif({digits}[2:], ''), '0')
             || 'E' || split_part(printf('%.16e', {name}), 'e', 2)::INT
    END"""


def format_csv_message(field_names: Iterable[str]) -> str:
    """Build an expression that serialises the given flow fields as CSV."""

    def format_field(name: str) -> str:
        if FIELD_TYPES[name] != "VARCHAR":
            return _format_double(name)
        quoted = f"""'"' || replace({name}, '"', '""') || '"'"""
        return rf"""if(regexp_matches({name}, '^$|[,"\r\n]'), {quoted}, {name})"""

    return " || ',' || ".join(
        f"coalesce({format_field(name)}, '')" for name in field_names
    )


def format_json_message(field_names: Iterable[str], null: str = "NULL") -> str:
    """Build an expression that serialises the given flow fields as JSON.

    ``null`` is the SQL expression used for missing values. The default omits those fields.
    """

    def format_value(name: str) -> str:
        text = _format_double(name)
        if FIELD_TYPES[name] == "DOUBLE":
            return f"if(isfinite({name}), {text}, to_json({text})::VARCHAR)"
        return (
            text if FIELD_TYPES[name].endswith("INT") else f"to_json({text})::VARCHAR"
        )

    members = ", ".join(
        f"""'"{name}":' || coalesce({format_value(name)}, {null})"""
        for name in field_names
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def with_features(model_name: str, relation: str, usable: str = "isfinite(x)") -> str:
    """Add the model's ``features`` and flag rows where every value ``x`` satisfies ``usable``."""
    return f"""(
        SELECT r.*,
               list_transform(input_cols, lambda name: coalesce(
                   ({FEATURE_VALUES})[list_position({FEATURE_NAMES}, name)], 'NaN'
               )) AS features,
               list_bool_and(list_transform(features, lambda x: {usable})) AS is_scorable
        FROM {relation} AS r JOIN saved_models ON model_name = '{model_name}'
    )"""


def scored_by(
    model_name: str,
    relation: str,
    join_type: str = "INNER",
    usable: str = "isfinite(x)",
) -> str:
    """Score a relation with a saved model. A ``LEFT`` join keeps rows that cannot be scored."""
    return f"""(
        WITH RECURSIVE
        inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id FROM {with_features(model_name, relation, usable)}
        ),
        nodes AS (FROM model_nodes WHERE model_name = '{model_name}'),
        visits AS (
            SELECT row_id, features, tree_no, node_no
            FROM inputs JOIN nodes ON node_no = 0 WHERE is_scorable
            UNION ALL
            SELECT row_id, features, tree_no,
                   if(features[feature_no + 1] <= threshold, left_no, right_no)
            FROM visits JOIN nodes USING (tree_no, node_no) WHERE feature_no >= 0
        ),
        votes AS (
            SELECT row_id, tree_no, unnest(class_counts) AS n, list_sum(class_counts) AS total,
                   generate_subscripts(class_counts, 1) AS class_no
            FROM visits JOIN nodes USING (tree_no, node_no) WHERE feature_no < 0
        ),
        classes AS (
            SELECT row_id, class_no, sum(n)::BIGINT AS n, count(*) AS n_trees,
                   sum(n / total ORDER BY tree_no) AS share
            FROM votes GROUP BY ALL
        ),
        scores AS (
            SELECT row_id, list(n ORDER BY class_no) AS leaf_counts,
                   list(share ORDER BY class_no) AS shares,
                   list(share / n_trees ORDER BY class_no) AS probability
            FROM classes GROUP BY ALL
        )
        SELECT inputs.* EXCLUDE (row_id), leaf_counts, shares, probability,
               probability[2] AS p_attack,
               if(is_scorable, list_position(shares, list_max(shares)) - 1, NULL) AS prediction,
               class_names[prediction + 1] AS predicted_name
        FROM inputs {join_type} JOIN scores USING (row_id) JOIN saved_models ON model_name = '{model_name}'
    )"""


def curve_points(scores: str) -> str:
    """Compute one ROC/PR point per ``grp`` and distinct ``score``. ``label`` must be 0 or 1."""
    return f"""(
        SELECT grp, score AS threshold, row_number() OVER descending AS point_no,
               (sum(sum(label)) OVER descending)::BIGINT AS tp,
               (sum(sum(1 - label)) OVER descending)::BIGINT AS fp,
               (sum(sum(label)) OVER whole)::BIGINT AS n_attacks,
               (sum(sum(1 - label)) OVER whole)::BIGINT AS n_benign,
               tp / nullif(n_attacks, 0) AS recall,
               fp / nullif(n_benign, 0) AS false_positive_rate,
               tp / (tp + fp) AS alert_precision
        FROM {scores} GROUP BY grp, score
        WINDOW whole AS (PARTITION BY grp), descending AS (PARTITION BY grp ORDER BY score DESC)
    )"""


def curve_areas(scores: str) -> str:
    """Compute the areas under the ROC and PR curves per ``grp`` using the trapezoidal rule."""
    return f"""(
        WITH steps AS (
            SELECT *,
                   (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
                       * (recall + lag(recall, 1, 0) OVER along) / 2 AS roc_step,
                   (recall - lag(recall, 1, 0) OVER along)
                       * (alert_precision + lag(alert_precision, 1, alert_precision) OVER along) / 2
                       AS pr_step
            FROM {curve_points(scores)} WINDOW along AS (PARTITION BY grp ORDER BY point_no)
        )
        SELECT grp, n_attacks, n_benign, count(*) AS n_scores, sum(roc_step) AS area_under_roc,
               sum(pr_step) FILTER (n_benign > 0) AS area_under_pr
        FROM steps GROUP BY ALL
    )"""
