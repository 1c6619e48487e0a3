"""DuckDB reference SQL for ``flowscope.queries.replays``."""

from flowscope.queries.samples_sql import RESAMPLED_FLOWS
from flowscope.queries.shared_sql import (
    EXPORTED_FLOWS,
    FIELD_TYPES,
    FIELDS,
    FLOW_HASH,
    UNLABELLED_FIELDS,
    VALID_FLOWS,
    format_csv_message,
    format_json_message,
    scored_by,
)

UNLABELLED_AS_JSON = (
    f"SELECT {format_json_message(UNLABELLED_FIELDS)} AS message FROM flow_records"
)

EXPORTS_AS_JSON = f"SELECT {format_json_message(FIELD_TYPES)} AS message, {FIELDS} FROM {EXPORTED_FLOWS}"

RESAMPLED_AS_CSV = f"SELECT {format_csv_message(UNLABELLED_FIELDS)} AS message FROM ({RESAMPLED_FLOWS})"

LIMITED_REPLAY = f"SELECT * FROM flow_records ORDER BY {FLOW_HASH} LIMIT 500"

THROTTLED_BATCHES = f"""
SELECT ((row_number() OVER (ORDER BY {FLOW_HASH}) - 1) // ((count(*) OVER () + 7) // 8))::INT
           AS batch_no,
       flow_id, started_at, in_bytes
FROM flow_records
"""

REPLAYED_PREDICTIONS = f"""
SELECT flow_id, started_at, nullif(app_info, '') AS app_info, p_attack, prediction
FROM {scored_by("attack_tree", VALID_FLOWS)}
"""
