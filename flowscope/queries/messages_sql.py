"""DuckDB reference SQL for ``flowscope.queries.messages``."""

from flowscope.queries.shared_sql import (
    CSV_MESSAGES,
    FIELD_TYPES,
    FIELDS,
    JSON_MESSAGES,
    format_csv_message,
    format_json_message,
)

LANDED_MESSAGES = """
SELECT partition_no, msg_offset, sent_at, payload, octet_length(payload)::INT AS n_bytes
FROM topic_messages WHERE topic = 'flows_json'
"""

MIRRORED_PAYLOADS = (
    "SELECT topic, payload FROM topic_messages WHERE topic = 'flows_csv'"
)

FLOWS_AS_CSV = f"SELECT {format_csv_message(FIELD_TYPES)} AS message FROM flow_records"

FLOWS_AS_JSON = f"""
SELECT {format_json_message(FIELD_TYPES, null="'null'")} AS message FROM flow_records
"""

DECODED_CSV = f"SELECT partition_no, msg_offset, {FIELDS} FROM {CSV_MESSAGES}"

DECODED_JSON = f"SELECT partition_no, msg_offset, {FIELDS} FROM {JSON_MESSAGES}"
