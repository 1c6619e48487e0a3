"""DuckDB reference SQL for ``flowscope.queries.samples``."""

from flowscope.queries.shared_sql import FIELDS, FLOW_HASH

SAMPLED_FLOWS = f"""
SELECT * FROM flow_records WHERE ('0x' || {FLOW_HASH}[:8])::BIGINT < 0.2 * 2 ^ 32
"""

SHUFFLED_FLOWS = (
    f"SELECT row_number() OVER (ORDER BY {FLOW_HASH}) AS row_no, * FROM flow_records"
)

FIRST_SHUFFLED_FLOWS = f"SELECT * FROM flow_records ORDER BY {FLOW_HASH} LIMIT 20"

RESAMPLED_FLOWS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY flow_id) - 1 AS row_no, count(*) OVER () AS n_rows
    FROM flow_records
),
draws AS (
    SELECT row_no AS draw_no, ('0x' || md5('42:' || row_no)[:15])::BIGINT % n_rows AS pick
    FROM numbered
)
SELECT draw_no, {FIELDS} FROM draws JOIN numbered ON row_no = pick
"""
