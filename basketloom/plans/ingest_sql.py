"""DuckDB reference queries for the ``ingest`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, TAGS

VALID_ORDERS = f"WITH {ORDERS} SELECT * FROM purchase"

VALID_TAGS = f"WITH {TAGS} SELECT * FROM user_tag"

PARSED_ORDER_LINES = r"""
WITH fields AS (
    SELECT line_id, string_split(regexp_replace(raw_line, '\r\z', ''), chr(9)) AS f
    FROM tb_order_text
), checked AS (
    SELECT *, CASE
        WHEN f = ['UID', 'PID', 'ORDER_COUNT'] THEN 'header'
        WHEN len(f) <> 3 THEN 'bad_shape'
        WHEN f[1] = '' OR f[2] = '' THEN 'missing_id'
        WHEN f[3] = '' THEN 'ok'
        WHEN regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS INT) IS NOT NULL THEN 'ok'
        ELSE 'bad_count' END AS status
    FROM fields
)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN f[1] END AS uid,
       CASE WHEN status = 'ok' THEN f[2] END AS pid,
       CASE WHEN status = 'ok' THEN coalesce(try_cast(f[3] AS INT), 0) END AS order_count
FROM checked
"""
