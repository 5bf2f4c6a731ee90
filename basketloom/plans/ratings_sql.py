"""DuckDB reference queries for the exact ``ratings`` jobs."""

from basketloom.plans.inputs_sql import EVENTS, ORDERS

_DICTIONARY = """
dictionary AS (
    SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY raw_id) - 1)::INT AS idx
    FROM (
        SELECT 'user' AS kind, uid AS raw_id FROM purchase UNION SELECT 'product', pid FROM purchase
    )
)"""

ID_DICTIONARIES = f"WITH {ORDERS}, {_DICTIONARY} SELECT * FROM dictionary"

EXTENDED_DICTIONARIES = f"""
WITH {ORDERS}, {EVENTS}, {_DICTIONARY},
fed AS (SELECT 'user' AS kind, uid AS raw_id FROM event UNION SELECT 'product', pid FROM event)
SELECT kind, raw_id, d.idx IS NULL AS is_new, d.idx AS old_idx,
       (row_number() OVER (PARTITION BY kind ORDER BY d.idx NULLS LAST, raw_id) - 1)::INT AS idx
FROM dictionary d FULL JOIN fed USING (kind, raw_id)
"""

ENCODED_RATINGS = f"""
WITH {ORDERS}, {_DICTIONARY}
SELECT u.idx AS user_idx, p.idx AS item_idx, order_count::FLOAT AS rating, uid, pid
FROM purchase
JOIN dictionary u ON u.kind = 'user' AND u.raw_id = uid
JOIN dictionary p ON p.kind = 'product' AND p.raw_id = pid
"""
