"""DuckDB reference queries for the final state of the streaming jobs in ``requests``."""

from basketloom.plans.inputs_sql import BESTSELLERS, EVENTS, ORDERS
from basketloom.plans.itemcf_sql import ITEMCF_LISTS

REQUEST_ANSWERS = f"""
WITH {ORDERS}, {BESTSELLERS}, {ITEMCF_LISTS},
offer AS (
    SELECT request_id, pid, if(own IS NULL, 'bestsellers', 'itemcf') AS source,
           coalesce(own, (SELECT list(pid ORDER BY place) FROM bestseller), []) AS products
    FROM tb_request
    LEFT JOIN (SELECT uid, list(pid ORDER BY place) AS own FROM itemcf_list GROUP BY uid)
        USING (uid)
)
SELECT request_id, source, [p FOR p IN products IF p IS DISTINCT FROM pid] AS pids FROM offer
"""

REQUEST_CONVERSIONS = f"""
WITH {ORDERS}, {EVENTS}, {ITEMCF_LISTS}
SELECT request_id, l.place IS NOT NULL AS recommended,
       first(event_id ORDER BY ordered_at, event_id) AS event_id
FROM tb_request r
LEFT JOIN itemcf_list l USING (uid, pid)
LEFT JOIN event e ON e.uid = r.uid AND e.pid = r.pid
    AND ordered_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
WHERE r.uid IS NOT NULL AND r.pid IS NOT NULL
GROUP BY ALL
"""
