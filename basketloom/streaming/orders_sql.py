"""DuckDB reference queries for the final state of the streaming jobs in ``orders``."""

from basketloom.plans.inputs_sql import EVENTS

LANDED_ORDERS = f"""
WITH {EVENTS}
SELECT event_id, uid, pid, order_count, coalesce(ordered_at, logged_at)::DATE AS order_day,
       coalesce(logged_at > ordered_at + INTERVAL 1 HOUR, false) AS is_late
FROM event
"""

DAILY_BESTSELLERS = f"""
WITH {EVENTS}
SELECT ordered_at::DATE AS order_day,
       row_number() OVER (PARTITION BY order_day ORDER BY count(*) DESC, pid)::INT AS place,
       pid, count(*) AS n_orders, sum(order_count)::BIGINT AS quantity
FROM event WHERE ordered_at IS NOT NULL
GROUP BY order_day, pid QUALIFY place <= 10
"""

FEED_COOCCURRENCE_COUNTS = f"""
WITH {EVENTS}
SELECT a.pid AS pid1, b.pid AS pid2, count(*) AS n
FROM event a JOIN event b USING (uid) GROUP BY ALL
"""
