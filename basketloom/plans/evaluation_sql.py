"""DuckDB reference queries for the exact ``evaluation`` jobs."""

from basketloom.plans.inputs_sql import EVENTS, KNOWN_USERS, ORDERS, TAGS
from basketloom.plans.itemcf_sql import ITEMCF_LISTS
from basketloom.plans.tag_lists_sql import TAG_LISTS


def _build_accuracy_query(ctes: str, recs_table: str) -> str:
    return f"""
WITH {ORDERS}, {EVENTS}, {ctes},
target AS (SELECT uid, pid FROM event EXCEPT SELECT uid, pid FROM purchase),
outcome AS (
    SELECT count(*) AS targets, count(place) AS found, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM target LEFT JOIN {recs_table} USING (uid, pid) GROUP BY uid
)
SELECT count(*) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
       avg(found / 10) AS precision_at_10, avg(found / targets) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(10, targets))])) AS ndcg_at_10
FROM outcome
"""


ITEMCF_ACCURACY = _build_accuracy_query(ITEMCF_LISTS, "itemcf_list")

TAG_ACCURACY = _build_accuracy_query(f"{TAGS}, {TAG_LISTS}", "tag_list")

BASELINE_ERRORS = f"""
WITH {ORDERS}, {EVENTS},
miss AS (
    SELECT 'zero' AS predictor, order_count::DOUBLE AS error FROM event
    UNION ALL
    SELECT 'overall_mean', order_count - (SELECT avg(order_count) FROM purchase) FROM event
    UNION ALL
    SELECT 'user_mean', order_count - (SELECT avg(order_count) FROM purchase WHERE uid = e.uid)
    FROM event e
    UNION ALL
    SELECT 'product_mean', order_count - (SELECT avg(order_count) FROM purchase WHERE pid = e.pid)
    FROM event e
)
SELECT predictor, count(error) AS n, avg(error * error) AS mse
FROM unnest(['zero', 'overall_mean', 'user_mean', 'product_mean']) AS predictors(predictor)
LEFT JOIN miss USING (predictor)
GROUP BY predictor
"""

CATALOGUE_COVERAGE = f"""
WITH {ORDERS}, {ITEMCF_LISTS}
SELECT coalesce(category, 'unknown') AS category, count(DISTINCT pid) AS products,
       count(DISTINCT pid) FILTER (pid IN (SELECT pid FROM purchase)) AS sold,
       count(DISTINCT pid) FILTER (uid IS NOT NULL) AS recommended, count(uid) AS slots
FROM tb_product LEFT JOIN itemcf_list USING (pid)
GROUP BY 1
"""

UNSERVED_USERS = f"""
WITH {ORDERS}, {TAGS}, {KNOWN_USERS}, {ITEMCF_LISTS}, {TAG_LISTS}
SELECT uid, 'itemcf' AS job, CASE
    WHEN uid NOT IN (SELECT uid FROM purchase) THEN 'no_orders'
    WHEN uid NOT IN (SELECT uid FROM purchase SEMI JOIN sim ON pid = pid1)
        THEN 'no_similar_products'
    ELSE 'owns_all_similar' END AS reason
FROM known ANTI JOIN itemcf_list USING (uid)
UNION ALL
SELECT uid, 'tag', CASE
    WHEN uid NOT IN (SELECT uid FROM user_tag) THEN 'no_tags'
    WHEN uid NOT IN (SELECT uid FROM tb_user_segment) THEN 'no_group'
    WHEN uid NOT IN (SELECT uid FROM closest) THEN 'alone_in_group'
    ELSE 'no_votes' END
FROM known ANTI JOIN tag_list USING (uid)
"""
