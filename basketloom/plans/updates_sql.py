"""DuckDB reference queries that fully recompute the results of the ``updates`` jobs."""

from basketloom.plans.inputs_sql import EVENTS, ORDERS, TAGS
from basketloom.plans.itemcf_sql import ITEMCF_LISTS, RECOMMENDATIONS
from basketloom.plans.similarity_sql import COOCCURRENCE_COUNTS, SIMILARITY
from basketloom.plans.tag_lists_sql import SEGMENT_RECOMMENDATIONS, TAG_LISTS

_ORDERS_AND_EVENTS = f"""
purchase AS (
    WITH {ORDERS}, {EVENTS}
    SELECT *, true AS is_old FROM purchase
    UNION ALL
    SELECT uid, pid, order_count, false FROM event
)"""

MERGED_TAGS = """
decision AS (
    FROM tb_tag_change WHERE uid IS NOT NULL AND tag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, tag ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT uid, tag, count(*) AS copies, NULL::BIGINT AS last_change_id
    FROM user_tag ANTI JOIN decision USING (uid, tag) GROUP BY uid, tag
    UNION ALL
    SELECT uid, tag, 1, change_id FROM decision WHERE NOT removed
)"""

UPDATED_TOTALS = f"""
WITH {_ORDERS_AND_EVENTS}
SELECT uid, pid, count(*) AS n_rows, sum(order_count)::BIGINT AS quantity,
       CASE WHEN bool_and(is_old) THEN 'unchanged' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM purchase GROUP BY uid, pid
"""

UPDATED_TAGS = f"WITH {TAGS}, {MERGED_TAGS} SELECT * FROM merged"

UPDATED_SIMILARITIES = f"""
SELECT pid1, pid2, coalesce(earlier.n, 0) AS old_n, later.n, similarity
FROM (WITH {_ORDERS_AND_EVENTS}, {SIMILARITY} FROM sim) later
LEFT JOIN ({COOCCURRENCE_COUNTS}) earlier USING (pid1, pid2)
"""

_COMPARISON = """
SELECT uid, pid, earlier.score AS old_score, later.score AS new_score,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'dropped'
            ELSE 'kept' END AS outcome"""

RECOMMENDATION_CHANGES = f"""{_COMPARISON}
FROM ({RECOMMENDATIONS}) earlier
FULL JOIN (WITH {_ORDERS_AND_EVENTS}, {ITEMCF_LISTS} FROM itemcf_list) later USING (uid, pid)
"""

_CHANGED_TAGS = f"""
user_tag AS (SELECT uid, tag FROM (SELECT uid, tag, unnest(range(copies)) FROM ({UPDATED_TAGS})))"""

TAG_RECOMMENDATION_CHANGES = f"""{_COMPARISON}
FROM ({SEGMENT_RECOMMENDATIONS}) earlier
FULL JOIN (WITH {_ORDERS_AND_EVENTS}, {_CHANGED_TAGS}, {TAG_LISTS} FROM tag_list) later
USING (uid, pid)
"""
