"""DuckDB reference queries for the exact ``blending`` jobs."""

from basketloom.plans.inputs_sql import BESTSELLERS, KNOWN_USERS, ORDERS, TAGS
from basketloom.plans.itemcf_sql import ITEMCF_LISTS
from basketloom.plans.tag_lists_sql import TAG_LISTS

BLENDED_LISTS = f"""
WITH {ORDERS}, {TAGS}, {ITEMCF_LISTS}, {TAG_LISTS},
pooled AS (
    SELECT uid, pid, coalesce(11 - i.place, 0) + coalesce(11 - t.place, 0) AS points,
           i.place AS itemcf_place, t.place AS tag_place
    FROM itemcf_list i FULL JOIN tag_list t USING (uid, pid)
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY points DESC, pid)::INT AS place,
       pid, points, itemcf_place, tag_place
FROM pooled ANTI JOIN purchase USING (uid, pid)
QUALIFY place <= 10
"""

LISTS_WITH_FALLBACK = f"""
WITH {ORDERS}, {TAGS}, {KNOWN_USERS}, {BESTSELLERS}, {ITEMCF_LISTS}, {TAG_LISTS}
SELECT uid, place, pid, score, 'itemcf' AS source FROM itemcf_list
UNION ALL
SELECT uid, place, pid, score, 'tag' FROM tag_list ANTI JOIN itemcf_list USING (uid)
UNION ALL
SELECT uid, place, pid, score, 'bestsellers'
FROM known ANTI JOIN itemcf_list USING (uid) ANTI JOIN tag_list USING (uid), bestseller
"""
