"""DuckDB reference queries for the exact ``tag_lists`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, TAGS
from basketloom.plans.tags_sql import NEIGHBOURS

TAG_LISTS = f"""{NEIGHBOURS},
vote AS (
    SELECT c.uid, pid, count(*)::DOUBLE AS score
    FROM closest c JOIN purchase p ON p.uid = neighbour GROUP BY ALL
), tag_list AS (
    SELECT m.uid, pid, score,
           row_number() OVER (PARTITION BY m.uid ORDER BY score DESC, pid)::INT AS place
    FROM member m JOIN vote v ON v.uid = representative QUALIFY place <= 10
)"""

SEGMENT_RECOMMENDATIONS = (
    f"WITH {ORDERS}, {TAGS}, {TAG_LISTS} SELECT uid, pid, score FROM tag_list"
)

PERSONAL_RECOMMENDATIONS = f"""
WITH {ORDERS}, {TAGS}, {TAG_LISTS}
SELECT * FROM vote ANTI JOIN purchase USING (uid, pid)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY score DESC, pid) <= 10
"""

EXPLANATIONS = f"""
WITH {ORDERS}, {TAGS}, {TAG_LISTS}
SELECT l.uid, l.pid, score, count(*) AS voters,
       arg_min(list_sort(list_intersect(m.tags, voter.tags)), c.place) AS because_tags
FROM tag_list l
JOIN member m USING (uid)
JOIN closest c ON c.uid = m.representative
JOIN member voter ON voter.uid = neighbour
SEMI JOIN purchase p ON p.uid = neighbour AND p.pid = l.pid
GROUP BY l.uid, l.pid, score
"""

VISITOR_LISTS = f"""
WITH {ORDERS}, {TAGS}, {TAG_LISTS}
SELECT uid, coalesce(list(pid ORDER BY place) FILTER (pid IS NOT NULL), []) AS pids,
       max(score) AS best_score
FROM (SELECT DISTINCT uid FROM tb_request WHERE uid IS NOT NULL) LEFT JOIN tag_list USING (uid)
GROUP BY uid
"""
