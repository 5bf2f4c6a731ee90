"""DuckDB reference queries for the exact results of the ``tags`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, TAGS

MEMBERS = """
member AS (
    SELECT *, min(uid) OVER profile AS representative, count(*) OVER profile AS profile_size
    FROM (
        SELECT uid, group_id, list(tag ORDER BY tag) AS tags
        FROM user_tag JOIN tb_user_segment USING (uid) GROUP BY ALL
    )
    WINDOW profile AS (PARTITION BY group_id, tags)
), tag_count AS (
    SELECT uid, group_id, tag, count(*) AS copies
    FROM user_tag JOIN tb_user_segment USING (uid) GROUP BY ALL
), sharing AS (
    SELECT a.uid, b.uid AS neighbour, sum(least(a.copies, b.copies)) AS overlap
    FROM tag_count a JOIN tag_count b USING (group_id, tag) GROUP BY ALL
), pair AS (
    SELECT group_id, a.uid, b.uid AS neighbour, coalesce(overlap, 0)::INT AS overlap
    FROM member a JOIN member b USING (group_id)
    LEFT JOIN sharing s ON s.uid = a.uid AND s.neighbour = b.uid
    WHERE a.uid <> b.uid
)"""

NEIGHBOURS = f"""{MEMBERS},
closest AS (
    SELECT uid,
           row_number() OVER (
               PARTITION BY uid ORDER BY overlap DESC, coalesce(n, 0) DESC, neighbour
           )::INT AS place,
           neighbour, overlap, coalesce(n, 0) AS n_orders
    FROM pair
    LEFT JOIN (SELECT uid AS neighbour, count(*) AS n FROM purchase GROUP BY uid) USING (neighbour)
    QUALIFY place <= 20
)"""

_VOCABULARY = """
vocabulary AS (
    SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INT AS tag_idx, count(*) AS n_rows,
           count(DISTINCT uid) AS n_users
    FROM user_tag GROUP BY tag
)"""

TAG_VOCABULARY = f"WITH {TAGS}, {_VOCABULARY} SELECT * FROM vocabulary"

TAG_VECTORS = f"""
WITH {TAGS}, {_VOCABULARY}
SELECT uid, list(tag ORDER BY tag) AS tags, list(tag_idx ORDER BY tag) AS positions,
       (SELECT count(*) FROM vocabulary)::INT AS dimension
FROM held JOIN vocabulary USING (tag) GROUP BY uid
"""

TAG_PROFILES = f"WITH {TAGS}, {MEMBERS} SELECT * FROM member"

SEGMENT_NEIGHBOURS = f"WITH {ORDERS}, {TAGS}, {NEIGHBOURS} SELECT * FROM closest"

TOP_PRODUCTS_BY_TAG = f"""
WITH {ORDERS}, {TAGS},
bought AS (
    SELECT tag, pid, count(DISTINCT uid) AS buyers FROM held JOIN purchase USING (uid) GROUP BY ALL
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY buyers DESC, pid)::INT AS place,
       pid, buyers, buyers / holders AS share
FROM bought JOIN (SELECT tag, count(*) AS holders FROM held GROUP BY tag) USING (tag)
QUALIFY place <= 10
"""
