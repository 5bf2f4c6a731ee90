"""DuckDB reference queries for the ``groups`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, TAGS
from basketloom.plans.tags_sql import MEMBERS

_CENTRES = """
group_size AS (
    SELECT group_id, count(DISTINCT uid) AS members
    FROM held JOIN tb_user_segment USING (uid) GROUP BY ALL
), centre AS (
    SELECT group_id, tag, count(*) AS holders, count(*) / members AS weight
    FROM held JOIN tb_user_segment USING (uid) JOIN group_size USING (group_id)
    GROUP BY group_id, tag, members
)"""


def nearest_centres_ctes(user_tags: str) -> str:
    """Build the ``distance`` and ``nearest_centre`` CTEs from deduplicated ``user_tags``."""
    return f"""{_CENTRES},
distance AS (
    SELECT u.uid, group_id,
           sum(((t.tag IS NOT NULL)::INT - weight) ** 2) + n_tags - count(t.tag) AS squared_distance
    FROM (SELECT uid, count(*) AS n_tags FROM {user_tags} GROUP BY uid) u
    JOIN centre c ON true
    LEFT JOIN {user_tags} t ON t.uid = u.uid AND t.tag = c.tag
    GROUP BY u.uid, group_id, n_tags
), nearest_centre AS (
    FROM distance
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY round(squared_distance, 9), group_id) = 1
)"""


SEGMENT_COSTS = f"""
WITH {TAGS}, {nearest_centres_ctes("held")}
SELECT d.group_id, count(*) AS members, sum(d.squared_distance) AS own_cost,
       sum(n.squared_distance) AS nearest_cost
FROM distance d JOIN tb_user_segment USING (uid, group_id) JOIN nearest_centre n USING (uid)
GROUP BY d.group_id
"""

NEAREST_SEGMENTS = f"""
WITH {TAGS}, {nearest_centres_ctes("held")}
SELECT n.*, s.group_id AS current_group_id
FROM nearest_centre n LEFT JOIN tb_user_segment s USING (uid)
"""

SEGMENT_SUMMARIES = f"""
WITH {ORDERS}, {TAGS}, {MEMBERS}
SELECT s.group_id, count(*) AS users, count(tags) AS tagged,
       count(*) FILTER (uid IN (SELECT uid FROM purchase)) AS buyers,
       count(DISTINCT tags) AS profiles,
       (SELECT avg(overlap) FROM pair WHERE pair.group_id = s.group_id) AS mean_overlap
FROM tb_user_segment s LEFT JOIN member USING (uid)
GROUP BY s.group_id
"""

TOP_TAGS_BY_SEGMENT = f"""
WITH {TAGS}, {_CENTRES}
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY holders DESC, tag)::INT AS place,
       tag, holders,
       weight / (sum(holders) OVER (PARTITION BY tag) / (SELECT sum(members) FROM group_size))
           AS lift
FROM centre QUALIFY place <= 10
"""

TOP_PRODUCTS_BY_SEGMENT = f"""
WITH {ORDERS}
SELECT group_id,
       row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, pid)::INT AS place,
       pid, count(*) AS votes, count(DISTINCT uid) AS buyers
FROM purchase JOIN tb_user_segment USING (uid)
GROUP BY group_id, pid QUALIFY place <= 10
"""
