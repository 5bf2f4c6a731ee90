"""DuckDB reference query for the final state of the segment assignment job in ``tags``."""

from basketloom.plans.groups_sql import nearest_centres_ctes
from basketloom.plans.inputs_sql import TAGS
from basketloom.plans.updates_sql import MERGED_TAGS

CHANGED_USERS_SEGMENTS = f"""
WITH {TAGS}, {MERGED_TAGS}, {nearest_centres_ctes("merged")}
SELECT uid, coalesce(tags, []) AS tags, group_id
FROM (SELECT DISTINCT uid FROM decision)
LEFT JOIN (SELECT uid, list(tag ORDER BY tag) AS tags FROM merged GROUP BY uid) USING (uid)
LEFT JOIN nearest_centre USING (uid)
"""
