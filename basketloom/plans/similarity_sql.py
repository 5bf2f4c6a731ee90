"""DuckDB reference queries for the exact ``similarity`` jobs."""

from basketloom.plans.inputs_sql import ORDERS

SIMILARITY = """
together AS (
    SELECT a.pid AS pid1, b.pid AS pid2, count(*) AS n
    FROM purchase a JOIN purchase b USING (uid) GROUP BY ALL
), sim AS (
    SELECT t.pid1, t.pid2, t.n, t.n / sqrt(a.n::DOUBLE * b.n) AS similarity
    FROM together t
    JOIN together a ON a.pid1 = t.pid1 AND a.pid2 = t.pid1
    JOIN together b ON b.pid1 = t.pid2 AND b.pid2 = t.pid2
    WHERE t.pid1 <> t.pid2
)"""

PRODUCT_SUPPORTS = f"""
WITH {ORDERS},
total AS (SELECT uid, pid, count(*) AS m, sum(order_count) AS bought FROM purchase GROUP BY ALL)
SELECT pid, sum(m * m)::BIGINT AS support, count(*) AS buyers, sum(m)::BIGINT AS n_rows,
       sum(bought)::BIGINT AS quantity
FROM total GROUP BY pid
"""

COOCCURRENCE_COUNTS = f"WITH {ORDERS}, {SIMILARITY} SELECT * FROM together"

PRODUCT_SIMILARITIES = (
    f"WITH {ORDERS}, {SIMILARITY} SELECT pid1, pid2, similarity FROM sim"
)

MOST_SIMILAR_PRODUCTS = f"""
WITH {ORDERS}, {SIMILARITY}
SELECT pid1 AS pid,
       row_number() OVER (PARTITION BY pid1 ORDER BY round(similarity, 9) DESC, pid2)::INT AS place,
       pid2 AS similar_pid, similarity
FROM sim QUALIFY place <= 10
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {ORDERS}, {SIMILARITY},
link AS MATERIALIZED (SELECT pid1, pid2 FROM sim WHERE round(similarity, 9) >= 0.3),
reach(pid, member) AS (
    SELECT pid, pid FROM purchase
    UNION
    SELECT pid, pid2 FROM reach JOIN link ON member = pid1
)
SELECT pid, min(member) AS family, count(*) AS family_size FROM reach GROUP BY pid
"""
