"""DuckDB reference queries for the ``itemcf`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, utf16_length
from basketloom.plans.similarity_sql import SIMILARITY


def _build_list_ctes(similarity_query: str) -> str:
    return f"""{SIMILARITY},
link AS ({similarity_query}),
candidate AS (
    SELECT * FROM (
        SELECT uid, pid2 AS pid, sum(order_count * similarity) AS score
        FROM purchase JOIN link ON purchase.pid = pid1 GROUP BY ALL
    ) ANTI JOIN purchase USING (uid, pid)
), itemcf_list AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, pid)::INT AS place
    FROM candidate QUALIFY place <= 10
)"""


ITEMCF_LISTS = _build_list_ctes("FROM sim")

_SHORTLISTED = _build_list_ctes(
    "FROM sim "
    "QUALIFY row_number() OVER (PARTITION BY pid1 ORDER BY round(similarity, 9) DESC, pid2) <= 20"
)

_ON_SALE = _build_list_ctes(
    "FROM sim WHERE pid2 IN (SELECT pid FROM tb_product WHERE on_sale)"
)

RECOMMENDATIONS = (
    f"WITH {ORDERS}, {ITEMCF_LISTS} SELECT uid, pid, score FROM itemcf_list"
)

SHORTLIST_RECOMMENDATIONS = (
    f"WITH {ORDERS}, {_SHORTLISTED} SELECT uid, pid, score FROM itemcf_list"
)

SHORTLIST_CANDIDATES = f"WITH {ORDERS}, {_SHORTLISTED} SELECT * FROM candidate"

ON_SALE_RECOMMENDATIONS = (
    f"WITH {ORDERS}, {_ON_SALE} SELECT uid, pid, score FROM itemcf_list"
)

PUBLISHED_RECOMMENDATIONS = f"""
{RECOMMENDATIONS} WHERE {utf16_length("uid")} <= 200 AND {utf16_length("pid")} <= 200
"""

RANKED_OFFERS = f"""
WITH {ORDERS}, {ITEMCF_LISTS}
SELECT uid, pid, score, row_number() OVER (ORDER BY round(score, 9) DESC, uid, pid) AS overall_place
FROM itemcf_list
"""

VIEWED_PRODUCT_AUDIENCES = f"""
WITH {ORDERS}, {ITEMCF_LISTS}
SELECT pid, uid, score,
       row_number() OVER (PARTITION BY pid ORDER BY round(score, 9) DESC, uid) AS place
FROM itemcf_list SEMI JOIN tb_request USING (pid)
"""

EXPLANATIONS = f"""
WITH {ORDERS}, {ITEMCF_LISTS},
reason AS (
    SELECT l.uid, l.pid, score, pid1 AS because_pid, sum(order_count) * similarity AS contribution
    FROM itemcf_list l JOIN purchase p USING (uid) JOIN sim ON pid1 = p.pid AND pid2 = l.pid
    GROUP BY l.uid, l.pid, score, pid1, similarity
)
SELECT *, count(*) OVER (PARTITION BY uid, pid) AS n_reasons
FROM reason
QUALIFY row_number() OVER (
    PARTITION BY uid, pid ORDER BY round(contribution, 9) DESC, because_pid
) = 1
"""

REQUEST_SCORES = f"""
WITH {ORDERS}, {SIMILARITY}
SELECT request_id, coalesce(sum(order_count * similarity), 0) AS score,
       coalesce(bool_or(p.pid = r.pid), false) AS already_bought
FROM tb_request r
LEFT JOIN purchase p USING (uid)
LEFT JOIN sim ON pid1 = p.pid AND pid2 = r.pid
WHERE r.uid IS NOT NULL AND r.pid IS NOT NULL
GROUP BY request_id
"""
