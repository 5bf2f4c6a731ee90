"""Common table expressions (CTEs) shared by the other ``*_sql`` modules.

These are naive reference implementations that enumerate all pairs, intended for small datasets.
"""

ORDERS = """
purchase AS (
    SELECT uid, pid, coalesce(order_count, 0) AS order_count
    FROM tb_order WHERE uid IS NOT NULL AND pid IS NOT NULL
)"""

EVENTS = """
event AS (
    SELECT DISTINCT event_id, uid, pid, coalesce(order_count, 0) AS order_count,
           ordered_at, logged_at
    FROM tb_order_feed WHERE uid IS NOT NULL AND pid IS NOT NULL
)"""

TAGS = """
user_tag AS (SELECT uid, tag FROM tb_user_tag WHERE uid IS NOT NULL AND tag IS NOT NULL),
held AS (SELECT DISTINCT uid, tag FROM user_tag)"""

KNOWN_USERS = """
known AS (
    SELECT uid FROM (
        SELECT uid FROM tb_order UNION SELECT uid FROM tb_user_tag
        UNION SELECT uid FROM tb_user_segment
    ) WHERE uid IS NOT NULL
)"""

BESTSELLERS = """
bestseller AS (
    SELECT pid, count(*)::DOUBLE AS score,
           row_number() OVER (ORDER BY count(*) DESC, pid)::INT AS place
    FROM purchase GROUP BY pid QUALIFY place <= 10
)"""


def utf16_length(column: str) -> str:
    """Return a SQL expression for the length of a string in UTF-16 code units."""
    return rf"length(regexp_replace({column}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"
