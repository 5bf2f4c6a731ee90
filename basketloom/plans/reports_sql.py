"""DuckDB reference queries for the exact ``reports`` jobs."""

from basketloom.plans.inputs_sql import ORDERS, utf16_length


def _build_quality_query(
    table: str, column: str, is_blank: str, is_out_of_range: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           count(*) FILTER ({is_blank}) AS n_blank,
           count(*) FILTER ({is_out_of_range}) AS n_out_of_range
    FROM {table}"""


def _build_text_quality_query(table: str, column: str) -> str:
    is_blank = f"replace({column}, ' ', '') = ''"
    is_too_long = f"{utf16_length(column)} > 200"
    return _build_quality_query(table, column, is_blank, is_too_long)


DATASET_COUNTS = f"""
WITH {ORDERS}
SELECT (SELECT count(*) FROM tb_order) AS order_rows, count(*) AS ratings,
       count(DISTINCT uid) AS users, count(DISTINCT pid) AS products,
       count(DISTINCT (uid, pid)) AS pairs, pairs / nullif(users * products, 0) AS density
FROM purchase
"""

INPUT_QUALITY = " UNION ALL ".join(
    [
        _build_text_quality_query("tb_order", "uid"),
        _build_text_quality_query("tb_order", "pid"),
        _build_quality_query(
            "tb_order", "order_count", "order_count = 0", "order_count < 0"
        ),
        _build_text_quality_query("tb_user_tag", "uid"),
        _build_text_quality_query("tb_user_tag", "tag"),
    ]
)

ORDER_HISTORIES = f"""
WITH {ORDERS}
SELECT uid, list(struct_pack(pid, order_count) ORDER BY pid, order_count) AS orders,
       count(*) AS n_orders
FROM purchase GROUP BY uid
"""
