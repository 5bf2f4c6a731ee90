"""Parse tab-separated point-of-sale order files with user, product and quantity fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = ["UID", "PID", "ORDER_COUNT"]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding a ``status`` and, for ``ok`` rows, ``uid, pid, order_count``.

    Other statuses are ``header``, ``bad_shape`` (not three fields), ``missing_id`` and
    ``bad_count`` (not a 32-bit integer). Fields are neither unquoted nor trimmed, and an empty
    quantity defaults to 0.
    """
    fields = F.col("fields")
    uid, pid, quantity = (F.get(fields, position) for position in range(3))
    order_count = F.when(quantity == "", 0).when(
        quantity.rlike(r"\A-?[0-9]+\z"), quantity.try_cast("int")
    )
    status = (
        F.when(fields == F.lit(HEADER), "header")
        .when(F.size(fields) != len(HEADER), "bad_shape")
        .when((uid == "") | (pid == ""), "missing_id")
        .when(order_count.isNull(), "bad_count")
        .otherwise("ok")
    )
    parsed_columns = {"uid": uid, "pid": pid, "order_count": order_count}
    is_ok = F.col("status") == "ok"
    return (
        lines.withColumn(
            "fields", F.split(F.regexp_replace("raw_line", r"\r\z", ""), "\t")
        )
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_ok, value) for name, value in parsed_columns.items()}
        )
        .drop("fields")
    )
