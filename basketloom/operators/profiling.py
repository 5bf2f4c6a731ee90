"""Profile the size, data quality and skew of the input before a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import utf16_length
from basketloom.scratch import materialize
from basketloom.sources.results import MAX_ID_LENGTH

UNKNOWN_CATEGORY = "unknown"
PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A sketch has 2**12 registers, for a standard error of 1.6%.
SKETCH_BITS = 12


def order_counts(raw_orders: DataFrame) -> DataFrame:
    """Compute one row of ``order_rows, ratings, users, products, pairs, density`` in one scan."""
    is_valid = F.col("uid").isNotNull() & F.col("pid").isNotNull()
    pair_counts = raw_orders.groupBy("uid", "pid").count()
    counts = pair_counts.agg(
        _count_rows_where(F.lit(True)).alias("order_rows"),
        _count_rows_where(is_valid).alias("ratings"),
        F.count_distinct(F.when(is_valid, F.col("uid"))).alias("users"),
        F.count_distinct(F.when(is_valid, F.col("pid"))).alias("products"),
        F.count_if(is_valid).alias("pairs"),
    )
    n_possible_pairs = F.col("users").cast("double") * F.col("products")
    return counts.withColumn("density", F.try_divide("pairs", n_possible_pairs))


def column_quality(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return one row with a column's null, distinct, blank and out-of-range counts.

    A string is blank if it is only spaces, and out of range if it is too long to publish. A number
    is blank if it is zero, and out of range if it is negative.
    """
    value = F.col(column)
    is_blank, is_out_of_range = value == 0, value < 0
    if dict(df.dtypes)[column] == "string":
        is_blank = F.trim(value) == ""
        is_out_of_range = utf16_length(value) > MAX_ID_LENGTH
    value_counts = df.groupBy(column).count()
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        _count_rows_where(F.lit(True)).alias("n_rows"),
        _count_rows_where(value.isNull()).alias("n_null"),
        F.count(value).alias("n_distinct"),
        _count_rows_where(is_blank).alias("n_blank"),
        _count_rows_where(is_out_of_range).alias("n_out_of_range"),
    )


def percentiles(measures: DataFrame, pcts: Sequence[int] = PERCENTILES) -> DataFrame:
    """Estimate percentiles for every column of ``measures`` using mergeable summaries.

    Returns ``measure, pct, estimate``.
    """
    fractions = [pct / 100 for pct in pcts]
    summaries = measures.agg(
        *(
            F.percentile_approx(m, fractions, PERCENTILE_ACCURACY).alias(m)
            for m in measures.columns
        )
    )
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.lit(pct).alias("pct"),
            F.get(m, i).alias("estimate"),
        )
        for m in measures.columns
        for i, pct in enumerate(pcts)
    ]
    return summaries.select(F.inline(F.array(*rows)))


def audience_sizes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, per category and overall, as ``level, label, buyers``.

    Orders are scanned once to build a HyperLogLog sketch per product. The other levels are unions
    of those sketches.
    """
    # Hash the uid because sketches skip empty strings, and the empty string is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64("uid"), SKETCH_BITS).alias("sketch")
    sketch_union = F.hll_union_agg("sketch").alias("sketch")
    by_product = materialize(orders.groupBy("pid").agg(sketch))
    categorised = by_product.join(products, "pid", "left")
    by_category = materialize(
        categorised.groupBy(_category_or_unknown()).agg(sketch_union)
    )

    def estimate_buyers(sketches: DataFrame, level: str, label: Column) -> DataFrame:
        buyers = F.hll_sketch_estimate("sketch").alias("buyers")
        return sketches.select(
            F.lit(level).alias("level"), label.alias("label"), buyers
        )

    return (
        estimate_buyers(by_product, "product", F.col("pid"))
        .union(estimate_buyers(by_category, "category", F.col("category")))
        .union(estimate_buyers(by_category.agg(sketch_union), "all", F.lit("all")))
    )


def catalogue_coverage(
    products: DataFrame, totals: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count the total, sold and recommended products in each category.

    Returns ``category, products, sold, recommended, slots``; ``slots`` counts recommendation rows.
    """
    sold = totals.groupBy("pid").agg(F.count("*").alias("buyers"))
    recommended = recommendations.groupBy("pid").agg(F.count("*").alias("slots"))
    return (
        products.join(sold, "pid", "left")
        .join(recommended, "pid", "left")
        .groupBy(_category_or_unknown())
        .agg(
            F.count("*").alias("products"),
            F.count("buyers").alias("sold"),
            F.count("slots").alias("recommended"),
            F.zeroifnull(F.sum("slots")).alias("slots"),
        )
    )


def _category_or_unknown() -> Column:
    return F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category")


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
