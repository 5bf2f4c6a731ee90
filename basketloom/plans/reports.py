"""Jobs that profile the input data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import profiling
from basketloom.operators.purchases import order_history
from basketloom.plans.inputs import load_totals
from basketloom.sources.tables import (
    ORDERS,
    PRODUCTS,
    USER_TAGS,
    Source,
    read_orders,
    read_table,
    read_user_tags,
)


def dataset_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order rows, valid ratings, users, products and distinct user-product pairs."""
    return profiling.order_counts(read_table(spark, source, ORDERS))


def input_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, blank and out-of-range values in each column of the order and tag tables."""
    reports = []
    for table in (ORDERS, USER_TAGS):
        df = read_table(spark, source, table)
        reports += [
            profiling.column_quality(df, table.name, column) for column in table.types
        ]
    return reduce(DataFrame.union, reports)


def user_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each buyer's complete purchase history, with its length."""
    return order_history(read_orders(spark, source))


def approx_activity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of history length, product popularity and tags per user."""
    totals = load_totals(spark, source)
    user_tags = read_user_tags(spark, source).distinct()
    per_user = totals.groupBy("uid").agg(
        F.sum("n_rows").alias("rows_per_user"), F.count("*").alias("products_per_user")
    )
    per_product = totals.groupBy("pid").agg(F.count("*").alias("buyers_per_product"))
    per_tagged_user = user_tags.groupBy("uid").agg(F.count("*").alias("tags_per_user"))
    metrics = per_user.unionByName(per_product, allowMissingColumns=True)
    metrics = metrics.unionByName(per_tagged_user, allowMissingColumns=True)
    return profiling.percentiles(metrics.drop("uid", "pid"))


def approx_audience_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyer counts per product, per category and overall."""
    return profiling.audience_sizes(
        read_orders(spark, source), read_table(spark, source, PRODUCTS)
    )
