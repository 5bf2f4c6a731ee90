"""Jobs that compute product similarity from purchase co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.columns import rounded_sort_key
from basketloom.operators import cooccurrence
from basketloom.operators.components import connected_components
from basketloom.operators.cooccurrence import both_directions, pair_similarities
from basketloom.operators.purchases import purchase_totals
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.plans.inputs import load_totals
from basketloom.scratch import materialize
from basketloom.sources.store import open_store
from basketloom.sources.tables import Source, read_orders


def item_support(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's support (similarity normaliser), buyer and row counts and quantity."""
    return cooccurrence.product_supports(purchase_totals(read_orders(spark, source)))


def cooccurrence_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each pair of products is purchased by the same user."""
    return both_directions(cooccurrence.pair_counts(load_totals(spark, source)))


def item_similarity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Save the similarity of all product pairs that share a buyer, in both directions."""
    similarity = both_directions(pair_similarities(load_totals(spark, source)))
    return open_store(spark, target, "similarity").replace("similarity", similarity)


def similar_products(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """List each product's ``n`` most similar products, for display on its product page."""
    neighbours = cooccurrence.most_similar(
        pair_similarities(load_totals(spark, source)), n
    )
    renamed = neighbours.withColumnsRenamed({"pid1": "pid", "pid2": "similar_pid"})
    return renamed.select("pid", "place", "similar_pid", "similarity")


def product_families(
    spark: SparkSession, source: Source, *, threshold: float = 0.3
) -> DataFrame:
    """Find connected components of the thresholded similarity graph, labelled by smallest pid."""
    totals = load_totals(spark, source)
    meets_threshold = rounded_sort_key("similarity") >= rounded_sort_key(
        F.lit(threshold)
    )
    edges = pair_similarities(totals).filter(meets_threshold)
    products = materialize(
        totals.select("pid")
        .distinct()
        .join(connected_components(edges), "pid", "left")
        .withColumn("component", F.coalesce("component", "pid"))
    )
    families = products.groupBy("component").agg(
        F.min("pid").alias("family"), F.count("*").alias("family_size")
    )
    return products.join(materialize(families), "component").drop("component")


def approx_item_similarity(
    spark: SparkSession, source: Source, *, threshold: float = 0.2
) -> DataFrame:
    """Estimate similarities from a bounded buyer sample per product and filter by ``threshold``."""
    estimates = cooccurrence.estimate_similarities(load_totals(spark, source))
    return both_directions(estimates.filter(F.col("similarity") >= threshold))
