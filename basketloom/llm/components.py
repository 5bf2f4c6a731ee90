"""Connected components of a graph with numeric node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.distribution import skew_join, materialize_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` per node of materialized, undirected ``edges`` (``node, other``).

    ``component`` is the id of one member node. Each iteration orders the nodes randomly and merges
    each into the first node within two hops (local contraction: Lacki, Mirrokni and Wlodarczyk,
    2018). A star or clique of any size takes one iteration, and a path takes O(log n).
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize_to_storage(_choose_leaders(edges, seed=len(mappings)))
        )
        edges = materialize_to_storage(contract_edges(edges, mappings[-1]))
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components, spread_by="node")
    return components


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    edges = edges.withColumn("link", F.xxhash64("node", "other"))
    src_relabelled = relabel(edges, "node", components, spread_by="link")
    return (
        relabel(
            src_relabelled,
            "other",
            components,
            spread_by="link",
            counts=edges.groupBy("other").count(),
        )
        .filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )


def relabel(
    df: DataFrame, column: str, components: DataFrame, **join_options
) -> DataFrame:
    """Replace node ids in ``column`` with component ids, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    labelled = skew_join(df, labels, column, how="left", **join_options)
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def random_sort_key(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("order"), F.col(column).alias("node")
        )

    directed_edges = edges.select(
        F.expr("stack(2, node, other, other, node)").alias("node", "other")
    )
    one_hop_min = directed_edges.groupBy("other").agg(
        F.min(F.least(random_sort_key("node"), random_sort_key("other"))).alias("first")
    )
    return (
        skew_join(directed_edges, one_hop_min, "other", "node")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )
