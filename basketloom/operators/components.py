"""Connected components of a graph of products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.cooccurrence import both_directions
from basketloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``pid, component`` for every product in ``edges``.

    ``edges`` holds undirected ``pid1, pid2`` pairs without self-loops. ``component`` is the pid of
    an arbitrary member. The graph is contracted until no edges remain: each node merges into
    whichever of itself and its neighbours comes first in a random order (Boegeholz, Brand and
    Todor, "In-database connected component analysis"). Each iteration removes a constant fraction
    of the nodes on average, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    edges = materialize(edges.select("pid1", "pid2"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_leaders(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "final")
        components = mapping.join(resolved, "component", "left").select(
            "pid", F.coalesce("final", "component").alias("component")
        )
    return materialize(components)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def random_sort_key(node: str):
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("order"), F.col(node).alias("node")
        )

    leader = F.min(F.least(random_sort_key("pid1"), random_sort_key("pid2")))["node"]
    return both_directions(edges).groupBy("pid1").agg(leader).toDF("pid", "component")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("pid1", "a"), "pid1")
        .join(leaders.toDF("pid2", "b"), "pid2")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("pid1"), F.greatest("a", "b").alias("pid2"))
        .distinct()
    )
