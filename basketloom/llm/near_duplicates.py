"""Near-duplicate grouping: LSH band candidates, b-bit MinHash estimates, and exact verification.

Groups are connected components, so they can be found without comparing every pair in a bucket.
Documents with identical shingle sets form one node. Each node is first compared with one member of
each of its buckets, which connects nearly everything. All pairs in a bucket that are still in
different components are then compared in bounded-size tiles, each of which returns only the edges
that merge components.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.arrays import to_matrix
from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.llm import documents
from basketloom.llm.components import connected_components, relabel
from basketloom.llm.distribution import (
    ROWS_PER_SALT,
    group_by_shard,
    shard_count,
    skew_join,
    materialize_to_storage,
    stores_only_result,
)
from basketloom.llm.minhash import SKETCH_COLUMNS, MinHash

# Weights are measured in shingles; each node adds NODE_WEIGHT to account for its sketch.
NODE_WEIGHT = 200
BLOCK_WEIGHT = 100_000
SHARD_WEIGHT = 1_000_000


def near_duplicate_groups(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least
    the threshold. ``component_id`` is the smallest id in a document's connected component, and the
    document with that id is ``kept``. A text without words has no edges. Rows with the same id and
    text get the same result, and ``component_id`` is null only if no member has an id.
    """
    return first_of_groups(docs, scheme).select(
        "origin.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("origin") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group, even when entire rows are duplicated."""
    representatives = first_of_groups(docs, scheme).filter(
        F.col("origin") == F.col("first")
    )
    other_columns = F.col("doc").withField("text", F.lit("")).cast("string")
    dedup_window = Window.partitionBy("origin").orderBy(other_columns)
    # Spark also applies this limit before the shuffle, so heavily duplicated rows cause no skew.
    return (
        documents.wrap_in_struct(docs, documents.origin_key())
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(representatives, "origin", "left_semi")
        .select("doc.*")
    )


@stores_only_result
def first_of_groups(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``origin, n_shingles, first`` per row; ``first`` is its group's smallest origin."""
    texts = docs.select(documents.origin_key(), documents.text())
    schema = f"origin {documents.ORIGIN_TYPE}, {SKETCH_COLUMNS}"
    sketches = materialize_to_storage(
        texts.mapInArrow(lambda batches: scheme.sketch(batches), schema)
    )
    first_sketch = F.min(
        F.struct("origin", "n_shingles", "buckets", "signature")
    ).alias("first")
    nodes = materialize_to_storage(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_sketch, F.count("*").alias("count"))
        .sortWithinPartitions("digest")
        .select(
            "digest", "count", "first.*", F.monotonically_increasing_id().alias("node")
        )
    )
    labeled_nodes = materialize_to_storage(
        nodes.select("node", "digest", "origin")
        .join(_find_components(nodes, texts, scheme), "node", "left")
        .select("digest", "origin", F.coalesce("component", "node").alias("component"))
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("origin").alias("first")
    )
    representatives = skew_join(
        labeled_nodes, representatives, "component", "digest"
    ).select("digest", "first")
    rows = sketches.select("origin", "n_shingles", "digest")
    is_empty = F.col("n_shingles") == 0
    return (
        skew_join(
            rows.filter(~is_empty), representatives, "digest", "origin", counts=nodes
        )
        .unionByName(rows.filter(is_empty).withColumn("first", F.col("origin")))
        .drop("digest")
    )


def _find_components(nodes: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``node, component`` for the nodes that share a bucket with another node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_to_storage(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("count"), F.min("node").alias("other"))
        .filter(F.col("count") > 1)
    )
    members = materialize_to_storage(
        skew_join(
            node_buckets,
            shared_buckets.drop("count"),
            "bucket",
            "node",
            counts=shared_buckets,
        )
    )
    node_data = materialize_to_storage(
        nodes.join(members, "node", "left_semi")
        .select("origin", "node", "n_shingles", "buckets", "signature")
        .join(texts, "origin")
        .dropDuplicates(["origin"])
        .select(
            "node", "n_shingles", "buckets", "signature", F.col("text").cast("binary")
        )
    )

    candidate_pairs = (
        members.select("node", "other")
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
    hot_keys = (
        shared_buckets.filter(F.col("count") > ROWS_PER_SALT)
        .groupBy("other")
        .agg(F.max("count"))
    )
    edges = _verify_pairs(
        candidate_pairs, hot_keys.toDF("other", "count"), node_data, scheme
    )
    initial_components = connected_components(materialize_to_storage(edges))
    labeled_nodes = materialize_to_storage(
        node_data.join(initial_components, "node", "left").select(
            "node",
            F.coalesce("component", "node").alias("component"),
            (F.col("n_shingles") + NODE_WEIGHT).alias("weight"),
        )
    )
    cross_edges = materialize_to_storage(
        _find_cross_component_edges(
            members.drop("other").join(labeled_nodes, "node"), node_data, scheme
        )
    )
    labeled_nodes = labeled_nodes.drop("weight")
    if cross_edges.isEmpty():
        return labeled_nodes
    return relabel(
        labeled_nodes, "component", connected_components(cross_edges), spread_by="node"
    )


def _verify_pairs(
    pairs: DataFrame, hot_keys: DataFrame, node_data: DataFrame, scheme: MinHash
) -> DataFrame:
    """Filter ``pairs`` by estimated similarity, then verify them on their full shingle sets.

    ``hot_keys`` holds an approximate row count for each frequent value of ``other``.
    """

    def join_both_sides(pairs_df: DataFrame, column: str) -> DataFrame:
        values = node_data.select("node", column)
        pairs_df = skew_join(
            pairs_df, values.toDF("other", "right"), "other", "node", counts=hot_keys
        )
        return pairs_df.join(values.toDF("node", "left"), "node")

    def verify_batches(batches):
        shingles = functools.lru_cache(8)(scheme.shingles)
        for batch in batches:
            is_similar = [
                scheme.are_similar(shingles(left.as_py()), shingles(right.as_py()))
                for left, right in zip(batch["left"], batch["right"])
            ]
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    estimate = scheme.estimate_column(F.col("left"), F.col("right"))
    candidates = join_both_sides(pairs, "signature").filter(
        estimate >= scheme.least_estimate
    )
    candidates = materialize_to_storage(candidates.select("node", "other"))
    return join_both_sides(candidates, "text").mapInArrow(
        verify_batches, "node long, other long"
    )


def _find_cross_component_edges(
    members: DataFrame, node_data: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return enough ``node, other`` edges to merge all components that match within a bucket.

    In each bucket, the nodes outside its largest component by weight are the *probes*. Every block
    of probes is compared with every block of the bucket, one tile per pair of blocks, so a large
    component with a few probes needs only one pass over that component.
    """
    members = materialize_to_storage(members)
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "node")).alias(half)
            for half in ("low", "high")
        ),
    )
    # Buckets from different bands often contain exactly the same nodes, so deduplicate them.
    mixed_buckets = materialize_to_storage(
        component_stats.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("weight"),
            F.struct(F.bit_xor("low"), F.bit_xor("high")).alias("membership"),
        )
        .filter(F.col("weight") > F.col("main.weight"))
        .groupBy("membership")
        .agg(F.min(F.struct("bucket", "main", "weight")).alias("one"))
        .select(
            "one.bucket",
            F.col("one.main.component").alias("main"),
            F.ceil(F.col("one.weight") / BLOCK_WEIGHT).alias("columns"),
            F.ceil(
                (F.col("one.weight") - F.col("one.main.weight")) / BLOCK_WEIGHT
            ).alias("rows"),
        )
    )
    mixed_members = skew_join(members, mixed_buckets, "bucket", "node")
    probes = mixed_members.filter(F.col("component") != F.col("main")).withColumns(
        {
            "row": hash_bucket("node", F.col("rows")),
            "column": explode_range(F.col("columns")),
        }
    )
    targets = mixed_members.withColumns(
        {
            "row": explode_range(F.col("rows")),
            "column": hash_bucket("node", F.col("columns")),
        }
    )
    tile_members = materialize_to_storage(
        probes.withColumn("seeks", F.lit(True))
        .unionByName(targets.withColumn("seeks", F.lit(False)))
        .withColumn("tile", F.xxhash64("bucket", "row", "column"))
        .groupBy("tile", "bucket", "node", "component", "weight")
        .agg(F.max("seeks").alias("seeks"), F.max(~F.col("seeks")).alias("sought"))
    )

    def find_edges_in_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tile", "ascending"), ("node", "ascending")])
        bounds = [*ragged.run_starts(np.asarray(shard["tile"])), shard.num_rows]
        edges = [
            edge
            for start, end in zip(bounds, bounds[1:])
            for edge in _find_edges_in_tile(shard[start:end], scheme)
        ]
        nodes, others = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes, "other": others})

    n_shards = shard_count(
        tile_members, tile_members.agg(F.sum("weight")).first()[0], SHARD_WEIGHT
    )
    sharded = tile_members.join(node_data, "node").withColumn(
        "shard", hash_bucket("tile", n_shards)
    )
    return (
        group_by_shard(sharded, n_shards)
        .applyInArrow(find_edges_in_shard, "node long, other long")
        .distinct()
    )


def _find_edges_in_tile(tile: pa.Table, scheme: MinHash) -> Iterator[tuple[int, int]]:
    """Yield pairs of components with similar members, skipping those already merged.

    A pair that shares several buckets is compared only in the one with the smallest id. Candidates
    are filtered by estimated similarity, then by shingle hashes, and finally by exact shingles.
    """
    signatures = to_matrix(tile["signature"])
    buckets = to_matrix(tile["buckets"])
    texts = tile["text"].combine_chunks()
    is_lower_bucket = buckets < tile["bucket"][0].as_py()
    components = np.asarray(tile["component"]).copy()
    is_target = np.asarray(tile["sought"])
    get_hashed_sets = functools.cache(
        lambda: scheme.hashed_sets(texts.view(pa.string()))
    )

    def filter_by_hash_overlap(probe: int, rows: np.ndarray) -> np.ndarray:
        hashes, bounds = get_hashed_sets()
        probe_hashes = hashes[bounds[probe] : bounds[probe + 1]]
        sizes = np.diff(bounds)[rows]
        target_hashes = hashes[ragged.concat_ranges(bounds[rows], sizes)]
        is_match = (
            probe_hashes.take(np.searchsorted(probe_hashes, target_hashes), mode="clip")
            == target_hashes
        )
        overlap = ragged.segment_sums(is_match, ragged.lengths_to_offsets(sizes))
        return rows[
            overlap + 0.5 >= scheme.threshold * (len(probe_hashes) + sizes - overlap)
        ]

    # A probe that is also a target has already been compared with the earlier probes.
    processed = np.zeros(tile.num_rows, bool)
    for probe in np.flatnonzero(tile["seeks"]).tolist():
        is_pending = is_target & ~(processed & is_target[probe])
        rows = np.flatnonzero(is_pending & (components != components[probe]))
        processed[probe] = True
        estimates = scheme.estimate_rows(signatures[rows], signatures[probe])
        rows = rows[estimates >= scheme.least_estimate]
        rows = rows[
            ~((buckets[rows] == buckets[probe]) & is_lower_bucket[probe]).any(axis=1)
        ]
        for row in filter_by_hash_overlap(probe, rows).tolist() if len(rows) else ():
            probe_component = components[probe]
            target_component = components[row]
            shingle_sets = (
                scheme.shingles(texts[index].as_py()) for index in (probe, row)
            )
            if probe_component != target_component and scheme.are_similar(
                *shingle_sets
            ):
                components[components == target_component] = probe_component
                yield probe_component, target_component
