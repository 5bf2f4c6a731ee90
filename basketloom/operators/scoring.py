"""Weighted sums over linked products: the scoring step of the item-to-item and tag jobs.

``weights`` (``uid, via, weight``) connects users to intermediate nodes, such as purchases or
neighbours, and ``links`` (``via, pid, strength``) connects those to products. A user's score for a
product is the sum of weight * strength over every path between them. Both tables have one row per
pair of ids.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.arrays import find_indices, to_lists
from basketloom.functions.columns import hash_bucket, rounded_sort_key, explode_range
from basketloom.functions.sparse import SparseRows, head_depths
from basketloom.operators.dictionaries import MAX_INDEX, build_dictionary
from basketloom.operators.ranking import add_row_number
from basketloom.operators.tiles import partition_by_tile
from basketloom.parallel import run_concurrently, task_count
from basketloom.scratch import materialize

LINKS_PER_TILE = 8_000_000
WEIGHTS_PER_LINK = 4
WEIGHTS_AT_ONCE = 250_000
# Number of hops along the strongest link used to assign a product to a cluster.
CLUSTERING_STEPS = 4
# Shard load is measured in slots; this is the number of slots for an average product's links.
SLOTS_PER_PRODUCT = 8

# A user's weights. ``items`` holds the only products to score if ``chosen``, else those to exclude.
_USERS_SCHEMA = "uid string, vias array<{via}>, values array<double>, items array<int>, chosen boolean"
_PATHS_SCHEMA = (
    "uid string, item_idx int, score double, n_paths bigint, via {via}, term double"
)


def compute_all_scores(weights: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``uid, pid, score`` for every product that a user has a path to."""
    score = F.sum(F.col("weight") * F.col("strength")).cast("double")
    # As long as the links are small enough to broadcast, this avoids shuffling the joined paths.
    paths = weights.repartition("uid").join(links, "via")
    return paths.groupBy("uid", "pid").agg(score.alias("score"))


def compute_top_n_scores(
    weights: DataFrame,
    links: DataFrame,
    products: DataFrame,
    n: int,
    excluded: DataFrame | None = None,
    links_per_tile: int = LINKS_PER_TILE,
) -> DataFrame:
    """Return each user's top ``n`` rows of ``compute_all_scores`` as ``uid, place, pid, score``.

    Candidates are limited to ``products``, a dictionary of ``pid, item_idx``, and the user-product
    pairs in ``excluded`` are skipped.

    A join would produce thousands of rows per user to keep ten. Instead, users are hashed into
    blocks and products into shards. A tile receives one block's weights and the links that block
    needs into one shard, and emits its top ``n`` per user. Nothing is broadcast or capped.

    The shard count grows with the links. With multiple shards, the strongest links are first used
    to prune each user's candidates to the few that can still reach the top ``n``, and only those
    are scored, in their own shards. Related products share a shard, so each user needs few shards.
    """
    tiling = _Tiling.of(weights, links, links_per_tile)
    if tiling.shards > 1:
        block_counts = materialize(tiling.demand())
        vias = materialize(
            block_counts.join(build_dictionary(block_counts, "via", "number"), "via")
        )
        products = _shard_by_cluster(products, links, vias, tiling.shards)
        weights = _encode_vias(weights, vias)
        links = _encode_vias(links, vias)
        tiling = replace(tiling, weights=weights)
    users = _aggregate_by_user(weights, products, excluded).withColumn(
        "chosen", F.lit(False)
    )
    link_lists = tiling.link_lists(links, products)
    if tiling.shards > 1:
        link_lists = materialize(link_lists)
        users = _narrowed(users, link_lists, tiling, n, links_per_tile)
    schema = "uid string, item_idx array<int>, score array<double>"
    lists = tiling.stream(users, link_lists, partial(_score_top_n, n), schema)
    lists = lists.select("uid", F.arrays_zip("item_idx", "score").alias("best"))
    if tiling.shards > 1:
        lists = _merge_shards(lists, n)
    ranked = lists.select("uid", F.posexplode("best").alias("position", "one")).select(
        "uid", (F.col("position") + 1).alias("place"), "one.*"
    )
    return materialize(
        ranked.join(products, "item_idx").select("uid", "place", "pid", "score")
    )


def compute_pair_scores(
    weights: DataFrame,
    links: DataFrame,
    pairs: DataFrame,
    links_per_tile: int = LINKS_PER_TILE,
) -> DataFrame:
    """Score the distinct user-product ``pairs``, omitting those with no path.

    Returns ``uid, pid, score, n_paths, via, term``. ``term`` is the largest contribution of any
    single path, and ``via`` identifies that path, with ties going to the smallest. Paths are looked
    up in tiles, as in ``compute_top_n_scores``, so they are never expanded into rows.
    """
    tiling, products = run_concurrently(
        weights.sparkSession,
        lambda: _Tiling.of(weights, links, links_per_tile),
        lambda: build_dictionary(
            pairs.filter(F.col("pid").isNotNull()), "pid", "item_idx"
        ),
    )
    users = _aggregate_by_user(weights, products, pairs).withColumn(
        "chosen", F.lit(True)
    )
    users = users.filter(F.col("uid").isNotNull())
    schema = _PATHS_SCHEMA.format(via=links.schema["via"].dataType.simpleString())
    scored = tiling.stream(
        users, tiling.link_lists(links, products), _score_selected_pairs, schema
    )
    decoded = scored.join(products, "item_idx")
    return decoded.select("uid", "pid", "score", "n_paths", "via", "term")


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of the users in ``weights`` into ``blocks``, and of products into ``shards``.

    A tile keeps only its links in memory and streams the users, one row each. So once all cores are
    in use, a block has several times as many weights as its tiles have links.
    """

    weights: DataFrame
    n_weights: int
    blocks: int
    shards: int

    @classmethod
    def of(cls, weights: DataFrame, links: DataFrame, links_per_tile: int) -> "_Tiling":
        """Build a tiling in which each tile needs at most about ``links_per_tile`` links."""
        n_weights, n_links = run_concurrently(
            weights.sparkSession, weights.count, links.count
        )
        tiling = cls(weights, n_weights, 1, 1).sized_for(n_links, links_per_tile)
        if tiling.shards == 1:
            return tiling
        max_links = _max_links_per_block(tiling._needs(), links)
        return replace(tiling, shards=max(1, math.ceil(max_links / links_per_tile)))

    def sized_for(self, n_links: int, links_per_tile: int) -> "_Tiling":
        """Return a resized tiling of the same users, assuming each block needs all ``n_links``."""
        block_size = max(
            WEIGHTS_AT_ONCE, WEIGHTS_PER_LINK * min(n_links, links_per_tile)
        )
        shards = max(1, math.ceil(n_links / links_per_tile))
        tasks = task_count(
            self.weights.sparkSession, self.n_weights * shards, block_size
        )
        blocks = max(1, math.ceil(self.n_weights / block_size), tasks // shards)
        return replace(self, blocks=blocks, shards=shards)

    def link_lists(self, links: DataFrame, products: DataFrame) -> DataFrame:
        """Group links into ``via, shard, links``, with a ``strength, item_idx`` struct per link."""
        link = F.struct(F.col("strength").cast("double").alias("strength"), "item_idx")
        return (
            links.join(products, "pid")
            .select(
                "via",
                (F.col("item_idx") % self.shards).alias("shard"),
                "item_idx",
                "strength",
            )
            .repartition(self.blocks * self.shards, "via", "shard")
            .groupBy("via", "shard")
            .agg(F.collect_list(link).alias("links"))
        )

    def stream(
        self, users: DataFrame, link_lists: DataFrame, function: Callable, schema: str
    ) -> DataFrame:
        """Apply ``function`` with ``_map_tile_batches`` in each shard where a user needs a score."""
        shards, items = self.shards, F.col("items")
        item_shards = F.array_distinct(F.transform(items, lambda item: item % shards))
        user_shards = F.when(F.col("chosen"), item_shards).otherwise(
            F.lit(list(range(shards)))
        )
        if shards > 1:
            items = F.filter(items, lambda item: item % shards == F.col("shard")).alias(
                "items"
            )
        tile = (hash_bucket("uid", self.blocks) * shards + F.col("shard")).alias("tile")
        users = users.withColumn("shard", F.explode(user_shards))
        users = users.select("uid", "vias", items, "values", "chosen", tile)

        routes = (
            self._needs()
            .withColumn("shard", explode_range(shards))
            .hint("shuffle_hash")
        )
        routed_links = link_lists.join(routes, ["via", "shard"]).select(
            F.array("via").alias("vias"),
            F.col("links.item_idx").alias("items"),
            F.col("links.strength").alias("values"),
            (F.col("block") * shards + F.col("shard")).alias("tile"),
        )
        combined = users.unionByName(routed_links, allowMissingColumns=True)
        # Link rows have a null uid, so they sort before the user rows.
        return (
            partition_by_tile(combined, self.blocks * shards)
            .sortWithinPartitions(F.col("uid").isNotNull())
            .mapInArrow(partial(_map_tile_batches, function), schema)
        )

    def demand(self) -> DataFrame:
        """Return ``via, blocks``: the number of blocks that need each via's links."""
        return self._needs().groupBy("via").agg(F.count("*").alias("blocks"))

    def _needs(self) -> DataFrame:
        return self.weights.select(
            hash_bucket("uid", self.blocks).alias("block"), "via"
        ).distinct()


def _shard_by_cluster(
    products: DataFrame, links: DataFrame, vias: DataFrame, shards: int
) -> DataFrame:
    """Reindex the linked ``products`` so that ``item_idx % shards`` co-locates related ones.

    Product order is preserved. A cluster is the set of products whose strongest links lead to the
    same pair. Products are sorted by cluster and split into shards with balanced link counts.
    ``vias`` maps each via to its ``number`` and to the count of ``blocks`` that need its links.
    """
    if (products.agg(F.max("item_idx")).first()[0] or 0) >= MAX_INDEX // shards:
        # The new indices would overflow an int, and the existing ones also spread products evenly.
        return products
    strongest_links = materialize(
        links.join(vias, "via")
        .groupBy("pid")
        .agg(
            F.max_by("number", "strength").alias("number"),
            F.sum("blocks").alias("load"),
        )
        .join(vias, "number")
        .select("pid", "load", F.col("via").cast("string").alias("next"))
    )
    walk = strongest_links.join(products, "pid")
    edges = strongest_links.select("pid", "next").toDF("at", "next")
    for _ in range(CLUSTERING_STEPS):
        walk = walk.drop("at").withColumnRenamed("next", "at").join(edges, "at", "left")
        walk = walk.withColumn("next", F.coalesce("next", "at"))

    slot_size = (strongest_links.agg(F.avg("load")).first()[0] or 1) / SLOTS_PER_PRODUCT
    cluster = F.least("at", "next")
    slot_offset = explode_range(F.ceil(F.col("load") / slot_size))
    slots = walk.select(
        "pid", "item_idx", cluster.alias("family"), slot_offset.alias("part")
    )
    slots = add_row_number(slots, ["family", "item_idx", "part"], "slot", first=0)
    shard = F.floor(F.col("slot") * shards / max(slots.count(), 1))
    new_item_idx = (F.col("item_idx") * shards + shard).cast("int").alias("item_idx")
    return materialize(slots.filter(F.col("part") == 0).select("pid", new_item_idx))


def _encode_vias(df: DataFrame, vias: DataFrame) -> DataFrame:
    """Dictionary-encode ``via`` as an int, since weights are replicated across a user's shards."""
    encoded = df.join(vias.select("via", "number"), "via")
    return encoded.drop("via").withColumnRenamed("number", "via")


def _narrowed(
    users: DataFrame,
    link_lists: DataFrame,
    tiling: _Tiling,
    n: int,
    links_per_tile: int,
) -> DataFrame:
    """Prune each user's candidate products using the strongest links.

    Sets ``chosen`` where those links prove that no other product can reach the top ``n``. This
    needs the strongest links across all shards, read to the greatest depth that fits in one tile.
    If even the smallest depth does not fit, every user is left to be scored in every shard.
    """
    depths, links = head_depths(n), F.col("links")
    degrees = link_lists.groupBy("via").agg(
        F.sum(F.size("links.item_idx")).alias("degree")
    )
    sizes = degrees.agg(
        *(F.sum(F.least("degree", F.lit(depth + 2))) for depth in depths)
    ).first()
    valid_sizes = [size for size in sizes if size and size <= links_per_tile]
    if not valid_sizes:
        return users
    depths = depths[: len(valid_sizes)]
    length = depths[-1] + 1

    def keep_head_and_last(lists: DataFrame) -> DataFrame:
        ordered = lists.select("via", F.sort_array(links, asc=False).alias("links"))
        trimmed = F.concat(F.slice(links, 1, length), F.slice(links, -1, 1))
        return ordered.withColumn(
            "links", F.when(F.size(links) > length, trimmed).otherwise(links)
        )

    merged = (
        keep_head_and_last(link_lists)
        .groupBy("via")
        .agg(F.flatten(F.collect_list(links)).alias("links"))
    )
    heads = materialize(keep_head_and_last(merged)).withColumn("shard", F.lit(0))
    head_tiling = tiling.sized_for(valid_sizes[-1], links_per_tile)
    schema = _USERS_SCHEMA.format(via=heads.schema["via"].dataType.simpleString())
    return head_tiling.stream(
        users, heads, partial(_prune_candidates, n, depths), schema
    )


def _aggregate_by_user(
    weights: DataFrame, products: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Collect each user's weights and excluded item indices as ``uid, vias, values, items``."""
    null_item_idx = F.lit(None).cast("int").alias("item_idx")
    rows = weights.select("uid", "via", F.col("weight").cast("double"), null_item_idx)
    if excluded is not None:
        excluded_items = excluded.join(products, "pid").select("uid", "item_idx")
        rows = rows.unionByName(excluded_items, allowMissingColumns=True)
    term = F.when(F.col("via").isNotNull(), F.struct("via", "weight"))
    users = rows.groupBy("uid").agg(
        F.collect_list(term).alias("terms"), F.collect_list("item_idx").alias("items")
    )
    return users.select(
        "uid",
        F.col("terms.via").alias("vias"),
        F.col("terms.weight").alias("values"),
        "items",
    )


def _merge_shards(lists: DataFrame, n: int) -> DataFrame:
    keyed = F.transform(
        F.flatten(F.collect_list("best")),
        lambda entry: F.struct(-rounded_sort_key(entry.score), entry.alias("one")),
    )
    return lists.groupBy("uid").agg(
        F.slice(F.sort_array(keyed), 1, n)["one"].alias("best")
    )


def _max_links_per_block(block_vias: DataFrame, links: DataFrame) -> int:
    by_block = block_vias.join(links.groupBy("via").count(), "via").groupBy("block")
    return (
        by_block.agg(F.sum("count").alias("links")).agg(F.max("links")).first()[0] or 0
    )


def _map_tile_batches(
    function: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Call ``function`` on each batch of a tile's users, with its links from ``_to_sparse_matrix``.

    Link rows must come first. Each has one entry in ``vias``, its ``items`` and their ``values``.
    """
    links = []
    for batch in batches:
        links.append(batch[: batch["uid"].null_count])
        if links[-1].num_rows < batch.num_rows:
            batches = chain([batch[links[-1].num_rows :]], batches)
            break
    if not any(map(len, links)):
        return
    links = pa.Table.from_batches(links)
    vias, items, matrix = _to_sparse_matrix(links)
    del links

    for batch in batches:
        for user_slice in ragged.batch_slices(_lengths(batch["vias"]), WEIGHTS_AT_ONCE):
            yield from function(batch[user_slice], vias, items, matrix)


def _score_top_n(
    n: int, batch: pa.RecordBatch, vias: pa.Array, items: pa.Array, matrix: SparseRows
) -> Iterator[pa.RecordBatch]:
    for is_pruned, top_n_fn in ((True, matrix.top_among), (False, matrix.top_sums)):
        users = batch.filter(pc.equal(batch["chosen"], is_pruned))
        for user_indices, _, columns, sums in top_n_fn(
            *_index_weights(users, vias), _cells(users, items), n
        ):
            unique_users, lengths = np.unique(user_indices, return_counts=True)
            top_lists = [
                to_lists(values, lengths) for values in (items.take(columns), sums)
            ]
            yield pa.record_batch(
                [users["uid"].take(unique_users), *top_lists],
                ["uid", "item_idx", "score"],
            )


def _prune_candidates(
    n: int,
    depths: list[int],
    users: pa.RecordBatch,
    vias: pa.Array,
    items: pa.Array,
    matrix: SparseRows,
) -> Iterator[pa.RecordBatch]:
    cells, unpruned_users = matrix.contenders(
        *_index_weights(users, vias), _cells(users, items), n, depths
    )
    yield users.select(["uid", "vias", "values", "items", "chosen"]).take(
        unpruned_users
    )
    user_indices, columns = np.divmod(cells, len(items))
    pruned_users, lengths = np.unique(user_indices, return_counts=True)
    yield (
        users.select(["uid", "vias", "values"])
        .take(pruned_users)
        .append_column(
            users.field("items"),
            to_lists(items.take(columns), lengths).cast(users["items"].type),
        )
        .append_column(
            users.field("chosen"), pa.array(np.ones(len(pruned_users), bool))
        )
    )


def _score_selected_pairs(
    users: pa.RecordBatch, vias: pa.Array, items: pa.Array, matrix: SparseRows
) -> Iterator[pa.RecordBatch]:
    lookup_args = (
        *_index_weights(users, vias),
        _cells(users, items),
        np.asarray(pc.rank(vias)),
    )
    for cells, sums, counts, rows, terms in matrix.largest_terms(*lookup_args):
        user_indices, columns = np.divmod(cells, len(items))
        ids = users["uid"].take(user_indices), items.take(columns)
        names = ["uid", "item_idx", "score", "n_paths", "via", "term"]
        yield pa.record_batch([*ids, sums, counts, vias.take(rows), terms], names)


def _index_weights(users: pa.RecordBatch, vias: pa.Array) -> list[np.ndarray]:
    """Return the user index, via index and value of each weight whose via is in ``vias``."""
    via_indices = find_indices(pc.list_flatten(users["vias"]), vias)
    user_indices = ragged.segment_ids(_lengths(users["vias"]))
    weights = np.asarray(pc.list_flatten(users["values"]))
    return [values[via_indices >= 0] for values in (user_indices, via_indices, weights)]


def _cells(users: pa.RecordBatch, items: pa.Array) -> np.ndarray:
    """Return sorted flat (user, item) indices for the users' ``items`` that are in this tile."""
    columns = find_indices(pc.list_flatten(users["items"]), items)
    cells = ragged.segment_ids(_lengths(users["items"])) * len(items) + columns
    return np.sort(cells[columns >= 0])


def _to_sparse_matrix(links: pa.Table) -> tuple[pa.Array, pa.Array, SparseRows]:
    """Return each row's ``via``, each column's ``item_idx`` and the sparse matrix of strengths."""
    # Products are indexed in pid order, so breaking ties by column matches breaking them by pid.
    linked_items = pc.list_flatten(links["items"])
    items = pc.unique(linked_items).sort()
    columns = np.asarray(pc.index_in(linked_items, items))
    strengths = np.asarray(pc.list_flatten(links["values"]))
    matrix = SparseRows(_lengths(links["items"]), columns, strengths, len(items))
    return pa.concat_arrays(pc.list_flatten(links["vias"]).chunks), items, matrix


def _lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists))
