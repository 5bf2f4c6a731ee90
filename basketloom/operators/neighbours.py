"""Exact nearest-neighbour search by tag overlap within each group, without an all-pairs join.

Neighbours are ranked by largest ``overlap`` (multiset intersection, zero included), then most order
rows, then smaller uid. Three optimisations avoid a cost that is quadratic in the group size:

* Users with the same profile have the same nearest users, so each profile is searched once.
* Only the top few users of a profile, by order rows, can be anyone's neighbour.
* In a large group, profiles are matched on their tag subsets, which is linear. Only small groups
  and the rare wide profiles (those with too many subsets) are scanned, in bounded tiles. Wide
  profiles are compared with each other first, then only with others that could be as close.

Throughout, a user is identified by member rank (the ``seat`` column), and a neighbour list is an
array of bigints that pack overlap and member rank so that the nearest sorts first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.arrays import (
    find_indices,
    split_by_group,
    split_lists,
    to_vectors,
)
from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.operators.dictionaries import to_int_index
from basketloom.operators.ranking import add_row_number, top_n
from basketloom.operators.tiles import apply_to_tiles, partition_by_tile
from basketloom.parallel import task_count
from basketloom.scratch import materialize

NUM_NEIGHBOURS = 20
MAX_SUBSETS = 1_024
MAX_SCAN_GROUP_SIZE = 30_000
TARGETS_PER_TILE = 20_000
CANDIDATES_PER_TILE = 100_000
PROFILES_PER_TASK = 100_000
SUBSETS_PER_TASK = 1_000_000

_MEMBER_RANK_BITS = 32


def with_member_rank(members: DataFrame) -> DataFrame:
    """Materialize ``members`` with a 0-based rank, ``seat``, by ``n_orders`` desc, then uid."""
    ranked = add_row_number(members, [F.desc("n_orders"), "uid"], "seat", first=0)
    return ranked.withColumn("seat", to_int_index("seat", "uid"))


def find_neighbours(
    members: DataFrame,
    k: int = NUM_NEIGHBOURS,
    representatives_only: bool = False,
    max_scanned_group: int = MAX_SCAN_GROUP_SIZE,
    by_seat: bool = False,
) -> DataFrame:
    """Find each user's ``k`` nearest neighbours among the other members of their group.

    Returns ``uid, place, neighbour, overlap, n_orders``. ``members`` is a materialized result of
    ``tags.build_group_members`` with each user's ``n_orders`` added.

    If ``members`` comes from ``with_member_rank``, ``by_seat`` returns each ``neighbour`` as a
    member rank and omits ``n_orders``, which avoids a join. It also adds ``spot``, the position of
    the user's profile. Profiles are numbered from 0 by group and tags, so those with nearby
    positions have many neighbours in common.
    """
    if "seat" not in members.columns:
        members = with_member_rank(members)
    users = members.select("uid", "seat", "representative")
    if representatives_only:
        users = users.filter(F.col("uid") == F.col("representative"))
    profile_neighbours = materialize(
        _find_profile_neighbours(members, k + 1, max_scanned_group)
    )
    without_self = F.slice(
        F.filter("closest", lambda entry: _unpack_member_rank(entry) != F.col("seat")),
        1,
        k,
    )
    neighbours = (
        users.join(profile_neighbours, "representative")
        .select("uid", "spot", F.posexplode(without_self).alias("position", "entry"))
        .select(
            "uid",
            (F.col("position") + 1).alias("place"),
            _unpack_member_rank(F.col("entry")).alias("neighbour"),
            _unpack_overlap(F.col("entry")).alias("overlap"),
            "spot",
        )
    )
    if by_seat:
        return neighbours
    uid_lookup = members.select("seat", F.col("uid").alias("neighbour"), "n_orders")
    decoded = neighbours.withColumnRenamed("neighbour", "seat").join(uid_lookup, "seat")
    return decoded.select("uid", "place", "neighbour", "overlap", "n_orders")


def tile_for_position(n_positions: int, n_tiles: int) -> Column:
    """Assign ``spot``, which must be below ``n_positions``, to one of ``n_tiles`` equal ranges."""
    return F.floor(F.col("spot") * n_tiles / n_positions).cast("int")


def _pack_entry(member_rank: Column, overlap: Column) -> Column:
    return member_rank - F.shiftleft(overlap.cast("bigint"), _MEMBER_RANK_BITS)


def _unpack_member_rank(entry: Column) -> Column:
    return entry.bitwiseAND(2**_MEMBER_RANK_BITS - 1).cast("int")


def _unpack_overlap(entry: Column) -> Column:
    return (-F.shiftright(entry, _MEMBER_RANK_BITS)).cast("int")


def _n_tags() -> Column:
    return F.aggregate(
        "profile.copies", F.lit(0).cast("bigint"), lambda total, n: total + n
    )


def _merged(neighbour_lists: DataFrame, keep: int) -> DataFrame:
    """Merge each target's lists over disjoint candidates into one ``target, closest`` row."""
    closest = F.slice(F.sort_array(F.flatten(F.collect_list("closest"))), 1, keep)
    return neighbour_lists.groupBy("target").agg(closest.alias("closest"))


def _find_profile_neighbours(
    members: DataFrame, keep: int, max_scanned_group: int
) -> DataFrame:
    """Find the ``keep`` nearest users for each profile, including the profile's own users.

    Returns ``representative, spot, closest``.
    """
    top_members = top_n(members, ["representative"], ["seat"], keep)
    n_subsets = F.aggregate(
        "profile", F.lit(1.0), lambda count, entry: count * (entry.copies + 1)
    )
    candidates = add_row_number(
        top_members.withColumnRenamed("uid", "neighbour").withColumns(
            {"is_target": F.col("place") == 1, "n_subsets": n_subsets}
        ),
        [F.desc("is_target"), "group_id", "profile", "seat"],
        "spot",
        first=0,
    ).withColumn("is_wide", F.col("n_subsets") > MAX_SUBSETS)
    targets = candidates.filter("is_target")
    profiles = targets.select(F.col("seat").alias("target"), "representative", "spot")
    group_sizes = materialize(
        candidates.groupBy("group_id").agg(
            F.count("*").alias("n_candidates"),
            F.count_if("is_target").alias("n_targets"),
            F.count_if("is_wide").alias("n_wide"),
            F.sum(F.when(~F.col("is_wide"), F.col("n_subsets").cast("bigint"))).alias(
                "n_holdings"
            ),
        )
    )
    total_candidates, max_group_size, total_subsets = group_sizes.agg(
        F.sum("n_candidates"), F.max("n_candidates"), F.sum("n_holdings")
    ).first()
    tasks = task_count(members.sparkSession, total_candidates or 0, PROFILES_PER_TASK)
    candidates = candidates.join(group_sizes, "group_id")
    is_small = F.col("n_candidates") <= max_scanned_group
    small_groups = candidates.filter(is_small)
    large_groups = candidates.filter(~is_small)

    # Tiles vary in size and are hash-partitioned, so use more tasks to balance load across cores.
    scan = partial(_by_scanning, keep=keep, tasks=4 * tasks)
    neighbour_lists = scan(small_groups, "n_targets", small_groups, "n_candidates")
    if (max_group_size or 0) > max_scanned_group:
        groups_with_wide = large_groups.filter(F.col("n_wide") > 0)
        is_wide = F.col("is_wide")
        wide = groups_with_wide.filter(is_wide)
        narrow = groups_with_wide.filter(~is_wide)
        wide_neighbours = materialize(
            _merged(scan(wide, "n_wide", wide, "n_wide"), keep)
        )
        wide_targets, narrow_candidates = _prune_by_overlap_bound(
            wide, narrow, wide_neighbours, keep
        )
        subset_tasks = task_count(
            members.sparkSession, total_subsets or 0, SUBSETS_PER_TASK
        )
        tiled = large_groups.filter(~is_wide).withColumn(
            "tile", tile_for_position(total_candidates, subset_tasks)
        )
        neighbour_lists = (
            neighbour_lists.unionByName(
                _find_neighbours_by_subsets(tiled, keep, subset_tasks)
            )
            .unionByName(wide_neighbours)
            .unionByName(scan(wide_targets, "n_seekers", narrow_candidates, "n_rivals"))
            .unionByName(scan(narrow, "n_targets", wide, "n_wide"))
        )
    return _merged(neighbour_lists, keep).join(profiles, "target").drop("target")


def _prune_by_overlap_bound(
    wide: DataFrame, narrow: DataFrame, wide_neighbours: DataFrame, keep: int
) -> tuple[DataFrame, DataFrame]:
    """Return the wide targets and the ``narrow`` candidates that still need to be compared.

    Once a list in ``wide_neighbours`` is full, its last overlap is a lower bound that rules out
    profiles with fewer tags. In both results, ``group_id`` is a composite key of group and bound,
    and each row carries that key's target and candidate counts.
    """
    join_keys = ["group_id", "floor"]
    min_overlap = F.zeroifnull(_unpack_overlap(F.get("closest", keep - 1)))
    bounds = wide_neighbours.select(
        F.col("target").alias("seat"), min_overlap.alias("floor")
    )
    targets = wide.join(bounds, "seat")
    target_counts = materialize(
        targets.groupBy(join_keys).agg(F.count("*").alias("n_seekers"))
    )
    candidates = narrow.join(target_counts, "group_id").filter(
        _n_tags() >= F.col("floor")
    )
    counts = materialize(
        candidates.groupBy(*join_keys, "n_seekers").agg(F.count("*").alias("n_rivals"))
    )
    return tuple(
        df.join(counts, join_keys).withColumn("group_id", F.struct(*join_keys))
        for df in (targets, candidates.drop("n_seekers"))
    )


def _find_neighbours_by_subsets(
    candidates: DataFrame, keep: int, tasks: int
) -> DataFrame:
    """Find each target's ``keep`` nearest users among the top-ranked users of its tag subsets.

    If a user shares exactly the subset S with a target, every user with S and more order rows is
    closer. So only the top ``keep`` users of each subset matter, and the largest subset on which
    one of the nearest users matches gives their true overlap.

    A profile's many subsets stay local to its ``tile``. For each subset, a tile shuffles only its
    local top users and receives one list of the top users across all tiles.
    """
    subset_key = ["low", "high", "group_id"]
    columns = ["tile", "group_id", "is_target", "seat"]
    partitioned = partition_by_tile(candidates.select(*columns, "profile"), tasks)
    user_subsets = partitioned.select(*columns, F.inline(_enumerate_subsets()))
    top_ranks = F.slice(F.sort_array(F.collect_list("seat")), 1, keep)
    # Most subsets belong to a single user, who can be added to their own list without a lookup.
    top_users = (
        top_n(user_subsets, [*subset_key, "tile"], ["seat"], keep)
        .groupBy(subset_key)
        .agg(top_ranks.alias("leaders"), F.collect_set("tile").alias("tiles"))
        .filter(F.size("leaders") > 1)
        .select(*subset_key, "leaders", F.explode("tiles").alias("tile"))
    )
    # Once a single subset fills a target's list, smaller subsets can be pruned.
    size_if_full = F.when(F.size("leaders") == keep, F.col("size")).otherwise(0)
    entries = F.collect_list(_pack_entry(F.col("seat"), F.col("overlap")))
    return (
        user_subsets.filter("is_target")
        .join(
            partition_by_tile(top_users, tasks).hint("merge"),
            [*subset_key, "tile"],
            "left",
        )
        .withColumn("leaders", F.coalesce("leaders", F.array("seat")))
        .select(F.col("seat").alias("target"), "tile", "size", "leaders")
        .withColumn(
            "floor", F.max(size_if_full).over(Window.partitionBy("target", "tile"))
        )
        .filter(F.col("size") >= F.col("floor"))
        .select("target", "tile", "size", F.explode("leaders").alias("seat"))
        .groupBy("target", "tile", "seat")
        .agg(F.max("size").alias("overlap"))
        .groupBy("target", "tile")
        .agg(F.slice(F.sort_array(entries), 1, keep).alias("closest"))
        .drop("tile")
    )


def _enumerate_subsets() -> Column:
    """Return the ``size`` and a 128-bit key of every sub-multiset of ``profile``.

    Includes the empty subset. The key's halves, ``low`` and ``high``, each XOR a separate hash of
    every tag and its count.
    """

    def make_subset(size: Column, low: Column, high: Column) -> Column:
        return F.struct(size.alias("size"), low.alias("low"), high.alias("high"))

    def combine(a: Column, b: Column) -> Column:
        return make_subset(
            a.size + b.size, a.low.bitwiseXOR(b.low), a.high.bitwiseXOR(b.high)
        )

    def extend(subsets: Column, entry: Column) -> Column:
        def make_tag_subset(count: Column) -> Column:
            return make_subset(
                count, *(F.xxhash64(F.lit(salt), count, entry.tag) for salt in (0, 1))
            )

        tag_subsets = F.transform(
            F.sequence(F.lit(1), entry.copies.cast("int")), make_tag_subset
        )
        extended = F.transform(
            tag_subsets, lambda t: F.transform(subsets, lambda s: combine(s, t))
        )
        return F.concat(subsets, F.flatten(extended))

    zero = F.lit(0).cast("bigint")
    return F.aggregate("profile", F.array(make_subset(F.lit(0), zero, zero)), extend)


def _by_scanning(
    targets: DataFrame,
    n_targets: str,
    candidates: DataFrame,
    n_candidates: str,
    keep: int,
    tasks: int,
) -> DataFrame:
    """Find each target's ``keep`` nearest users in every candidate shard of its group by scanning.

    ``n_targets`` and ``n_candidates`` name the columns with upper bounds on the group's target and
    candidate counts.
    """
    # Small blocks balance tasks on small inputs; block size grows with the group up to the limit.
    blocks = F.ceil(
        F.col(n_targets) / F.least(16 * F.sqrt(n_targets), F.lit(TARGETS_PER_TILE))
    )
    shards = F.ceil(F.col(n_candidates) / CANDIDATES_PER_TILE)
    tile = F.struct("group_id", "block", "shard").alias("tile")
    left = (
        targets.filter("is_target")
        .withColumn("block", hash_bucket("seat", blocks))
        .withColumn("shard", explode_range(shards))
        .select(tile, "seat", "profile")
    )
    right = (
        candidates.withColumn("block", explode_range(blocks))
        .withColumn("shard", hash_bucket("neighbour", shards))
        .select(tile, "seat", "profile")
    )
    return apply_to_tiles(
        left.repartition(tasks, "tile"),
        right.repartition(tasks, "tile"),
        partial(_find_neighbours_in_tile, keep),
        "target int, closest array<bigint>",
    )


def _find_neighbours_in_tile(
    keep: int, targets: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("seat")
    candidate_tags, candidate_counts = pc.list_flatten(candidates["profile"]).flatten()
    tags = pc.unique(candidate_tags)
    tag_indices = find_indices(candidate_tags, tags)
    candidate_indices = np.asarray(
        pc.list_parent_indices(candidates["profile"].combine_chunks())
    )
    candidates_by_tag = split_by_group(candidate_indices, tag_indices, len(tags))
    counts_by_tag = split_by_group(np.asarray(candidate_counts), tag_indices, len(tags))

    target_tags, target_counts = pc.list_flatten(targets["profile"]).flatten()
    profiles = zip(
        split_lists(find_indices(target_tags, tags), targets["profile"]),
        split_lists(np.asarray(target_counts), targets["profile"]),
    )
    keep = min(keep, len(candidates))
    closest = np.empty((len(targets), keep), dtype=np.intp)
    overlaps = np.empty((len(targets), keep), dtype=np.int64)
    for row, (profile_tags, profile_counts) in enumerate(profiles):
        overlap = np.zeros(len(candidates), dtype=np.int64)
        for tag, count in zip(profile_tags.tolist(), profile_counts.tolist()):
            if tag >= 0:
                overlap[candidates_by_tag[tag]] += np.minimum(counts_by_tag[tag], count)
        # Overlaps have few distinct values, so taking the max repeatedly beats a partial sort.
        n_found = 0
        while n_found < keep:
            max_overlap = overlap.max()
            users = np.flatnonzero(overlap == max_overlap)[: keep - n_found]
            positions = slice(n_found, n_found + len(users))
            closest[row, positions], overlaps[row, positions], overlap[users] = (
                users,
                max_overlap,
                -1,
            )
            n_found += len(users)

    entries = np.asarray(candidates["seat"])[closest] - (overlaps << _MEMBER_RANK_BITS)
    return pa.table({"target": targets["seat"], "closest": to_vectors(entries)})
