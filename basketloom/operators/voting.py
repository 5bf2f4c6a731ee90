"""Tag-based recommendations: each of a neighbour's order rows counts as one vote for its product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import hash_bucket
from basketloom.operators.dictionaries import build_dictionary
from basketloom.operators.neighbours import (
    NUM_NEIGHBOURS,
    find_neighbours,
    tile_for_position,
    with_member_rank,
)
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.operators.tiles import partition_by_tile
from basketloom.parallel import run_concurrently, task_count
from basketloom.scratch import materialize

BALLOTS_PER_TILE = 500_000

# A basket packs each product into a bigint: ``item_idx`` in the high bits, order count in the low.
_COUNT_BITS = 32
_ITEM_BITS = 31


def with_order_counts(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Materialize ``members`` with an order row count (``n_orders``) and member index (``seat``)."""
    order_counts = totals.groupBy("uid").agg(F.sum("n_rows").alias("n_orders"))
    members_with_counts = members.join(order_counts, "uid", "left").fillna(
        0, subset=["n_orders"]
    )
    return with_member_rank(members_with_counts)


def most_voted(
    neighbours: DataFrame,
    totals: DataFrame,
    n: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
    with_voters: bool = False,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return ``uid, place, pid, score`` for the products each user's neighbours bought most often.

    Votes are not weighted by quantity or overlap, and ``excluded`` pairs are not ranked.
    ``with_voters`` adds ``voters``: the ``place`` and ``neighbour`` of each neighbour who bought the
    product, plus the other columns of ``details``, which must have one row per ``neighbour``.

    A user has hundreds of votes, so they are counted in one array rather than exploded into rows.
    Users are hashed into tiles, and each tile receives the baskets it needs once. If each user has a
    unique ``spot``, they are tiled by that column instead, so a tile needs far fewer baskets.
    """
    voter_cols = ["place", "neighbour"] if with_voters else ["neighbour"]
    user_cols = (
        ["uid", "spot"]
        if "spot" in neighbours.columns and excluded is None
        else ["uid"]
    )
    neighbour_pairs, products = run_concurrently(
        totals.sparkSession,
        lambda: materialize(neighbours.select(*user_cols, *voter_cols)),
        lambda: build_dictionary(totals, "pid", "item_idx"),
    )
    if details is not None:
        voter_cols += details.drop("neighbour").columns
    voter_items = F.struct(
        F.struct(*voter_cols).alias("voter"),
        F.transform("basket", _unpack_item).alias("items"),
    )
    user_votes = (
        _ballots(neighbour_pairs, totals, products, excluded, details)
        .groupBy("tile", "uid")
        .agg(
            F.sort_array(F.flatten(F.collect_list("basket"))).alias("votes"),
            F.collect_list(voter_items).alias("ballots"),
        )
    )
    top_products = _top_n_by_votes(user_votes, n)
    output_cols = ["uid", "place", "pid", "score"]
    if with_voters:
        matches = F.filter(
            "ballots", lambda x: F.array_contains(x["items"], F.col("item_idx"))
        )
        top_products = top_products.withColumn("voters", matches["voter"])
        output_cols = [*output_cols, "voters"]
    return top_products.join(products, "item_idx").select(output_cols)


def recommend_by_profile(
    members: DataFrame, totals: DataFrame, k: int = NUM_NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``uid, place, pid, score``, giving each user their profile representative's list.

    A list may include the user's own purchases, since they can be a neighbour of the representative.
    """
    neighbours = find_neighbours(members, k, representatives_only=True, by_seat=True)
    recommendations = most_voted(neighbours, _key_by_member_index(totals, members), n)
    return expand_to_profile_members(materialize(recommendations), members)


def explain_by_profile(
    members: DataFrame, totals: DataFrame, k: int = NUM_NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``uid, pid, score, voters, because_tags`` for each row of ``recommend_by_profile``.

    ``voters`` counts the neighbours who bought the product, and ``because_tags`` lists the tags that
    the user shares with the nearest of them.
    """
    neighbours = find_neighbours(members, k, representatives_only=True, by_seat=True)
    members = members.withColumn("tags", F.col("profile.tag"))
    # Attach each neighbour's tags to their basket to avoid shuffling the recommendations for a join.
    neighbour_tags = members.select(F.col("seat").alias("neighbour"), "tags")
    explanations = (
        most_voted(
            neighbours,
            _key_by_member_index(totals, members),
            n,
            with_voters=True,
            details=neighbour_tags,
        )
        .withColumn("their_tags", F.array_min("voters")["tags"])
        .withColumn("voters", F.size("voters").cast("bigint"))
        .select("uid", "pid", "score", "voters", "their_tags")
    )
    expanded = expand_to_profile_members(materialize(explanations), members, "tags")
    shared_tags = F.array_intersect("tags", "their_tags").alias("because_tags")
    return expanded.select("uid", "pid", "score", "voters", shared_tags)


def expand_to_profile_members(
    df: DataFrame, members: DataFrame, *member_cols: str
) -> DataFrame:
    """Copy each representative's rows in the materialized ``df`` to every ``uid`` of its profile.

    Each member's ``member_cols`` are appended to the output.
    """
    profile_members = members.select("uid", "representative", *member_cols)
    expanded = profile_members.join(
        df.withColumnRenamed("uid", "representative"), "representative"
    )
    return expanded.select(*df.columns, *member_cols)


def recommend_per_user(
    members: DataFrame, totals: DataFrame, k: int = NUM_NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``uid, place, pid, score`` from each user's neighbours, excluding own purchases."""
    neighbours = find_neighbours(members, k, by_seat=True)
    return most_voted(
        neighbours, _key_by_member_index(totals, members), n, excluded=totals
    )


def members_without_votes(members: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return ``uid, reason`` for members who get no results from ``recommend_by_profile``."""
    vote_counts = (
        find_neighbours(members, k, representatives_only=True)
        .groupBy(F.col("uid").alias("representative"))
        .agg(F.sum("n_orders").alias("votes"))
    )
    reason = F.when(F.col("votes").isNull(), "alone_in_group").when(
        F.col("votes") == 0, "no_votes"
    )
    joined = members.join(materialize(vote_counts), "representative", "left")
    return joined.select("uid", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _key_by_member_index(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Return member totals with ``seat`` as ``uid``, materialized since voting reads them twice."""
    member_totals = totals.join(members, "uid").select(
        F.col("seat").alias("uid"), "pid", "n_rows"
    )
    return materialize(member_totals)


def _ballots(
    neighbours: DataFrame,
    totals: DataFrame,
    products: DataFrame,
    excluded: DataFrame | None,
    details: DataFrame | None,
) -> DataFrame:
    """Join each neighbour to their ``basket``, partitioned by the target user's ``tile``.

    A user's ``excluded`` products are added as an extra basket with order counts of zero.
    """

    def build_baskets(purchases: DataFrame, n_rows: Column) -> DataFrame:
        entry = F.shiftleft(F.col("item_idx").cast("bigint"), _COUNT_BITS) + n_rows
        return purchases.join(products, "pid").groupBy("uid").agg(F.collect_list(entry))

    n_tiles = task_count(totals.sparkSession, neighbours.count(), BALLOTS_PER_TILE)
    tile = hash_bucket("uid", n_tiles).alias("tile")
    if "spot" in neighbours.columns:
        max_position = neighbours.agg(F.max("spot")).first()[0] or 0
        tile = tile_for_position(max_position + 1, n_tiles).alias("tile")
    baskets = build_baskets(totals, _check_overflow(F.col("n_rows"))).toDF(
        "neighbour", "basket"
    )
    if details is not None:
        baskets = baskets.join(details, "neighbour")
    required_baskets = (
        neighbours.select(tile, "neighbour").distinct().join(baskets, "neighbour")
    )
    basket = F.col("basket")
    if excluded is not None:
        excluded_baskets = build_baskets(excluded, F.lit(0)).toDF("uid", "barred")
        neighbours = neighbours.unionByName(excluded_baskets, allowMissingColumns=True)
        basket = F.coalesce(basket, "barred")
    tiled_baskets = partition_by_tile(required_baskets, n_tiles).hint("shuffle_hash")
    tiled_neighbours = partition_by_tile(
        neighbours.select("*", tile).drop("spot"), n_tiles
    )
    return tiled_neighbours.join(
        tiled_baskets, ["tile", "neighbour"], "left"
    ).withColumn("basket", basket)


def _top_n_by_votes(user_votes: DataFrame, n: int) -> DataFrame:
    """Explode each sorted ``votes`` array into its top ``n`` items as ``place, item_idx, score``."""
    votes, bounds = F.col("votes"), F.col("bounds")

    def is_run_start(position: Column) -> Column:
        return ~_unpack_item(F.get(votes, position)).eqNullSafe(
            _unpack_item(F.get(votes, position - 1))
        )

    def build_sort_key(start: Column, run_idx: Column) -> Column:
        """Return a key that sorts by votes descending, then product; negative unless excluded."""
        first_count = _unpack_count(votes[start])
        end = bounds[run_idx + 1] - 1
        # Aggregate over indices, because slicing would copy the whole array for every run.
        tail_indices = F.sequence(start + 1, end)
        run_sum = F.aggregate(
            tail_indices,
            first_count,
            lambda acc, i: acc + _unpack_count(votes[i]),
            _check_overflow,
        )
        total = (
            F.when(start == end, first_count)
            .when(first_count > 0, run_sum)
            .otherwise(0)
        )
        return F.coalesce(
            _unpack_item(votes[start]) - F.shiftleft(total, _ITEM_BITS), F.lit(0)
        )

    sort_keys = F.transform(
        F.slice(bounds, 1, F.greatest(F.size(bounds) - 1, F.lit(0))), build_sort_key
    )
    top_n = F.posexplode(F.slice(F.sort_array(sort_keys), 1, n)).alias(
        "position", "standing"
    )
    return (
        user_votes.withColumn(
            "bounds", F.filter(F.sequence(F.lit(0), F.size(votes)), is_run_start)
        )
        .select("*", top_n)
        .filter(F.col("standing") < 0)
        .withColumn("place", F.col("position") + 1)
        .withColumn(
            "item_idx", F.col("standing").bitwiseAND(2**_ITEM_BITS - 1).cast("int")
        )
        .withColumn("score", -F.shiftright("standing", _ITEM_BITS).cast("double"))
    )


def _unpack_item(entry: Column) -> Column:
    return F.shiftright(entry, _COUNT_BITS)


def _unpack_count(entry: Column) -> Column:
    return entry.bitwiseAND(2**_COUNT_BITS - 1)


def _check_overflow(votes: Column) -> Column:
    overflow_error = F.raise_error("too many votes for one product to count in 32 bits")
    return F.when(votes < 2**_COUNT_BITS, votes).otherwise(overflow_error)
