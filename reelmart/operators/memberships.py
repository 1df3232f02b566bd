"""Graph algorithms where two members are neighbours if they share a group.

Every function takes distinct (`member`, `group`) rows. A group of n members implies O(n^2) edges,
so values are propagated from members to groups and back, without enumerating a large group's edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    conv,
    count,
    count_distinct,
    isnotnull,
    lit,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from reelmart.operators.joins import join_skewed
from reelmart.operators.ordered import Groups
from reelmart.operators.rows import union_all
from reelmart.sources.folders import delete_materialized, materialize

SMALL_GROUP_THRESHOLD = 64
CHECKPOINT_INTERVAL = 5
LEVELS_PER_CUT = 32


def with_group_size(memberships: DataFrame) -> DataFrame:
    """Add `group_size` to each membership and drop groups with fewer than two members."""
    sizes = memberships.groupBy("group").agg(count("*").alias("group_size"))
    return join_skewed(memberships, sizes.filter(col("group_size") > 1), ["group"])


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `member`, `distance` and `via` for every member reachable from `sources`.

    Uses breadth-first search. `via` is the predecessor with the smallest id. A neighbour of the
    frontier is at most one level back, so each iteration anti-joins against the last two levels
    instead of the full visited set.
    """
    frontier = materialize(
        sources.select("member", lit(None).cast("long").alias("via"))
    )
    previous, distance = frontier, 0
    levels = [frontier.withColumn("distance", lit(0))]
    checkpoints = [frontier]
    while not frontier.isEmpty():
        frontier_memberships = memberships.join(frontier, "member", "left_semi")
        groups = frontier_memberships.groupBy("group").agg(F.min("member").alias("via"))
        candidates = join_skewed(memberships, groups, ["group"]).groupBy("member")
        visited = frontier.union(previous).select("member")
        unvisited = candidates.agg(F.min("via").alias("via")).join(
            visited, "member", "left_anti"
        )
        previous = frontier
        frontier = materialize(unvisited)
        distance = distance + 1
        levels.append(frontier.withColumn("distance", lit(distance)))
        checkpoints.append(frontier)
        if len(levels) > LEVELS_PER_CUT:
            levels = [materialize(union_all(levels))]
            delete_materialized(*checkpoints[:-2])
            checkpoints = [*levels, previous, frontier]
    return union_all(levels)


def neighbour_counts(
    memberships: DataFrame, size_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return each `member` with its exact `neighbours` count, given `with_group_size` output.

    Members with an identical set of large groups share a `circle` fingerprint. Each large group is
    encoded as a bitmap of its members, and a circle's neighbours are the union of those bitmaps.
    Small groups are self-joined to add the neighbours missing from that union, which produces at
    most `size_threshold` rows per membership.
    """
    large = memberships.filter(col("group_size") > size_threshold)
    fingerprint = [bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)]
    circles = _assign_bitmap_positions(
        large.groupBy("member").agg(struct(*fingerprint).alias("circle"))
    )
    bitmaps = circle_bitmaps(large.join(circles, "member")).groupBy("circle", "bucket")
    bitmaps = materialize(bitmaps.agg(bitmap_or_agg("bitmap").alias("bitmap")))
    counts = bitmaps.groupBy("circle").agg(
        (F.sum(bitmap_count("bitmap")) - 1).alias("neighbours")
    )
    large_group_counts = join_skewed(circles, counts, ["circle"]).select(
        "member", "neighbours"
    )

    small = memberships.filter(col("group_size") <= size_threshold).join(
        circles, "member", "left"
    )
    others = small.select("group", col("member").alias("other"), "bucket", "bit")
    pairs = (
        small.select("group", "member", "circle")
        .join(others, "group")
        .filter("member != other")
    )
    needs_lookup = isnotnull("circle") & isnotnull("bucket")
    uncounted = (
        pairs.filter(needs_lookup)
        .join(bitmaps, ["circle", "bucket"], "left")
        .filter(~_is_bit_set())
    )
    small_group_counts = (
        union_all([pairs.filter(~needs_lookup), uncounted.drop("bitmap")])
        .groupBy("member")
        .agg(count_distinct("other").alias("neighbours"))
    )
    partial_counts = large_group_counts.unionByName(small_group_counts)
    return partial_counts.groupBy("member").agg(F.sum("neighbours").alias("neighbours"))


def circle_bitmaps(placed: DataFrame) -> DataFrame:
    """Return the `bitmap` of each group in each `circle`, one row per bucket of 32,768 members."""
    bitmaps = placed.groupBy("group", "bucket").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    return join_skewed(placed.select("group", "circle").distinct(), bitmaps, ["group"])


def _assign_bitmap_positions(members: DataFrame) -> DataFrame:
    """Map possibly sparse member ids to consecutive bitmap positions (`bucket` and `bit`)."""
    members = materialize(members.withColumn("everyone", lit(0)))
    numbered = Groups.of_size("everyone", [0], members.count()).number(
        members, ["member"], "place"
    )
    positions = {
        "bucket": bitmap_bucket_number("place"),
        "bit": bitmap_bit_position("place"),
    }
    return materialize(numbered.withColumns(positions).drop("everyone", "place"))


def _is_bit_set() -> Column:
    """Return whether `bit` is set in `bitmap`, or false if the bitmap is null."""
    byte = substr("bitmap", (shiftright("bit", 3) + 1).cast("int"), lit(1))
    value = conv(F.hex(byte), 16, 10).cast("int")
    return bit_get(value, (col("bit") % 8).cast("int")).eqNullSafe(1)


def page_rank(
    members: DataFrame, memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of every `member`, given `memberships` from `with_group_size`.

    The edge weight between two members is the number of groups they share. Dangling members (those
    without edges) distribute their score uniformly. They all have the same score, so it is tracked
    as a single scalar.
    """
    weights = materialize(_score_transfer_weights(memberships))
    connected_members = weights.filter("is_private").select("member")
    num_members = max(members.count(), 1)
    dangling_fraction = 1 - connected_members.count() / num_members

    base_score = 1 / num_members
    scores = connected_members.withColumn("score", lit(base_score))
    last_checkpoint = []
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping
        ) / num_members + damping * base_score * dangling_fraction
        outgoing = join_skewed(weights, scores, ["member"]).groupBy(
            "pool", "is_private"
        )
        pool_totals = outgoing.agg(F.sum(col("score") * col("gives")).alias("pooled"))
        incoming = join_skewed(weights, pool_totals, ["pool", "is_private"]).groupBy(
            "member"
        )
        incoming_score = F.sum(col("pooled") * col("takes"))
        scores = incoming.agg((base_score + damping * incoming_score).alias("score"))
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            delete_materialized(*last_checkpoint)
            last_checkpoint = [scores]
    return members.join(scores, "member", "left").fillna({"score": base_score})


def _score_transfer_weights(memberships: DataFrame) -> DataFrame:
    """Return each member's outgoing (`gives`) and incoming (`takes`) weight per score `pool`.

    Each group has a pool that sums its members' contributions, and every member receives the full
    sum. To cancel the resulting self-loops, each member also has a private pool whose incoming
    weight is its group count, negated.
    """
    member_weights = memberships.groupBy("member").agg(
        (1 / F.sum(col("group_size") - 1)).alias("gives"), count("*").alias("groups")
    )
    group_weights = join_skewed(memberships, member_weights, ["member"]).select(
        "member", "gives", col("group").alias("pool"), lit(False), lit(1)
    )
    corrections = member_weights.select(
        "member", "gives", "member", lit(True), -col("groups")
    )
    return group_weights.union(corrections).toDF(
        "member", "gives", "pool", "is_private", "takes"
    )
