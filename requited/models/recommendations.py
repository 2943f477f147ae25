"""Recommendations based on popularity within each user's pool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.graph.communities import find_pools
from requited.graph.edges import SwipeGraph
from requited.operators.ordering import top_per_group, with_row_number
from requited.sources.scratch import WorkingTable, materialize

# Weight, in users, of the global prior that smooths each pool's votes. This matters most for small pools.
_PRIOR_USERS = 5
_PLACES_PER_ROW = 10_000
# Up to this many swiped targets are collected into one array per user; larger sets keep one row per target.
_PROLIFIC_SWIPES = 500
# Sentinel pool id for the global ranking.
_EVERYONE = -1


def recommend_targets(swipes: DataFrame, size: int = 10) -> DataFrame:
    """Recommend the top ``size`` unswiped candidates to each user who has sent at least one like.

    Users are grouped into pools that swipe on one another. A candidate's ``score`` is the smoothed share of the
    pool's likers who like them. A user's top candidates are always in the pool ranking or the global ranking,
    which avoids an all-pairs comparison.
    """
    graph = SwipeGraph(swipes)
    likes = graph.edges.filter("liked")
    pools = find_pools(graph).toDF("src", "pool")
    likers = WorkingTable(pools.join(likes.select("src").distinct(), "src"), "likers")
    global_votes = likes.groupBy("dst").agg(
        (F.count("*") * _PRIOR_USERS / max(likers.count, 1)).alias("votes")
    )
    global_votes = materialize(global_votes, "overall-votes")
    pool_votes = (
        likes.join(likers.rows, "src")
        .groupBy("pool", "dst")
        .count()
        .join(global_votes, "dst")
    )
    pool_votes = pool_votes.select(
        "pool", "dst", (F.col("votes") + F.col("count")).alias("votes")
    )

    global_pool = F.lit(_EVERYONE).alias("pool")
    votes = materialize(
        pool_votes.union(global_votes.select(global_pool, "dst", "votes")), "votes"
    )
    rankings = materialize(
        with_row_number(votes, [F.desc("votes"), "dst"], "place", within=["pool"]),
        "rankings",
    )
    pool_sizes = materialize(likers.rows.groupBy("pool").count(), "pool-sizes")
    swipers = graph.users.select(F.col("node").alias("src"), "user_id", "out_degree")
    members = materialize(
        likers.rows.join(pool_sizes, "pool").join(swipers, "src"), "members"
    )

    is_high_degree = F.col("out_degree") > _PROLIFIC_SWIPES
    top_k = _top_candidates_from_prefix(
        rankings, members.filter(~is_high_degree), graph.edges, size
    ).unionByName(
        _top_candidates_from_full_ranking(
            rankings,
            materialize(members.filter(is_high_degree), "prolific"),
            graph.edges,
            size,
        )
    )
    score = F.col("votes") / (F.col("count") + _PRIOR_USERS)
    recommendations = top_k.select(
        "user_id", "rec_rank", F.col("dst").alias("target_id"), score.alias("score")
    )
    return graph.with_ids(recommendations, "target_id")


def _top_candidates_from_prefix(
    rankings: DataFrame, members: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Select top candidates for low-degree swipers, who cannot exhaust a ranking prefix, using one row per user."""
    entries = F.sort_array(F.collect_list(F.struct("place", "dst", "votes"))).alias(
        "head"
    )
    prefixes = (
        rankings.filter(F.col("place") <= _PROLIFIC_SWIPES + 1 + size)
        .groupBy("pool")
        .agg(entries)
    )
    prefixes = materialize(
        prefixes.selectExpr("pool", "head.dst AS pool_dst", "head.votes AS pool_votes"),
        "heads",
    )
    global_prefix = (
        prefixes.filter(F.col("pool") == _EVERYONE)
        .drop("pool")
        .toDF("overall_dst", "overall_votes")
    )
    edges_by_user = edges.join(members.hint("shuffle_hash"), "src").groupBy(
        "src", "user_id", "pool", "count"
    )
    exclusions = edges_by_user.agg(
        F.array_append(F.collect_list("dst"), F.col("src")).alias("ruled_out")
    )

    def top_eligible(ranking: str) -> Column:
        candidates = F.slice(f"{ranking}_dst", 1, F.size("ruled_out") + size)
        return F.slice(F.array_except(candidates, "ruled_out"), 1, size)

    def with_votes(ranking: str, candidates: Column) -> Column:
        def to_sort_key(dst: Column) -> Column:
            votes = F.element_at(
                f"{ranking}_votes", F.array_position(f"{ranking}_dst", dst).cast("int")
            )
            return F.struct((-votes).alias("minus_votes"), dst.alias("dst"))

        return F.transform(candidates, to_sort_key)

    # Deduplicate candidates found in both rankings, keeping the pool entry because it has more votes.
    global_only = F.array_except(top_eligible("overall"), top_eligible("pool"))
    top_k = F.slice(
        F.sort_array(
            F.concat(
                with_votes("pool", top_eligible("pool")),
                with_votes("overall", global_only),
            )
        ),
        1,
        size,
    )
    with_prefixes = exclusions.join(prefixes.hint("shuffle_hash"), "pool").crossJoin(
        F.broadcast(global_prefix)
    )
    exploded = with_prefixes.select(
        "user_id", "count", F.posexplode(top_k).alias("place", "offer")
    )
    return exploded.selectExpr(
        "user_id",
        "count",
        "place + 1 AS rec_rank",
        "offer.dst",
        "-offer.minus_votes AS votes",
    )


def _top_candidates_from_full_ranking(
    rankings: DataFrame, members: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Select top candidates for swipers with an unbounded number of excluded targets."""
    user_pools = members.select(
        "src", F.explode(F.array("pool", F.lit(_EVERYONE))).alias("pool")
    )
    swiped = edges.join(members, "src", "semi").select("src", "dst")
    exclusions = materialize(swiped.union(members.select("src", "src")), "ruled-out")
    eligible = _first_open_places(rankings, user_pools, exclusions, size)
    candidates = eligible.groupBy("src", "dst").agg(F.max("votes").alias("votes"))
    top_k = top_per_group(
        candidates, ["src"], [F.desc("votes"), "dst"], size, "rec_rank"
    )
    return top_k.join(members, "src").select(
        "user_id", "count", "rec_rank", "dst", "votes"
    )


def _first_open_places(
    rankings: DataFrame, readers: DataFrame, ruled_out: DataFrame, size: int
) -> DataFrame:
    """Return the top entries for each user and pool in ``readers``, deep enough to leave ``size`` after exclusions."""
    rankings = rankings.join(readers, "pool", "semi")
    excluded_ranks = (
        ruled_out.join(readers, "src")
        .join(rankings, ["pool", "dst"])
        .select("src", "pool", "place")
    )
    # Only exclusions ranked within ``size`` plus the user's exclusion count can displace an eligible candidate.
    max_depths = materialize(
        ruled_out.groupBy("src").agg((F.count("*") + size).alias("reach")), "reach"
    )
    skip_counts = (
        excluded_ranks.join(max_depths, "src")
        .filter(F.col("place") <= F.col("reach"))
        .groupBy("src", "pool")
        .count()
    )
    depths = readers.join(skip_counts, ["src", "pool"], "left").withColumn(
        "depth", size + F.coalesce("count", F.lit(0))
    )
    # Split long rank ranges into chunks to spread a high-degree swiper across many tasks.
    chunks = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_PLACES_PER_ROW)))
    )
    ranks = F.sequence("first", F.least("depth", F.col("first") + _PLACES_PER_ROW - 1))
    lookup_keys = chunks.repartition("src", "first").select(
        "src", "pool", F.explode(ranks).alias("place")
    )
    return lookup_keys.join(rankings, ["pool", "place"]).join(
        ruled_out, ["src", "dst"], "anti"
    )


def with_later_likes(recommendations: DataFrame, later_swipes: DataFrame) -> DataFrame:
    """Add a ``liked_later`` flag for recommendations that the user liked in ``later_swipes``."""
    likes = (
        later_swipes.filter("is_like")
        .select("user_id", "target_id", "is_like")
        .distinct()
    )
    joined = recommendations.join(likes, ["user_id", "target_id"], "left")
    return joined.select(
        *recommendations.columns, F.col("is_like").isNotNull().alias("liked_later")
    )
