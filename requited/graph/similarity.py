"""Target similarity by shared fans and swiper similarity by shared targets. All counts include hub nodes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import unordered_pair
from requited.graph.overlaps import top_k_overlaps
from requited.graph.sets import (
    DistinctSets,
    IndexedSets,
    to_bitmap_words,
    count_shared,
    with_suffix_size,
)
from requited.operators.joins import tiled_skew_join
from requited.operators.ordering import top_per_group
from requited.sources.scratch import materialize

# MinHash LSH rows per band and false negative rate at the similarity threshold. These determine the number of bands.
_BAND_ROWS = 5
_MISS_RATE = 0.02

_KIND_OVERLAP = ("one_kind", "other_kind", "overlap")


def find_similar_swipers(
    edges: DataFrame, min_targets: int = 10, min_jaccard: float = 0.5, crowd: int = 200
) -> DataFrame:
    """Return pairs of users whose liked targets have a Jaccard similarity of at least ``min_jaccard``.

    Identical target sets are deduplicated before comparison and expanded back to users in the result.
    False negatives are rare and occur only if every shared target is in the prefix (the least frequent targets)
    of more than ``crowd`` users.
    """
    sets = IndexedSets(edges.select("src", "dst"), min_targets)
    distinct_sets = DistinctSets(sets.entries)
    candidate_pairs = count_shared(
        _prefix_filter_candidates(distinct_sets.entries, min_jaccard, crowd),
        to_bitmap_words(distinct_sets.entries),
    )
    self_pairs = distinct_sets.of_owner.filter("owner = kind").select(
        "kind", "size", "kind", "size", "size"
    )
    similar_pairs = (
        candidate_pairs.union(self_pairs)
        .withColumn("jaccard", _jaccard())
        .filter(F.col("jaccard") >= min_jaccard)
    )

    users = distinct_sets.of_owner.join(sets.owners, "owner").select("kind", "owner_id")
    left_expanded = materialize(
        similar_pairs.join(users.toDF("one", "one_id"), "one"), "lookalikes"
    )
    return (
        tiled_skew_join(left_expanded, users.toDF("other", "other_id"), "other")
        .filter(
            (F.col("one") != F.col("other")) | (F.col("one_id") < F.col("other_id"))
        )
        .select(
            *unordered_pair("one_id", "other_id"),
            F.col("shared").alias("shared_targets"),
            "jaccard",
        )
    )


def _jaccard() -> Column:
    return F.col("shared") / (F.col("one_size") + F.col("other_size") - F.col("shared"))


def _prefix_filter_candidates(
    entries: DataFrame, min_jaccard: float, crowd: int
) -> DataFrame:
    """Generate candidate set pairs using prefix and positional filtering (Xiao et al., 2008).

    Similar sets must share a member of their prefixes, with suffixes (``rest``) long enough to reach the required
    overlap. Popular targets sort last in every set, so they generate no candidates. Sets made up mostly of popular
    targets would still produce hot join keys, so they fall back to MinHash LSH.
    """
    threshold = min_jaccard - 1e-9
    min_overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(
        with_suffix_size(entries).filter(F.col("rest") >= threshold * F.col("size")),
        "rare-targets",
    )
    hot_keys = materialize(
        prefixes.groupBy("member").count().filter(F.col("count") > crowd),
        "crowded-targets",
    )
    lsh_entries = entries.join(
        prefixes.join(hot_keys, "member", "semi").select("owner").distinct(), "owner"
    )
    probe_prefixes = prefixes.join(hot_keys, "member", "anti")
    index_prefixes = probe_prefixes.filter(
        F.col("rest") >= min_overlap_ratio * 2 * F.col("size")
    )
    prefix_matches = tiled_skew_join(
        index_prefixes.toDF("member", "one", "one_size", "one_rest"),
        probe_prefixes.toDF("member", "other", "other_size", "other_rest"),
        "member",
    )
    return (
        prefix_matches.filter(
            F.struct("one_size", "one") < F.struct("other_size", "other")
        )
        .filter(
            F.least("one_rest", "other_rest")
            >= min_overlap_ratio * (F.col("one_size") + F.col("other_size"))
        )
        .select("one", "one_size", "other", "other_size")
        .union(_minhash_lsh_candidates(lsh_entries, min_jaccard))
        .distinct()
    )


def _minhash_lsh_candidates(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Return set pairs whose MinHash signatures match in at least one band (Broder, 1997)."""
    num_bands = math.ceil(-math.log(_MISS_RATE) / min_jaccard**_BAND_ROWS)
    min_hashes = [
        F.min(F.xxhash64("fingerprint", "band", F.lit(row)))
        for row in range(_BAND_ROWS)
    ]
    banded = entries.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    ).groupBy("owner", "size", "band")
    buckets = materialize(
        banded.agg(F.xxhash64(*min_hashes).alias("bucket")).drop("band"), "bands"
    )
    left, right = (
        buckets.toDF(side, f"{side}_size", "bucket") for side in ("one", "other")
    )
    is_ordered = F.struct("one_size", "one") < F.struct("other_size", "other")
    passes_size_filter = F.col("one_size") >= (min_jaccard - 1e-9) * F.col("other_size")
    return (
        tiled_skew_join(left, right, "bucket")
        .filter(is_ordered & passes_size_filter)
        .drop("bucket")
    )


def find_similar_targets(
    edges: DataFrame, min_shared: int = 3, size: int = 10, prolific_likes: int = 500
) -> DataFrame:
    """Return each target's top ``size`` neighbors by shared fan count, requiring at least ``min_shared`` fans.

    Co-occurrences from low-degree fans are counted with a self-join. :func:`_add_high_degree_overlaps` then adds
    the high-degree fans, so every fan is counted, but pairs their targets only where the top-k could change.
    """
    sets = IndexedSets(edges.select("dst", "src"), min_shared)
    is_high_degree = F.col("holders") > prolific_likes
    low_degree = sets.entries.filter(~is_high_degree).select("member", "owner")
    cooccurrences = low_degree.toDF("member", "one").join(
        low_degree.toDF("member", "other"), "member"
    )
    pairs = (
        cooccurrences.filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .agg(F.count("*").alias("shared"))
    )
    high_degree = sets.entries.filter(is_high_degree)
    if high_degree.isEmpty():
        candidates = _add_reverse_pairs(pairs.filter(F.col("shared") >= min_shared))
    else:
        candidates = _add_high_degree_overlaps(
            pairs, DistinctSets(high_degree), min_shared, size
        )

    top_pairs = top_per_group(
        candidates, ["one"], [F.desc("shared"), "other"], size, "similar_rank"
    )
    for side in ("one", "other"):
        top_pairs = top_pairs.join(
            sets.owners.toDF(side, f"{side}_id", f"{side}_size"), side
        )
    return top_pairs.select(
        F.col("one_id").alias("target_id"),
        "similar_rank",
        F.col("other_id").alias("similar_id"),
        F.col("shared").alias("shared_fans"),
        _jaccard().alias("jaccard"),
    )


def _add_reverse_pairs(pairs: DataFrame) -> DataFrame:
    reverse = F.struct(F.col("other").alias("one"), F.col("one").alias("other"))
    return pairs.select(F.inline(F.array(F.struct("one", "other"), reverse)), "shared")


def _add_high_degree_overlaps(
    pairs: DataFrame, distinct_sets: DistinctSets, min_shared: int, size: int
) -> DataFrame:
    """Add high-degree fans to the counts in ``pairs``, and add pairs that can reach the top-k on those fans alone.

    Targets with identical high-degree fans share a ``kind``, and overlaps are counted between kinds. Targets of the
    same kind tie unless low-degree fans break the tie, so otherwise only its first ``size`` + 1 ids can rank.
    """
    for side in ("one", "other"):
        pairs = pairs.join(
            distinct_sets.of_owner.toDF(side, f"{side}_kind", f"{side}_size"),
            side,
            "left",
        )
    max_overlap = F.least(
        F.coalesce("one_size", F.lit(0)), F.coalesce("other_size", F.lit(0))
    )
    pairs = materialize(
        pairs.filter(F.col("shared") + max_overlap >= min_shared), "voted-pairs"
    )

    set_pairs = pairs.select(
        "one_kind", "one_size", "other_kind", "other_size"
    ).dropna()
    bitmap_words = to_bitmap_words(distinct_sets.entries)
    shared_counts = count_shared(
        set_pairs.toDF("one", "one_size", "other", "other_size").distinct(),
        bitmap_words,
    )
    overlaps = materialize(
        shared_counts.select("one", "other", "shared").toDF(*_KIND_OVERLAP),
        "kind-overlaps",
    )
    total_counts = pairs.join(overlaps, ["one_kind", "other_kind"], "left").select(
        "one",
        "other",
        (F.col("shared") + F.coalesce("overlap", F.lit(0))).alias("shared"),
    )

    first_owners = top_per_group(
        distinct_sets.of_owner, ["kind"], ["owner"], size + 1, "place"
    ).select("kind", "owner")
    top_overlaps = top_k_overlaps(
        distinct_sets.entries, bitmap_words, min_shared, size + 1
    ).toDF(*_KIND_OVERLAP)
    candidates = top_overlaps.join(
        first_owners.toDF("other_kind", "other"), "other_kind"
    )
    top_candidates = top_per_group(
        candidates, ["one_kind"], [F.desc("overlap"), "other"], size + 1, "place"
    )
    high_degree_pairs = distinct_sets.of_owner.toDF("one", "one_kind", "size").join(
        materialize(top_candidates, "shortlists"), "one_kind"
    )
    return (
        _add_reverse_pairs(total_counts.filter(F.col("shared") >= min_shared))
        .union(
            high_degree_pairs.filter(F.col("one") != F.col("other")).select(
                "one", "other", "overlap"
            )
        )
        .groupBy("one", "other")
        .agg(F.max("shared").alias("shared"))
    )
