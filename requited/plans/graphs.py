"""Graph analytics jobs for the like and match graphs."""

from pyspark.sql import DataFrame, SparkSession

from requited.graph import centrality, communities, components, similarity, triangles
from requited.graph.edges import like_edges, match_edges
from requited.graph.pairing import exclusive_pairs
from requited.plans.sql_parts import LIKE_EDGES
from requited.sources.inputs import read_input


def _like_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    return like_edges(read_input(spark, sf_dir, "swipe_lake"))


def _match_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    return match_edges(read_input(spark, sf_dir, "match_feed"))


def like_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find directed triangles in which A likes B, B likes C and C likes A.

    Each user receives a like, but these edges alone produce no match. A has the smallest ID.
    """
    return triangles.triangles(_like_graph(spark, sf_dir))


LIKE_TRIANGLES_SQL = f"""
WITH {LIKE_EDGES}
SELECT a.src AS user_a, b.src AS user_b, c.src AS user_c
FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
"""


def like_triangle_count_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the like graph's size and approximate triangle count.

    The estimate is deterministic and much cheaper than enumerating the triangles.
    """
    return triangles.estimate_triangles(_like_graph(spark, sf_dir))


def similar_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each target's ten most similar targets, ranked by shared fan count.

    A pair must share at least three fans.
    """
    return similarity.find_similar_targets(_like_graph(spark, sf_dir))


SIMILAR_TARGETS_SQL = f"""
WITH {LIKE_EDGES}, sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS fans FROM edges)
SELECT a.dst AS target_id, (row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst))::INT AS similar_rank,
       b.dst AS similar_id, count(*) AS shared_fans, count(*) / (a.fans + b.fans - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst, a.fans, b.fans HAVING count(*) >= 3
QUALIFY similar_rank <= 10
"""


def lookalike_swipers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find account pairs whose sets of liked targets have high Jaccard similarity.

    These pairs suggest coordinated swiping. False negatives occur only within large groups of users who like
    exclusively popular targets.
    """
    return similarity.find_similar_swipers(_like_graph(spark, sf_dir))


LOOKALIKE_SWIPERS_APPROX_SQL = f"""
WITH {LIKE_EDGES}, sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM edges QUALIFY size >= 10)
SELECT a.src AS user_lo, b.src AS user_hi, count(*) AS shared_targets,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING jaccard >= 0.5
"""


def match_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the match graph.

    Each component is labeled with its smallest user ID.
    """
    return components.connected_components(_match_graph(spark, sf_dir))


def like_strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components of the like graph."""
    return components.strongly_connected_components(_like_graph(spark, sf_dir))


def like_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank on the like graph, so likes from popular, selective users carry more weight."""
    return centrality.pagerank(_like_graph(spark, sf_dir))


def match_core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's k-core number in the match graph."""
    return centrality.core_numbers(_match_graph(spark, sf_dir))


def match_hops_from_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute shortest-path distances from the highest-degree user in the match graph."""
    return centrality.hops_from_hub(_match_graph(spark, sf_dir))


def like_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities of users who mostly like one another.

    Communities represent natural markets for matching. Returns each user's community, its size, and the fraction
    of the user's likes that stay within it.
    """
    return communities.detect_like_communities(_like_graph(spark, sf_dir))


def exclusive_pairing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user at most one featured partner, prioritizing the most recent mutual likes."""
    return exclusive_pairs(read_input(spark, sf_dir, "swipe_lake"))
