"""Find connected components of similar texts from MinHash buckets using only DataFrame operations.

Each bucket becomes a star graph: its members are compared with one hub, so a bucket of m texts
costs m - 1 comparisons. A member that does not match the hub may still match another member. Those
edges are found exactly by indexing how each member differs from the star's majority shingle set.
Two texts that share a bucket and meet the threshold therefore always end up in the same component.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.frames import null_safe_join
from lendsight.operators.components import union_find
from lendsight.session import pinned

# Up to this many members, pairwise comparison is cheaper than building an index.
SMALL_STAR_LIMIT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for linking sets with a Jaccard similarity of at least ``threshold``.

    The threshold is checked with integer arithmetic. Signatures have enough bands of ``rows``
    hashes that a pair exactly at the threshold shares a bucket with probability ``recall``. More
    similar pairs have a much lower false negative rate.
    """

    threshold: float
    rows: int
    recall: float

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.rows >= 1):
            raise ValueError(
                "expected a threshold in (0, 1], a recall in (0, 1) and some rows"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.rows
        return (
            math.ceil(math.log(1 - self.recall, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def slack(self, total_size: Column, diff_size: Column) -> Column:
        """Return the threshold margin for sets with this total size and symmetric difference size.

        The slack is non-negative when the sets meet the threshold. It is linear in both arguments,
        so the slack of a pair is the sum of the contributions of its two sets.
        """
        num, denom = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (denom - num) * total_size.cast("long") - (denom + num) * diff_size.cast(
            "long"
        )


def similar_components(
    stars: DataFrame,
    texts: DataFrame,
    shingle_fn: Callable[[Column], Column],
    config: SimilarityConfig,
) -> DataFrame:
    """Return the ``union_find`` forest of the ``star_edges`` nodes connected by verified links.

    ``texts`` holds the ``text`` of each ``node``, and ``shingle_fn`` returns all shingles of a text.
    """
    edges = pinned(_verify_edges(stars, pinned(texts), shingle_fn, config))
    links = edges.filter("is_linked").select("node", F.col("hub").alias("other"))
    members = pinned(_find_unresolved_members(edges))
    small_stars, large_stars = (
        members.filter((members.members > SMALL_STAR_LIMIT) == is_large)
        for is_large in (False, True)
    )
    if not small_stars.isEmpty():
        pairs = small_stars.join(_alias_as_other(small_stars), "hub").filter(
            "camp < other_camp"
        )
        links = links.union(pinned(_verify_pairs(pairs, config)))
    if not large_stars.isEmpty():
        links = links.union(_find_links_by_index(large_stars, config))
    return union_find(links)


def filter_star_nodes(df: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the rows whose ``node`` is a hub or a member of any star."""
    return df.join(
        stars.select(F.explode(F.array("hub", "node")).alias("node")), "node", "semi"
    )


def star_edges(buckets: DataFrame) -> DataFrame:
    """Return one (``hub``, ``weight``, ``node``) edge for each other member of a hub's buckets.

    ``buckets`` has one (``node``, ``bucket``) row per band and is scanned twice. A bucket's hub is
    the member with the highest weight, the total size of its buckets. Among near-duplicates this is
    a text close to the original, so it matches most of them and every band selects the same hub.
    """
    shared_buckets = pinned(
        buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    nodes = pinned(
        buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("weight"), F.collect_list("bucket").alias("buckets"))
    )
    members = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    best_hub = F.max(F.struct("weight", F.col("node").alias("hub")))
    hubs = (
        members.groupBy("bucket").agg(best_hub.alias("best")).select("bucket", "best.*")
    )
    edges = null_safe_join(members.drop("weight"), hubs, "bucket").filter(
        F.col("node") != F.col("hub")
    )
    return pinned(edges.select("hub", "weight", "node").distinct())


def _verify_edges(
    stars: DataFrame,
    texts: DataFrame,
    shingle_fn: Callable[[Column], Column],
    config: SimilarityConfig,
) -> DataFrame:
    """Verify each edge against the full shingle sets and keep their symmetric ``difference``."""
    hub_texts = texts.select(
        F.col("node").alias("hub"), F.col("text").alias("hub_text")
    )
    size = F.size(F.array_distinct("own"))
    total_size = 2 * F.col("size") - F.size("added") + F.size("missing")
    return (
        stars.join(hub_texts, "hub")
        .join(texts, "node")
        .withColumns(
            {"own": shingle_fn(F.col("text")), "central": shingle_fn(F.col("hub_text"))}
        )
        .select(
            *stars.columns,
            size.alias("size"),
            F.array_except("own", "central").alias("added"),
            F.array_except("central", "own").alias("missing"),
        )
        .withColumn("difference", F.concat("added", "missing"))
        .withColumn("is_linked", config.slack(total_size, F.size("difference")) >= 0)
        .drop("added", "missing")
    )


def _find_unresolved_members(edges: DataFrame) -> DataFrame:
    """Return the members of stars that may contain undetected links.

    Members with the same cluster label (``camp``) are already connected.
    """
    unresolved_hubs = (
        edges.groupBy("hub")
        .agg(F.count("*").alias("members"), F.min("is_linked").alias("is_settled"))
        .filter((F.col("members") > 1) & ~F.col("is_settled"))
    )
    clusters = edges.filter("is_linked").groupBy("node")
    clusters = clusters.agg(F.max(F.struct("weight", "hub"))["hub"].alias("camp"))
    members = null_safe_join(
        null_safe_join(edges, unresolved_hubs, "hub"), clusters, "node", how="left"
    )
    cluster_id = F.coalesce("camp", "node").alias("camp")
    return members.select("hub", "members", "node", cluster_id, "size", "difference")


def _alias_as_other(members: DataFrame) -> DataFrame:
    projected = members.select("hub", "node", "camp", "size", "difference")
    return projected.toDF(
        "hub", "other", "other_camp", "other_size", "other_difference"
    )


def _verify_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    The symmetric difference of two sets equals that of their symmetric differences from any third
    set, so the full sets are not needed.
    """
    diff_size = F.size(_symmetric_difference("difference", "other_difference"))
    slack = config.slack(F.col("size") + F.col("other_size"), diff_size)
    return pairs.filter(slack >= 0).select("node", "other")


def _count_repeated_shingles(members: DataFrame) -> DataFrame:
    """For each shingle in multiple differences, count the members that differ from the majority."""
    count = F.col("count")
    star_size = F.col("members")
    return (
        members.select("hub", star_size, F.explode("difference").alias("shingle"))
        .groupBy("hub", star_size, "shingle")
        .count()
        .filter(count > 1)
        .withColumns(
            {
                "is_majority": 2 * count > star_size,
                "count": F.least(count, star_size - count),
            }
        )
        .drop("members")
    )


def _recentre_differences(
    members: DataFrame, shingle_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Convert differences from the hub into smaller differences from the star's majority set."""
    # The hub's distance to the majority set is at most twice its mean distance to the members.
    majorities = shingle_counts.filter("is_majority").groupBy("hub")
    majorities = majorities.agg(F.collect_list("shingle").alias("majority"))
    difference = F.coalesce(
        _symmetric_difference("difference", "majority"), "difference"
    )
    return (
        null_safe_join(members, majorities, "hub", how="left")
        .select("hub", "node", "camp", "size", difference.alias("difference"))
        .withColumn("slack", config.slack(F.col("size"), F.size("difference")))
    )


def _find_links_by_index(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find enough links to connect every pair of star members that meets the threshold.

    A pair with non-negative total slack matches even if its differences are disjoint, and both
    members then match the anchor, the member with the highest slack. Any other matching pair has
    overlapping differences, so an inverted index of the differences finds it.
    """
    shingle_counts = pinned(_count_repeated_shingles(members))
    members = pinned(_recentre_differences(members, shingle_counts, config))
    anchors = members.groupBy("hub").agg(
        F.max(F.struct("slack", "node", "camp")).alias("anchor")
    )
    is_anchored = F.col("slack") + F.col("anchor.slack") >= 0
    with_anchor = members.join(pinned(anchors), "hub")
    cluster_id = F.when(is_anchored, F.col("anchor.camp")).otherwise(F.col("camp"))
    # Anchored members only need comparing with unanchored ones, whose slack is below -anchor.slack.
    max_partner_slack = F.when(is_anchored, -F.col("anchor.slack")).otherwise(
        F.col("anchor.slack")
    )
    index_input = with_anchor.withColumns(
        {"camp": cluster_id, "most_slack": max_partner_slack}
    )
    pairs = _find_candidate_pairs(
        pinned(_build_prefix_index(index_input, shingle_counts, config))
    )
    pairs = pairs.join(members, ["hub", "node"]).join(
        _alias_as_other(members), ["hub", "other"]
    )
    anchor_links = with_anchor.filter(is_anchored).select(
        "node", F.col("anchor.node").alias("other")
    )
    return pinned(anchor_links.union(_verify_pairs(pairs, config)))


def _build_prefix_index(
    members: DataFrame, shingle_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index the shingles in each difference that could be the rarest one shared with a match.

    ``best_slack`` is the member's slack if this shingle and all more frequent ones are shared.
    ``most_slack`` is an upper bound on the slack of any relevant partner.
    """
    postings = members.select(
        *("hub", "node", "camp", "size", "slack", "most_slack"),
        F.size("difference").alias("apart"),
        F.explode("difference").alias("shingle"),
    )
    shingle_counts = shingle_counts.filter(F.col("count") > 1).drop("is_majority")
    frequency_window = Window.partitionBy("node", "hub").orderBy(
        F.desc("count"), "shingle"
    )
    size = F.col("size")
    diff_size = F.col("apart")
    remaining = F.col("remaining")
    max_partner_size = F.ceil(size / config.threshold)
    return (
        null_safe_join(postings, shingle_counts, "shingle", "hub")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(config.slack(size + max_partner_size, diff_size - remaining) >= 0)
        .withColumn("best_slack", config.slack(size, diff_size - 2 * remaining))
        .filter(F.col("best_slack") + F.col("most_slack") >= 0)
        .select("hub", "shingle", "node", "camp", "slack", "best_slack")
    )


def _find_candidate_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return cross-cluster pairs that pass the prefix and positional filters (Xiao et al., 2008).

    The largest cluster for each shingle is excluded from the probe side of the join, so the cost
    scales with the number of outliers.
    """
    largest_clusters = (
        prefix_index.groupBy("hub", "shingle", "camp")
        .agg(F.count("*").alias("count"), F.max("best_slack").alias("offer"))
        .groupBy("hub", "shingle")
        .agg(
            F.max(F.struct("count", "camp")).camp.alias("leader"),
            F.max("offer").alias("offer"),
        )
    )
    probes = null_safe_join(prefix_index, largest_clusters, "shingle", "hub").filter(
        (F.col("camp") != F.col("leader")) & (F.col("slack") + F.col("offer") >= 0)
    )
    partners = prefix_index.select(
        "hub",
        "shingle",
        F.struct("node", "camp", "slack", "best_slack").alias("partner"),
    )
    return (
        probes.join(partners, ["shingle", "hub"])
        .filter(F.col("camp") != F.col("partner.camp"))
        .filter(F.col("slack") + F.col("partner.best_slack") >= 0)
        .filter(F.col("best_slack") + F.col("partner.slack") >= 0)
        .select("hub", "node", F.col("partner.node").alias("other"))
        .distinct()
    )


def _symmetric_difference(left: str, right: str) -> Column:
    return F.concat(F.array_except(left, right), F.array_except(right, left))
