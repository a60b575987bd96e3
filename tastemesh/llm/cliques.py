"""Find cliques of near-duplicates without pairwise comparisons.

A family is a group of token sets with the same anchor. Its center contains the tokens that occur in
most of those sets. Two sets containing ``a`` and ``b`` of a center's ``c`` tokens share at least
``a + b - c`` tokens. All sets close enough to the same center therefore form a clique, which takes
one comparison per set to find, regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    max_by,
    struct,
)

from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.scratch import materialize


def find_clique_members(
    token_sets: DataFrame, families: DataFrame, threshold: int
) -> DataFrame:
    """Return the ``profile`` and ``clique`` of each set that is close to its family's center.

    Args:
        token_sets: ``profile, anchor, size, tokens``. The size may count tokens unique to the set.
        families: The ``anchor`` of each family to search, and its number of ``sets``.
        threshold: Minimum Jaccard similarity, in percent, for two sets to be linked.
    """
    # A center contains only majority tokens, so it is smaller than twice the mean set size.
    centers = (
        lookup_join(token_sets, families, ["anchor"])
        .select("anchor", "sets", explode("tokens").alias("token"))
        .groupBy("anchor", "sets", "token")
        .count()
        .filter("2 * count > sets")
        .groupBy("anchor", "sets")
        .agg(collect_list("token").alias("center"))
    )
    candidates = lookup_join(
        token_sets,
        _assign_anchors_to_cliques(materialize(centers), threshold),
        ["anchor"],
    )
    is_close = _is_close_to_center(col("tokens"), col("size"), threshold)
    return candidates.filter(is_close).select("profile", "clique")


def compute_clique_links(members: DataFrame) -> DataFrame:
    """Return each set's clique ``root`` and the other members' document count as ``linked``."""
    totals = members.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
    )
    return lookup_join(members, totals, ["clique"]).selectExpr(
        "profile", "doc_id", "root", "documents - copies AS linked"
    )


def _assign_anchors_to_cliques(centers: DataFrame, threshold: int) -> DataFrame:
    """Map each ``anchor`` to the ``clique`` and ``center`` of the largest similar family.

    This regroups near-duplicates that landed in another family because an edit changed the anchor.
    """
    center_tokens = centers.selectExpr("anchor AS clique", "explode(center) AS anchor")
    candidates = lookup_join(center_tokens, centers, ["anchor"]).selectExpr(
        "anchor AS guest", "center AS tokens", "clique AS anchor"
    )
    largest_family = max_by(struct("anchor", "center"), struct("sets", "anchor")).alias(
        "host"
    )
    return (
        lookup_join(candidates, centers, ["anchor"])
        .filter(
            _is_close_to_center(col("tokens"), F.size("tokens").cast("long"), threshold)
        )
        .groupBy("guest")
        .agg(largest_family)
        .selectExpr("guest AS anchor", "host.anchor AS clique", "host.center")
    )


def _is_close_to_center(tokens: Column, size: Column, threshold: int) -> Column:
    """Check whether a set overlaps ``center`` enough to guarantee the similarity threshold.

    Assumes the worst case: an equally large set missing as many, but different, center tokens. The
    condition is linear in overlap and set size, so any two sets that pass also meet the threshold.
    """
    min_overlap = 2 * F.size(array_intersect(tokens, "center")).cast("long") - F.size(
        "center"
    )
    return 100 * min_overlap >= threshold * (2 * size - min_overlap)
