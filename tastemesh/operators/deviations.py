"""Slope One models: statistics for pairs of co-rated items.

All functions expect one rating per user and item. A model has one row per ordered pair
``item_j, item_i``, where ``dev`` is the mean rating difference (j - i) among users who rated both.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from tastemesh.functions.columns import round_half_up
from tastemesh.operators.groups import with_window_columns
from tastemesh.operators.products import sum_co_occurrences, join_and_aggregate
from tastemesh.runtime.scratch import MaterializeFn, materialize, stored

# A rating counts as a like only if it exceeds the user's mean by more than floating-point error.
LIKE_TOLERANCE = 1e-9
# Smaller sums of squares are floating-point noise, for which the correlation is undefined.
MIN_SUM_OF_SQUARES = 1e-24

_DIFFERENCE_SUMS = ["count(*) AS support", "sum(rating_a - rating_b) AS difference"]


def item_means(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_raters`` and ``mean_rating`` for each item."""
    return ratings.groupBy(*by, "item_id").agg(
        expr("count(*) AS n_raters"), expr("avg(rating) AS mean_rating")
    )


def rating_polarity(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``user_mean`` and ``polarity``: 'like' above the user's mean, otherwise 'dislike'."""
    with_user_mean = with_window_columns(
        ratings, [*by, "user_id"], {"user_mean": avg("rating")}
    )
    polarity = expr(f"if(rating - user_mean > {LIKE_TOLERANCE}, 'like', 'dislike')")
    return with_user_mean.withColumn("polarity", polarity)


def item_deviations(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the weighted Slope One model: ``dev`` and ``support``, the number of common raters.

    Pass ``by=["cluster_id"]`` to build one model per cluster.
    """
    ratings_df = materialize(ratings).select(*by, "user_id", "item_id", "rating")
    pair_sums = sum_co_occurrences(
        ratings_df, "user_id", "item_id", _DIFFERENCE_SUMS, by
    )
    return expand_to_ordered_pairs(pair_sums, by)


def bipolar_deviations(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the bi-polar model by computing `item_deviations` separately for likes and dislikes."""
    return item_deviations(rating_polarity(ratings, by), [*by, "polarity"])


def similarity_deviations(
    ratings: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.0,
    keep: MaterializeFn | None = None,
) -> DataFrame:
    """Build the similarity model: ``dev``, ``support`` and ``sim`` where ``sim > threshold``.

    ``sim`` is a Pearson correlation over the common raters, but centered on each item's overall
    mean, so a single common rater gives 1 or -1. If ``keep`` is provided, it materializes one
    direction of each pair as ``similarities``, and the result is a cheap view over that table.
    """
    build_pairs = partial(_similar_pairs, ratings, by, threshold)
    if keep is None:
        return expand_to_ordered_pairs(build_pairs(), by, ["support", "sim"])
    return stored(
        expand_to_ordered_pairs(
            keep("similarities", build_pairs), by, ["support", "sim"]
        )
    )


def _similar_pairs(
    ratings: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    with_item_mean = with_window_columns(
        ratings, [*by, "item_id"], {"mean": avg("rating")}
    )
    centered_df = materialize(
        with_item_mean.selectExpr(
            *by, "user_id", "item_id", "rating", "rating - mean AS centered"
        )
    )
    moments = [
        "sum(centered_a * centered_b) AS products",
        "sum(centered_a * centered_a) AS squares_a",
        "sum(centered_b * centered_b) AS squares_b",
    ]
    return (
        sum_co_occurrences(
            centered_df, "user_id", "item_id", _DIFFERENCE_SUMS + moments, by
        )
        .filter(f"least(squares_a, squares_b) >= {MIN_SUM_OF_SQUARES}")
        .withColumn(
            "sim", round_half_up("try_divide(products, sqrt(squares_a * squares_b))")
        )
        .filter(f"sim > {float(threshold)}D AND NOT isnan(sim)")
        .drop("products", "squares_a", "squares_b")
    )


def compute_pair_deltas(user_ratings: DataFrame) -> DataFrame:
    """Compute each pair's ``support`` and ``difference`` deltas from new and updated ratings.

    The result has one row per changed item in each pair.

    Args:
        user_ratings: All current ratings of the affected users, with a ``changed`` flag and
            ``previous``, the rating before the change (null for a newly rated item).
    """
    user_ratings = materialize(user_ratings)
    changed_df = user_ratings.filter("changed").select(
        "user_id", "item_id", "rating", "previous"
    )
    other_df = user_ratings.selectExpr(
        "user_id",
        *(f"{c} AS other_{c}" for c in ("item_id", "rating", "previous", "changed")),
    )
    agg_exprs = [
        "count_if(previous IS NULL OR other_previous IS NULL) AS support",
        "sum(rating - other_rating - coalesce(previous - other_previous, 0)) AS shift",
    ]
    dedup_filter = "NOT other_changed OR item_id < other_item_id"
    deltas = join_and_aggregate(
        changed_df,
        other_df,
        ["user_id"],
        ["item_id"],
        ["other_item_id"],
        agg_exprs,
        dedup_filter,
    )
    return deltas.selectExpr(
        "least(item_id, other_item_id) AS item_id_a",
        "greatest(item_id, other_item_id) AS item_id_b",
        "support",
        "if(item_id < other_item_id, shift, -shift) AS difference",
    )


def expand_to_ordered_pairs(
    pair_sums: DataFrame,
    by: Sequence[str] = (),
    symmetric_cols: Sequence[str] = ("support",),
) -> DataFrame:
    """Expand unordered pair sums into a model with one row for each direction of a pair."""
    stack_expr = """stack(2, item_id_a, item_id_b, difference / support,
                       item_id_b, item_id_a, 0 - difference / support) AS (item_j, item_i, dev)"""
    return pair_sums.selectExpr(*by, stack_expr, *symmetric_cols)
