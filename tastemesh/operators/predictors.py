"""Slope One predictions.

A prediction of item j for user u is a weighted mean of ``rating(u, i) + dev(j, i)`` over the items
i that u rated. When the weight is the number of common raters, that equals the unweighted mean of
``rating(u, i) - rating(v, i) + rating(v, j)`` over all paths u - i - v - j, where v is another
rater of i. These paths can be aggregated from either end:

* via the rater: first aggregate u - i - v into one user-user edge;
* via the item: first aggregate i - v - j into one item-item edge, as in the classic model.

The first strategy is quadratic in the raters per item, and the second in the items per rater. Each
rating (v, i) is assigned the cheaper one, which avoids enumerating all pairs for skewed keys such
as popular items or bot users.

Both strategies end by joining two hop tables on ``via``: a first hop from a user and a last hop to
an item, each with a ``weight`` and a weighted ``total``.

Every predictor expects one rating per user and item. It returns ``user_id, item_id, prediction``
and the summed weight as ``evidence``, for unrated items with evidence. Predictions are not clipped.

Predictions far outnumber ratings, so shuffling them for a join is too expensive. If ``truth`` is
given, with one rating per user and item, it is joined within the prediction tasks and added as
``held_out`` for evaluation. It does not affect the predictions.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastemesh.functions.columns import round_half_up
from tastemesh.functions.sparse import MatchedColumnGetter
from tastemesh.operators.deviations import rating_polarity, similarity_deviations
from tastemesh.operators.joins import lookup_join
from tastemesh.operators.metrics import HELD_OUT
from tastemesh.operators.products import (
    JoinSize,
    Lookup,
    measure_join,
    join_and_aggregate,
)
from tastemesh.runtime.limits import Limits
from tastemesh.runtime.parallel import run_concurrently
from tastemesh.runtime.scratch import (
    MaterializeFn,
    checkpointed,
    fits_broadcast,
    materialize,
    measure_size,
    stored,
)


class Hops(NamedTuple):
    """A fitted predictor: the first and last hops of all paths, with their join keys in ``on``.

    Self-loops on a user or an item are flagged ``own``. They connect users to exactly the items
    they have already rated, so the final aggregation can exclude those without another join.
    """

    first: DataFrame
    last: DataFrame
    on: list[str]

    def part(self, column: str, value: int) -> "Hops":
        """Filter to one dataset, pruning the others if the hops are partitioned by ``column``."""
        filtered = (
            df.filter(f"{column} = {value}").drop(column)
            for df in (self.first, self.last)
        )
        return Hops(*filtered, [name for name in self.on if name != column])


def predict_weighted(
    ratings: DataFrame,
    by: Sequence[str] = (),
    match: Sequence[str] = (),
    users: DataFrame | None = None,
    targets: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict with Slope One, weighting each deviation by its number of common raters.

    Args:
        ratings: The training ratings.
        by: Columns that identify independent datasets.
        match: Columns on which all three ratings of a path must match.
        users: If given, predict only for these ``user_id`` values.
        targets: If given, predict only these distinct ``user_id, item_id`` pairs. The cost then
            scales with the targets rather than with all possible predictions.
        truth: Ground-truth ratings to attach to the predictions as ``held_out``.
    """
    ratings = query_ratings = materialize(ratings)
    if users is not None:
        query_ratings = materialize(
            lookup_join(ratings, users, [*by, "user_id"], "left_semi")
        )
    hops = build_weighted_hops(ratings, [*by, *match], query_ratings)
    return predict_from_hops(hops, query_ratings, by, targets, truth=truth)


def build_weighted_hops(
    ratings: DataFrame,
    scope: Sequence[str] = (),
    query_ratings: DataFrame | None = None,
    keep: MaterializeFn = checkpointed,
) -> Hops:
    """Fit weighted Slope One to materialized ratings.

    Args:
        ratings: The training ratings.
        scope: Columns on which all three ratings of a path must match.
        query_ratings: The ratings of the users to predict for. Defaults to all ratings.
        keep: Materializes ``rater_links`` and, if any item's rater count exceeds the fan-out
            limit, ``ways`` and ``item_links``.
    """
    scope, columns = list(scope), [
        *scope,
        "user_id",
        "item_id",
        "double(rating) AS rating",
    ]
    query_ratings = (ratings if query_ratings is None else query_ratings).selectExpr(
        *columns
    )
    ratings = ratings.selectExpr(*columns)
    # Count raters per item once, both to detect hot items and to plan the join if there are none.
    size = measure_join(query_ratings, _as_raters(ratings, scope), [*scope, "item_id"])
    if size.largest_side <= Limits.of(ratings.sparkSession).fan_out:
        return _build_rater_hops(ratings, query_ratings, ratings, scope, keep, size)
    via_rater, via_item = _split_by_hop_strategy(ratings, scope, keep)
    rater_hops, item_hops = run_concurrently(
        ratings.sparkSession,
        lambda: _build_rater_hops(ratings, query_ratings, via_rater, scope, keep),
        lambda: _build_item_hops(ratings, query_ratings, via_item, scope, keep),
    )
    return _union_hops(rater_hops, item_hops)


def predict_from_hops(
    hops: Hops,
    ratings: DataFrame,
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    size: JoinSize | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict for the users in ``ratings``. Pass a known ``size`` to skip measuring the join."""
    return _predict_from_evidence(
        _compute_evidence(hops, ratings, by, targets, size=size, truth=truth), by
    )


def predict_bipolar(
    ratings: DataFrame,
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict with bi-polar Slope One, using separate deviations for likes and dislikes."""
    with_polarity = rating_polarity(ratings, by)
    return predict_weighted(
        with_polarity, by, ["polarity"], targets=targets, truth=truth
    )


def predict_similarity(
    ratings: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.0,
    targets: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict with Slope One weighted by item similarity, using pairs above ``threshold``."""
    ratings = materialize(ratings)
    model = similarity_deviations(ratings, by, threshold, checkpointed)
    return predict_from_model(ratings, model, "sim", by, targets, truth)


def attach_clusters(
    rows: DataFrame, clusters: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each user's ``cluster_id``, dropping the rows of users without a cluster."""
    return lookup_join(
        rows, clusters.select(*by, "user_id", "cluster_id"), [*by, "user_id"]
    )


def predict_clustered(
    ratings: DataFrame,
    clusters: DataFrame,
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict with weighted Slope One, using only the ratings in each user's cluster."""
    clusters = materialize(clusters)
    if targets is not None:
        targets = attach_clusters(targets, clusters, by)
    if truth is not None:
        truth = attach_clusters(truth, clusters, by)
    clustered_ratings = attach_clusters(ratings, clusters, by)
    return predict_weighted(
        clustered_ratings, [*by, "cluster_id"], targets=targets, truth=truth
    )


def predict_from_model(
    ratings: DataFrame,
    model: DataFrame,
    weight: str = "support",
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Predict from a model of ``item_j, item_i, dev`` rows, weighted by its column ``weight``.

    The model may have been trained earlier, and on other users' ratings.
    """
    return _predict_from_evidence(
        compute_model_evidence(ratings, model, weight, by, targets, truth=truth), by
    )


def compute_model_evidence(
    ratings: DataFrame,
    model: DataFrame,
    weight: str,
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    apart: Sequence[str] = (),
    truth: DataFrame | None = None,
) -> DataFrame:
    """Compute the sums for `predict_from_model`, where a prediction is ``total / evidence``.

    ``apart`` lists additional model columns to group by, and requires ``targets``.
    """
    if apart and targets is None:
        raise ValueError("Evidence can only be kept apart for given targets.")
    ratings = materialize(ratings)
    hops = build_model_hops(ratings, model, weight, by, apart)
    return _compute_evidence(hops, ratings, by, targets, apart, truth=truth)


def build_model_hops(
    ratings: DataFrame,
    model: DataFrame,
    weight: str,
    by: Sequence[str] = (),
    apart: Sequence[str] = (),
    keep: MaterializeFn = checkpointed,
) -> Hops:
    """Build user-item hops from materialized ratings and item-item hops from the model."""
    first = ratings.selectExpr(
        *by,
        "user_id",
        "item_id AS via",
        "1 AS weight",
        "rating AS total",
        "false AS own",
    )
    edges = materialize(model).selectExpr(
        *by,
        *apart,
        "item_i AS via",
        "item_j AS item_id",
        f"{weight} AS weight",
        f"{weight} * dev AS total",
        "false AS own",
    )
    items = keep("items", ratings.select(*by, "item_id").distinct)
    self_loops = items.selectExpr(
        "*", "item_id AS via", "0 AS weight", "0D AS total", "true AS own"
    )
    return Hops(
        first, edges.unionByName(self_loops, allowMissingColumns=True), [*by, "via"]
    )


def _split_by_hop_strategy(
    ratings: DataFrame, scope: list[str], keep: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those aggregated via the rater and those aggregated via the item."""
    fan_out = Limits.of(ratings.sparkSession).fan_out

    def assign_strategy() -> DataFrame:
        item_counts = ratings.groupBy(*scope, "item_id").agg(expr("count(*) AS raters"))
        hot_items = item_counts.filter(f"raters > {fan_out}")
        user_counts = ratings.groupBy(*scope, "user_id").agg(
            expr("count(*) AS history")
        )
        hot_users = user_counts.filter(f"history > {fan_out}")
        with_counts = lookup_join(ratings, hot_items, [*scope, "item_id"], "left")
        with_counts = lookup_join(with_counts, hot_users, [*scope, "user_id"], "left")
        strategy_expr = "coalesce(raters, 0) > coalesce(history, 0) AS by_item"
        return with_counts.selectExpr(*ratings.columns, strategy_expr)

    with_strategy = keep("ways", assign_strategy)
    return with_strategy.filter("NOT by_item"), with_strategy.filter("by_item")


def _as_raters(ratings: DataFrame, scope: list[str]) -> DataFrame:
    return ratings.selectExpr(
        *scope, "item_id", "user_id AS via", "rating AS their_rating"
    )


def _build_rater_hops(
    ratings: DataFrame,
    query_ratings: DataFrame,
    intermediate: DataFrame,
    scope: list[str],
    keep: MaterializeFn,
    size: JoinSize | None = None,
) -> Hops:
    """Build hops from users to their co-raters, and from those raters to the items they rated."""
    raters = _as_raters(intermediate, scope)
    sums = [
        "count(*) AS weight",
        "sum(rating - their_rating) AS total",
        "user_id = via AS own",
    ]
    user_keys = [*scope, "user_id"]
    item_keys = [*scope, "item_id"]
    options = {"size": size, "terms": partial(_link_terms, "user_id", "their_rating")}
    edges = keep(
        "rater_links",
        lambda: join_and_aggregate(
            query_ratings, raters, item_keys, user_keys, ["via"], sums, **options
        ),
    )
    last = ratings.selectExpr(
        *scope,
        "user_id AS via",
        "item_id",
        "1L AS weight",
        "rating AS total",
        "false AS own",
    )
    return Hops(edges, last, [*scope, "via"])


def _build_item_hops(
    ratings: DataFrame,
    query_ratings: DataFrame,
    intermediate: DataFrame,
    scope: list[str],
    keep: MaterializeFn,
) -> Hops:
    """Build hops from users to hot items, and from those items to their co-rated items."""
    hot_ratings = intermediate.selectExpr(
        *scope, "user_id", "item_id AS via", "rating AS via_rating"
    )
    sums = [
        "count(*) AS weight",
        "sum(rating - via_rating) AS total",
        "item_id = via AS own",
    ]
    user_keys = [*scope, "user_id"]
    item_keys = [*scope, "item_id"]
    terms = partial(_link_terms, "item_id", "via_rating")
    edges = keep(
        "item_links",
        lambda: join_and_aggregate(
            ratings, hot_ratings, user_keys, item_keys, ["via"], sums, terms=terms
        ),
    )
    first = query_ratings.selectExpr(
        *scope,
        "user_id",
        "item_id AS via",
        "1L AS weight",
        "rating AS total",
        "false AS own",
    )
    return Hops(first, edges, [*scope, "via"])


def _link_terms(end: str, via_rating: str, match: MatchedColumnGetter) -> dict:
    """Compute each rating pair's contribution to the edge between ``end`` and ``via``."""
    total = pc.subtract(match("rating"), match(via_rating))
    is_self_loop = pc.equal(match(end), match("via"))
    return {"weight": pa.repeat(1, len(total)), "total": total, "own": is_self_loop}


def _path_terms(match: MatchedColumnGetter) -> dict:
    """Compute the contribution of each pair of first and last hops to a prediction."""
    first_term = pc.multiply(match("total"), match("last_weight"))
    return {
        "evidence": pc.multiply(match("weight"), match("last_weight")),
        "total": pc.add(first_term, pc.multiply(match("weight"), match("last_total"))),
        "rated": pc.or_kleene(match("own"), match("last_own")),
    }


def _union_hops(rater_hops: Hops, item_hops: Hops) -> Hops:
    """Union rater and item hops, adding a ``via_item`` flag to distinguish item from user IDs."""
    same_type = (
        rater_hops.first.schema["via"].dataType
        == item_hops.first.schema["via"].dataType
    )
    via = expr("via" if same_type else "string(via)")

    def union_with_flag(rater_df: DataFrame, item_df: DataFrame) -> DataFrame:
        flagged = rater_df.withColumns({"via": via, "via_item": lit(False)})
        return flagged.unionByName(
            item_df.withColumns({"via": via, "via_item": lit(True)})
        )

    return Hops(
        union_with_flag(rater_hops.first, item_hops.first),
        union_with_flag(rater_hops.last, item_hops.last),
        [*rater_hops.on, "via_item"],
    )


def _compute_evidence(
    hops: Hops,
    ratings: DataFrame,
    by: Sequence[str],
    targets: DataFrame | None,
    apart: Sequence[str] = (),
    size: JoinSize | None = None,
    truth: DataFrame | None = None,
) -> DataFrame:
    last = hops.last.withColumnsRenamed(
        {c: f"last_{c}" for c in ("weight", "total", "own")}
    )
    sums = [
        "sum(weight * last_weight) AS evidence",
        "sum(total * last_weight + weight * last_total) AS total",
        "bool_or(own OR last_own) AS rated",
    ]
    pair_keys = [*by, "user_id", "item_id"]
    truth_lookup = None
    if truth is not None:
        if targets is not None:
            raise ValueError(
                "Give either targets or the truth to set beside all predictions."
            )
        truth = materialize(truth)
        held_out = stored(
            truth.selectExpr(*pair_keys, f"rating AS {HELD_OUT}"), part_of=truth
        )
        truth_lookup = Lookup(held_out, pair_keys, "left")
        sums.append(f"max({HELD_OUT}) AS {HELD_OUT}")
    if targets is None:
        if size is None and not fits_broadcast(ratings):
            # Knowing that the last hops are too large to broadcast avoids counting join keys twice.
            measure_size(stored(last))
        join_args = (hops.first, last, hops.on)
        user_keys = [*by, "user_id"]
        options = {
            "unwanted": ratings.select(pair_keys),
            "size": size,
            "lookup": truth_lookup,
        }
        aggregated = join_and_aggregate(
            *join_args, user_keys, ["item_id"], sums, terms=_path_terms, **options
        )
    else:
        aggregated = _sums_for_targets(
            hops._replace(last=last), targets, by, apart, sums
        )
    return aggregated.filter("NOT rated").drop("rated")


def _sums_for_targets(
    hops: Hops,
    targets: DataFrame,
    by: Sequence[str],
    apart: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Aggregate each target's paths, joining on its item first, or on its user for hot items."""
    user_keys = [*by, "user_id"]
    item_keys = [*by, "item_id"]
    pair_keys = [*by, "user_id", "item_id"]
    first = stored(hops.first)
    last = stored(hops.last)
    targets = materialize(targets).select(*pair_keys)
    fan_out = Limits.of(targets.sparkSession).fan_out
    hot_items = materialize(
        last.groupBy(*item_keys).count().filter(f"count > {fan_out}").drop("count")
    )

    def aggregate_from_item(pairs: DataFrame, last: DataFrame) -> DataFrame:
        first_lookup = Lookup(first, [*hops.on, "user_id"])
        return join_and_aggregate(
            pairs,
            last,
            item_keys,
            user_keys,
            ["item_id", *apart],
            sums,
            lookup=first_lookup,
        )

    def aggregate_from_user(pairs: DataFrame, last: DataFrame) -> DataFrame:
        last_lookup = Lookup(last, [*hops.on, "item_id"])
        return join_and_aggregate(
            pairs,
            first,
            user_keys,
            item_keys,
            ["user_id", *apart],
            sums,
            lookup=last_lookup,
        )

    def filter_inputs(how: str) -> list[DataFrame]:
        filtered = [
            lookup_join(df, hot_items, item_keys, how) for df in (targets, last)
        ]
        return [*map(stored if fits_broadcast(hot_items) else materialize, filtered)]

    if hot_items.isEmpty():
        return aggregate_from_item(targets, last)
    return aggregate_from_item(*filter_inputs("left_anti")).unionByName(
        aggregate_from_user(*filter_inputs("left_semi"))
    )


def _predict_from_evidence(evidence: DataFrame, by: Sequence[str]) -> DataFrame:
    prediction = round_half_up("try_divide(total, evidence)").alias("prediction")
    extra_cols = [name for name in ("evidence", HELD_OUT) if name in evidence.columns]
    return evidence.filter("evidence != 0").select(
        *by, "user_id", "item_id", prediction, *extra_cols
    )
