"""Metrics for evaluating predictions and recommendation lists against held-out ratings.

``truth`` has one rating per user and item. If it lacks a ``by`` column, the same ground truth
applies to every value of that column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.functions.columns import explode_integers
from tastemesh.operators.joins import lookup_join, union_all
from tastemesh.operators.ranking import LIST_LENGTH, top_n
from tastemesh.runtime.scratch import materialize

METRICS = ["rmse", "mae", "precision", "recall"]

# Predictions with this column already include their ground-truth rating (null if there is none).
HELD_OUT = "held_out"

# Default values for a dataset with no rows to evaluate. Ratios default to null.
_EMPTY_METRIC_DEFAULTS = {
    "rmse": -1,
    "mae": -1,
    "scored": 0,
    "n_users": 0,
    "recommended": 0,
    "relevant": 0,
    "hits": 0,
    "listed_items": 0,
}


def rmse_mae(
    predictions: DataFrame, truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored``, ``rmse`` and ``mae`` over pairs with both a prediction and a rating."""
    join_keys = [*_shared_keys(by, truth), "user_id", "item_id"]
    return aggregate_errors(
        predictions.join(truth.select(*join_keys, "rating"), join_keys), by
    )


def mae(predictions: DataFrame, truth: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only ``scored`` and ``mae``."""
    return rmse_mae(predictions, truth, by).drop("rmse")


def aggregate_errors(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `rmse_mae` from rows that already have both ``prediction`` and ``rating``."""
    return joined.groupBy(*by).agg(
        expr("count(*) AS scored"),
        expr("coalesce(sqrt(avg(pow(prediction - rating, 2))), -1) AS rmse"),
        expr("coalesce(avg(abs(prediction - rating)), -1) AS mae"),
    )


def precision_recall(
    recs: DataFrame, truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute micro-averaged ``precision`` and ``recall`` over users present in both tables.

    Every rated item counts as relevant, regardless of its rating.
    """
    join_keys = [*_shared_keys(by, truth), "user_id", "item_id"]
    joined = recs.select(*by, "user_id", "item_id").join(truth, join_keys, "left")
    counts = [expr("count(*) AS recommended"), expr("count(rating) AS hits")]
    return _aggregate_precision_recall(
        joined.groupBy(*by, "user_id").agg(*counts), truth, by
    )


def listed_items(recs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct items across all recommendation lists."""
    return recs.groupBy(*by).agg(expr("count(DISTINCT item_id) AS listed_items"))


def catalog_coverage(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``catalog_items`` and ``coverage`` to a table of `listed_items` counts."""
    catalog_size = catalog.selectExpr("count(DISTINCT item_id)").scalar()
    with_size = counts.withColumn("catalog_items", catalog_size)
    return with_size.withColumn(
        "coverage", expr("try_divide(listed_items, catalog_items)")
    )


def evaluate(
    predictions: DataFrame,
    truth: DataFrame,
    by: Sequence[str] = (),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the `score` metrics plus ``listed_items``, the distinct recommended item count."""
    truth = materialize(truth)
    selected = materialize(_select_predictions_for_metrics(predictions, truth, by, n))
    item_counts = listed_items(selected.filter("alone IS NULL"), by)
    return combine_metrics([_scores(selected, truth, by), item_counts], by)


def score(
    predictions: DataFrame,
    truth: DataFrame,
    by: Sequence[str] = (),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute error metrics and top-``n`` precision and recall, with one row per dataset.

    Predictions far outnumber ratings, so they are scanned once and never materialized.
    """
    truth = materialize(truth)
    return _scores(
        _select_predictions_for_metrics(predictions, truth, by, n), truth, by
    )


def combine_metrics(tables: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine the columns of metric tables that have one row per dataset.

    A dataset that is missing from a table gets -1 for its errors and 0 for its counts.
    """
    unioned = union_all(tables)
    return unioned.groupBy(*by).agg(
        *(
            expr(
                f"coalesce(max({name}), {_EMPTY_METRIC_DEFAULTS.get(name, 'NULL')}) AS {name}"
            )
            for name in unioned.columns
            if name not in by
        )
    )


def combine_metrics_for_values(
    column: str, values: Iterable[int], *tables: DataFrame
) -> DataFrame:
    """Apply `combine_metrics` by one column, including ``values`` missing from every table."""
    single_row = tables[0].sparkSession.range(0, 1, numPartitions=1)
    return combine_metrics(
        [single_row.select(explode_integers(values).alias(column)), *tables], [column]
    )


def average_trials(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_trials`` and the unweighted mean of each metric across trials."""
    means = [
        expr(f"avg({name}) AS {name}") for name in METRICS if name in trials.columns
    ]
    return trials.groupBy(*by).agg(expr("count(*) AS n_trials"), *means)


def add_list_length_suffix(df: DataFrame, n: int | str = LIST_LENGTH) -> DataFrame:
    """Rename ``precision`` and ``recall`` for reporting, e.g. to ``precision_at_10``."""
    return df.withColumnsRenamed(
        {name: f"{name}_at_{n}" for name in ("precision", "recall")}
    )


def _select_predictions_for_metrics(
    predictions: DataFrame, truth: DataFrame, by: Sequence[str], n: int
) -> DataFrame:
    """Select top-``n`` and rated predictions, each with its ``rating`` if it has one.

    Each rated prediction is duplicated into its own ranking group, keyed by ``alone``, so the
    top-``n`` filter always retains it for the error metrics.
    """
    if HELD_OUT in predictions.columns:
        joined = predictions.withColumnRenamed(HELD_OUT, "rating")
    else:
        join_keys = [*_shared_keys(by, truth), "user_id", "item_id"]
        joined = lookup_join(predictions, truth, join_keys, "left", even_keys=True)
    rank_group = (
        "explode_outer(if(rating IS NULL, NULL, array(NULL, item_id))) AS alone"
    )
    candidates = joined.selectExpr(
        *by, "user_id", "item_id", "prediction", "rating", rank_group
    )
    return top_n(candidates, n, [*by, "alone"])


def _scores(selected: DataFrame, truth: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `_select_predictions_for_metrics` output per user, then into dataset metrics."""
    error = "if(alone IS NULL, NULL, prediction - rating)"
    user_stats = selected.groupBy(*by, "user_id").agg(
        expr("count_if(alone IS NULL) AS recommended"),
        expr("count_if(alone IS NULL AND rating IS NOT NULL) AS hits"),
        expr("count(alone) AS matched"),
        expr(f"sum(pow({error}, 2)) AS squared"),
        expr(f"sum(abs({error})) AS absolute"),
    )
    error_aggs = [
        "coalesce(sum(matched), 0) AS scored",
        "coalesce(sqrt(try_divide(sum(squared), sum(matched))), -1) AS rmse",
        "coalesce(try_divide(sum(absolute), sum(matched)), -1) AS mae",
    ]
    return _aggregate_precision_recall(user_stats, truth, by, error_aggs)


def _aggregate_precision_recall(
    user_stats: DataFrame,
    truth: DataFrame,
    by: Sequence[str],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute `precision_recall` from per-user ``recommended`` and ``hits`` counts.

    Any ``extra_aggs`` precede the other aggregates in the output.
    """
    user_keys = [*_shared_keys(by, truth), "user_id"]
    relevant_counts = truth.groupBy(*user_keys).agg(expr("count(*) AS relevant"))
    counts = [
        f"coalesce(sum({c}), 0) AS {c}" for c in ("recommended", "relevant", "hits")
    ]
    aggs = map(expr, [*extra_aggs, "count(*) AS n_users", *counts])
    totals = user_stats.join(relevant_counts, user_keys).groupBy(*by).agg(*aggs)
    return totals.selectExpr(
        "*",
        "try_divide(hits, recommended) AS precision",
        "try_divide(hits, relevant) AS recall",
    )


def _shared_keys(by: Sequence[str], truth: DataFrame) -> list[str]:
    return [name for name in by if name in truth.columns]
