"""Cleaning, scaling, splitting and time decay for ``user_id, item_id, rating, ts_ms`` tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit

from tastemesh.functions.columns import DAY_MS, is_finite
from tastemesh.operators.groups import deduplicate_by_key, with_window_columns
from tastemesh.operators.joins import attach_totals
from tastemesh.runtime.scratch import materialize, stored

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts_ms"]
ACTIVITY_THRESHOLD = 5
TRAIN_PERCENT = 80

_TIME_ORDER = ["ts_ms", "item_id"]
_NORMALIZED = "try_divide(rating - low, high - low)"


class TrainTestSplit(NamedTuple):
    """The training and test sets of a split."""

    train: DataFrame
    test: DataFrame


def filter_valid_ratings(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, item and timestamp, and a finite rating."""
    return rows.filter(_is_valid_rating())


def current_ratings(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid rating per user and item, breaking ties by highest rating."""
    latest = deduplicate_by_key(
        filter_valid_ratings(rows), [*by, "user_id", "item_id"], ["ts_ms", "rating"]
    )
    return latest.select(*by, *RATING_COLUMNS)


def filter_active_users(
    ratings: DataFrame, threshold: int = ACTIVITY_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the users with more than ``threshold`` ratings, and add that count as ``n_items``."""
    with_counts = with_window_columns(
        ratings, [*by, "user_id"], {"n_items": count("*")}
    )
    return with_counts.filter(f"n_items > {threshold}")


def normalize_ratings(
    ratings: DataFrame, by: Sequence[str] = (), constant: float | None = None
) -> DataFrame:
    """Add ``normalized``, the rating min-max scaled to [0, 1] per user.

    A user whose ratings are all equal has a zero range and falls back to ``constant``.
    """
    with_range = with_window_columns(
        ratings, [*by, "user_id"], _rating_range_aggregates()
    )
    normalized = coalesce(expr(_NORMALIZED), lit(constant))
    return with_range.withColumn("normalized", normalized).drop("low", "high")


def temporal_split(
    ratings: DataFrame, by: Sequence[str] = (), train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add each rating's ``position`` in its user's history, and its ``split`` label.

    The earliest ``train_percent`` of a history, rounded down, is 'train' and the rest is 'test'.
    Ratings with the same timestamp are ordered by item ID.
    """
    ranked = with_window_columns(
        ratings, [*by, "user_id"], {"history": count("*")}, _TIME_ORDER
    )
    return ranked.withColumn("split", _split_label(train_percent)).drop("history")


def apply_time_decay(
    ratings: DataFrame,
    by: Sequence[str] = (),
    scale_ms: int = DAY_MS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the time decay ``factor`` and the ``decayed`` rating.

    The factor is 1 for the latest rating in a dataset and 0.5 for one that is ``scale_ms`` older.
    The latest timestamp is read from ``source``, the underlying valid input rows, if provided.
    """
    with_factor = _with_decay_factor(
        ratings, ratings if source is None else source, by, scale_ms
    )
    return with_factor.withColumn("decayed", expr("rating * factor"))


def preprocess(
    ratings: DataFrame,
    by: Sequence[str] = (),
    decay_scale_ms: int | None = DAY_MS,
    normalize: bool = True,
    train_percent: int = TRAIN_PERCENT,
    source: DataFrame | None = None,
) -> DataFrame:
    """Normalize, split and decay deduplicated ratings with a single shuffle, and add ``split``.

    Normalization drops users whose ratings are all equal. The rating range and latest timestamp
    are computed over both the training and test sets. Test ratings are decayed too, so errors are
    on the decayed 0 to 1 scale. Set ``decay_scale_ms`` to None to disable decay. If ``source``, a
    scan of the underlying valid input rows, is provided, it is used to find skewed user keys and
    the latest timestamp, and nothing is materialized.
    """
    if source is None:
        ratings = source = materialize(ratings)
    aggregates = {"history": count("*"), **_rating_range_aggregates()}
    df = with_window_columns(
        ratings, [*by, "user_id"], aggregates, _TIME_ORDER, source=source
    )
    if normalize:
        df = df.filter("low < high").withColumn("rating", expr(_NORMALIZED))
    if decay_scale_ms is not None:
        df = _with_decay_factor(df, source, by, decay_scale_ms)
        df = df.withColumn("rating", expr("rating * factor"))
    return df.select(*by, *RATING_COLUMNS, _split_label(train_percent).alias("split"))


def materialize_split(split_ratings: DataFrame) -> TrainTestSplit:
    """Materialize the split ratings once and return the training and test sets."""
    df = materialize(split_ratings)
    subsets = (
        df.filter(f"split = '{label}'").drop("split")
        for label in TrainTestSplit._fields
    )
    return TrainTestSplit(*(stored(subset, part_of=df) for subset in subsets))


def count_split_rows(split_ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``train_rows``, ``test_rows`` and ``overlap_rows`` (user-item pairs in both sets)."""
    pair_counts = split_ratings.groupBy(*by, "user_id", "item_id").agg(
        expr("count_if(split = 'train') AS train"),
        expr("count_if(split = 'test') AS test"),
    )
    return pair_counts.groupBy(*by).agg(
        expr("coalesce(sum(train), 0) AS train_rows"),
        expr("coalesce(sum(test), 0) AS test_rows"),
        expr("count_if(train > 0 AND test > 0) AS overlap_rows"),
    )


def split_audit(rows: DataFrame) -> DataFrame:
    """Return a one-row summary that reconciles row counts across cleaning and `preprocess`."""
    latest = materialize(current_ratings(rows))
    input_counts = rows.agg(
        count("*").alias("raw"), count_if(_is_valid_rating()).alias("usable")
    )
    counts = input_counts.unionByName(
        latest.selectExpr("count(*) AS kept"), allowMissingColumns=True
    )
    split_counts = count_split_rows(preprocess(latest, decay_scale_ms=None))
    return counts.unionByName(split_counts, allowMissingColumns=True).selectExpr(
        "max(raw) AS input_rows",
        "max(raw) - max(usable) AS unusable_rows",
        "max(usable) - max(kept) AS superseded_rows",
        "max(kept) - max(train_rows) - max(test_rows) AS constant_rows",
        *(f"max({name}) AS {name}" for name in split_counts.columns),
    )


def _is_valid_rating() -> Column:
    has_required_fields = expr(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL"
    )
    return has_required_fields & is_finite("rating")


def _rating_range_aggregates() -> dict[str, Column]:
    return {"low": F.min("rating"), "high": F.max("rating")}


def _split_label(train_percent: int) -> Column:
    if not 0 <= train_percent <= 100:
        raise ValueError(f"train_percent must be from 0 to 100, not {train_percent}.")
    return expr(f"if(position <= history * {train_percent} div 100, 'train', 'test')")


def _with_decay_factor(
    rows: DataFrame, all_ratings: DataFrame, by: Sequence[str], scale_ms: int
) -> DataFrame:
    if scale_ms <= 0:
        raise ValueError(f"The decay scale must be positive, not {scale_ms}.")
    rows = attach_totals(
        rows, all_ratings.groupBy(*by).agg(expr("max(ts_ms) AS newest")), by
    )
    age_expr = "coalesce(try_subtract(newest, ts_ms), double(newest) - ts_ms)"
    factor = expr(f"1 - 2 / pi() * atan({age_expr} / {scale_ms})")
    return rows.withColumn("factor", factor).drop("newest")
