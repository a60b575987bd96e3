"""Build recommendation lists from ``user_id, item_id, prediction`` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tastemesh.functions.columns import is_finite, round_half_up
from tastemesh.operators.groups import with_window_columns, top_n_per_group

LIST_LENGTH = 10


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with non-null user and item IDs and a finite prediction."""
    return df.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_finite("prediction")
    )


def deduplicate_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate predictions, keeping the highest finite one for each user and item."""
    grouped = filter_valid_scores(df).groupBy(*by, "user_id", "item_id")
    return grouped.agg(expr("max(prediction) AS prediction"))


def top_n(
    predictions: DataFrame,
    n: int = LIST_LENGTH,
    by: Sequence[str] = (),
    tie_decimals: int | None = None,
) -> DataFrame:
    """Return each user's top ``n`` predictions with their ``rank``, breaking ties by lowest item ID.

    With ``tie_decimals``, predictions tie if they are equal when rounded to that many decimals.
    """
    if n < 1:
        raise ValueError(f"A list needs at least one item, not {n}.")
    score = (
        col("prediction")
        if tie_decimals is None
        else round_half_up("prediction", tie_decimals)
    )
    return top_n_per_group(predictions, ["user_id", *by], [score.desc(), "item_id"], n)


def prediction_lists(
    predictions: DataFrame, by: Sequence[str] = (), page_size: int | None = None
) -> DataFrame:
    """Collect each user's items into a ``predictions`` array, sorted by descending prediction.

    ``n_items`` is the array's length. Each array must fit in one row; if it might not, set
    ``page_size`` to paginate it into rows of at most that many items, numbered by ``page`` from 0.
    """
    keys = [*by, "user_id"]
    if page_size:
        ranked = with_window_columns(
            predictions, keys, order=[desc("prediction"), "item_id"]
        )
        predictions = ranked.withColumn("page", expr(f"(position - 1) div {page_size}"))
        keys.append("page")
    sorted_items = (
        "sort_array(collect_list(struct(-prediction AS negated, item_id, prediction)))"
    )
    return predictions.groupBy(*keys).agg(
        expr("count(*) AS n_items"),
        expr(
            f"transform({sorted_items}, p -> struct(p.item_id, p.prediction)) AS predictions"
        ),
    )
