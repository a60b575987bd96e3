"""Convert e-commerce events to implicit ratings."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    lit,
    raise_error,
    try_element_at,
)

from tastemesh.operators.groups import deduplicate_by_key

# Implicit rating for each event type.
EVENT_SCORES = {"view": 1, "addtocart": 2, "transaction": 3}


def score_events(
    events: DataFrame, scores: Mapping[str, int] = EVENT_SCORES, strict: bool = False
) -> DataFrame:
    """Add ``score`` to events with a non-null user, item and timestamp and a known event type.

    Other events are dropped. With ``strict``, an unknown event type fails the job instead.
    """
    score_map = create_map(*map(lit, chain.from_iterable(scores.items())))
    complete_events = events.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL"
    )
    score = try_element_at(score_map, "event_type")
    if strict:
        unknown_type_error = raise_error(
            format_string("Unknown event type: %s", "event_type")
        )
        return complete_events.withColumn("score", coalesce(score, unknown_type_error))
    return complete_events.filter(col("event_type").isin(*scores)).withColumn(
        "score", score
    )


def latest_events(scored_events: DataFrame) -> DataFrame:
    """Return the latest ``ts_ms`` for each user, item and score."""
    return scored_events.groupBy("user_id", "item_id", "score").agg(
        F.max("ts_ms").alias("ts_ms")
    )


def strongest_interactions(scored_events: DataFrame) -> DataFrame:
    """Return one rating per user and item: the highest score and its latest timestamp."""
    ratings = scored_events.withColumnRenamed("score", "rating")
    return deduplicate_by_key(ratings, ["user_id", "item_id"], ["rating", "ts_ms"])
