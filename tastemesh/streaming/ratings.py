"""Streaming jobs for events and ratings. Each returns the current snapshot of its output.

Late rows are never dropped, so these jobs set no watermark. Spark's deduplication state grows
with the number of distinct keys, so `get_session` configures RocksDB to keep it on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, first, lit

from tastemesh.functions.columns import to_utc_date
from tastemesh.operators.events import score_events
from tastemesh.operators.joins import union_all
from tastemesh.operators.metrics import aggregate_errors
from tastemesh.operators.ratings import (
    ACTIVITY_THRESHOLD,
    RATING_COLUMNS,
    filter_active_users,
    filter_valid_ratings,
)
from tastemesh.plans.incremental import ItemMeanStore, RatingStore
from tastemesh.plans.preparation import REJECTED_LINES
from tastemesh.runtime.limits import estimate_task_count
from tastemesh.runtime.runs import RunFolder
from tastemesh.runtime.scratch import measure_size, pinned
from tastemesh.sources.lines import EVENT_LOG_LAYOUT
from tastemesh.sources.upserts import UpsertedTable
from tastemesh.streaming.inbox import FileStreamSource


def clean_event_log(
    inbox: FileStreamSource, output: str, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Incrementally update implicit ratings from event logs and return those of active users.

    Ratings are stored for all users, so anyone who passes the threshold later has a full history.
    """
    store = RatingStore.of_events(inbox.spark, f"{output}/ratings")
    quarantine = RunFolder(inbox.spark, f"{output}/{REJECTED_LINES}")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events, rejected = EVENT_LOG_LAYOUT.parse(lines)
        quarantine.set_aside(f"batch={batch_id}", rejected)
        store.merge(batch_id, events)

    inbox.run(inbox.lines(), output, process_batch)
    return filter_active_users(store.table.read(), threshold).select(RATING_COLUMNS)


def daily_item_scores(inbox: FileStreamSource, output: str) -> DataFrame:
    """Maintain ``n_events`` and ``score_sum`` per ``event_day`` and item, deduplicated by event ID.

    IDs must be retained indefinitely, and a state store reads and writes them one at a time.
    Instead, each batch's new events are written under ``counted`` and their IDs are read in bulk.
    """
    schema = "event_day date, item_id bigint, n_events bigint, score_sum bigint"
    table = UpsertedTable(
        inbox.spark, f"{output}/totals", ["event_day", "item_id"], schema
    )
    event_store = RunFolder(inbox.spark, f"{output}/counted")

    def deduplicate_events(events: DataFrame) -> DataFrame:
        processed_paths = [
            event_store.path(f"batch-{batch_id}") for batch_id in table.batches()
        ]
        df = events.withColumn("seen", lit(False))
        if processed_paths:
            processed_df = inbox.spark.read.schema(events.schema).parquet(
                *processed_paths
            )
            df = union_all([df, processed_df.selectExpr("event_id", "true AS seen")])
        aggs = [first(name).alias(name) for name in events.drop("event_id").columns]
        partitioned_df = df.repartition(
            estimate_task_count(inbox.spark, df.count()), "event_id"
        )
        deduped_df = partitioned_df.groupBy("event_id").agg(
            *aggs, bool_or("seen").alias("seen")
        )
        return deduped_df.filter("NOT seen").drop("seen")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        grouped = event_store.table(
            f"batch-{batch_id}", lambda: deduplicate_events(events)
        ).groupBy(*table.keys)
        aggs = expr("count(*) AS n_events"), expr("sum(score) AS score_sum")
        table.add(batch_id, lambda: grouped.agg(*aggs))

    scored_df = score_events(inbox.table("shop_events"))
    dated_df = scored_df.select(
        "event_id", "item_id", "score", to_utc_date("ts_ms").alias("event_day")
    )
    inbox.run(dated_df, output, process_batch)
    return table.read()


def item_means(inbox: FileStreamSource, output: str) -> DataFrame:
    """Maintain each item's ``n_raters`` and ``mean_rating`` as ratings are added or updated."""
    rating_store = RatingStore.of_ratings(inbox.spark, f"{output}/ratings")
    mean_store = ItemMeanStore(inbox.spark, f"{output}/item_sums")

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        mean_store.apply(batch_id, rating_store.merge(batch_id, ratings))

    inbox.run(inbox.table("user_ratings"), output, process_batch)
    return mean_store.read()


def prediction_error(
    inbox: FileStreamSource, scores: DataFrame, output: str
) -> DataFrame:
    """Maintain error metrics for the stored ``scores`` per ``trial`` and ``rating_day``.

    Each rating update is a separate observation, while duplicate records are dropped. The scores
    are partitioned and sorted by the join key once, so a micro-batch shuffles only its own rows.
    """
    schema = "trial int, rating_day date, scored bigint, rmse double, mae double"
    table = UpsertedTable(
        inbox.spark, f"{output}/errors", ["trial", "rating_day"], schema
    )
    join_keys = ["user_id", "item_id"]
    # Use at least two partitions, as the join would reshuffle a single partition on every batch.
    num_partitions = max(2, estimate_task_count(inbox.spark, measure_size(scores).rows))
    with pinned(
        scores.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_scores:
        # Join before deduplicating to keep unmatched ratings out of the state store.
        matched_df = (
            filter_valid_ratings(inbox.table("user_ratings"))
            .select(RATING_COLUMNS)
            .join(cached_scores.hint("merge"), join_keys)
            .dropDuplicates(["trial", *RATING_COLUMNS])
            .withColumn("rating_day", to_utc_date("ts_ms"))
        )
        inbox.keep_aggregates(aggregate_errors(matched_df, table.keys), output, table)
    return table.read()
