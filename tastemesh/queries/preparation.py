"""Queries that clean, normalize, split and apply time decay to events and ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import events, ratings
from tastemesh.plans.preparation import store_halves
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs
from tastemesh.sources.tables import read_table


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid shop events, including duplicates, with their implicit ratings."""
    return inputs.events(spark, data_dir).drop("load_date")


SCORED_EVENTS_SQL = f"SELECT * EXCLUDE (load_date) FROM {sql.EVENTS}"


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view, add-to-cart and purchase timestamps for each user and item."""
    return events.latest_events(inputs.events(spark, data_dir))


LATEST_EVENTS_SQL = f"""
    SELECT user_id, item_id, score, max(ts_ms) AS ts_ms FROM {sql.EVENTS} GROUP BY ALL
"""


def strongest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring event per user and item, breaking ties by latest timestamp."""
    return events.strongest_interactions(inputs.events(spark, data_dir))


STRONGEST_INTERACTIONS_SQL = f"FROM {sql.strongest(sql.EVENTS)}"


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of users who have rated more than five items."""
    return ratings.filter_active_users(inputs.ratings(spark, data_dir))


ACTIVE_RATINGS_SQL = f"""
    SELECT * EXCLUDE (g), count(*) OVER (PARTITION BY user_id) AS n_items
    FROM {sql.active(sql.RATINGS)}
"""


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize each user's ratings to [0, 1]."""
    return ratings.normalize_ratings(inputs.ratings(spark, data_dir).drop("ts_ms"))


NORMALIZED_RATINGS_SQL = f"""
    SELECT user_id, item_id, rating,
           (rating - min(rating) OVER u) / nullif(max(rating) OVER u - min(rating) OVER u, 0)
               AS normalized
    FROM {sql.RATINGS} WINDOW u AS (PARTITION BY user_id)
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the earliest 80% of each user's ratings 'train' and the rest 'test'."""
    return ratings.temporal_split(inputs.ratings(spark, data_dir))


TEMPORAL_SPLIT_SQL = f"""
    SELECT * EXCLUDE (g), row_number() OVER (u ORDER BY ts_ms, item_id) AS position,
           if(position <= 8 * count(*) OVER u // 10, 'train', 'test') AS split
    FROM {sql.RATINGS} WINDOW u AS (PARTITION BY user_id)
"""


def time_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Down-weight each rating by its age relative to the latest rating."""
    valid_df = ratings.filter_valid_ratings(read_table(spark, data_dir, "user_ratings"))
    return ratings.apply_time_decay(
        ratings.current_ratings(valid_df), source=valid_df
    ).drop("ts_ms")


DECAYED_RATINGS_SQL = f"""
    SELECT user_id, item_id, rating,
           1 - 2 / pi() * atan((max(ts_ms) OVER () - ts_ms) / 86400000) AS factor,
           rating * factor AS decayed
    FROM {sql.RATINGS}
"""


def preprocess_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized, time-decayed ratings to train and test tables and read them back."""
    train, test = store_halves(
        read_table(spark, data_dir, "user_ratings"), inputs.output(spark)
    )
    return train.selectExpr("*", "'train' AS split").union(
        test.selectExpr("*", "'test'")
    )


PREPARED_RATINGS_SQL = f"SELECT * EXCLUDE (g) FROM {sql.PREPARED}"


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rating row counts by outcome and report any train/test overlap."""
    return ratings.split_audit(read_table(spark, data_dir, "user_ratings"))


SPLIT_AUDIT_SQL = f"""
    SELECT raw AS input_rows, raw - usable AS unusable_rows, usable - kept AS superseded_rows,
           (SELECT count(*) FROM (
                FROM {sql.RATINGS} QUALIFY count(DISTINCT rating) OVER (PARTITION BY user_id) = 1))
               AS constant_rows,
           (SELECT count(*) FROM {sql.TRAIN}) AS train_rows,
           (SELECT count(*) FROM {sql.TEST}) AS test_rows,
           (SELECT count(*) FROM {sql.TRAIN} JOIN {sql.TEST} USING (user_id, item_id))
               AS overlap_rows
    FROM (SELECT count(*) AS raw FROM user_ratings),
         (SELECT count(*) AS usable FROM {sql.VALID_RATINGS}),
         (SELECT count(*) AS kept FROM {sql.RATINGS})
"""
