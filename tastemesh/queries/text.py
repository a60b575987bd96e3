"""Queries that read and write text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tastemesh.operators.events import score_events
from tastemesh.plans import preparation
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs
from tastemesh.runtime.runs import RunFolder
from tastemesh.sources import lines
from tastemesh.sources.cohorts import read_cohorts
from tastemesh.sources.tables import read_table


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event files into typed, scored events, quarantining malformed lines."""
    source_path = inputs.text_files(spark, data_dir, "event_lines")
    return score_events(_read_valid_records(spark, source_path, lines.read_event_log))


LOGGED_EVENTS_SQL = f"""
    SELECT f[1]::BIGINT AS ts_ms, f[2]::BIGINT AS user_id, f[3] AS event_type,
           f[4]::BIGINT AS item_id, {sql.SCORE} AS score
    FROM (SELECT string_split(line, ',') AS f FROM event_lines)
    WHERE f[1] ~ '^[0-9]{{1,18}}$' AND f[2] ~ '^[0-9]{{1,18}}$' AND f[4] ~ '^[0-9]{{1,18}}$'
      AND f[3] IN ('view', 'addtocart', 'transaction')
"""


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating files into rows with millisecond timestamps, quarantining malformed lines."""
    source_path = inputs.text_files(spark, data_dir, "rating_lines")
    return _read_valid_records(spark, source_path, lines.read_rating_lines)


LOGGED_RATINGS_SQL = r"""
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::DOUBLE AS rating,
           f[4]::BIGINT * 1000 AS ts_ms
    FROM (SELECT regexp_split_to_array(line, '[[:space:]]+') AS f FROM rating_lines)
    WHERE f[1] ~ '^[0-9]{1,18}$' AND f[2] ~ '^[0-9]{1,18}$'
      AND f[3] ~ '^[0-9]{1,9}(\.[0-9]{1,9})?$' AND f[4] ~ '^[0-9]{1,12}$'
"""


def read_cohort_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cohort's tuple-formatted text files, quarantining malformed lines."""
    return _read_valid_records(
        spark, inputs.cohort_folders(spark, data_dir), read_cohorts
    )


COHORT_RATINGS_SQL = r"""
    SELECT cohort, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::DOUBLE AS rating,
           f[4]::BIGINT AS ts_ms
    FROM (SELECT cohort, string_split(translate(line, '()', ''), ',') AS f FROM cohort_lines)
    WHERE f[1] ~ '^[0-9]{1,18}$' AND f[2] ~ '^[0-9]{1,18}$'
      AND f[3] ~ '^[0-9]{1,9}(\.[0-9]{1,9})?$' AND f[4] ~ '^[0-9]{1,18}$'
"""


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write active users' implicit ratings from the event files as tuples and read them back."""
    source_path = inputs.text_files(spark, data_dir, "event_lines")
    return preparation.clean_event_log(spark, source_path, inputs.output(spark))


ACTIVE_LOGGED_RATINGS_SQL = (
    f"FROM {sql.active(sql.strongest(f'({LOGGED_EVENTS_SQL})'))}"
)


def write_rating_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest ratings as text tuples and read back each line with its parsed IDs."""
    raw_ratings = read_table(spark, data_dir, "user_ratings")
    exported = preparation.export_ratings(raw_ratings, inputs.output(spark))
    records = lines.EXPORTED_TUPLE_LAYOUT.parse(
        exported.selectExpr("line", "line AS text")
    ).records
    return records.selectExpr("user_id", "item_id", "text AS line")


RATING_TUPLES_SQL = f"""
    SELECT user_id, item_id,
           '(' || user_id || ',(' || item_id || ',' || rating || ',' || ts_ms || '))' AS line
    FROM {sql.RATINGS}
"""


def sample_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten 300-user cohorts sampled from the rating files and return per-user line counts."""
    source_path = inputs.text_files(spark, data_dir, "rating_lines")
    cohort_ratings = preparation.sample_cohorts(
        spark, source_path, inputs.output(spark)
    )
    return _cohort_members(cohort_ratings).drop("rating_sum")


def events_to_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten cohorts of 500 active users as tuples; return per-user counts and rating sums."""
    events = read_table(spark, data_dir, "shop_events")
    return _cohort_members(preparation.events_to_cohorts(events, inputs.output(spark)))


def _read_valid_records(
    spark: SparkSession,
    source_path: str,
    reader: Callable[[SparkSession, str], lines.Parsed],
) -> DataFrame:
    run = RunFolder.for_files(
        spark, source_path, inputs.output(spark), job=reader.__name__
    )
    return preparation.quarantine(run, reader(spark, source_path))


def _cohort_members(cohort_ratings: DataFrame) -> DataFrame:
    """Aggregate by cohort and user. Window partitions are bounded by the cohort's user count."""
    user_stats = cohort_ratings.groupBy("cohort", "user_id").agg(
        expr("count(*) AS n_lines"), expr("sum(bigint(rating)) AS rating_sum")
    )
    row_number = F.row_number().over(Window.partitionBy("cohort").orderBy("user_id"))
    return user_stats.select(
        "cohort", row_number.alias("slot"), "user_id", "n_lines", "rating_sum"
    )
