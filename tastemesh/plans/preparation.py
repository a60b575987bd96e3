"""Jobs that transform raw event logs and rating dumps into experiment inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.columns import DAY_MS
from tastemesh.operators.events import score_events, strongest_interactions
from tastemesh.operators.ratings import (
    ACTIVITY_THRESHOLD,
    TrainTestSplit,
    current_ratings,
    filter_active_users,
    materialize_split,
    preprocess,
    filter_valid_ratings,
)
from tastemesh.operators.sampling import sample_user_cohorts
from tastemesh.runtime.runs import RunFolder
from tastemesh.runtime.scratch import materialize
from tastemesh.sources import lines
from tastemesh.sources.cohorts import cohort_name, read_cohorts, write_cohorts

REJECTED_LINES = "rejected_lines"


def quarantine(run: RunFolder, parsed: lines.Parsed) -> DataFrame:
    """Save the rejected lines with their rejection reasons, and return the valid records."""
    run.set_aside(REJECTED_LINES, parsed.rejected)
    return parsed.records


def implicit_ratings(
    events: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Derive one rating per user and item, for users with more than ``threshold`` distinct items."""
    ratings = strongest_interactions(score_events(events))
    return filter_active_users(ratings, threshold).drop("n_items")


def prepare_train_test_split(
    rows: DataFrame, by: Sequence[str] = (), decay_scale_ms: int | None = DAY_MS
) -> TrainTestSplit:
    """Clean and preprocess raw ratings, and return the training and test sets."""
    valid_df = filter_valid_ratings(rows)
    return materialize_split(
        preprocess(current_ratings(valid_df, by), by, decay_scale_ms, source=valid_df)
    )


def clean_event_log(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: int = ACTIVITY_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Convert event files to rating tuples at ``<output>/ratings-gt-<threshold>``; read them back."""
    run = RunFolder.for_files(spark, source, output, job="clean_event_log")
    events = quarantine(run, lines.read_event_log(spark, source))
    output_name = f"ratings-gt-{threshold}"
    if not run.has(output_name):
        lines.write_rating_tuples(
            implicit_ratings(events, threshold), run.path(output_name), single_file
        )
    exported = lines.read_rating_tuples(
        spark, run.path(output_name), lines.EXPORTED_TUPLE_LAYOUT
    ).records
    return exported.selectExpr("user_id", "item_id", "int(rating) AS rating", "ts_ms")


def sample_cohorts(
    spark: SparkSession,
    source: str,
    output: str,
    cohort_size: int = 300,
    count: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample user cohorts from rating files into ``<output>/<size>-<number>``; read them back.

    Every valid line of a sampled user is copied, with its original rating text and its timestamp
    in seconds.
    """
    run = RunFolder.for_files(spark, source, output, job="sample_cohorts", seed=seed)
    layout = lines.RATING_LINE_LAYOUT.keeping_text("rating")
    records = quarantine(run, layout.parse(lines.read_lines(spark, source)))
    exported = _publish_cohorts(run, records, cohort_size, count, seed, time="ts_s")
    return exported.withColumnRenamed("ts_ms", "ts_s")


def events_to_cohorts(
    events: DataFrame,
    output: str,
    cohort_size: int = 500,
    count: int = 10,
    threshold: int = ACTIVITY_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Sample cohorts of active users from an event table, as `sample_cohorts` does from files."""
    ratings = materialize(implicit_ratings(events, threshold))
    spark = events.sparkSession
    run = RunFolder.open(
        spark, output, job="events_to_cohorts", ratings=ratings, seed=seed
    )
    return _publish_cohorts(run, ratings, cohort_size, count, seed, time="ts_ms")


def export_ratings(
    rows: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Write the current ratings as text tuples to ``<output>/ratings``, and read the lines back."""
    ratings = materialize(current_ratings(rows))
    run = RunFolder.open(
        rows.sparkSession,
        output,
        job="export_ratings",
        ratings=ratings,
        single_file=single_file,
    )
    if not run.has("ratings"):
        lines.write_rating_tuples(ratings, run.path("ratings"), single_file)
    return lines.read_lines(run.spark, run.path("ratings")).select("line")


def store_halves(
    rows: DataFrame, output: str, decay_scale_ms: int | None = DAY_MS
) -> TrainTestSplit:
    """Preprocess raw ratings and write them to the ``train`` and ``test`` tables."""
    run = RunFolder.open(
        rows.sparkSession,
        output,
        job="store_halves",
        rows=rows,
        decay_scale_ms=decay_scale_ms,
    )
    train, test = prepare_train_test_split(rows, decay_scale_ms=decay_scale_ms)
    return TrainTestSplit(
        run.table("train", lambda: train), run.table("test", lambda: test)
    )


def _publish_cohorts(
    run: RunFolder, rows: DataFrame, size: int, count: int, seed: int, time: str
) -> DataFrame:
    missing_ids = [
        cohort_id
        for cohort_id in range(count)
        if not run.has(cohort_name(size, cohort_id))
    ]
    if missing_ids:
        write_cohorts(
            sample_user_cohorts(rows, size, missing_ids, seed),
            run.root,
            size,
            missing_ids,
            time,
        )
    exported = read_cohorts(
        run.spark, run.root, size, lines.EXPORTED_TUPLE_LAYOUT
    ).records
    return exported.filter(f"cohort < {count}")
