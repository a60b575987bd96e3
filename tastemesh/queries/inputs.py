"""Loaders for the cleaned query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.events import score_events
from tastemesh.operators.graph import undirected_edges
from tastemesh.operators.kmeans import assign_nearest
from tastemesh.operators.ranking import deduplicate_scores
from tastemesh.operators.ratings import TrainTestSplit, current_ratings
from tastemesh.operators.vectors import filter_valid_vectors
from tastemesh.plans.preparation import prepare_train_test_split
from tastemesh.runtime.scratch import new_scratch_path
from tastemesh.sources.replay import restore_lines
from tastemesh.sources.tables import read_table


def output(spark: SparkSession) -> str:
    """Return a new scratch path for a job's outputs."""
    return new_scratch_path(spark, "output")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the shop events."""
    return score_events(read_table(spark, data_dir, "shop_events"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest rating for each user and item."""
    return current_ratings(read_table(spark, data_dir, "user_ratings"))


def split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Return the train/test split of the normalized, time-decayed ratings."""
    return prepare_train_test_split(read_table(spark, data_dir, "user_ratings"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external recommender's predictions, deduplicated by trial, user and item."""
    return deduplicate_scores(
        read_table(spark, data_dir, "candidate_scores"), ["trial"]
    )


def trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external recommender's distinct trials, including those with no valid scores."""
    return read_table(spark, data_dir, "candidate_scores").select("trial").distinct()


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input user graph as undirected edges."""
    return undirected_edges(read_table(spark, data_dir, "user_links"))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid user vectors."""
    return filter_valid_vectors(read_table(spark, data_dir, "user_vectors")).drop(
        "load_date"
    )


def centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid initial cluster centers."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "start_centers"), column="center"
    )


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the nearest initial center."""
    return assign_nearest(vectors(spark, data_dir), centers(spark, data_dir))


def text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore a table of archived lines to text files and return their path."""
    return restore_lines(read_table(spark, data_dir, table_name))


def cohort_folders(spark: SparkSession, data_dir: str) -> str:
    """Restore each archived cohort to a folder of text files and return the parent path."""
    return restore_lines(read_table(spark, data_dir, "cohort_lines"), ["cohort"])
