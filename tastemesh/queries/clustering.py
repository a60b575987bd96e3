"""Queries that cluster the input user vectors."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.columns import DISTANCE_DECIMALS, round_half_up
from tastemesh.operators import canopy, kmeans
from tastemesh.operators.metrics import combine_metrics
from tastemesh.plans import clustering
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs

_MEAN_VECTORS = """
    SELECT label, max(n) AS n_members, list(mean ORDER BY place) AS center
    FROM (SELECT label, place, avg(x) AS mean, count(*) AS n
          FROM (SELECT label, unnest(vector) AS x, generate_subscripts(vector, 1) AS place
                FROM labelled)
          GROUP BY ALL)
    GROUP BY label
"""

_CANOPIES = f"""
    WITH RECURSIVE pool AS (
        SELECT 1::BIGINT AS canopy_id, user_id, vector FROM {sql.VECTORS}
        UNION ALL
        SELECT canopy_id + 1, user_id, vector FROM pool
        QUALIFY list_distance(vector, first_value(vector) OVER (ORDER BY user_id)) > 1.3)
    SELECT canopy_id, user_id, first_value(user_id) OVER c AS seed_id, vector FROM pool
    WINDOW c AS (PARTITION BY canopy_id ORDER BY user_id)
    QUALIFY list_distance(vector, first_value(vector) OVER c) <= 1.6
"""


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest initial center and the distance to it."""
    return round_distances(inputs.clusters(spark, data_dir))


NEAREST_CENTERS_SQL = f"""
    SELECT user_id, cluster_id, round(distance, 6) AS distance FROM {sql.CLUSTERS}
"""


def update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the initial centers with one k-means iteration."""
    updated = kmeans.update_centers(
        inputs.vectors(spark, data_dir), inputs.centers(spark, data_dir)
    )
    return updated.drop("spread")


MOVED_CENTERS_SQL = f"""
    WITH labelled AS (SELECT cluster_id AS label, vector FROM {sql.CLUSTERS})
    SELECT cluster_id, coalesce(m.center, c.center) AS center, coalesce(n_members, 0) AS n_members
    FROM {sql.CENTERS} c LEFT JOIN ({_MEAN_VECTORS}) m ON cluster_id = label
"""


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distances from each user to their nearest initial center."""
    vectors = inputs.vectors(spark, data_dir)
    centers = inputs.centers(spark, data_dir)
    counts = [
        vectors.selectExpr("count(*) n_vectors"),
        centers.selectExpr("count(*) n_centers"),
    ]
    return combine_metrics([*counts, kmeans.clustering_cost(vectors, centers)], by=())


CLUSTERING_COST_SQL = f"""
    SELECT (SELECT count(*) FROM {sql.VECTORS}) AS n_vectors,
           (SELECT count(*) FROM {sql.CENTERS}) AS n_centers, coalesce(sum(distance), 0) AS cost
    FROM {sql.CLUSTERS}
"""


def kmeans_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the initial centers and return the final centers."""
    vectors = inputs.vectors(spark, data_dir)
    centers = inputs.centers(spark, data_dir)
    return clustering.kmeans_from_centers(
        vectors, centers, inputs.output(spark)
    ).centers


def kmeans_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the initial centers and return the cost of each iteration."""
    return kmeans.kmeans(
        inputs.vectors(spark, data_dir), inputs.centers(spark, data_dir)
    ).costs


def canopy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to overlapping canopies and include each canopy's seed."""
    return _canopy_members(spark, data_dir).select("canopy_id", "user_id", "seed_id")


CANOPY_MEMBERS_SQL = f"SELECT * EXCLUDE (vector) FROM ({_CANOPIES})"


def canopy_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each canopy's mean vector, used to initialize k-means."""
    return canopy.canopy_centers(_canopy_members(spark, data_dir))


CANOPY_CENTERS_SQL = f"""
    WITH labelled AS (SELECT [canopy_id, seed_id] AS label, vector FROM ({_CANOPIES}))
    SELECT label[1] AS canopy_id, label[2] AS seed_id, n_members, center FROM ({_MEAN_VECTORS})
"""


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a cluster using k-means initialized with the canopy centers."""
    vectors = inputs.vectors(spark, data_dir)
    radii = clustering.SUPPLIED_VECTOR_RADII
    return round_distances(
        clustering.cluster_users(vectors, inputs.output(spark), radii)
    )


def round_distances(assignments: DataFrame) -> DataFrame:
    """Round the distances of cluster assignments for output."""
    return assignments.withColumn(
        "distance", round_half_up("distance", DISTANCE_DECIMALS)
    )


def _canopy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return canopy.canopy_members(
        inputs.vectors(spark, data_dir), clustering.SUPPLIED_VECTOR_RADII
    )
