"""Queries on the user graph and its random walks."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import graph
from tastemesh.operators.walks import random_walks
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs

_NEIGHBORS_PER_PAGE = 256
_EDGES = """(
    SELECT src, dst, max(weight) AS weight
    FROM (FROM user_links UNION ALL SELECT dst, src, weight FROM user_links)
    WHERE src != dst AND isfinite(weight) AND weight >= 0 GROUP BY ALL)"""


def user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weighted edges between users who rated the same items."""
    return graph.user_graph(inputs.ratings(spark, data_dir))


USER_GRAPH_SQL = f"""
    WITH rated AS (
        SELECT *, sum(rating) OVER (PARTITION BY user_id) AS total FROM {sql.RATINGS}
        QUALIFY total > 0)
    SELECT a.user_id AS src, b.user_id AS dst,
           sum((a.rating + b.rating) / 2 / sqrt(a.total * b.total)) AS weight, count(*) AS n_shared
    FROM rated a JOIN rated b USING (item_id) WHERE a.user_id != b.user_id GROUP BY ALL
"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's neighbors and edge weights in the input graph into one row."""
    return graph.adjacency_lists(inputs.edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
    SELECT src AS user_id, list(dst ORDER BY dst) AS neighbors, list(weight ORDER BY dst) AS weights
    FROM {_EDGES} GROUP BY src
"""


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the adjacency lists to bound the row size, even for high-degree vertices."""
    return graph.adjacency_lists(
        inputs.edges(spark, data_dir), page_size=_NEIGHBORS_PER_PAGE
    )


ADJACENCY_PAGES_SQL = f"""
    SELECT src AS user_id, (place - 1) // {_NEIGHBORS_PER_PAGE} AS page,
           list(dst ORDER BY dst) AS neighbors, list(weight ORDER BY dst) AS weights
    FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS place FROM {_EDGES})
    GROUP BY ALL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's neighbors in the input graph."""
    return graph.vertex_degrees(inputs.edges(spark, data_dir))


VERTEX_DEGREES_SQL = (
    f"SELECT src AS user_id, count(*) AS degree FROM {_EDGES} GROUP BY src"
)


def transition_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's cumulative probability interval for weighted random walks."""
    return graph.transition_intervals(inputs.edges(spark, data_dir)).drop("position")


TRANSITION_INTERVALS_SQL = f"""
    SELECT src, dst, coalesce(lag(hi) OVER (PARTITION BY src ORDER BY weight, dst), 0) AS lo, hi
    FROM (SELECT *, if(max(weight) OVER v > 0, weight / max(weight) OVER v,
                       row_number() OVER (v ORDER BY weight, dst) / count(*) OVER v) AS hi
          FROM {_EDGES} WINDOW v AS (PARTITION BY src))
"""


def uniform_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one 100-vertex walk per directed edge, sampling neighbors uniformly."""
    return random_walks(
        graph.transition_intervals(inputs.edges(spark, data_dir), "uniform")
    )


def weighted_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate walks, sampling each edge in proportion to its weight minus the next lower one."""
    return random_walks(
        graph.transition_intervals(inputs.edges(spark, data_dir), "gap")
    )


def proportional_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate walks, sampling each edge in proportion to its weight."""
    return random_walks(
        graph.transition_intervals(inputs.edges(spark, data_dir), "proportional")
    )
