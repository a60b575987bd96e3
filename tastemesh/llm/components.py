"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014. The number of iterations
is logarithmic in the component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's ``root`` (minimum id).

    Roots have no output row. A high-degree node's minimum neighbor is found by partial aggregation,
    and its edges are salted in the joins unless the table of minima is small enough to broadcast.
    """
    src, dst = edges.columns
    stars = materialize(
        _orient_edges(edges.select(greatest(src, dst), least(src, dst)))
    )
    while not _has_converged(stars):
        stars = materialize(_small_star_step(materialize(_large_star_step(stars))))
    return stars


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").filter("node > root").distinct()


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood."""
    min_neighbors = _min_neighbors(edges).toDF("root", "lowest")
    joined = lookup_join(edges, min_neighbors, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _min_neighbors(edges), ["node"])
    return _orient_edges(joined.selectExpr("if(root = lowest, node, root)", "lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_status = endpoints.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1 AS open")
    )
    return node_status.filter("open").count() == 0
