"""K-means clustering from initial centers supplied as ``cluster_id, center`` rows.

The cost is the sum of Euclidean distances (not squared). Ties go to the lowest ``cluster_id``, and
an empty cluster keeps its center. Spark ML's KMeans can't be used because it does not accept
initial centers and has a different convergence criterion.

Means and costs use exact summation. Once cluster assignments stop changing, the cost is bitwise
identical between iterations, so the convergence tolerance works for costs of any magnitude.
"""

import itertools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from tastemesh.functions.arrow import (
    GroupKey,
    KernelOutput,
    collect_if_small,
    map_chunks,
    map_groups,
    split_groups,
    to_list_array,
    to_matrix,
)
from tastemesh.functions.exact import DIGITS, add_digits, digit_sums
from tastemesh.functions.geometry import find_nearest_centers
from tastemesh.operators.joins import attach_totals
from tastemesh.operators.vectors import compare_blocks, id_type
from tastemesh.runtime import files
from tastemesh.runtime.limits import Limits, estimate_task_count
from tastemesh.runtime.scratch import materialize, measure_size, new_scratch_path

logger = logging.getLogger(__name__)

COST_TOLERANCE = 1e-5

# For task sizing: this many bytes of vector data cost as much to process as one narrow row.
_BYTES_PER_ROW_EQUIVALENT = 32


class KMeansResult(NamedTuple):
    """The result of `kmeans`.

    Attributes:
        centers: ``cluster_id, center, n_members, n_rounds`` after the last iteration.
        costs: ``round_no, cost`` for each iteration, computed before the centers are updated.
    """

    centers: DataFrame
    costs: DataFrame


def assign_nearest(
    vectors: DataFrame,
    centers: DataFrame,
    by: Sequence[str] = (),
    keep_vector: bool = False,
) -> DataFrame:
    """Assign each ``user_id`` to its nearest center, returning ``cluster_id`` and ``distance``."""
    extra_cols = ["vector"] if keep_vector else []

    def assign_chunk(chunk, center_block):
        center_block = center_block.sort_by("cluster_id")
        center_idx, distance = find_nearest_centers(
            to_matrix(chunk["vector"]), to_matrix(center_block["center"])
        )
        passthrough = {name: chunk[name] for name in ("user_id", *extra_cols)}
        yield {
            **passthrough,
            "cluster_id": center_block["cluster_id"].take(center_idx),
            "distance": distance,
        }

    schema = f"user_id {id_type(vectors)}, cluster_id bigint, distance double"
    candidates, is_complete = compare_blocks(
        vectors.select(*by, "user_id", "vector"),
        centers.select(*by, "cluster_id", "center"),
        by,
        assign_chunk,
        f"{schema}, vector array<double>" if keep_vector else schema,
    )
    if is_complete:
        return candidates
    nearest = F.min(struct("distance", "cluster_id", *extra_cols)).alias("best")
    return (
        candidates.groupBy(*by, "user_id")
        .agg(nearest)
        .select("*", "best.*")
        .select(candidates.columns)
    )


def update_centers(
    vectors: DataFrame, centers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run one iteration, updating each ``center`` to the mean of its ``n_members`` vectors.

    ``spread`` is the sum of their distances to the previous center. Other columns of ``centers``
    are preserved.
    """
    assignments = assign_nearest(vectors, centers, by, keep_vector=True)
    means = _sum_arrays_by_group(
        assignments, by, "cluster_id", "concat(array(1, distance), vector)"
    ).selectExpr(
        *by,
        "group AS cluster_id",
        "transform(slice(totals, 3, size(totals)), total -> total / totals[0]) AS mean",
        "bigint(totals[0]) AS n_members",
        "totals[1] AS spread",
    )
    joined = centers.drop("n_members").join(
        means.hint("merge"), [*by, "cluster_id"], "left"
    )
    updated = joined.withColumn("center", coalesce("mean", "center")).drop("mean")
    return updated.fillna(0, ["n_members", "spread"])


def clustering_cost(
    vectors: DataFrame, centers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cost``, the sum of distances from each vector to its nearest center."""
    assignments = assign_nearest(vectors, centers, by)
    return assignments.groupBy(*by).agg(expr("coalesce(sum(distance), 0) AS cost"))


def kmeans(
    vectors: DataFrame,
    centers: DataFrame,
    max_iterations: int = 100,
    by: Sequence[str] = (),
    folder: str | None = None,
    tolerance: float = COST_TOLERANCE,
) -> KMeansResult:
    """Run k-means until the cost, initialized to 0, changes by less than ``tolerance``.

    Each ``by`` group converges independently. Every iteration is checkpointed to ``folder``. If it
    already contains checkpoints, the run resumes from the latest one.
    """
    if max_iterations < 1:
        raise ValueError(f"K-means needs at least one iteration, not {max_iterations}.")
    spark = vectors.sparkSession
    folder = folder or new_scratch_path(spark, "kmeans")
    vectors = materialize(vectors)
    state = centers.selectExpr(
        *by,
        "bigint(cluster_id) AS cluster_id",
        "cast(center AS array<double>) AS center",
        "0L AS n_members",
        "0 AS round_no",
        "0D AS cost",
        "false AS settled",
    )
    reader = spark.read.schema(state.schema).option("recursiveFileLookup", True)
    checkpoints = files.list_child_names(spark, folder)
    if checkpoints:
        state = reader.parquet(f"{folder}/{checkpoints[-1]}").filter("NOT settled")

    loop = _KMeansLoop(
        vectors, list(by), folder, len(checkpoints) + 1, max_iterations, tolerance
    )
    group_states = collect_if_small(state, by)
    if group_states is None:
        loop.run_on_tables(state)
    elif group_states:
        loop.run_on_broadcasts(group_states)

    if files.exists(spark, folder):
        history = reader.parquet(folder)
        costs = history.select(*by, "round_no", "cost").distinct()
    else:
        # With no centers nothing is assigned, so the run ends after one iteration with cost 0.
        history = state
        costs = (
            vectors.groupBy(*by).count().selectExpr(*by, "1 AS round_no", "0D AS cost")
        )
    final_state = history.filter("settled").withColumnRenamed("round_no", "n_rounds")
    return KMeansResult(final_state.drop("cost", "settled"), costs)


@dataclass(frozen=True)
class _KMeansLoop:
    """The `kmeans` iteration loop, with two execution strategies that write the same checkpoints."""

    vectors: DataFrame
    by: list[str]
    folder: str
    first: int
    last: int
    tolerance: float

    def run_on_tables(self, state: DataFrame) -> None:
        """Iterate using `update_centers` when the centers are too large to broadcast."""
        spark = state.sparkSession
        for iteration in itertools.count(self.first):
            updated = materialize(update_centers(self.vectors, state, self.by))
            costs = _sum_arrays_by_group(updated, self.by, "0", "array(spread)")
            costs = costs.selectExpr(*self.by, "totals[0] AS total")
            result = attach_totals(updated, costs, self.by).selectExpr(
                *self.by,
                "cluster_id",
                "center",
                "n_members",
                f"{iteration} AS round_no",
                "total AS cost",
                f"abs(total - cost) < {self.tolerance} OR {iteration >= self.last} AS settled",
            )
            with files.publishing(spark, self._path(iteration)) as staging_path:
                result.write.parquet(staging_path)
            logger.info("k-means iteration %d is stored", iteration)
            state = spark.read.schema(result.schema).parquet(self._path(iteration))
            state = state.filter("NOT settled")
            if state.isEmpty():
                return

    def run_on_broadcasts(self, group_states: dict[GroupKey, pa.Table]) -> None:
        """Iterate using broadcast centers, with one pass over the cached vectors per iteration."""
        spark = self.vectors.sparkSession
        size = measure_size(self.vectors)
        num_partitions = estimate_task_count(
            spark, size.bytes / _BYTES_PER_ROW_EQUIVALENT
        )
        # Partial sums are never larger than the vectors, so small inputs can skip the merge stage.
        merge_on_executors = size.bytes > Limits.of(spark).broadcast_bytes
        cached_vectors = (
            self.vectors.repartition(num_partitions, "user_id")
            .select(*self.by, "vector")
            .persist()
        )
        try:
            for iteration in itertools.count(self.first):
                sums = _member_sums(
                    cached_vectors, group_states, self.by, merge_on_executors
                )
                updated = {
                    key: self._move(group_states[key], sums.get(key), iteration)
                    for key in group_states
                }
                self._store(pa.concat_tables(updated.values()), iteration)
                group_states = {
                    key: t for key, t in updated.items() if not t["settled"][0].as_py()
                }
                if not group_states:
                    return
        finally:
            cached_vectors.unpersist()

    def _move(self, state: pa.Table, sums: dict | None, iteration: int) -> pa.Table:
        state = state.sort_by("cluster_id")
        centers = to_matrix(state["center"])
        totals = np.zeros((len(centers), centers.shape[1] + 2))
        if sums is not None:
            totals[list(sums)] = list(sums.values())
        distance_sums = digit_sums(np.zeros(len(totals)), totals[:, 1:2])
        counts = totals[:, :1]
        cost = add_digits(map(pa.table, distance_sums)).item()
        should_stop = (
            abs(cost - state["cost"][0].as_py()) < self.tolerance
            or iteration >= self.last
        )
        logger.info("k-means iteration %d: cost %.6f", iteration, cost)
        columns = {
            "center": to_list_array(
                np.where(counts > 0, totals[:, 2:] / counts.clip(1), centers)
            ),
            "n_members": counts.ravel().astype(np.int64),
            "round_no": np.full(len(state), iteration, np.int32),
            "cost": np.full(len(state), cost),
            "settled": np.full(len(state), should_stop),
        }
        return pa.table(
            {name: columns.get(name, state[name]) for name in state.column_names}
        )

    def _store(self, table: pa.Table, iteration: int) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        spark = self.vectors.sparkSession
        files.write_bytes(spark, self._path(iteration), buffer.getvalue().to_pybytes())

    def _path(self, iteration: int) -> str:
        return f"{self.folder}/iteration-{iteration:06d}.parquet"


def _member_sums(
    vectors: DataFrame,
    group_states: dict[GroupKey, pa.Table],
    by: list[str],
    merge_on_executors: bool,
) -> dict[GroupKey, dict[int, np.ndarray]]:
    """Return the member count, total distance and coordinate sums by group and sorted center index."""
    centers = {
        key: to_matrix(t.sort_by("cluster_id")["center"])
        for key, t in group_states.items()
    }
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast(centers)

    def compute_partial_sums(key, chunk):
        if key in broadcast_centers.value:
            points = to_matrix(chunk["vector"])
            center_idx, distance = find_nearest_centers(
                points, broadcast_centers.value[key]
            )
            yield from digit_sums(
                center_idx, np.column_stack([np.ones(len(points)), distance, points])
            )

    keys, sums_by_group = [*by, "group"], {}
    sums = map_chunks(vectors, by, compute_partial_sums, f"group bigint, {DIGITS}")
    if merge_on_executors:
        sums = map_groups(sums, keys, _merge_partial_sums, "totals array<double>")
    for (*key, center_idx), rows in split_groups(sums.toArrow(), keys):
        totals = (
            to_matrix(rows["totals"])[0] if merge_on_executors else add_digits([rows])
        )
        sums_by_group.setdefault(tuple(key), {})[center_idx] = totals
    broadcast_centers.destroy()
    return sums_by_group


def _sum_arrays_by_group(
    df: DataFrame, by: Sequence[str], group_expr: str, array_expr: str
) -> DataFrame:
    """Compute exact element-wise ``totals`` per group. Both expressions are SQL strings."""

    def compute_partial_sums(_, chunk):
        return digit_sums(chunk["group"].to_numpy(), to_matrix(chunk["values"]))

    projected_df = df.selectExpr(
        *by, f"{group_expr} AS group", f"{array_expr} AS values"
    )
    partial_sums = map_chunks(
        projected_df, by, compute_partial_sums, f"group bigint, {DIGITS}"
    )
    return map_groups(
        partial_sums, [*by, "group"], _merge_partial_sums, "totals array<double>"
    )


def _merge_partial_sums(_: GroupKey, chunks: Iterator[pa.Table]) -> KernelOutput:
    yield {"totals": to_list_array(add_digits(chunks)[None])}
