"""Validation, lookup, averaging and comparison for ``user_id, vector`` tables."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tastemesh.functions.arrow import (
    KernelOutput,
    collect_if_small,
    map_chunks,
    map_cogroups,
    map_partitions,
    split_runs,
)
from tastemesh.functions.columns import vector_validation_error, vector_norm
from tastemesh.operators.products import (
    TILE_COLUMNS,
    union_sorted_tiles,
    tile_for_kernel,
)
from tastemesh.runtime.scratch import materialize

USER_VECTOR_SIZE = 120

BlockKernel = Callable[[pa.Table, pa.Table], KernelOutput]


class NoVectorsError(ValueError):
    """Raised when there are no valid vectors to build a model from."""


class ComparisonResult(NamedTuple):
    """A kernel's output, and whether each vector was compared with all probes in a single call."""

    rows: DataFrame
    complete: bool


def filter_valid_vectors(
    df: DataFrame, size: int = USER_VECTOR_SIZE, column: str = "vector"
) -> DataFrame:
    """Return the rows whose array has exactly ``size`` finite values, cast to doubles."""
    valid_df = df.filter(vector_validation_error(column, size).isNull())
    return valid_df.withColumn(column, expr(f"cast({column} AS array<double>)"))


def get_rejected_vectors(df: DataFrame, size: int = USER_VECTOR_SIZE) -> DataFrame:
    """Return the rows that `filter_valid_vectors` drops, each with its rejection ``reason``."""
    return df.withColumn("reason", vector_validation_error("vector", size)).filter(
        "reason IS NOT NULL"
    )


def build_embedding_table(df: DataFrame, size: int = USER_VECTOR_SIZE) -> DataFrame:
    """Return the valid vectors with their ``norm``. Raise `NoVectorsError` if there are none."""
    vectors = filter_valid_vectors(df, size)
    if vectors.isEmpty():
        raise NoVectorsError(f"No vector holds exactly {size} finite numbers.")
    return vectors.select("user_id", "vector", vector_norm("vector").alias("norm"))


def lookup_vectors(
    users: DataFrame, vectors: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each distinct user with a ``found`` flag and a ``vector`` (null if not found).

    With ``strict``, a missing vector raises a `KeyError` that includes the user ID.
    """
    user_ids = users.select("user_id").filter("user_id IS NOT NULL").distinct()
    joined = user_ids.join(vectors.select("user_id", "vector"), "user_id", "left")
    if strict:
        joined = materialize(joined)
        missing_stats = (
            joined.filter("vector IS NULL")
            .selectExpr("min(user_id)", "count(*)")
            .first()
        )
        if missing_stats[1]:
            raise KeyError(
                f"User {missing_stats[0]} has no vector ({missing_stats[1]} unknown in all)."
            )
    return joined.selectExpr("user_id", "vector IS NOT NULL AS found", "vector")


def mean_vector(column: str = "vector") -> Column:
    """Return the element-wise mean of an array column, partially aggregated before the shuffle."""
    return vector_to_array(Summarizer.mean(array_to_vector(col(column))))


def compare_blocks(
    vectors: DataFrame,
    probes: DataFrame,
    by: Sequence[str],
    kernel: BlockKernel,
    schema: str,
) -> ComparisonResult:
    """Compare each vector with each probe once by calling ``kernel(vector_block, probe_block)``.

    Probes are broadcast if small enough, which avoids shuffling the vectors. Otherwise both are
    tiled. The kernel reduces each block to its best matches, so the pairs are never materialized.
    """
    probe_groups = collect_if_small(probes, by)
    if probe_groups is None:
        vectors, probes = (
            materialize(df.withColumn("_all", lit(0))) for df in (vectors, probes)
        )
        tiled_result = compare_tiles(vectors, probes, [*by, "_all"], kernel, schema)
        return ComparisonResult(tiled_result.drop("_all"), complete=False)
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probe_groups)

    def compare_with_broadcast(key, vector_block):
        if key in broadcast_probes.value:
            yield from kernel(vector_block, broadcast_probes.value[key])

    return ComparisonResult(
        map_chunks(vectors, by, compare_with_broadcast, schema), complete=True
    )


def compare_tiles(
    vectors: DataFrame,
    probes: DataFrame,
    join_keys: Sequence[str],
    kernel: BlockKernel,
    schema: str,
    side: int = 0,
    build_state: Callable[[Iterator[pa.Table]], object] | None = None,
) -> DataFrame:
    """Compare two large tables like `compare_blocks`, pairing only rows with equal join keys.

    With ``build_state``, tiles are streamed rather than fully loaded into memory. It consumes a
    tile's vectors batch by batch, and the kernel receives its result with one batch of probes at a
    time. Join keys must not be null in this mode.
    """
    tile_keys = [*join_keys, *TILE_COLUMNS]
    columns_by_side = (vectors.columns, probes.columns)

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> KernelOutput:
        runs = (
            run
            for batch in batches
            for run in split_runs(pa.table(batch), [*tile_keys, "_is_right"])
        )
        for key, tile_runs in groupby(runs, lambda run: run[0][:-1]):
            state = None
            for is_probe, side_runs in groupby(tile_runs, lambda run: run[0][-1]):
                blocks = (
                    table.select(columns_by_side[is_probe]) for _, table in side_runs
                )
                if not is_probe:
                    state = build_state(blocks)
                elif state is not None:
                    for result in (
                        result for block in blocks for result in kernel(state, block)
                    ):
                        row_count = len(next(iter(result.values())))
                        yield {
                            name: pa.repeat(value, row_count)
                            for name, value in zip(join_keys, key)
                        } | result

    if build_state is not None:
        output_schema = ", ".join(
            [*map(" ".join, vectors.select(*join_keys).dtypes), schema]
        )
        return map_partitions(
            union_sorted_tiles(vectors, probes, join_keys, side),
            compare_partition,
            output_schema,
        )

    def compare_tile(_, vector_block, probe_block):
        if vector_block.num_rows and probe_block.num_rows:
            yield from kernel(vector_block, probe_block)

    tiles = tile_for_kernel(vectors, probes, join_keys, side)
    return map_cogroups(*tiles, tile_keys, compare_tile, schema).drop(*TILE_COLUMNS)


def id_type(vectors: DataFrame) -> str:
    """Return the SQL type of ``user_id``, for use in a kernel's output schema."""
    return vectors.schema["user_id"].dataType.simpleString()
