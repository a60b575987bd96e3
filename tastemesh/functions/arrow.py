"""Run NumPy kernels over Arrow data inside Spark tasks.

A kernel receives a tuple of grouping key values and rows from that group. It yields mappings of
output column names to values. The key columns are prepended to its output.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.runtime.scratch import fits_broadcast

GroupKey = tuple
KernelOutput = Iterator[Mapping[str, object]]

_CHUNK_BYTES = 16 * 2**20


def to_flat_values(column: pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = to_flat_values(column)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from matrix rows, or from flat values split by ``lengths``."""
    if lengths is None:
        values, lengths = values.ravel(), np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def map_chunks(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[GroupKey, pa.Table], KernelOutput],
    schema: str,
) -> DataFrame:
    """Apply a kernel to size-bounded chunks, each from a single group, without a shuffle."""
    output_schema, build_batch = _prepare_output(df, group_cols, schema)

    def apply_kernel(batches):
        for chunk in _iter_chunks(batches):
            for key, rows in split_groups(chunk, group_cols):
                yield from (build_batch(key, columns) for columns in kernel(key, rows))

    return df.mapInArrow(apply_kernel, output_schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], KernelOutput],
    schema: str,
) -> DataFrame:
    """Apply a kernel once per partition, preserving the order of the input rows."""
    output_schema, build_batch = _prepare_output(df, [], schema)
    return df.mapInArrow(
        lambda batches: (build_batch((), c) for c in kernel(batches)), output_schema
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[GroupKey, Iterator[pa.Table]], KernelOutput],
    schema: str,
) -> DataFrame:
    """Apply a kernel once per group, passing the group's rows as an iterator of chunks."""
    output_schema, build_batch = _prepare_output(df, group_cols, schema)

    def apply_kernel(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key = tuple(value.as_py() for value in key)
        yield from (
            build_batch(key, columns) for columns in kernel(key, _iter_chunks(batches))
        )

    return df.groupBy(*group_cols).applyInArrow(apply_kernel, output_schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[GroupKey, pa.Table, pa.Table], KernelOutput],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply a kernel per key. The caller must bound the group size."""
    output_schema, build_batch = _prepare_output(left_df, group_cols, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(key, left_rows, right_rows):
        key = tuple(value.as_py() for value in key)
        batches = [
            build_batch(key, columns) for columns in kernel(key, left_rows, right_rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    # Re-alias the right columns to avoid ambiguous references when both sides share a source.
    right_df = right_df.toDF(*right_df.columns)
    return (
        left_df.groupBy(*group_cols)
        .cogroup(right_df.groupBy(*group_cols))
        .applyInArrow(apply_kernel, output_schema)
    )


def collect_if_small(
    df: DataFrame, group_cols: Sequence[str]
) -> dict[GroupKey, pa.Table] | None:
    """Collect one Arrow table per group, or return None if ``df`` exceeds the broadcast limit."""
    return dict(split_groups(df.toArrow(), group_cols)) if fits_broadcast(df) else None


def split_groups(
    table: pa.Table, group_cols: Sequence[str]
) -> Iterator[tuple[GroupKey, pa.Table]]:
    """Yield the key and rows of each non-empty group in a table."""
    if group_cols:
        for key, row_indices in (
            table.select(group_cols)
            .to_pandas()
            .groupby(list(group_cols))
            .indices.items()
        ):
            key_values = key if isinstance(key, tuple) else (key,)
            yield tuple(np.asarray(value).item() for value in key_values), table.take(
                row_indices
            )
    elif table.num_rows:
        yield (), table


def split_runs(
    table: pa.Table, group_cols: Sequence[str]
) -> Iterator[tuple[GroupKey, pa.Table]]:
    """Yield the key and a zero-copy slice for each run of consecutive equal keys, in order."""
    is_run_start = np.arange(len(table)) == 0
    for values in (table[name].to_numpy() for name in group_cols):
        is_run_start[1:] |= values[1:] != values[:-1]
    for start, end in pairwise([*np.flatnonzero(is_run_start), len(table)]):
        yield tuple(table[name][start].as_py() for name in group_cols), table[start:end]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _prepare_output(
    df: DataFrame, group_cols: Sequence[str], schema: str
) -> tuple[StructType, Callable]:
    """Return the Spark schema for a kernel's output and a function that builds output batches."""
    output_schema = StructType(
        [df.schema[name] for name in group_cols] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch(key: GroupKey, columns: Mapping[str, object]) -> pa.RecordBatch:
        arrow_fields = list(arrow_schema)
        value_arrays = [
            _to_array(columns[f.name], f.type) for f in arrow_fields[len(key) :]
        ]
        key_scalars = [pa.scalar(value, f.type) for value, f in zip(key, arrow_fields)]
        key_arrays = [pa.repeat(scalar, len(value_arrays[0])) for scalar in key_scalars]
        return pa.RecordBatch.from_arrays(
            key_arrays + value_arrays, schema=arrow_schema
        )

    return output_schema, build_batch


def _to_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
