"""Materialize intermediate data in the shared checkpoint directory to survive executor loss."""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastemesh.runtime import files
from tastemesh.runtime.limits import Limits, TableSize, row_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Materializes a named table, building it only if needed. `RunFolder.table` is a durable version.
MaterializeFn = Callable[[str, Callable[[], DataFrame]], DataFrame]

_SIZE_METRIC = "size"
_UNKNOWN_SIZE_BYTES = 2**71
_materialized_sizes: weakref.WeakKeyDictionary[DataFrame, TableSize | None] = (
    weakref.WeakKeyDictionary()
)
_temporary_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None or not current.startswith(
            files.qualify_path(spark, configured)
        ):
            sc.setCheckpointDir(configured)
    elif current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(_create_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, recording its size in the same pass.

    An already materialized DataFrame is returned unchanged.
    """
    if frame in _materialized_sizes:
        return frame
    return _with_bounded_estimate(_checkpoint(_observe_size(frame)))


def checkpointed(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build``. This session-scoped `MaterializeFn` ignores ``name``."""
    return materialize(build())


@contextmanager
def short_lived_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the checkpoints and shuffle files of DataFrames this thread materializes in a block.

    Shuffle files are deleted as soon as a checkpoint is written, and checkpoints are deleted on
    exit. Spark would otherwise keep both until the driver runs garbage collection, which is rare
    while the executors do the work. Yields a version of `materialize` whose checkpoints are
    retained after the block exits.
    """
    temp_paths = []

    def materialize_and_retain(frame: DataFrame) -> DataFrame:
        path_count = len(temp_paths)
        materialized_df = materialize(frame)
        del temp_paths[path_count:]
        return materialized_df

    token = _temporary_paths.set(temp_paths)
    try:
        yield materialize_and_retain
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            files.remove_temp_folder(spark, path)


@contextmanager
def pinned(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block, preserving its partitioning and sort order.

    Repeated joins on its partition keys do not reshuffle it. It should derive from materialized
    tables, from which Spark recomputes the cached partitions if an executor is lost.
    """
    frame.persist().count()
    try:
        yield frame
    finally:
        frame.unpersist()


def write_scratch(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, with no automatic cleanup.

    Unlike a checkpoint, the output is always compressed and supports column pruning.
    """
    return _materialize_to_parquet(
        frame, new_scratch_path(frame.sparkSession, label), None
    )


@contextmanager
def temporary_table(
    frame: DataFrame, label: str, partition_by: str
) -> Iterator[DataFrame]:
    """Like `write_scratch`, but partition the output by a column and delete it on exit."""
    path = new_scratch_path(frame.sparkSession, label)
    try:
        yield _materialize_to_parquet(frame, path, partition_by)
    finally:
        files.remove_temp_folder(frame.sparkSession, path)


def stored(frame: DataFrame, part_of: DataFrame | None = None) -> DataFrame:
    """Mark a DataFrame as a cheap scan of stored data so that `materialize` skips it.

    If it is a subset of the rows and columns of ``part_of``, that table's size is its upper bound.
    """
    bound = None if part_of is None else get_size_upper_bound(part_of)
    _materialized_sizes.setdefault(frame, bound and bound._replace(exact=False))
    return frame


def get_size_upper_bound(frame: DataFrame) -> TableSize | None:
    """Return the known upper bound on a DataFrame's size, if any, without running a Spark job."""
    return _materialized_sizes.get(frame)


def measure_size(frame: DataFrame) -> TableSize:
    """Return the exact size, running a job if it is unknown. Cached for materialized DataFrames."""
    size = get_size_upper_bound(frame)
    if not (size and size.exact):
        size = TableSize(*frame.select(_size_aggregates(frame)).first())
        if frame in _materialized_sizes:
            _materialized_sizes[frame] = size
    return size


def measure_partitions(frame: DataFrame, column: str) -> Callable[[int], DataFrame]:
    """Measure each partition of a stored table partitioned by ``column``, in a single job.

    Returns a function that maps a partition value to a scan of that partition, with the partition
    column dropped and the size already recorded.
    """
    size_rows = (
        frame.groupBy(column).agg(*_size_aggregates(frame.drop(column))).collect()
    )
    sizes = {value: TableSize(*size) for value, *size in size_rows}

    def get_partition(value: int) -> DataFrame:
        partition_df = frame.filter(col(column) == value).drop(column)
        _materialized_sizes[partition_df] = sizes.get(value, TableSize(0, 0))
        return partition_df

    return get_partition


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast threshold, measuring it if needed."""
    limit = Limits.of(frame.sparkSession).broadcast_bytes
    bound = get_size_upper_bound(frame)
    return (bound is not None and bound.bytes <= limit) or measure_size(
        frame
    ).bytes <= limit


def _materialize_to_parquet(
    frame: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return stored(frame.sparkSession.read.schema(frame.schema).parquet(path))


def _observe_size(frame: DataFrame) -> DataFrame:
    # Aliasing assigns new attribute IDs, so joining the checkpoint to its source is unambiguous.
    aliased_df = frame.toDF(*frame.columns)
    return aliased_df.observe(_SIZE_METRIC, *_size_aggregates(aliased_df))


def _checkpoint(observed: DataFrame) -> DataFrame:
    get_shared_folder(observed.sparkSession)
    checkpoint = observed.checkpoint()
    # An Observation would wait for a listener event, which a busy cluster may drop.
    size = observed._jdf.queryExecution().observedMetrics().apply(_SIZE_METRIC)
    _materialized_sizes[checkpoint] = TableSize(size.getLong(0), size.getLong(1))
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(
            checkpoint._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        observed._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpoint


def _with_bounded_estimate(checkpoint: DataFrame) -> DataFrame:
    """Return the same rows, resetting the inherited size estimate if it is unrealistically large.

    Spark multiplies the estimates of a join's sides, and a checkpoint inherits the product. In
    iterative self-joins its digit count doubles each time, until planning dominates the runtime.
    """
    spark = checkpoint.sparkSession
    scan = checkpoint._jdf.queryExecution().logical()
    # Python refuses to parse an integer with thousands of digits; reset such estimates too.
    with suppress(ValueError):
        if scan.stats().sizeInBytes() < _UNKNOWN_SIZE_BYTES:
            return checkpoint
    jdf = spark._jsparkSession.internalCreateDataFrame(scan.rdd(), scan.schema(), False)
    reset_df = DataFrame(jdf, spark)
    _materialized_sizes[reset_df] = _materialized_sizes[checkpoint]
    return reset_df


def _size_aggregates(frame: DataFrame) -> list[Column]:
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({row_bytes(frame)}), 0) AS bytes"),
    ]


@functools.cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tastemesh-", ignore_cleanup_errors=True)
