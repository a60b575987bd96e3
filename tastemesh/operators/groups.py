"""Per-group aggregates, row numbering and top-N selection that stay parallel under data skew."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tastemesh.runtime.limits import Limits
from tastemesh.runtime.scratch import materialize, get_size_upper_bound

# A hot key must hold more than 1 / _MAX_HOT_KEYS of all rows, which caps the number of hot keys.
_MAX_HOT_KEYS = 100_000
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

Order = Sequence[Column | str]


class HotKeys(NamedTuple):
    """Keys with too many rows for a single task. The key set is small enough to broadcast.

    Attributes:
        table: One row per hot key, with ``_parts``, the number of buckets to split its rows into.
        on: Key columns.
        slices: Number of tasks needed to process the entire input.
    """

    table: DataFrame
    on: list[str]
    slices: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        regular_df, hot_df = (
            _null_safe_broadcast_join(df, self.table, self.on, how)
            for how in ("anti", "semi")
        )
        return regular_df, hot_df

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``_parts`` column, which is null for regular keys."""
        return _null_safe_broadcast_join(df, self.table, self.on, "left")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Count the rows per key and return the hot keys, or None if there are none."""
    max_group_rows = Limits.of(df.sparkSession).group_rows
    if (size := get_size_upper_bound(df)) and size.rows <= max_group_rows:
        return None
    return hot_keys_from_sizes(
        df.groupBy(*keys).agg(expr("count(*) AS size")), max_group_rows
    )


def hot_keys_from_sizes(sizes: DataFrame, limit: int) -> HotKeys | None:
    """Return the hot keys given each key's ``size``, or None if there are none."""
    max_size, total_size = sizes.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    threshold = max(limit, total_size // _MAX_HOT_KEYS)
    if max_size <= threshold:
        return None
    keys = sizes.drop("size").columns
    hot_keys_df = sizes.filter(f"size > {threshold}").selectExpr(
        *keys, f"int(ceil(size / {threshold})) AS _parts"
    )
    return HotKeys(materialize(hot_keys_df), keys, math.ceil(total_size / threshold))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest ``order_cols`` values, compared left to right."""
    max_per_key = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("best"))
    return max_per_key.select(*keys, "best.*")


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    order: Order = (),
    running_sum: str | None = None,
    running_max: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add window columns without sorting all rows of a hot key in a single task.

    Regular keys use a standard window. Hot keys use partial aggregation for their aggregates, and
    their rows are numbered within range partitions and then adjusted by per-partition offsets.

    Args:
        df: Input DataFrame.
        keys: Grouping columns. If empty, all rows form a single group.
        aggregates: Mapping from output column name to an aggregate over the whole group.
        order: A total ordering within each group. Adds a 1-based ``position`` column.
        running_sum: Column to sum over preceding rows, as ``sum_before`` (0 for the first row).
        running_max: Column whose maximum over preceding rows is added as ``max_before`` (null for
            the first row).
        source: A cheap-to-scan DataFrame for detecting hot keys, with the same keys and at least as
            many rows per key. If omitted, ``df`` is materialized first because it is read twice.
    """
    if not keys:
        single_group_df = df.withColumn("_whole", lit(True))
        windowed = with_window_columns(
            single_group_df, ["_whole"], aggregates, order, running_sum, running_max
        )
        return windowed.drop("_whole")

    if source is None:
        df = source = materialize(df)
    running_aggs = _RunningAggregates(order, running_sum, running_max)
    hot_keys = find_hot_keys(source, keys)
    regular_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)

    window = Window.partitionBy(*keys)
    windowed = {name: agg.over(window) for name, agg in (aggregates or {}).items()}
    regular_df = regular_df.withColumns(
        windowed | (running_aggs.within(window) if order else {})
    )
    if hot_df is None:
        return regular_df

    hot_result = (
        running_aggs.in_slices(hot_df, keys, hot_keys.slices) if order else hot_df
    )
    if aggregates:
        hot_aggregates = hot_df.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        hot_result = _null_safe_broadcast_join(hot_result, hot_aggregates, keys)
    return regular_df.unionByName(hot_result)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    For small ``n``, Spark keeps only ``n`` rows per group in each task before the shuffle.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        top_df = with_window_columns(df, keys, order=order).filter(f"position <= {n}")
        return top_df.withColumn("rank", expr("int(position)")).drop("position")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def _null_safe_broadcast_join(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join hot-key data with null-safe equality, since null is often the hottest key."""
    aliases = {name: f"_hot_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"{left} <=> {right}" for left, right in aliases.items())
    )
    broadcast_df = broadcast(small_df.withColumnsRenamed(aliases))
    return df.join(broadcast_df, join_condition, how).drop(*aliases.values())


class _RunningAggregates(NamedTuple):
    """Order-dependent window columns: row number, running sum and running maximum."""

    order: Order
    summed: str | None
    maximized: str | None

    def within(self, window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(*self.order)
        preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        columns = {"position": row_number().over(ordered_window).cast("long")}
        if self.summed:
            columns["sum_before"] = coalesce(F.sum(self.summed).over(preceding), lit(0))
        if self.maximized:
            columns["max_before"] = F.max(self.maximized).over(preceding)
        return columns

    def in_slices(
        self, df: DataFrame, keys: Sequence[str], num_partitions: int
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
        repartitioned_df = df.repartitionByRange(num_partitions, *keys, *self.order)
        checkpointed_df = materialize(
            repartitioned_df.withColumn("_slice", spark_partition_id())
        )
        partition_keys = [*keys, "_slice"]
        preceding = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = checkpointed_df.groupBy(*partition_keys).agg(
            F.sum(count("*")).over(preceding).alias("_rows"),
            F.sum(F.sum(self.summed or lit(0))).over(preceding).alias("_sum"),
            F.max(F.max(self.maximized or lit(0))).over(preceding).alias("_max"),
        )
        local_cols = self.within(Window.partitionBy(*partition_keys))
        offset_exprs = {
            "position": "position + coalesce(_rows, 0)",
            "sum_before": "sum_before + coalesce(_sum, 0)",
            "max_before": "greatest(max_before, _max)",
        }
        # Safe to broadcast: range partitioning yields fewer offsets than hot keys plus partitions.
        return (
            _null_safe_broadcast_join(
                checkpointed_df.withColumns(local_cols), offsets, partition_keys
            )
            .withColumns({name: expr(offset_exprs[name]) for name in local_cols})
            .drop("_slice", "_rows", "_sum", "_max")
        )
