"""Sparse matrix products, implemented as many-to-many joins followed by aggregation.

Slope One and the user graph are such products. The joined rows (matches) far outnumber both the
inputs and the result, so these plans count rows per key first, size tasks by their join output,
and aggregate matches in the task that produces them. Inputs are scanned more than once and should
be materialized.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx, pmod, xxhash64

from tastemesh.functions.arrow import KernelOutput
from tastemesh.functions.parcels import (
    PackedTable,
    get_arrow_schema,
    cogroup_packed,
    pack_rows,
    pack_table,
)
from tastemesh.functions.sparse import TermsFunction, lookup_rows_by_block, sum_block
from tastemesh.operators.groups import HotKeys, hot_keys_from_sizes, with_window_columns
from tastemesh.operators.joins import (
    lookup_join,
    replicate_for_salts,
    add_salt,
    union_all,
)
from tastemesh.runtime.limits import Limits, row_bytes, estimate_task_count
from tastemesh.runtime.scratch import (
    fits_broadcast,
    materialize,
    measure_size,
    get_size_upper_bound,
    stored,
)

TILE_COLUMNS = ["_left_part", "_right_part"]

# Tile size grows as needed so that at most this many keys are tiled, which bounds the tile grid.
_MAX_TILED_KEYS = 1_000_000

# Relative to a joined row, shuffling a vector is expensive and a dense product cell is cheap.
_KERNEL_ROW_COST = 50
_KERNEL_PAIRS_PER_ROW = 50
_KERNEL_TILE_FACTOR = 8

# Assumed matches per replicated row, used to size the stage that replicates right rows to blocks.
_MATCHES_PER_COPY = 8
# A block holds aggregates rather than matches, and larger blocks replicate fewer right rows.
_MATCHES_PER_SUM = 2
# A packed block holds only its inputs, as arrays, and emits its aggregates incrementally.
_MATCHES_PER_PACKED_ROW = 6
_INPUTS_PER_PACKED_ROW = 2
# With fewer matches per input row, recounting keys to co-locate them costs more than it saves.
_MIN_MATCHES_TO_ALIGN = 4
# With more blocks, a batch has too few rows per block to make packing worthwhile.
_MAX_PACKED_BLOCKS = 10_000
# Arrow compares these types exactly as Spark does.
_PACKED_KEY_TYPES = ("boolean", "int", "bigint", "string")

_JOIN_TOTALS = [
    "sum(_left + _right)",
    "max(greatest(_left, _right))",
    "sum(_bytes)",
    "sum(double(_left) * _right)",
]


class JoinSize(NamedTuple):
    """Statistics used to choose a join's strategy and task count."""

    input_rows: int = 0
    largest_side: int = 0
    right_bytes: int = 0
    matches: float = 0


class Lookup(NamedTuple):
    """A materialized lookup table that includes the left keys and has at most one row per match."""

    rows: DataFrame
    on: list[str]
    how: str = "inner"


def measure_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> JoinSize:
    """Compute a join's size from per-key row counts, without running the join."""
    return _join_size(_key_sizes(left, right, on))


def measure_joins(
    left: DataFrame, right: DataFrame, on: Sequence[str], each: str
) -> Mapping[object, JoinSize]:
    """Compute the join size for every value of the join column ``each``, in a single job."""
    totals = _key_sizes(left, right, on).groupBy(each).agg(*map(expr, _JOIN_TOTALS))
    return defaultdict(
        JoinSize, {value: JoinSize(*size) for value, *size in totals.collect()}
    )


def join_and_aggregate(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    sums: Sequence[str],
    where: str = "true",
    unwanted: DataFrame | None = None,
    size: JoinSize | None = None,
    lookup: Lookup | None = None,
    terms: TermsFunction | None = None,
) -> DataFrame:
    """Join two tables and aggregate the matches by ``left_keys`` and ``right_keys``.

    The left side is partitioned by ``left_keys``. The right side is broadcast if it fits;
    otherwise each row is replicated once per task that needs it. Hot left keys, whose matches
    exceed the per-task limit, use a tiled join instead, and their partial aggregates are shuffled.

    Args:
        left: The left side of the join.
        right: The right side. Apart from ``on``, it must share no column names with ``left``.
        on: The join keys.
        left_keys: The grouping columns from ``left``.
        right_keys: The remaining grouping columns.
        sums: Aliased SQL aggregate expressions.
        where: A SQL predicate applied to the matches before aggregation.
        unwanted: Groups that the caller will discard. Those belonging to hot keys are dropped
            before their partial aggregates are shuffled, if they are small enough to broadcast.
        size: The join size, if already computed by `measure_join` or `measure_joins`.
        lookup: A table joined to the matches before aggregation, in the task that produces them.
        terms: An Arrow function that computes each match's contribution to ``sums``. Enables a
            packed shuffle when a broadcast isn't possible, unless ``where`` or ``lookup`` is set.
    """

    def aggregate(matches: DataFrame, *block_cols: str) -> DataFrame:
        groups = matches.filter(where).groupBy(*block_cols, *left_keys, *right_keys)
        return groups.agg(*map(expr, sums)).drop(*block_cols)

    def apply_lookup(matches: DataFrame) -> DataFrame:
        return matches if lookup is None else lookup_join(matches, *lookup)

    join = _MeasuredJoin.of(left, right, on, size)
    if join.can_broadcast and (lookup is None or fits_broadcast(lookup.rows)):
        return aggregate(apply_lookup(join.broadcast(left, left_keys)))

    def add_key_hash(rows: DataFrame) -> DataFrame:
        # Hash collisions are harmless: the colliding keys just share a task.
        return rows.withColumn("_owner", xxhash64(*left_keys))

    supports_arrow = terms is not None and where == "true" and lookup is None
    can_pack = supports_arrow and _can_pack(left, right, [*on, *left_keys, *right_keys])
    if can_pack and join.packed_blocks <= _MAX_PACKED_BLOCKS:
        hot_keys = join.heavy_owners(add_key_hash(left))
        non_skewed = (
            hot_keys.split(add_key_hash(left))[0] if hot_keys else add_key_hash(left)
        )
        schema = aggregate(left.join(right, list(on))).schema.toNullable().toDDL()
        keys = {
            "on": list(on),
            "left_keys": list(left_keys),
            "right_keys": list(right_keys),
        }
        aggregated = join.packed(
            non_skewed, left_keys, partial(sum_block, terms=terms, **keys), schema
        )
    else:
        loads = materialize(
            join.loads(add_key_hash(left), lookup and add_key_hash(lookup.rows))
        )
        hot_keys = hot_keys_from_sizes(
            loads.select("_owner", "size"), join.limits.task_rows
        )
        blocks = _Blocks.cut(hot_keys.split(loads)[0] if hot_keys else loads)
        left_blocks = blocks.label(add_key_hash(left))
        right_blocks = blocks.gather(join.copies_for(left_blocks)).hint("merge")
        matches = blocks.gather(left_blocks).join(right_blocks, ["_block", *on])
        if lookup is not None:
            lookup_blocks = blocks.gather(blocks.label(add_key_hash(lookup.rows))).hint(
                "shuffle_hash"
            )
            matches = matches.join(lookup_blocks, ["_block", *lookup.on], lookup.how)
        aggregated = aggregate(matches, "_block")
    if hot_keys is None:
        return aggregated

    def select_hot_rows(rows: DataFrame) -> DataFrame:
        return hot_keys.split(add_key_hash(rows))[1].drop("_owner")

    hot_matches = join.tiled(select_hot_rows(left))
    if unwanted is not None:
        unwanted = materialize(select_hot_rows(unwanted))
        if fits_broadcast(unwanted):
            hot_matches = hot_matches.join(
                F.broadcast(unwanted), unwanted.columns, "left_anti"
            )
    return aggregated.union(aggregate(apply_lookup(hot_matches)))


def sum_co_occurrences(
    rows: DataFrame,
    within: str,
    member: str,
    sums: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each pair of ``member`` values over the ``within`` groups that contain both.

    This computes one triangle of the product of a sparse matrix with its transpose. Columns other
    than the join keys get the suffixes ``_a`` and ``_b``, with member a less than member b.
    """
    on = [*by, within]
    member_a = f"{member}_a"
    member_b = f"{member}_b"
    value_cols = [name for name in rows.columns if name not in on]
    sides = (
        rows.withColumnsRenamed({name: f"{name}_{side}" for name in value_cols})
        for side in "ab"
    )
    return join_and_aggregate(
        *sides, on, [*by, member_a], [member_b], sums, where=f"{member_a} < {member_b}"
    )


def expanding_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Join without aggregating. ``partition_cols`` should distribute ``left`` evenly."""
    join = _MeasuredJoin.of(left, right, on)
    return (
        join.broadcast(left, partition_cols) if join.can_broadcast else join.tiled(left)
    )


def kernel_tile_rows(limits: Limits) -> int:
    """Return the default number of rows on each side of a dense product tile."""
    return limits.tile_rows * _KERNEL_TILE_FACTOR


def tile_for_kernel(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Partition two tables by ``on`` and `TILE_COLUMNS`, for a dense product on each tile.

    A tile has about `kernel_tile_rows` rows from each table, or ``side`` rows if that is larger.
    """
    join = _MeasuredJoin.of(left, right, on)
    return join.tiles(left, max(side, kernel_tile_rows(join.limits)), join.kernel_tasks)


def union_sorted_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int = 0
) -> DataFrame:
    """Union the `tile_for_kernel` tiles, sorting each partition by tile and ``_is_right``."""
    join = _MeasuredJoin.of(left, right, on)
    tile_keys = [*on, *TILE_COLUMNS]
    sides = join.cut(left, max(side, kernel_tile_rows(join.limits)))
    unioned = union_all(
        df.withColumn("_is_right", lit(i)) for i, df in enumerate(sides)
    )
    return unioned.repartition(join.kernel_tasks, *tile_keys).sortWithinPartitions(
        *tile_keys, "_is_right"
    )


def _key_sizes(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return (
        left.selectExpr(*on, "1L AS _left", "0L AS _right", "0L AS _bytes")
        .union(right.selectExpr(*on, "0L", "1L", row_bytes(right)))
        .groupBy(*on)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("_left", "_right", "_bytes"))
        )
    )


def _join_size(key_sizes: DataFrame) -> JoinSize:
    return JoinSize(
        *(total or 0 for total in key_sizes.selectExpr(*_JOIN_TOTALS).first())
    )


def _can_pack(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether Arrow can join and sum these columns as Spark would, without casting."""
    columns = {*left.dtypes, *right.dtypes}
    return len(columns) == len(dict(columns)) and all(
        dtype in _PACKED_KEY_TYPES or (dtype == "double" and name not in keys)
        for name, dtype in columns
    )


class _Blocks(NamedTuple):
    """A mapping from left key hash (``_owner``) to ``_block``. Each block runs as one task."""

    table: DataFrame
    tasks: int

    @classmethod
    def cut(cls, loads: DataFrame, num_tasks: int | None = None) -> "_Blocks":
        """Sort keys to co-locate those that share right rows, then split into balanced blocks."""
        total_load = loads.selectExpr("coalesce(sum(size), 1)").first()[0]
        # A join doesn't reuse a single-partition layout and would shuffle the data again.
        num_tasks = num_tasks or max(
            2, estimate_task_count(loads.sparkSession, total_load / _MATCHES_PER_SUM)
        )
        cumulative = with_window_columns(
            loads, [], order=["likeness", "_owner"], running_sum="size"
        )
        block_expr = f"int(sum_before div {total_load // num_tasks + 1}) AS _block"
        return cls(materialize(cumulative.selectExpr("_owner", block_expr)), num_tasks)

    def label(self, rows: DataFrame) -> DataFrame:
        """Replace ``_owner`` with ``_block``, dropping rows whose key has no block."""
        return lookup_join(rows, self.table, ["_owner"]).drop("_owner")

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by block so that later joins and aggregations by block need no shuffle."""
        return rows.repartitionById(self.tasks, "_block")


@dataclass(frozen=True)
class _MeasuredJoin:
    """A join with its per-key row counts. Methods take the measured left side or a subset of it."""

    right: DataFrame
    on: list[str]
    limits: Limits
    key_sizes: DataFrame
    input_rows: int
    largest_side: int
    right_bytes: int
    matches: float

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        size: JoinSize | None = None,
    ) -> "_MeasuredJoin":
        key_sizes = _key_sizes(left, right, on)
        if size is None and get_size_upper_bound(right) and not fits_broadcast(right):
            key_sizes = materialize(key_sizes)
        size = size or _join_size(key_sizes)
        return cls(right, list(on), Limits.of(left.sparkSession), key_sizes, *size)

    @cached_property
    def sizes(self) -> DataFrame:
        """The per-key counts, materialized on first use unless the right side can be broadcast."""
        return self.key_sizes if self.can_broadcast else materialize(self.key_sizes)

    @property
    def can_broadcast(self) -> bool:
        return self.right_bytes <= self.limits.broadcast_bytes

    @property
    def tasks(self) -> int:
        return estimate_task_count(
            self.right.sparkSession, self.input_rows + self.matches
        )

    @property
    def kernel_tasks(self) -> int:
        cost = self.input_rows * _KERNEL_ROW_COST + self.matches / _KERNEL_PAIRS_PER_ROW
        return estimate_task_count(self.right.sparkSession, cost)

    @property
    def packed_blocks(self) -> int:
        cost = max(
            self.input_rows / _INPUTS_PER_PACKED_ROW,
            self.matches / _MATCHES_PER_PACKED_ROW,
        )
        return estimate_task_count(self.right.sparkSession, cost)

    def heavy_owners(self, left: DataFrame) -> HotKeys | None:
        """Find the hot ``_owner`` keys whose matches exceed the per-task limit, if any.

        The largest join key's row count bounds the matches per row, so exact match counts are
        only needed for ``_owner`` keys with many rows.
        """
        bounds = left.groupBy("_owner").agg(
            expr(f"double(count(*)) * {self.largest_side} most")
        )
        candidates = materialize(
            bounds.filter(f"most > {self.limits.task_rows}").drop("most")
        )
        if not measure_size(candidates).rows:
            return None
        loads = self.loads(lookup_join(left, candidates, ["_owner"], "left_semi"), None)
        return hot_keys_from_sizes(
            materialize(loads.select("_owner", "size")), self.limits.task_rows
        )

    def packed(
        self,
        left: DataFrame,
        left_keys: Sequence[str],
        kernel: Callable[[pa.Table, pa.Table], KernelOutput],
        schema: str,
    ) -> DataFrame:
        """Apply a kernel to each block's left rows and their matching right rows.

        Each block requests its join keys from the partitions that hold their tiles. Each partition
        responds with one packed batch per block, which avoids a row-by-row shuffle.
        """
        tile_keys = [*self.on, *TILE_COLUMNS]
        right_schema = get_arrow_schema(self.right)
        num_blocks = self.packed_blocks
        tiled_rows = self.input_rows + 2 * self.matches / self.limits.tile_rows
        num_partitions = estimate_task_count(
            left.sparkSession, tiled_rows / _INPUTS_PER_PACKED_ROW
        )
        if (
            get_size_upper_bound(self.key_sizes)
            or self.matches > _MIN_MATCHES_TO_ALIGN * self.input_rows
        ):
            loads = materialize(self.loads(left, None, self.small_key_rows()))
            left_blocks = _Blocks.cut(loads, num_blocks).label(left)
        else:
            left_blocks = left.withColumn("_block", pmod("_owner", num_blocks)).drop(
                "_owner"
            )
        request_tiles, right_tiles = (
            df.dropna(subset=self.on).withColumn(
                "_home", pmod(xxhash64(*tile_keys), num_partitions)
            )
            for df in self.cut(
                left_blocks.select(*self.on, "_block"), self.limits.tile_rows
            )
        )

        def serve_requests(requests: pa.Table, rows: pa.Table) -> KernelOutput:
            for block, matched_rows in lookup_rows_by_block(
                requests, rows, tile_keys, "_block"
            ):
                yield pack_rows(block, matched_rows, right_schema)

        packed_requests = pack_table(
            request_tiles, "_home", self.on, may_drop_repeats=True
        )
        right_blocks = PackedTable(
            cogroup_packed(
                packed_requests,
                pack_table(right_tiles, "_home", self.on),
                num_partitions,
                serve_requests,
            ),
            right_schema,
        )
        return cogroup_packed(
            pack_table(left_blocks, "_block", left_keys),
            right_blocks,
            num_blocks,
            kernel,
            schema,
        )

    def small_key_rows(self) -> int:
        """Estimate the lowest right row count above which keys are few enough to broadcast."""
        counts = stored(self.sizes.select(*self.on, "_right"), part_of=self.sizes)
        if fits_broadcast(counts):
            return 0
        fraction = self.limits.broadcast_bytes / measure_size(counts).bytes
        return max(1, counts.agg(percentile_approx("_right", 1 - fraction)).first()[0])

    def loads(
        self, left: DataFrame, extra_rows: DataFrame | None, small: int = 0
    ) -> DataFrame:
        """Compute ``size`` (matches plus ``extra_rows``) and ``likeness`` for each ``_owner``.

        ``likeness`` is a signature of two MinHashes of the join keys, weighted by right row count.
        The probability that two ``_owner`` keys agree on a given MinHash equals the Jaccard
        similarity of their matching right rows.

        Join keys with at most ``small`` right rows aren't looked up. They are assumed to have
        ``small`` rows and don't affect the signature.
        """
        counts = self.sizes.select(*self.on, "_right")
        how = "inner"
        if small:
            counts = counts.filter(f"_right > {small}")
            how = "left"
        counts = stored(counts, part_of=self.sizes)
        with_counts = lookup_join(left.select("_owner", *self.on), counts, self.on, how)
        key_hash = f"xxhash64({', '.join(self.on)})"
        samples = (
            f"-ln((hash({key_hash}, {seed}) + 0.5D) / pow(2, 32) + 0.5D)"
            for seed in (0, 1)
        )
        weighted_hashes = (
            f"try_divide({sample}, _right) AS ticket_{i}"
            for i, sample in enumerate(samples)
        )
        rows = with_counts.selectExpr(
            "_owner", f"greatest(_right, {small}, 1) AS size", *weighted_hashes
        )
        if extra_rows is not None:
            rows = rows.union(extra_rows.selectExpr("_owner", "1L", "NULL", "NULL"))
        signature = expr("struct(min(ticket_0), min(ticket_1)) AS likeness")
        return rows.groupBy("_owner").agg(expr("sum(size) AS size"), signature)

    def broadcast(self, left: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return left.repartition(self.tasks, *partition_cols).join(
            F.broadcast(self.right), self.on
        )

    def copies_for(self, left: DataFrame) -> DataFrame:
        """Replicate each right row once per ``_block`` in which it has at least one match."""
        cost = self.input_rows + self.matches / _MATCHES_PER_COPY
        block_keys = left.select("_block", *self.on).distinct()
        return self.tiled(block_keys, estimate_task_count(left.sparkSession, cost))

    def tiled(self, left: DataFrame, num_tasks: int | None = None) -> DataFrame:
        left, right = self.tiles(left, self.limits.tile_rows, num_tasks or self.tasks)
        return left.join(right.hint("merge"), [*self.on, *TILE_COLUMNS]).drop(
            *TILE_COLUMNS
        )

    def tiles(
        self, left: DataFrame, side: int, num_tasks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split both sides into tiles with `cut` and repartition them by tile."""
        tile_keys = [*self.on, *TILE_COLUMNS]
        return tuple(
            df.repartition(num_tasks, *tile_keys) for df in self.cut(left, side)
        )

    def cut(self, left: DataFrame, side: int) -> tuple[DataFrame, DataFrame]:
        """Salt each join key into tiles of about ``side`` rows per side.

        Each pair of left and right rows with the same key appears in exactly one tile.
        """
        right = self.right
        on = self.on
        side = max(side, self.input_rows // _MAX_TILED_KEYS)
        if self.largest_side <= side:
            # Always 0. A literal would be constant-folded out of the join keys, adding a shuffle.
            single_tile = dict.fromkeys(TILE_COLUMNS, expr(f"pmod(hash({on[0]}), 1)"))
            left = left.withColumns(single_tile)
            right = right.withColumns(single_tile)
        else:
            grid = self.sizes.filter(f"greatest(_left, _right) > {side}").selectExpr(
                *on,
                f"int(greatest(ceil(_left / {side}), 1)) AS _left_parts",
                f"int(greatest(ceil(_right / {side}), 1)) AS _right_parts",
            )
            grid = F.broadcast(materialize(grid))
            left = add_salt(left.join(grid, on, "left"), "_left_parts", "_left_part")
            right = add_salt(
                right.join(grid, on, "left"), "_right_parts", "_right_part"
            )
            left = replicate_for_salts(left, "_right_parts", "_right_part")
            right = replicate_for_salts(right, "_left_parts", "_left_part")
        return left, right
