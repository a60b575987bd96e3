"""Tables that are updated incrementally, batch by batch, without rereading earlier input.

Each step reads its tables as they were before the batch and upserts only the changed rows. Updates
are therefore idempotent: a batch can be replayed, or retried after a partial failure.
"""

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tastemesh.operators.deviations import expand_to_ordered_pairs, compute_pair_deltas
from tastemesh.operators.events import score_events, strongest_interactions
from tastemesh.operators.kmeans import update_centers
from tastemesh.operators.ratings import RATING_COLUMNS, current_ratings
from tastemesh.runtime import files
from tastemesh.runtime.runs import RunFolder, checksum
from tastemesh.runtime.scratch import materialize, stored
from tastemesh.sources.upserts import UpsertedTable

_USER_ITEM_KEYS = ["user_id", "item_id"]
_MAX_REVISIONS_PER_MONTH = 100_000


class ChangedHistoryError(RuntimeError):
    """Raised when previously merged input changes in a way that can't be applied incrementally."""


class RatingStore:
    """The current rating for each user and item.

    ``n_writes`` counts the periods in which a rating was written, ``period`` is the latest of them,
    and ``previous`` is the value that the last write replaced.
    """

    def __init__(
        self, table: UpsertedTable, precedence: Sequence[str], reduce_fn: Callable
    ) -> None:
        self.table = table
        self._precedence = precedence
        self._reduce = reduce_fn

    @classmethod
    def of_events(cls, spark: SparkSession, folder: str) -> "RatingStore":
        """Create an implicit rating store that keeps the highest event score, then the latest."""

        def reduce_events(events: DataFrame) -> DataFrame:
            return strongest_interactions(score_events(events))

        return cls(
            _rating_table(spark, folder, "int"), ["rating", "ts_ms"], reduce_events
        )

    @classmethod
    def of_ratings(cls, spark: SparkSession, folder: str) -> "RatingStore":
        """Create an explicit rating store that keeps the latest rating, then the highest."""
        return cls(
            _rating_table(spark, folder, "double"), ["ts_ms", "rating"], current_ratings
        )

    def merge(
        self, batch_id: int, rows: DataFrame, period: int | None = None
    ) -> DataFrame:
        """Upsert a batch of raw rows, and return the inserted or updated ratings.

        Batches in the same ``period`` count as one write. By default each batch is its own period.
        """
        period = batch_id if period is None else period

        def compute_changes() -> DataFrame:
            incoming = materialize(self._reduce(rows))
            snapshot = self.table.read(
                batch_id,
                matching=stored(incoming.select(_USER_ITEM_KEYS), part_of=incoming),
            )
            existing = snapshot.selectExpr(
                *_USER_ITEM_KEYS, "struct(rating, ts_ms, n_writes, period) AS held"
            )
            should_upsert = (
                f"held IS NULL OR {self._strength()} > {self._strength('held.')}"
            )
            return (
                incoming.join(existing, _USER_ITEM_KEYS, "left")
                .filter(should_upsert)
                .selectExpr(
                    *RATING_COLUMNS,
                    f"coalesce(held.n_writes + int(held.period != {period}), 1) AS n_writes",
                    f"{period} AS period",
                    "held.rating AS previous",
                )
            )

        return self.table.upsert(batch_id, compute_changes)

    def upholds(self, period: int, rows: DataFrame) -> bool:
        """Return whether the raw rows match or supersede every rating last written in ``period``."""
        period_ratings = self.table.read().filter(f"period = {period}")
        existing = period_ratings.selectExpr(
            *_USER_ITEM_KEYS, "struct(rating, ts_ms) AS held"
        )
        is_retracted = (
            f"rating IS NULL OR {self._strength()} < {self._strength('held.')}"
        )
        return (
            existing.join(self._reduce(rows), _USER_ITEM_KEYS, "left")
            .filter(is_retracted)
            .isEmpty()
        )

    def _strength(self, prefix: str = "") -> str:
        return f"({', '.join(prefix + name for name in self._precedence)})"


class SumStore:
    """Running sums per key, updated with the deltas from each batch."""

    def __init__(self, table: UpsertedTable) -> None:
        self.table = table

    def add(self, batch_id: int, compute_deltas: Callable[[], DataFrame]) -> None:
        """Add a batch's deltas to the running sums for their keys."""
        self.table.add(batch_id, compute_deltas)


class DeviationStore(SumStore):
    """A weighted Slope One model, stored as running sums per unordered item pair."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "item_id_a bigint, item_id_b bigint, support bigint, difference double"
        super().__init__(
            UpsertedTable(spark, folder, ["item_id_a", "item_id_b"], schema)
        )

    def apply(self, batch_id: int, rating_store: RatingStore) -> None:
        """Update the item pairs affected by a batch's rating changes."""

        def compute_deltas() -> DataFrame:
            changed_ratings = rating_store.table.changes(batch_id).filter(
                "rating IS DISTINCT FROM previous"
            )
            histories = rating_store.table.read(
                batch_id + 1, changed_ratings.select("user_id").distinct()
            )
            flagged = histories.join(
                changed_ratings.selectExpr(*_USER_ITEM_KEYS, "true AS new"),
                _USER_ITEM_KEYS,
                "left",
            )
            return compute_pair_deltas(
                flagged.selectExpr(
                    *_USER_ITEM_KEYS,
                    "rating",
                    "new IS TRUE AS changed",
                    "if(new, previous, rating) previous",
                )
            )

        self.add(batch_id, compute_deltas)

    def read(self) -> DataFrame:
        """Return the model in the same format as `item_deviations`."""
        return expand_to_ordered_pairs(self.table.read())


class ItemMeanStore(SumStore):
    """The running rater count and rating sum for each item."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "item_id bigint, n_raters bigint, total double"
        super().__init__(UpsertedTable(spark, folder, ["item_id"], schema))

    def apply(self, batch_id: int, changed_ratings: DataFrame) -> None:
        """Update the item means, replacing each changed rating's previous contribution."""
        deltas = changed_ratings.groupBy("item_id").agg(
            expr("count_if(previous IS NULL) AS n_raters"),
            expr("sum(rating - coalesce(previous, 0)) AS total"),
        )
        self.add(batch_id, lambda: deltas)

    def read(self) -> DataFrame:
        """Return the mean ratings in the same format as `item_means`."""
        return self.table.read().selectExpr(
            "item_id", "n_raters", "total / n_raters mean_rating"
        )


class ListStore:
    """Recommendation lists, stored as one row per user so that a list is always fully replaced."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "user_id bigint, items array<struct<rank int, item_id bigint, prediction double>>"
        self.table = UpsertedTable(spark, folder, ["user_id"], schema)

    def replace(
        self, batch_id: int, recommendations: DataFrame, users: DataFrame | None = None
    ) -> None:
        """Upsert changed lists, and clear those of ``users`` (default all) who have no new list."""
        items_expr = (
            "sort_array(collect_list(struct(rank, item_id, prediction))) AS items"
        )
        incoming = recommendations.groupBy("user_id").agg(expr(items_expr))

        def compute_changes() -> DataFrame:
            existing = self.table.read(batch_id, users).withColumnRenamed(
                "items", "held"
            )
            return incoming.join(existing, "user_id", "full").filter(
                "items IS DISTINCT FROM held"
            )

        self.table.upsert(batch_id, compute_changes)

    def read(self) -> DataFrame:
        """Return the recommendations as ``user_id, rank, item_id, prediction``."""
        return self.table.read().selectExpr("user_id", "inline(items)")


class CenterStore:
    """Cluster centers for streaming k-means, where each vector is processed only once."""

    def __init__(self, initial_centers: DataFrame, folder: str) -> None:
        schema = "cluster_id bigint, center array<double>, n_members bigint"
        self.table = UpsertedTable(
            initial_centers.sparkSession, folder, ["cluster_id"], schema
        )
        self._starts = initial_centers.selectExpr(
            "cluster_id", "center", "0L AS n_members"
        )

    def apply(self, batch_id: int, vectors: DataFrame) -> None:
        """Assign a batch of vectors to the current centers, and update each center's running mean."""

        def compute_changes() -> DataFrame:
            centers = self.read(batch_id).selectExpr(
                "*", "center AS held", "n_members AS n_held"
            )
            weighted_mean = (
                "(old, new) -> (old * n_held + new * n_members) / (n_held + n_members)"
            )
            batch_centers = update_centers(vectors, materialize(centers)).filter(
                "n_members > 0"
            )
            return batch_centers.selectExpr(
                "cluster_id",
                f"zip_with(held, center, {weighted_mean}) AS center",
                "n_held + n_members AS n_members",
            )

        self.table.upsert(batch_id, compute_changes)

    def read(self, before: int | None = None) -> DataFrame:
        """Return ``cluster_id, center, n_members``. An empty cluster keeps its initial center."""
        updated_centers = self.table.read(before)
        return updated_centers.unionByName(
            self._starts.join(updated_centers, "cluster_id", "left_anti")
        )


def load_month() -> Column:
    """Return the month of ``load_date`` as a YYYYMM integer, such as 202401."""
    return expr("year(load_date) * 100 + month(load_date)")


def upsert_event_ratings(events: DataFrame, output: str) -> DataFrame:
    """Merge each month's events into ``<output>/ratings``, and return that table.

    Later runs accept all months or only recent ones. Unchanged months are skipped. If the latest
    month has changed, it is merged again as if its rows had arrived in a single batch. A change to
    an earlier month, or one that retracts a stored rating, raises `ChangedHistoryError`.
    """
    run = RunFolder.open(events.sparkSession, output, job="upsert_event_ratings")
    rating_store = RatingStore.of_events(run.spark, run.path("ratings"))
    for batch_id, batch_df, month in _pending_monthly_batches(
        events, run, rating_store
    ):
        rating_store.merge(batch_id, batch_df, month)
    return rating_store.table.read().drop("period", "previous")


def update_item_deviations(rows: DataFrame, output: str) -> DataFrame:
    """Apply each month's ratings to the ``ratings`` and ``model`` tables, and return the model.

    Later runs resume in the same way as `upsert_event_ratings`.
    """
    run = RunFolder.open(rows.sparkSession, output, job="update_item_deviations")
    rating_store = RatingStore.of_ratings(run.spark, run.path("ratings"))
    model = DeviationStore(run.spark, run.path("model"))

    def apply_pending_batches() -> None:
        for batch_id in sorted(
            set(rating_store.table.batches()) - set(model.table.batches())
        ):
            model.apply(batch_id, rating_store)

    apply_pending_batches()
    for batch_id, batch_df, month in _pending_monthly_batches(rows, run, rating_store):
        rating_store.merge(batch_id, batch_df, month)
        apply_pending_batches()
    return model.read()


def _pending_monthly_batches(
    rows: DataFrame, run: RunFolder, rating_store: RatingStore
) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield the ID, rows and month of each unmerged batch, oldest first.

    A batch is one revision of a month, with an ID such as 20240100002. Its row count and checksum
    are recorded in ``months`` before it is merged.
    """
    date_bounds = [F.min("load_date"), F.max("load_date")]
    batch_log = run.child("months")
    monthly_stats = (
        rows.groupBy(load_month()).agg(*date_bounds, count("*"), checksum()).collect()
    )
    if any(month is None for month, *_ in monthly_stats):
        raise ValueError("Every row needs a load_date.")
    logged_ids = sorted(map(int, files.list_child_names(run.spark, batch_log.root)))
    latest_by_month = {
        batch_id // _MAX_REVISIONS_PER_MONTH: batch_id for batch_id in logged_ids
    }
    merged_ids = rating_store.table.batches()
    for month, min_date, max_date, *fingerprint in sorted(monthly_stats):
        batch_df, batch_id = rows.filter(
            col("load_date").between(min_date, max_date)
        ), latest_by_month.get(month)
        fingerprint = json.dumps(fingerprint).encode()
        is_unchanged = (
            batch_id
            and files.read_bytes(run.spark, batch_log.path(str(batch_id)))
            == fingerprint
        )
        if is_unchanged and batch_id in merged_ids:
            continue
        if merged_ids and month < merged_ids[-1] // _MAX_REVISIONS_PER_MONTH:
            raise ChangedHistoryError(
                f"Month {month} has changed since a later one was merged. Rebuild in a new folder."
            )
        if not is_unchanged:
            if batch_id and not rating_store.upholds(month, batch_df):
                raise ChangedHistoryError(
                    f"Month {month} has lost rows that set ratings. Rebuild in a new folder."
                )
            batch_id = batch_id + 1 if batch_id else month * _MAX_REVISIONS_PER_MONTH
            files.write_bytes(run.spark, batch_log.path(str(batch_id)), fingerprint)
        yield batch_id, batch_df, month


def _rating_table(spark: SparkSession, folder: str, rating_type: str) -> UpsertedTable:
    schema = f"""user_id bigint, item_id bigint, rating {rating_type}, ts_ms bigint,
                 n_writes int, period bigint, previous {rating_type}"""
    return UpsertedTable(spark, folder, _USER_ITEM_KEYS, schema)
