import datetime
import random
import time
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tastemesh.functions.columns import DAY_MS
from tastemesh.plans import incremental
from tastemesh.sources.tables import SCHEMAS
from tastemesh.streaming import clusters, ratings
from tastemesh.streaming.inbox import FileStreamSource
from tests import brute_force
from tests.helpers import CENTER_SCHEMA, assert_rows_equal, rows, table

JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 15) for month in (1, 2, 3))


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(spark, f"{tmp_path}/inbox")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def append_to_source(source, table_name, records):
    batch_df = table(
        source.spark, SCHEMAS[table_name], [(*row, JANUARY) for row in records]
    )
    batch_df.write.mode("append").parquet(source.folder)


def expected_recommendations(histories, n):
    recs_by_user = brute_force.top_n_recommendations(
        brute_force.weighted_slope_one(histories), n
    )
    return [
        (user, rank, *entry)
        for user in recs_by_user
        for rank, entry in enumerate(recs_by_user[user], 1)
    ]


def test_late_rows_for_merged_month_are_upserted_or_rejected(spark, output):
    def upsert(records):
        events = table(spark, SCHEMAS["shop_events"], records)
        merged = incremental.upsert_event_ratings(events, output)
        return sorted(rows(merged, "user_id", "rating", "n_writes"))

    records = [(1, 10, 1, "view", 5, JANUARY), (2, 20, 1, "view", 5, FEBRUARY)]
    assert upsert(records) == upsert(records[1:]) == [(1, 1, 2)]
    records.append((3, 5, 1, "addtocart", 5, FEBRUARY))
    assert upsert(records) == [(1, 2, 2)]
    earlier = FEBRUARY.replace(day=1)
    later = FEBRUARY.replace(day=28)
    records += [(4, 5, 2, "view", 5, earlier), (5, 5, 1, "transaction", 5, later)]
    assert upsert(records) == [(1, 3, 2), (2, 1, 1)]
    with pytest.raises(incremental.ChangedHistoryError, match="202401"):
        upsert([*records, (6, 5, 3, "view", 5, JANUARY)])
    with pytest.raises(incremental.ChangedHistoryError, match="202402"):
        upsert([*records[:-1], (5, 5, 9, "transaction", 5, later)])


def test_upsert_keeps_highest_rating_and_breaks_ties_by_latest_event(
    spark, output, publications
):
    records = [
        (1, 10, 1, "addtocart", 5, JANUARY),
        (2, 20, 1, "view", 5, FEBRUARY),
        (1, 10, 1, "addtocart", 5, FEBRUARY),
        (3, 15, 1, "addtocart", 5, MARCH),
        (4, 30, 2, "view", 5, JANUARY),
        (5, 5, 2, "transaction", 5, MARCH),
    ]
    events = table(spark, SCHEMAS["shop_events"], records)
    store = incremental.RatingStore.of_events(spark, f"{output}/ratings")
    with publications.stopping_before("202403"):
        incremental.upsert_event_ratings(events, output)
    assert_rows_equal(rows(store.table.read(), "user_id", "ts_ms"), [(1, 10), (2, 30)])
    merged = incremental.upsert_event_ratings(events, output)
    assert_rows_equal(rows(merged), [(1, 5, 2, 15, 2), (2, 5, 3, 5, 2)])
    assert store.merge(20240400000, events).isEmpty()


def test_incremental_model_matches_full_rebuild_after_mid_month_failure(
    either, output, publications
):
    rng = random.Random(1)
    records = [
        (
            rng.randint(1, 6),
            rng.randint(1, 8),
            rng.randint(2, 10) / 2,
            rng.randint(1, 3),
            day,
        )
        for day in (JANUARY, FEBRUARY, FEBRUARY.replace(day=20))
        for _ in range(30)
    ]
    records += [(7, 1, 2.0, 9, MARCH), (7, 2, 5.0, 9, MARCH)]
    history = table(either, SCHEMAS["user_ratings"], records)
    with publications.stopping_before("model/batch-20240200000"):
        incremental.update_item_deviations(
            history.filter(history.load_date <= FEBRUARY), output
        )
    latest_ratings = {}
    for user, item, rating, _, _ in sorted(records, key=lambda row: (row[3], row[2])):
        latest_ratings.setdefault(user, {})[item] = rating
    expected = [
        (*pair, *stats)
        for pair, stats in brute_force.compute_deviations(latest_ratings).items()
    ]
    assert_rows_equal(
        rows(incremental.update_item_deviations(history, output)), expected
    )
    assert (
        either.read.parquet(f"{output}/model/batch-20240300000/upserted=true").count()
        == 1
    )


def test_earlier_items_are_included_once_user_becomes_active(inbox, output, tmp_path):
    # Synthetic input with one malformed line.
    (tmp_path / "inbox" / "first.csv").write_text("1,7,addtocart,10\n2,7,view\n")
    assert rows(ratings.clean_event_log(inbox, output, threshold=1)) == []
    (tmp_path / "inbox" / "second.csv").write_text("3,7,view,10\n0,7,view,20\n")
    result_df = ratings.clean_event_log(inbox, output, threshold=1)
    assert_rows_equal(rows(result_df), [(7, 10, 2, 1), (7, 20, 1, 0)])
    assert rows(inbox.spark.read.parquet(f"{output}/rejected_lines"), "line") == [
        ("2,7,view",)
    ]


def test_daily_item_scores_handle_duplicates_late_rows_and_lost_commit(
    inbox, output, tmp_path
):
    append_to_source(
        inbox, "shop_events", [(1, 0, 7, "view", 5), (2, 400 * DAY_MS, 7, "view", 5)]
    )
    ratings.daily_item_scores(inbox, output)
    # Simulate a crash after the totals are written but before Spark commits the checkpoint.
    for commit_file in (tmp_path / "output" / "progress" / "commits").iterdir():
        commit_file.unlink()
    append_to_source(
        inbox, "shop_events", [(1, 0, 7, "view", 5), (3, 5, 8, "transaction", 5)]
    )
    expected = [
        (datetime.date(1970, 1, 1), 5, 2, 4),
        (datetime.date(1971, 2, 5), 5, 1, 1),
    ]
    assert_rows_equal(rows(ratings.daily_item_scores(inbox, output)), expected)


def test_updated_rating_replaces_old_value_in_item_mean_after_restart(
    inbox, output, publications
):
    append_to_source(inbox, "user_ratings", [(1, 5, 1.0, 10), (2, 5, 3.0, 10)])
    assert rows(ratings.item_means(inbox, output)) == [(5, 2, 2.0)]
    append_to_source(inbox, "user_ratings", [(1, 5, 5.0, 20), (2, 5, 0.0, 5)])
    with publications.stopping_before("item_sums"):
        ratings.item_means(inbox, output)
    assert rows(ratings.item_means(inbox, output)) == [(5, 2, 4.0)]


def test_stream_with_trigger_interval_keeps_polling_source(spark, inbox, output):
    centers = table(spark, CENTER_SCHEMA, [(0, [0.0]), (1, [10.0])])
    polling_source = FileStreamSource(spark, inbox.folder, every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            clusters.assign_clusters, polling_source, centers, output, size=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            append_to_source(inbox, "user_vectors", [(1, [1.0]), (2, [8.0])])
            # The first call may return after a poll that started before the files were written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(rows(future.result()), [(1, 0, 1.0), (2, 1, 2.0)])


def test_interrupted_kmeans_batch_is_applied_exactly_once(
    spark, inbox, output, publications
):
    initial_centers = table(
        spark, CENTER_SCHEMA, [(0, [0.0]), (1, [10.0]), (2, [99.0])]
    )
    append_to_source(inbox, "user_vectors", [(1, [4.0]), (2, [4.0]), (3, None)])
    clusters.kmeans(inbox, initial_centers, output, size=1)
    append_to_source(inbox, "user_vectors", [(4, [6.25]), (5, [12.0])])
    with publications.stopping_before("centers"):
        clusters.kmeans(inbox, initial_centers, output, size=1)
    result_df = clusters.kmeans(inbox, initial_centers, output, size=1)
    assert_rows_equal(rows(result_df), [(0, [4.75], 3), (1, [12.0], 1), (2, [99.0], 0)])
