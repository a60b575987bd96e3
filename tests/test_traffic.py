"""Tests for shuffle volume in large-table query plans. All test data is synthetic."""

import datetime
import random
import threading
import time

import numpy as np
import pytest

from tastemesh.operators import deviations, metrics, predictors
from tastemesh.operators.ranking import top_n
from tastemesh.runtime import scratch
from tastemesh.runtime.parallel import parallel_map
from tastemesh.sources.tables import SCHEMAS
from tastemesh.streaming.inbox import FileStreamSource
from tastemesh.streaming.ratings import daily_item_scores
from tests.helpers import (
    RATING_SCHEMA,
    VECTOR_SCHEMA,
    assert_rows_equal,
    flatten_histories,
    rows,
    table,
    session_with_limits,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session whose broadcast limit fits one row per user, but not a ratings table."""
    session = session_with_limits(spark, broadcast_bytes=12_000, task_rows=20_000)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_clustered_ratings(seed, ratings_per_user=12):
    """Generate ratings for four disjoint clusters of 40 users and 50 items with interleaved IDs."""
    rng = random.Random(seed)
    items_by_user = {
        user: rng.sample(range(user % 4, 200, 4), ratings_per_user)
        for user in range(160)
    }
    return {
        u: {i: rng.randint(2, 10) / 2 for i in items}
        for u, items in items_by_user.items()
    }


def collect_with_max_shuffle_size(df):
    """Return the collected rows and the maximum record count and byte size of any one shuffle."""
    collected_rows, max_metrics = rows(df), {"shuffleRecordsWritten": 0, "dataSize": 0}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            max_metrics = {
                name: max(n, node.metrics().apply(name).value())
                for name, n in max_metrics.items()
            }
    return collected_rows, *max_metrics.values()


def test_scoring_against_large_ground_truth_does_not_shuffle_predictions(spark, large):
    def compute_scores(session, colocate_truth):
        train, test = (
            table(
                session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(*args))
            )
            for args in [(1,), (2, 3)]
        )
        predictions = predictors.predict_weighted(
            train, truth=test if colocate_truth else None
        )
        return metrics.score(predictions, test, n=2)

    actual, _, max_shuffle_bytes = collect_with_max_shuffle_size(
        compute_scores(large, colocate_truth=True)
    )
    assert_rows_equal(actual, rows(compute_scores(spark, colocate_truth=False)))
    # At most one 64-byte row per user pair within a cluster.
    assert max_shuffle_bytes <= 160 * 40 * 64


@pytest.mark.parametrize(
    ("bytes_each", "at_once"), [(5_000, 2), (7_000, 1), (50_000, 1)]
)
def test_concurrent_jobs_share_broadcast_limit(large, bytes_each, at_once):
    def get_thread_id(_):
        time.sleep(0.05)
        return threading.get_ident()

    assert (
        len(set(parallel_map(large, get_thread_id, range(10), bytes_each))) == at_once
    )


def test_top_n_for_selected_users_does_not_shuffle_history_per_user_pair(spark, large):
    def recommend(session):
        ratings = table(
            session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(1))
        )
        return top_n(
            predictors.predict_weighted(
                ratings, users=session.range(80).toDF("user_id")
            )
        )

    actual, _, max_shuffle_bytes = collect_with_max_shuffle_size(recommend(large))
    assert_rows_equal(actual, rows(recommend(spark)))
    assert max_shuffle_bytes <= 80 * 40 * 64


def test_top_n_for_all_users_does_not_shuffle_intermediate_rows_or_predictions(
    spark, large
):
    def recommend(session):
        return top_n(
            predictors.predict_weighted(
                table(
                    session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(1))
                )
            )
        )

    actual, _, max_shuffle_bytes = collect_with_max_shuffle_size(recommend(large))
    assert_rows_equal(actual, rows(recommend(spark)))
    assert max_shuffle_bytes <= 160 * 40 * 64


def assert_no_path_is_shuffled(predict, spark, large):
    ratings, baseline_ratings = (
        table(session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(1)))
        for session in (large, spark)
    )
    actual, _, max_shuffle_bytes = collect_with_max_shuffle_size(predict(ratings))
    assert_rows_equal(actual, rows(predict(baseline_ratings)))
    assert max_shuffle_bytes <= 100 * len(actual)


def test_weighted_predictions_do_not_shuffle_intermediate_rows(spark, large):
    assert_no_path_is_shuffled(predictors.predict_weighted, spark, large)


def test_daily_item_scores_deduplicate_events_without_state_store(large, tmp_path):
    source = FileStreamSource(large, f"{tmp_path}/in")
    day = datetime.date(1970, 1, 1)
    for batch_id, event_ids in enumerate([(1, 1, 2), (2, 3), (1, 3, 4)]):
        events = [(event_id, 0, 7, "addtocart", 5, day) for event_id in event_ids]
        table(large, SCHEMAS["shop_events"], events).write.parquet(
            f"{source.folder}/{batch_id}"
        )
        totals = daily_item_scores(source, f"{tmp_path}/out")
    assert rows(totals) == [(day, 5, 4, 8)]
    assert not (tmp_path / "out" / "progress" / "state").exists()


def test_bipolar_predictions_do_not_shuffle_intermediate_rows(spark, large):
    assert_no_path_is_shuffled(predictors.predict_bipolar, spark, large)


def test_target_evidence_is_aggregated_map_side(spark, large):
    def compute_evidence(session):
        train, test = (
            table(
                session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(seed))
            )
            for seed in (1, 2)
        )
        model = scratch.materialize(deviations.similarity_deviations(train))
        banded_model = model.selectExpr("*", "int(sim * 5) AS band")
        return predictors.compute_model_evidence(
            train, banded_model, "sim", targets=test, apart=["band"]
        )

    actual, max_shuffle_records, _ = collect_with_max_shuffle_size(
        compute_evidence(large)
    )
    assert_rows_equal(actual, rows(compute_evidence(spark)))
    # At most twice the number of within-cluster item pairs.
    assert max_shuffle_records <= 2 * 200 * 50


def test_similarity_predictions_do_not_shuffle_intermediate_rows(spark, large):
    ratings, baseline_ratings = (
        table(session, RATING_SCHEMA, flatten_histories(make_clustered_ratings(1)))
        for session in (large, spark)
    )
    actual, _, max_shuffle_bytes = collect_with_max_shuffle_size(
        predictors.predict_similarity(ratings)
    )
    assert_rows_equal(actual, rows(predictors.predict_similarity(baseline_ratings)))
    model_join_keys = deviations.similarity_deviations(baseline_ratings).selectExpr(
        "item_i AS item_id"
    )
    # Less than shuffling just the weight and total (16 bytes) for each ratings-model join row.
    assert (
        max_shuffle_bytes
        < 16 * baseline_ratings.join(model_join_keys, "item_id").count()
    )
