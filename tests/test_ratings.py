import math
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tastemesh.functions.columns import DAY_MS
from tastemesh.operators import events, ratings
from tastemesh.operators.sampling import sample_cohorts, sample_user_cohorts
from tests.helpers import TIMESTAMPED_RATING_SCHEMA, assert_rows_equal, rows, table

EVENT_SCHEMA = "ts_ms bigint, user_id bigint, event_type string, item_id bigint"
EVENTS = [
    (1000, 1, "view", 10),
    (3000, 1, "addtocart", 10),
    (4000, 1, "view", 10),
    (5000, 1, "transaction", 20),
    (6000, 1, "transaction", 20),
    (7000, 1, "view", 30),
    (8000, 2, "view", 10),
    (8500, 2, "view", 10),
    (9000, 2, "addtocart", 20),
    (9500, 2, "View", 30),
    (None, 2, "view", 40),
    (9600, None, "view", 40),
]


def test_strongest_event_keeps_its_own_latest_timestamp(spark):
    scored_df = events.score_events(table(spark, EVENT_SCHEMA, EVENTS))
    strongest = [(1, 10, 2, 3000), (1, 20, 3, 6000), (1, 30, 1, 7000), (2, 10, 1, 8500)]
    strongest.append((2, 20, 2, 9000))
    assert_rows_equal(rows(events.strongest_interactions(scored_df)), strongest)
    assert_rows_equal(
        rows(events.latest_events(scored_df)), [*strongest, (1, 10, 1, 4000)]
    )


def test_score_events_supports_custom_scores_and_strict_mode(spark):
    input_df = table(spark, EVENT_SCHEMA, EVENTS)
    assert rows(events.score_events(input_df, {"View": 9}), "item_id", "score") == [
        (30, 9)
    ]
    with pytest.raises(SparkRuntimeException, match="Unknown event type: View"):
        events.score_events(input_df, strict=True).collect()


def test_active_users_require_item_count_above_threshold(spark):
    scored_df = events.score_events(table(spark, EVENT_SCHEMA, EVENTS))
    implicit_df = events.strongest_interactions(scored_df)
    assert set(
        rows(ratings.filter_active_users(implicit_df, 2), "user_id", "n_items")
    ) == {(1, 3)}


def test_current_ratings_keeps_latest_valid_rating_and_highest_on_ties(spark):
    input_rows = [
        (1, 10, 5, 1),
        (1, 10, 2, 2),
        (1, 10, 3, 2),
        (1, 10, math.nan, 3),
        (1, 10, 4, None),
    ]
    assert rows(
        ratings.current_ratings(table(spark, TIMESTAMPED_RATING_SCHEMA, input_rows))
    ) == [(1, 10, 3.0, 2)]


def test_constant_ratings_normalize_to_null_by_default(spark):
    input_df = table(
        spark,
        TIMESTAMPED_RATING_SCHEMA,
        [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 5, 0), (2, 1, 4, 0)],
    )
    actual = rows(
        ratings.normalize_ratings(input_df), "user_id", "item_id", "normalized"
    )
    assert_rows_equal(actual, [(1, 1, 0.0), (1, 2, 0.25), (1, 3, 1.0), (2, 1, None)])
    filled_df = ratings.normalize_ratings(input_df, constant=0.5).filter("user_id = 2")
    assert rows(filled_df, "normalized") == [(0.5,)]


def test_temporal_split_trains_on_earliest_80_percent_and_breaks_ties_by_item(either):
    train_sizes = {1: 0, 2: 1, 4: 3, 5: 4, 10: 8, 49: 39}
    input_rows = [(n, item, 3.0, item // 7) for n in train_sizes for item in range(n)]
    result_df = ratings.temporal_split(
        table(either, TIMESTAMPED_RATING_SCHEMA, input_rows[::-1])
    )
    expected = [
        (n, i, i + 1, "train" if i < train_sizes[n] else "test")
        for n, i, _, _ in input_rows
    ]
    assert_rows_equal(
        rows(result_df, "user_id", "item_id", "position", "split"), expected
    )


def test_time_decay_halves_rating_after_one_time_scale_per_dataset(either):
    input_rows = [(0, 1, 1, 4, 0), (0, 2, 1, 4, 1000), (1, 1, 1, 4, 0)]
    result_df = ratings.apply_time_decay(
        table(either, f"cohort int, {TIMESTAMPED_RATING_SCHEMA}", input_rows),
        ["cohort"],
        1000,
    )
    expected = [(0, 1, 2.0), (0, 2, 4.0), (1, 1, 4.0)]
    assert_rows_equal(rows(result_df, "cohort", "user_id", "decayed"), expected)


def test_preprocessing_normalizes_splits_and_decays(spark):
    input_rows = [
        (1, day, rating, day * DAY_MS) for day, rating in enumerate([5, 3, 1, 4, 2])
    ]
    train_df, test_df = ratings.materialize_split(
        ratings.preprocess(table(spark, TIMESTAMPED_RATING_SCHEMA, input_rows))
    )
    expected = [(0, 0.155958), (1, 0.102416), (2, 0.0), (3, 0.375)]
    assert_rows_equal(rows(train_df, "item_id", "rating"), expected, 1e-6)
    assert rows(test_df, "item_id", "rating") == [(4, 0.25)]


def test_decay_reference_time_includes_dropped_constant_ratings(spark):
    input_df = table(
        spark,
        TIMESTAMPED_RATING_SCHEMA,
        [(1, 1, 1, 0), (1, 2, 5, 0), (2, 1, 3, DAY_MS)],
    )
    assert_rows_equal(
        rows(ratings.preprocess(input_df), "item_id", "rating"), [(1, 0.0), (2, 0.5)]
    )
    split_only_df = ratings.preprocess(input_df, decay_scale_ms=None, normalize=False)
    assert_rows_equal(rows(split_only_df.drop("split")), rows(input_df))


def test_split_audit_accounts_for_every_row(spark):
    valid_rows = [(1, item, float(item), item) for item in range(5)]
    edge_cases = [
        (1, 0, 0.0, 0),
        (2, 1, 3.0, 0),
        (2, 2, 3.0, 0),
        (None, 1, 1.0, 0),
        (3, 1, math.inf, 0),
    ]
    assert rows(
        ratings.split_audit(
            table(spark, TIMESTAMPED_RATING_SCHEMA, valid_rows + edge_cases)
        )
    ) == [(10, 2, 1, 2, 4, 1, 0)]
    assert rows(ratings.split_audit(table(spark, TIMESTAMPED_RATING_SCHEMA, []))) == [
        (0,) * 7
    ]


def test_detects_train_test_overlap(spark):
    input_rows = [(1, 1, "train"), (1, 1, "test"), (1, 2, "test")]
    split_df = table(spark, "user_id bigint, item_id bigint, split string", input_rows)
    assert rows(ratings.count_split_rows(split_df)) == [(1, 2, 1)]


def test_cohort_sampling_is_uniform_deterministic_and_independent_of_activity(spark):
    users_df = spark.range(50).withColumnRenamed("id", "user_id")
    sampled_rows = sorted(rows(sample_cohorts(users_df, 10, range(400), seed=1)))
    assert set(Counter(cohort for cohort, _ in sampled_rows).values()) == {10}
    sample_counts = Counter(user for _, user in sampled_rows)
    assert all(abs(sample_counts[user] - 80) < 40 for user in range(50))
    skewed_df = users_df.union(users_df.filter("user_id < 5")).repartition(3)
    assert (
        sorted(rows(sample_cohorts(skewed_df, 10, range(400), seed=1))) == sampled_rows
    )
    assert (
        sorted(rows(sample_cohorts(users_df, 10, range(400), seed=2))) != sampled_rows
    )


def test_cohort_includes_all_rows_when_size_exceeds_user_count(either):
    input_rows = [(1, 10, 3.0, 0), (1, 10, 3.0, 0), (2, 20, 4.0, 0)]
    sampled_df = sample_user_cohorts(
        table(either, TIMESTAMPED_RATING_SCHEMA, input_rows), 5, [0, 1]
    )
    assert_rows_equal(
        rows(sampled_df), [(*row, cohort) for row in input_rows for cohort in (0, 1)]
    )
