from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from tastemesh.operators import deviations, predictors, products
from tastemesh.runtime import scratch
from tests import brute_force
from tests.helpers import (
    FIVE_USER_HISTORIES,
    RATING_SCHEMA,
    assert_rows_equal,
    flatten_histories,
    rows,
    make_skewed_histories,
    table,
    session_with_limits,
)

PREDICTION_COLUMNS = ("user_id", "item_id", "prediction")
CLUSTER_SCHEMA = "user_id bigint, cluster_id bigint"

# Hand-computed from FIVE_USER_HISTORIES: item pair (j, i) -> (deviation, support, similarity).
EXPECTED_PAIR_STATS = {
    (10, 20): (5 / 3, 3, -0.734697),
    (10, 30): (3.0, 3, -0.207514),
    (10, 40): (0.0, 2, -0.707107),
    (10, 50): (2.0, 2, 0.263117),
    (20, 30): (-1.0, 3, -0.174078),
    (20, 40): (-1.5, 2, 0.0),
    (20, 50): (2.0, 2, -0.447214),
    (30, 40): (-5 / 3, 3, -0.690066),
    (30, 50): (1.5, 2, -0.843661),
    (40, 50): (3.0, 2, 1.0),
}
UNRATED_PAIRS = [(1, 50), (2, 30), (2, 40), (3, 10), (4, 20), (5, 40), (5, 50)]
EXPECTED_PREDICTIONS = {
    predictors.predict_weighted: [1.375, 2.5, 25 / 6, 4.9, 2.2, 26 / 7, 5 / 6],
    predictors.predict_bipolar: [2.5, 0.0, 3.0, 4.0, 2.5, 5.0, 1.5],
    predictors.predict_similarity: [1.416616, None, 4.0, 3.0, None, None, 3.0],
}


def five_user_ratings(spark):
    return table(spark, RATING_SCHEMA, flatten_histories(FIVE_USER_HISTORIES))


def reference_predictions(histories):
    return [
        (*pair, *result)
        for pair, result in brute_force.weighted_slope_one(histories).items()
    ]


def test_pair_statistics_match_worked_example(spark):
    model = deviations.similarity_deviations(five_user_ratings(spark), threshold=-2)
    expected = [
        (j, i, dev, n, sim) for (j, i), (dev, n, sim) in EXPECTED_PAIR_STATS.items()
    ]
    expected += [(i, j, -dev, n, sim) for j, i, dev, n, sim in expected]
    assert_rows_equal(rows(model), expected, 1e-6)


def test_similarity_must_be_defined_and_strictly_above_threshold(spark):
    constant_ratings_df = table(spark, RATING_SCHEMA, [(1, 60, 3.0), (2, 60, 3.0)])
    model = deviations.similarity_deviations(
        five_user_ratings(spark).union(constant_ratings_df)
    )
    assert sorted(rows(model, "item_j", "item_i")) == [
        (10, 50),
        (40, 50),
        (50, 10),
        (50, 40),
    ]


def test_rating_equal_to_user_mean_is_dislike(spark):
    input_df = table(
        spark, RATING_SCHEMA, [(1, 1, 0.1), (1, 2, 0.2), (1, 3, 0.3), (2, 1, 4.0)]
    )
    likes_df = deviations.rating_polarity(input_df).filter("polarity = 'like'")
    assert rows(likes_df, "user_id", "item_id") == [(1, 3)]


@pytest.mark.parametrize("predict", EXPECTED_PREDICTIONS)
def test_predictions_match_worked_example(either, predict):
    expected = [
        (*pair, p)
        for pair, p in zip(UNRATED_PAIRS, EXPECTED_PREDICTIONS[predict])
        if p is not None
    ]
    assert_rows_equal(
        rows(predict(five_user_ratings(either)), *PREDICTION_COLUMNS), expected, 1e-6
    )


def test_clustered_predictions_use_only_ratings_from_same_cluster(spark):
    ratings_df = five_user_ratings(spark).union(
        table(spark, RATING_SCHEMA, [(6, 10, 1.0), (6, 50, 5.0)])
    )
    clusters_df = table(spark, CLUSTER_SCHEMA, [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0)])
    expected = [
        (*pair, p)
        for pair, p in zip(UNRATED_PAIRS, [1.5, 2.0, 3.5, 14 / 3, 4 / 3, 10 / 3, 0.5])
    ]
    assert_rows_equal(
        rows(
            predictors.predict_clustered(ratings_df, clusters_df), *PREDICTION_COLUMNS
        ),
        expected,
    )


def test_model_and_predictions_match_brute_force_on_skewed_data(either):
    histories = make_skewed_histories(1)
    ratings_df = table(either, RATING_SCHEMA, flatten_histories(histories))
    model = deviations.item_deviations(ratings_df)
    assert_rows_equal(
        rows(model),
        [(*k, *v) for k, v in brute_force.compute_deviations(histories).items()],
    )
    assert_rows_equal(
        rows(predictors.predict_weighted(ratings_df)), reference_predictions(histories)
    )
    assert_rows_equal(
        rows(predictors.predict_from_model(ratings_df, model)),
        reference_predictions(histories),
    )


def test_filtering_by_target_pairs_or_users_preserves_predictions(either):
    histories = make_skewed_histories(2)
    ratings_df = table(either, RATING_SCHEMA, flatten_histories(histories))
    expected = reference_predictions(histories)
    target_pairs = set(product(range(0, 40, 3), range(0, 30, 2)))
    targets_df = table(either, "user_id bigint, item_id bigint", target_pairs)
    result_df = predictors.predict_weighted(ratings_df, targets=targets_df)
    assert_rows_equal(
        rows(result_df), [row for row in expected if row[:2] in target_pairs]
    )
    result_df = predictors.predict_weighted(
        ratings_df, users=targets_df.select("user_id").distinct()
    )
    assert_rows_equal(rows(result_df), [row for row in expected if row[0] % 3 == 0])


def test_predictions_isolate_datasets_and_support_string_ids(tight):
    cohorts = {0: make_skewed_histories(3, 12, 10), 1: make_skewed_histories(4, 12, 10)}
    input_rows = [
        (n, f"u{u}", i, r)
        for n, histories in cohorts.items()
        for u, i, r in flatten_histories(histories)
    ]
    ratings_df = table(
        tight, "cohort int, user_id string, item_id bigint, rating double", input_rows
    )
    expected = [
        (n, f"u{u}", *rest)
        for n, h in cohorts.items()
        for u, *rest in reference_predictions(h)
    ]
    assert_rows_equal(
        rows(predictors.predict_weighted(ratings_df, ["cohort"])), expected
    )


def test_pairs_are_not_materialized_for_hot_users_or_items(spark, monkeypatch):
    size = 2000
    ids_df = spark.range(1, size)
    ratings_df = (
        ids_df.select(lit(0), "id")
        .union(ids_df.select("id", lit(0)))
        .toDF(*PREDICTION_COLUMNS[:2])
    )
    checkpoint_row_counts = []

    def materialize_spy(df):
        checkpoint = scratch.materialize(df)
        checkpoint_row_counts.append(scratch.measure_size(checkpoint).rows)
        return checkpoint

    monkeypatch.setattr(predictors, "materialize", materialize_spy)
    assert (
        predictors.predict_weighted(ratings_df.withColumn("rating", lit(3.0))).count()
        == 0
    )
    assert max(checkpoint_row_counts) <= 2 * size


@pytest.mark.parametrize(("fan_out", "counts"), [(4, 1), (3, 3)])
def test_join_size_is_computed_once_unless_item_exceeds_fan_out(
    spark, monkeypatch, fan_out, counts
):
    join_size_spy = Mock(wraps=products._join_size)
    monkeypatch.setattr(products, "_join_size", join_size_spy)
    ratings_df = five_user_ratings(session_with_limits(spark, fan_out=fan_out))
    hops = predictors.build_weighted_hops(ratings_df)
    assert join_size_spy.call_count == counts
    predictions_df = predictors.predict_from_hops(hops, ratings_df)
    assert_rows_equal(rows(predictions_df), reference_predictions(FIVE_USER_HISTORIES))
