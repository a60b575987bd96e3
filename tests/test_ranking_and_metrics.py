import math

from pyspark.sql.functions import lit

from tastemesh.operators import metrics, ranking
from tests import brute_force
from tests.helpers import (
    FIVE_USER_HISTORIES,
    PREDICTION_SCHEMA,
    RATING_SCHEMA,
    assert_rows_equal,
    flatten_histories,
    rows,
    table,
)

GROUND_TRUTH = [(1, 50, 2), (2, 30, 3), (2, 60, 4), (3, 10, 4), (5, 40, 5), (6, 10, 3)]
PREDICTIONS = [
    (*pair, p)
    for pair, (p, _) in brute_force.weighted_slope_one(FIVE_USER_HISTORIES).items()
]


def test_deduplicate_scores_keeps_highest_finite_value(spark):
    input_rows = [
        (1, 1, 2.0),
        (1, 1, 3.0),
        (1, 1, math.inf),
        (1, 2, math.nan),
        (None, 1, 5.0),
    ]
    assert rows(
        ranking.deduplicate_scores(table(spark, PREDICTION_SCHEMA, input_rows))
    ) == [(1, 1, 3.0)]


def test_top_n_breaks_ties_by_lowest_item_id_without_exceeding_limit(spark):
    input_df = table(
        spark,
        PREDICTION_SCHEMA,
        [(1, 30, 4 + 1e-12), (1, 20, 4.0), (1, 10, 4.0), (1, 5, 1.0)],
    )
    assert_rows_equal(
        rows(ranking.top_n(input_df, 2), "rank", "item_id"), [(1, 30), (2, 10)]
    )
    rounded_ranking_df = ranking.top_n(input_df, 2, tie_decimals=9)
    assert_rows_equal(rows(rounded_ranking_df, "rank", "item_id"), [(1, 10), (2, 20)])


def test_concatenated_pages_match_full_prediction_list(either):
    input_df = table(
        either, PREDICTION_SCHEMA, [(1, item, float(item % 5)) for item in range(30)]
    )
    ((length, all_items),) = rows(
        ranking.prediction_lists(input_df), "n_items", "predictions.item_id"
    )
    assert (length, all_items) == (
        30,
        sorted(range(30), key=lambda item: (-(item % 5), item)),
    )
    pages = rows(
        ranking.prediction_lists(input_df, page_size=8), "page", "predictions.item_id"
    )
    assert sorted(pages) == [
        (page, all_items[8 * page : 8 * page + 8]) for page in range(4)
    ]


def test_metrics_match_worked_example(either):
    predictions_df = table(either, PREDICTION_SCHEMA, PREDICTIONS)
    truth_df = table(either, RATING_SCHEMA, GROUND_TRUTH)
    assert_rows_equal(
        rows(metrics.rmse_mae(predictions_df, truth_df)),
        [(4, 0.880864, 0.827679)],
        1e-6,
    )
    metrics_df = metrics.evaluate(predictions_df, truth_df, n=1)
    coverage_df = metrics.catalog_coverage(
        metrics_df, table(either, RATING_SCHEMA, flatten_histories(FIVE_USER_HISTORIES))
    )
    columns = [
        "scored",
        "hits",
        "recommended",
        "relevant",
        *metrics.METRICS,
        "coverage",
    ]
    assert_rows_equal(
        rows(coverage_df, *columns),
        [(4, 3, 4, 5, 0.880864, 0.827679, 0.75, 0.6, 0.8)],
        1e-6,
    )


def test_metrics_are_minus_one_or_null_without_matching_predictions(spark):
    result_df = metrics.evaluate(
        table(spark, PREDICTION_SCHEMA, [(9, 9, 1.0)]),
        table(spark, RATING_SCHEMA, GROUND_TRUTH),
    )
    assert rows(result_df, "scored", *metrics.METRICS) == [(0, -1, -1, None, None)]


def test_average_trials_uses_equal_weights_and_skips_null_metrics(spark):
    predictions_df = table(spark, PREDICTION_SCHEMA, PREDICTIONS).withColumn(
        "trial", lit(0)
    )
    metrics_df = metrics.evaluate(
        predictions_df, table(spark, RATING_SCHEMA, GROUND_TRUTH), ["trial"], n=1
    )
    trials_df = metrics.combine_metrics(
        [table(spark, "trial int", [(0,), (1,)]), metrics_df], ["trial"]
    )
    expected = (2, (0.880864 - 1) / 2, (0.827679 - 1) / 2, 0.75, 0.6)
    assert_rows_equal(rows(metrics.average_trials(trials_df)), [expected], 1e-6)
