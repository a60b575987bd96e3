from tastemesh.operators.ratings import TrainTestSplit
from tastemesh.plans import diagnostics, tuning
from tests.helpers import (
    FIVE_USER_HISTORIES,
    RATING_SCHEMA,
    assert_rows_equal,
    flatten_histories,
    rows,
    table,
)


def test_activity_sweep_reports_zero_when_threshold_excludes_all_users(spark):
    input_df = table(
        spark,
        "user_id bigint, item_id bigint",
        [(1, 1), (1, 2), (1, 2), (1, 3), (2, 9)],
    )
    result_df = tuning.activity_threshold_sweep(input_df, [0, 1, 3])
    assert_rows_equal(
        rows(result_df), [(0, 2, 4, 4, 6), (1, 1, 3, 3, 6), (3, 0, 0, 0, 0)]
    )


def test_higher_similarity_threshold_uses_fewer_pairs(spark):
    split = TrainTestSplit(
        table(spark, RATING_SCHEMA, flatten_histories(FIVE_USER_HISTORIES)),
        table(spark, RATING_SCHEMA, [(1, 50, 2.0)]),
    )
    result_df = tuning.similarity_threshold_sweep(split, [0, 50, 100])
    expected = [
        (0, 4, 1, 0.583384, 0.583384),
        (50, 2, 1, 1.0, 1.0),
        (100, 0, 0, -1.0, -1.0),
    ]
    assert_rows_equal(rows(result_df), expected, 1e-6)


def test_unscored_pairs_audit_reports_first_matching_reason(spark):
    train = {1: {10: 1}, 2: {10: 1, 20: 1}, 3: {30: 1}, 4: {40: 1}}
    test = {1: {20: 1, 30: 1, 40: 1, 50: 1}, 9: {20: 1, 50: 1}}
    split = TrainTestSplit(
        table(spark, RATING_SCHEMA, flatten_histories(train)),
        table(spark, RATING_SCHEMA, flatten_histories(test)),
    )
    clusters_df = table(
        spark, "user_id bigint, cluster_id bigint", [(1, 0), (2, 0), (3, 0), (4, 1)]
    )
    single_row_outcomes = ["scored", "no_evidence", "item_outside_cluster", "new_item"]
    expected = [
        ("no_cluster", 2, 1),
        *((outcome, 1, 1) for outcome in single_row_outcomes),
    ]
    assert_rows_equal(
        rows(diagnostics.unscored_pairs_audit(split, clusters_df)), expected
    )
