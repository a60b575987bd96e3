"""Tests for the physical plan properties that queries need in order to scale."""

from unittest.mock import Mock

import pytest

from tastemesh.operators.predictors import predict_weighted
from tastemesh.operators.ranking import top_n
from tastemesh.queries import evaluation, inputs, preparation, slope_one
from tastemesh.runtime import scratch
from tests.helpers import RATING_SCHEMA, flatten_histories, make_skewed_histories, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_event_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(preparation.strongest_interactions(spark, data_dir))
    assert "In(event_type" in plan and "IsNotNull(user_id)" in plan
    assert "event_id" not in plan and "load_date" not in plan
    assert "partial_max" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "10, Partial" in plan_of(evaluation.top_n(spark, data_dir))


def test_paths_are_aggregated_and_ranked_without_post_join_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(top_n(predict_weighted(inputs.ratings(spark, data_dir))))
    assert "Exchange" not in plan[: plan.index("BroadcastHashJoin")]


def test_item_pairs_are_aggregated_without_post_join_shuffle(spark, data_dir, plan_of):
    plan = plan_of(slope_one.item_deviations(spark, data_dir))
    assert "Exchange" not in plan[: plan.index("BroadcastHashJoin")]
    assert "Python" not in plan and "Arrow" not in plan


def test_large_table_predictions_avoid_cross_join(tight, plan_of):
    plan = plan_of(
        predict_weighted(
            table(tight, RATING_SCHEMA, flatten_histories(make_skewed_histories(1)))
        )
    )
    assert "SortMergeJoin" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "build, count", [(preparation.time_decay, 0), (preparation.preprocess_ratings, 1)]
)
def test_preparation_avoids_redundant_checkpoints(
    spark, data_dir, monkeypatch, build, count
):
    checkpoint_spy = Mock(wraps=scratch._checkpoint)
    monkeypatch.setattr(scratch, "_checkpoint", checkpoint_spy)
    build(spark, data_dir)
    assert checkpoint_spy.call_count == count
