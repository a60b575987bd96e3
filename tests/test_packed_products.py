"""Tests for Slope One on tables that are too large to broadcast. All ratings are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tastemesh.functions import parcels
from tastemesh.operators import predictors, products
from tastemesh.operators.ranking import top_n
from tastemesh.runtime.scratch import materialize, get_size_upper_bound
from tests.helpers import (
    FIVE_USER_HISTORIES,
    RATING_SCHEMA,
    assert_rows_equal,
    flatten_histories,
    rows,
    table,
    session_with_limits,
)
from tests.test_traffic import collect_with_max_shuffle_size


def session_with_low_broadcast_limit(spark, **limits):
    """Return a session whose broadcast limit fits one row per user but not a ratings table."""
    session = session_with_limits(
        spark, **{"broadcast_bytes": 12_000, "task_rows": 4_000, **limits}
    )
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_unclustered_ratings(users=160, items=400, each=12):
    """Generate ratings with no user clusters, so every block needs nearly every user history."""
    rng = random.Random(1)
    items_by_user = {user: rng.sample(range(items), each) for user in range(users)}
    return flatten_histories(
        {
            u: {i: rng.randint(2, 10) / 2 for i in item_ids}
            for u, item_ids in items_by_user.items()
        }
    )


def test_top_n_for_selected_users_avoids_shuffling_replicated_rating_rows(spark):
    def build_recommendations(session):
        ratings_df = table(session, RATING_SCHEMA, make_unclustered_ratings())
        return top_n(
            predictors.predict_weighted(
                ratings_df, users=session.range(80).toDF("user_id")
            )
        )

    actual, max_shuffle_rows, _ = collect_with_max_shuffle_size(
        build_recommendations(session_with_low_broadcast_limit(spark))
    )
    assert_rows_equal(actual, rows(build_recommendations(spark)))
    assert max_shuffle_rows <= len(make_unclustered_ratings())


@pytest.mark.parametrize("ids", ["bigint", "string", "double"])
def test_null_and_duplicate_handling_matches_broadcast_plan(spark, ids):
    edge_cases = [
        (None, 10, 2.0),
        (1, None, 3.0),
        (2, 60, None),
        (6, 60, None),
        (6, 70, 1.0),
    ]

    def collect_predictions(session):
        input_df = table(
            session,
            RATING_SCHEMA,
            [*flatten_histories(FIVE_USER_HISTORIES), *edge_cases, (5, 10, 5.0)],
        )
        id_casts = [f"{ids}({name}) AS {name}" for name in ("user_id", "item_id")]
        return rows(
            predictors.predict_weighted(input_df.selectExpr(*id_casts, "rating"))
        )

    assert_rows_equal(
        collect_predictions(session_with_limits(spark, broadcast_bytes=500)),
        collect_predictions(spark),
    )


def test_popular_item_links_avoid_shuffling_replicated_rating_rows(spark):
    input_rows = make_unclustered_ratings(items=100)

    def build_item_links(session):
        captured = {}

        def capture_and_materialize(name, build):
            captured[name] = build()
            return materialize(captured[name])

        predictors.build_weighted_hops(
            materialize(table(session, RATING_SCHEMA, input_rows)),
            keep=capture_and_materialize,
        )
        return captured["item_links"]

    actual, max_shuffle_rows, _ = collect_with_max_shuffle_size(
        build_item_links(session_with_low_broadcast_limit(spark, fan_out=13))
    )
    assert_rows_equal(
        actual, rows(build_item_links(session_with_limits(spark, fan_out=13)))
    )
    assert max_shuffle_rows <= len(input_rows)


def test_join_keys_of_large_hops_are_counted_once(spark, monkeypatch):
    materialized_flags = []
    original_join_size = products._join_size

    def join_size_spy(key_sizes):
        if "via" in key_sizes.columns:
            materialized_flags.append(get_size_upper_bound(key_sizes) is not None)
        return original_join_size(key_sizes)

    expected = rows(
        predictors.predict_weighted(
            table(spark, RATING_SCHEMA, make_unclustered_ratings())
        )
    )
    monkeypatch.setattr(products, "_join_size", join_size_spy)
    ratings_df = table(
        session_with_low_broadcast_limit(spark),
        RATING_SCHEMA,
        make_unclustered_ratings(),
    )
    actual, max_shuffle_rows, _ = collect_with_max_shuffle_size(
        predictors.predict_weighted(ratings_df)
    )
    assert_rows_equal(actual, expected)
    assert materialized_flags == [True] and max_shuffle_rows <= len(
        make_unclustered_ratings()
    )


def test_bipolar_predictions_avoid_shuffling_link_or_replicated_rows(spark):
    def build_predictions(session):
        return predictors.predict_bipolar(
            table(session, RATING_SCHEMA, make_unclustered_ratings())
        )

    actual, max_shuffle_rows, _ = collect_with_max_shuffle_size(
        build_predictions(session_with_low_broadcast_limit(spark))
    )
    assert_rows_equal(actual, rows(build_predictions(spark)))
    assert max_shuffle_rows <= len(make_unclustered_ratings())


def get_shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
    return columns


def test_bipolar_predictions_shuffle_only_packet_columns(spark):
    def build_predictions(session):
        return predictors.predict_bipolar(
            table(session, RATING_SCHEMA, make_unclustered_ratings(each=16))
        )

    result_df = build_predictions(
        session_with_low_broadcast_limit(spark, broadcast_bytes=20_000)
    )
    assert get_shuffled_columns(result_df) == set(parcels.Packet._fields)
    assert_rows_equal(rows(result_df), rows(build_predictions(spark)))


def test_packed_join_matches_plain_join_with_skewed_join_and_group_keys(spark):
    session = session_with_low_broadcast_limit(
        spark, broadcast_bytes=500, task_rows=100, tile_rows=20
    )
    left_rows = [(owner, 0) for owner in [None, *range(50)]] + [
        (0, key) for key in [None, *range(40)]
    ]
    right_rows = (
        [(0, n) for n in range(45)]
        + [(key, key % 7) for key in range(30)]
        + [(None, 1)]
    )
    left_df = table(session, "owner bigint, key bigint", left_rows)
    right_df = table(session, "key bigint, amount bigint", right_rows)
    sum_expr = "sum(amount) AS total"
    options = {"terms": lambda match: {"total": match("amount")}}
    result_df = products.join_and_aggregate(
        left_df, right_df, ["key"], ["owner"], ["amount"], [sum_expr], **options
    )
    expected_df = (
        left_df.join(right_df, "key").groupBy("owner", "amount").agg(expr(sum_expr))
    )
    assert_rows_equal(rows(result_df), rows(expected_df))


def test_packed_rating_uses_under_four_bytes():
    rng = np.random.default_rng(1)
    items = rng.integers(2**24, size=200_000)
    ratings = rng.integers(2, 11, size=200_000) / 2
    arrow_table = pa.table({"item_id": items, "rating": ratings})
    (content,) = parcels.pack_rows(0, arrow_table, arrow_table.schema)["content"]
    assert len(content) < 4 * len(arrow_table)
