import math

import numpy as np
import pyarrow as pa
import pytest
from tastemesh.operators import kmeans
from tests import brute_force
from tests.helpers import (
    CENTER_SCHEMA,
    VECTOR_SCHEMA,
    assert_rows_equal,
    rows,
    table,
    session_with_limits,
)

# Textbook example: eight 2D points with IDs starting at 1, and three initial centers.
POINTS = list(
    enumerate([[2, 10], [2, 5], [8, 4], [5, 8], [7, 5], [6, 4], [1, 2], [4, 9]], 1)
)
INITIAL_CENTERS = [(0, [2, 10]), (1, [5, 8]), (2, [1, 2])]
EXPECTED_COSTS = list(
    enumerate([17.305148, 13.877054, 11.756216, 9.880780, 9.880780], 1)
)
CONVERGED_CENTERS = [
    (0, [11 / 3, 9.0], 3, 5),
    (1, [7.0, 13 / 3], 3, 5),
    (2, [1.5, 3.5], 2, 5),
]


def to_membership_rows(canopies):
    return [
        (n, users[0], user) for n, users in enumerate(canopies, 1) for user in users
    ]


def test_kmeans_resumes_from_checkpoint_and_converges(either, tmp_path, publications):
    points_df = table(either, VECTOR_SCHEMA, POINTS)
    initial_centers_df = table(either, CENTER_SCHEMA, INITIAL_CENTERS)
    with publications.stopping_before("iteration-000003"):
        kmeans.kmeans(points_df, initial_centers_df, folder=str(tmp_path))
    centers_df, costs_df = kmeans.kmeans(
        points_df, initial_centers_df, folder=str(tmp_path)
    )
    assert len(publications.paths) == len(EXPECTED_COSTS)
    assert_rows_equal(rows(centers_df), CONVERGED_CENTERS)
    assert_rows_equal(rows(costs_df), EXPECTED_COSTS, 1e-6)
    assert_rows_equal(
        rows(
            kmeans.kmeans(points_df, initial_centers_df, folder=str(tmp_path)).centers
        ),
        CONVERGED_CENTERS,
    )


def test_kmeans_stops_at_max_iterations(spark):
    result = kmeans.kmeans(
        table(spark, VECTOR_SCHEMA, POINTS),
        table(spark, CENTER_SCHEMA, INITIAL_CENTERS),
        1,
    )
    assert_rows_equal(
        rows(result.centers),
        [(0, [2, 10], 1, 1), (1, [6, 6], 5, 1), (2, [1.5, 3.5], 2, 1)],
    )


def test_update_centers_breaks_ties_by_lowest_id_and_keeps_empty_clusters(either):
    points_df = table(either, VECTOR_SCHEMA, [(1, [0, 0]), (2, [2, 0])])
    centers_df = table(either, CENTER_SCHEMA, [(9, [1, 0]), (4, [1, 0]), (7, [-1, 0])])
    updated_df = kmeans.update_centers(points_df, centers_df).drop("spread")
    assert_rows_equal(
        rows(updated_df), [(4, [1, 0], 2), (7, [-1, 0], 0), (9, [1, 0], 0)]
    )


def test_nearest_centers_are_exact_far_from_the_origin(either):
    rng = np.random.default_rng(1)
    points = 1e9 + rng.normal(size=(50, 4))
    centers = 1e9 + rng.normal(size=(40, 4))
    assignments_df = kmeans.assign_nearest(
        table(either, VECTOR_SCHEMA, enumerate(points.tolist())),
        table(either, CENTER_SCHEMA, enumerate(centers.tolist())),
    )
    distances = brute_force.pairwise_distances(points, centers)
    assert_rows_equal(
        rows(assignments_df),
        [(n, int(row.argmin()), row.min()) for n, row in enumerate(distances)],
    )


def test_empty_centers_produce_no_assignments(spark):
    points_df = table(spark, VECTOR_SCHEMA, POINTS)
    empty_centers_df = table(spark, CENTER_SCHEMA, [])
    assert rows(kmeans.assign_nearest(points_df, empty_centers_df)) == []
    assert rows(kmeans.clustering_cost(points_df, empty_centers_df)) == [(0.0,)]
    centers_df, costs_df = kmeans.kmeans(points_df, empty_centers_df)
    assert (rows(centers_df), rows(costs_df)) == ([], [(1, 0.0)])


def test_groups_converge_independently_with_distributed_aggregation(spark):
    session = session_with_limits(spark, broadcast_bytes=2000)
    datasets = [np.random.default_rng(seed).normal(size=(40, 2)) for seed in (1, 2)]
    input_rows = [
        (n, *row)
        for n, points in enumerate(datasets)
        for row in enumerate(points.tolist())
    ]
    result = kmeans.kmeans(
        table(session, f"cohort int, {VECTOR_SCHEMA}", input_rows),
        table(
            session,
            f"cohort int, {CENTER_SCHEMA}",
            [row for row in input_rows if row[1] < 3],
        ),
        by=["cohort"],
    )
    cost_histories = [
        brute_force.kmeans(points, points[:3], 100)[2] for points in datasets
    ]
    assert len(cost_histories[0]) != len(cost_histories[1])
    expected = [
        (n, *step)
        for n, history in enumerate(cost_histories)
        for step in enumerate(history, 1)
    ]
    assert_rows_equal(rows(result.costs), expected)


def test_large_cost_converges_at_same_tolerance_in_both_plans(spark, tight):
    # Two outliers dominate the cost, so the final updates to the other clusters barely change it.
    points = [(n, [x / 1000, y / 1000]) for n, (x, y) in POINTS]
    points += [(9, [1e11, 1e10]), (10, [1e11, -1e10])]
    initial_centers = [
        *((n, [x / 1000, y / 1000]) for n, (x, y) in INITIAL_CENTERS),
        (3, [1e11, 0.0]),
    ]

    def compute_costs(session):
        result = kmeans.kmeans(
            table(session, VECTOR_SCHEMA, points),
            table(session, CENTER_SCHEMA, initial_centers),
        )
        return [cost for _, cost in sorted(rows(result.costs))]

    costs = compute_costs(spark)
    assert costs == compute_costs(tight) and len(costs) == len(EXPECTED_COSTS)
    assert costs[-1] == costs[-2] > 1e10
