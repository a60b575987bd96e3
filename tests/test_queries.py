"""Check each query on the standard tables against SQL, a brute-force reference or invariants."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from types import SimpleNamespace

import duckdb
import numpy as np
import pytest
from tastemesh.queries import (
    graph,
    text,
)
from tastemesh.queries import definitions as sql
from tastemesh.queries.catalog import all_queries
from tastemesh.runtime.scratch import get_shared_folder
from tastemesh.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import arrow_to_rows, assert_rows_equal, rows

TRAIN_EDGES_SQL = """
    WITH train AS (FROM {train} QUALIFY sum(rating) OVER (PARTITION BY user_id) > 0)
    SELECT DISTINCT a.user_id, b.user_id FROM train a JOIN train b USING (item_id)
    WHERE a.user_id != b.user_id
"""


def parametrize_queries(*names):
    """Parametrize a test by query name; the ``result`` fixture provides each query's rows."""
    return pytest.mark.parametrize("query", names)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected queries in a thread pool, as each is a long chain of very short jobs."""

    def run_query(name):
        df = all_queries()[name](spark, data_dir)
        return SimpleNamespace(frame=df, arrow=df.toArrow())

    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    names = dict.fromkeys(
        spec.params["query"] for spec in callspecs if "query" in spec.params
    )
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query):
    return arrow_to_rows(running[query].result().arrow)


@pytest.fixture(scope="module")
def duck(data_dir):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def supplied(duck):
    """Return the valid user vectors as a list of user IDs and a matrix."""
    records = duck.sql(
        f"SELECT user_id, vector FROM {sql.VECTORS} ORDER BY user_id"
    ).fetchall()
    return [user for user, _ in records], np.array([vector for _, vector in records])


@pytest.fixture(scope="module")
def starts(duck):
    records = duck.sql(
        f"SELECT center FROM {sql.CENTERS} ORDER BY cluster_id"
    ).fetchall()
    return np.array([center for (center,) in records])


@pytest.fixture(scope="module")
def canopy_distances(supplied):
    """Return each user's distance to each center fitted by canopy-initialized k-means."""
    _, points = supplied
    centers, _, _ = brute_force.kmeans(
        points, brute_force.canopy_centroids(points, 1.6, 1.3), 5000
    )
    return brute_force.pairwise_distances(points, centers)


@parametrize_queries("sample_user_cohorts", "events_to_cohorts")
def test_cohorts_have_expected_size_and_include_all_rows_per_user(result, duck, query):
    cohort_size, aggregates, source = {
        "sample_user_cohorts": (300, "count(*)", f"({text.LOGGED_RATINGS_SQL})"),
        "events_to_cohorts": (
            500,
            "count(*), sum(rating)",
            sql.active(sql.strongest(sql.EVENTS)),
        ),
    }[query]
    user_totals = set(
        duck.sql(f"SELECT user_id, {aggregates} FROM {source} GROUP BY ALL").fetchall()
    )
    slots = range(1, min(cohort_size, len(user_totals)) + 1)
    sorted_rows = sorted(result, key=lambda row: (row[0], row[2]))
    assert [row[:2] for row in sorted_rows] == [
        (cohort, n) for cohort in range(10) for n in slots
    ]
    assert {row[2:] for row in result} <= user_totals


@parametrize_queries("uniform_walks", "weighted_walks", "proportional_walks")
def test_walk_edge_frequencies_match_transition_probabilities(result, duck, query):
    transition_probs = {}
    for src, neighbors, weights in duck.sql(graph.ADJACENCY_LISTS_SQL).fetchall():
        weights, neighbors = zip(*sorted(zip(weights, neighbors)))
        sampling_weights = (
            np.diff(weights, prepend=0)
            if query == "weighted_walks"
            else np.array(weights)
        )
        if query == "uniform_walks" or not sampling_weights.any():
            sampling_weights = np.ones(len(neighbors))
        transition_probs[src] = dict(
            zip(neighbors, sampling_weights / sampling_weights.sum())
        )
    expected_keys = [
        (src, n + 1)
        for src, edges in transition_probs.items()
        for n in range(len(edges))
    ]
    assert sorted(row[:2] for row in result) == sorted(expected_keys)
    assert all(len(path) == 100 and path[0] == start for start, _, path in result)
    edge_counts = Counter(step for *_, path in result for step in pairwise(path))
    assert all(transition_probs[src].get(dst, 0) > 0 for src, dst in edge_counts)
    for src, edges in transition_probs.items():
        outgoing_count = sum(edge_counts[src, dst] for dst in edges)
        for dst, prob in edges.items():
            assert (
                abs(edge_counts[src, dst] - outgoing_count * prob)
                <= 6 * math.sqrt(outgoing_count * prob) + 6
            )


def assert_closer_than_average(vectors_by_id, pairs, size):
    points = np.array(list(vectors_by_id.values()))
    assert (
        points.shape[1] == size
        and np.isfinite(points).all()
        and points.any(axis=1).all()
    )
    row_index = {key: n for n, key in enumerate(vectors_by_id)}
    similarities = brute_force.cosine_similarities(points)
    mean_pair_similarity = np.mean(
        [similarities[row_index[a], row_index[b]] for a, b in pairs if a != b]
    )
    assert (
        mean_pair_similarity
        >= similarities[np.triu_indices(len(points), 1)].mean() + 0.05
    )


@parametrize_queries("kmeans_from_centers")
def test_kmeans_centers_match_brute_force(result, supplied, starts):
    centers, sizes, costs = brute_force.kmeans(supplied[1], starts, 100)
    assert_rows_equal(
        result, [(n, c, sizes[n], len(costs)) for n, c in enumerate(centers.tolist())]
    )


@parametrize_queries("kmeans_cost_trace")
def test_kmeans_costs_match_brute_force(result, supplied, starts):
    assert_rows_equal(
        result, list(enumerate(brute_force.kmeans(supplied[1], starts, 100)[2], 1))
    )


@parametrize_queries("cluster_users")
def test_cluster_assignments_match_brute_force(result, supplied, canopy_distances):
    labels = canopy_distances.argmin(axis=1).tolist()
    distances = canopy_distances.min(axis=1).round(6)
    assert_rows_equal(result, list(zip(supplied[0], labels, distances)))


def assert_clusters_align_with_edges(edges, assignments):
    sizes = Counter(cluster for cluster in assignments.values() if cluster is not None)
    random_baseline = sum((n / sizes.total()) ** 2 for n in sizes.values())
    assert len(sizes) >= 2
    assert (
        np.mean([assignments[a] == assignments[b] for a, b in edges]) > random_baseline
    )
