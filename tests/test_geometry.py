"""Check that the matrix-multiplication optimizations match brute force exactly, including ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.functions import geometry
from tests import brute_force

# Sample from a small grid so that duplicate points and tied distances are common.
POINTS_STRATEGY = st.lists(
    st.tuples(*[st.integers(-3, 3).map(float)] * 3), min_size=1
).map(np.array)
OFFSET_STRATEGY = st.sampled_from([0.0, 0.1, 1e9])
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(POINTS_STRATEGY, POINTS_STRATEGY, OFFSET_STRATEGY)
def test_find_nearest_centers_breaks_ties_by_lowest_index(points, centers, offset):
    points = points + offset
    centers = centers + offset
    indices, distances = geometry.find_nearest_centers(points, centers)
    distance_matrix = brute_force.pairwise_distances(points, centers)
    assert indices.tolist() == distance_matrix.argmin(axis=1).tolist()
    assert distances.tolist() == distance_matrix.min(axis=1).tolist()


@deterministic_settings
@given(POINTS_STRATEGY, POINTS_STRATEGY, OFFSET_STRATEGY, st.integers(0, 5))
def test_within_radii_includes_boundary_points(points, seeds, offset, radius):
    points, seeds = points + offset, seeds + offset
    (within_radius,) = geometry.within_radii(points, seeds, [radius])
    assert (
        within_radius == (brute_force.pairwise_distances(points, seeds) <= radius)
    ).all()


@deterministic_settings
@given(POINTS_STRATEGY, st.integers(1, 8))
def test_top_k_cosine_breaks_ties_by_lowest_index(points, k):
    unit_vectors = geometry.normalize_rows(points)
    similarities = brute_force.cosine_similarities(points).round(9)
    indices, actual = geometry.top_k_cosine(unit_vectors, unit_vectors, k)
    assert (indices == np.argsort(-similarities, axis=1, kind="stable")[:, :k]).all()
    assert (actual == np.take_along_axis(similarities, indices, axis=1)).all()
