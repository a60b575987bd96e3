"""Pairwise distances and cosine similarities between vector blocks, using matrix products."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from tastemesh.functions.columns import SCORE_DECIMALS

# Error bound for a squared distance computed by matrix product, relative to the squared norms.
# Comparisons within this tolerance are recomputed from the coordinate differences.
_DOT_PRODUCT_TOLERANCE = 1e-12
_MAX_MATRIX_CELLS = 2**20


def iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into batches of a few megabytes."""
    batch_size = max(1, _MAX_MATRIX_CELLS // max(num_cols, 1))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and distance, breaking ties by lowest index."""
    unique_indices = np.flatnonzero(
        ~pd.Series([center.tobytes() for center in centers]).duplicated()
    )
    centers = centers[unique_indices]
    nearest_indices = np.empty(len(points), np.int64)
    min_distances = np.empty(len(points))
    for row_slice in iter_row_slices(len(points), len(centers)):
        sq_distances, error_bounds = _squared_distances(points[row_slice], centers)
        is_pruned = sq_distances - error_bounds > np.min(
            sq_distances + error_bounds, axis=1, keepdims=True
        )
        rows, cols = np.nonzero(~is_pruned)
        exact_distances = np.full(sq_distances.shape, np.inf)
        exact_distances[rows, cols] = np.linalg.norm(
            points[row_slice][rows] - centers[cols], axis=1
        )
        nearest_indices[row_slice], min_distances[row_slice] = exact_distances.argmin(
            axis=1
        ), exact_distances.min(axis=1)
    return unique_indices[nearest_indices], min_distances


def within_radii(
    points: np.ndarray, candidates: np.ndarray, radii: Sequence[float]
) -> list[np.ndarray]:
    """Return a boolean mask per radius, marking the candidates at most that far from each point."""
    sq_distances, error_bounds = _squared_distances(points, candidates)
    masks = []
    for radius in radii:
        mask = sq_distances <= radius**2
        rows, cols = np.nonzero(np.abs(sq_distances - radius**2) <= error_bounds)
        mask[rows, cols] = (
            np.linalg.norm(points[rows] - candidates[cols], axis=1) <= radius
        )
        masks.append(mask)
    return masks


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows are unchanged, so their cosine similarity is always 0."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_cosine(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rounded cosine similarities of each query's top ``k`` candidates.

    Both inputs must be normalized with `normalize_rows`. Results are sorted by descending rounded
    similarity, with ties broken by lowest candidate index.
    """
    num_candidates = len(candidates)
    scale = 10**SCORE_DECIMALS
    k = min(k, num_candidates)
    # Encode the negated similarity and the tie-breaking index in a single integer sort key.
    sort_keys = np.rint(queries @ candidates.T * -scale).astype(
        np.int64
    ) * num_candidates + np.arange(num_candidates)
    top_keys = np.sort(np.partition(sort_keys, k - 1, axis=1)[:, :k], axis=1)
    negated_scores, indices = np.divmod(top_keys, num_candidates)
    return indices, -negated_scores / scale


def _squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norm_sums = np.add.outer(
        np.square(points).sum(axis=1), np.square(candidates).sum(axis=1)
    )
    return (
        sq_norm_sums - 2 * (points @ candidates.T),
        sq_norm_sums * _DOT_PRODUCT_TOLERANCE,
    )
