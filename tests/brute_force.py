"""Brute-force reference implementations in plain Python, for small inputs."""

from collections import defaultdict
from itertools import permutations
from statistics import fmean

import numpy as np


def compute_deviations(histories):
    """Return Slope One item-pair deviations as ``{(j, i): (dev, support)}``."""
    differences = defaultdict(list)
    for user_ratings in histories.values():
        for j, i in permutations(user_ratings, 2):
            differences[j, i].append(user_ratings[j] - user_ratings[i])
    return {pair: (fmean(values), len(values)) for pair, values in differences.items()}


def weighted_slope_one(histories):
    """Return weighted Slope One predictions as ``{(user, item): (prediction, evidence)}``."""
    deviations_by_item = defaultdict(list)
    for (j, i), (dev, support) in compute_deviations(histories).items():
        deviations_by_item[i].append((j, dev, support))
    totals = defaultdict(float)
    evidence = defaultdict(int)
    for user, user_ratings in histories.items():
        for i, rating in user_ratings.items():
            for j, dev, support in deviations_by_item[i]:
                if j not in user_ratings:
                    totals[user, j] += (rating + dev) * support
                    evidence[user, j] += support
    return {pair: (round(totals[pair] / n, 9), n) for pair, n in evidence.items()}


def clustered_slope_one(ratings, cluster_by_user):
    """Run `weighted_slope_one` on ``(user, item, rating)`` rows within each cluster."""
    clusters = defaultdict(lambda: defaultdict(dict))
    for user, item, rating in ratings:
        if cluster_by_user.get(user) is not None:
            clusters[cluster_by_user[user]][user][item] = rating
    return {
        k: v
        for cluster in clusters.values()
        for k, v in weighted_slope_one(cluster).items()
    }


def top_n_recommendations(predictions, n=10):
    """Return each user's top ``n`` items as ``{user: [(item, prediction), ...]}``, best first."""
    candidates = defaultdict(list)
    for (user, item), (prediction, _) in predictions.items():
        candidates[user].append((item, prediction))
    return {
        u: sorted(items, key=lambda p: (-p[1], p[0]))[:n]
        for u, items in candidates.items()
    }


def quality(predictions, test):
    """Return RMSE, MAE, precision and recall against ``(user, item, rating)`` test rows."""
    errors = np.array(
        [predictions[u, i][0] - r for u, i, r in test if (u, i) in predictions]
    )
    top_n = top_n_recommendations(predictions)
    held_out = {(u, i) for u, i, _ in test}
    users = top_n.keys() & {u for u, _ in held_out}
    recommended = {(u, item) for u in users for item, _ in top_n[u]}
    hits = len(recommended & held_out)
    relevant = sum(u in users for u, _ in held_out)
    return (
        np.sqrt(np.mean(errors**2)),
        np.abs(errors).mean(),
        hits / len(recommended),
        hits / relevant,
    )


def pairwise_distances(points, targets):
    return np.column_stack(
        [np.linalg.norm(points - target, axis=1) for target in targets]
    )


def cosine_similarities(points):
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    unit_vectors = points / np.where(norms > 0, norms, 1)
    return unit_vectors @ unit_vectors.T


def kmeans(points, centers, max_iterations):
    """Return the final centers, the last iteration's cluster sizes and the cost history."""
    centers, costs = np.array(centers, float), [0.0]
    while len(costs) <= max_iterations and (
        len(costs) < 2 or abs(costs[-1] - costs[-2]) >= 1e-5
    ):
        distances = pairwise_distances(points, centers)
        labels = distances.argmin(axis=1)
        costs.append(float(distances.min(axis=1).sum()))
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers, np.bincount(labels, minlength=len(centers)).tolist(), costs[1:]


def build_canopies(points, loose, tight):
    """Return the row indices of each canopy's members, seed first."""
    candidates, canopies = np.arange(len(points)), []
    while len(candidates):
        distances = np.linalg.norm(points[candidates] - points[candidates[0]], axis=1)
        canopies.append(candidates[distances <= loose].tolist())
        candidates = candidates[distances > min(loose, tight)]
    return canopies


def canopy_centroids(points, loose, tight):
    return np.array(
        [
            points[members].mean(axis=0)
            for members in build_canopies(points, loose, tight)
        ]
    )


def walks(intervals, starts, length):
    """Return a walk ``(start, walk_id, path)`` per ``(start, walk_id, rng_state)``, using xorshift."""
    edges, results = defaultdict(list), []
    for src, dst, lo, hi in intervals:
        edges[src].append((range(int(lo * 2**32), int(hi * 2**32)), dst))
    for start, walk_id, rng_state in starts:
        path, rng_state = [start], rng_state % 2**64
        while len(path) < length:
            rng_state ^= (rng_state << 13) % 2**64
            rng_state ^= rng_state >> 7
            rng_state ^= (rng_state << 17) % 2**64
            path += [
                next(
                    dst
                    for interval, dst in edges[path[-1]]
                    if rng_state >> 32 in interval
                )
            ]
        results.append((start, walk_id, path))
    return results
