"""Inference and training for pairwise conditional random fields using belief propagation.

A batch of pages or texts forms one field of disconnected components, so each step takes only a few
vectorized operations. Arrays have states on the first axis and nodes or edges on the last.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tastemesh.llm.batches import run_start_mask
from tastemesh.llm.learning import minimize_with_adam

# A categorical feature: its value at each node, and its cardinality.
Feature = tuple[np.ndarray, int]


class Potentials(NamedTuple):
    """Log potentials: ``unary[state, feature]`` and ``pair[kind, left state, right state]``."""

    unary: np.ndarray
    pair: np.ndarray


class Edges(NamedTuple):
    """Edges of one kind whose messages are sent at the same time."""

    kind: int
    left: np.ndarray
    right: np.ndarray


class RandomField(NamedTuple):
    """Node features, and edges grouped into stages in message-passing order.

    A sweep sends right-to-left messages in reverse stage order, then left-to-right messages in
    forward order. On a tree with one stage per level, a single sweep is exact. Each node's features
    are weighted by its ``evidence``.
    """

    features: list[Feature]
    stages: list[Edges]
    sweeps: int = 1
    evidence: np.ndarray | float = 1.0


def crossed(*features: Feature) -> Feature:
    """Return the feature cross, with one value per combination of input values."""
    values, size = 0, 1
    for codes, cardinality in features:
        values = values * cardinality + codes.astype(np.intp)
        size = size * cardinality
    return values, size


def group_edges_by_stage(
    kind: int, left: np.ndarray, right: np.ndarray, stage: np.ndarray
) -> list[Edges]:
    """Group edges of one kind by ``stage``, in ascending order."""
    order = np.argsort(stage, kind="stable")
    bounds = [*np.flatnonzero(run_start_mask(stage[order])), len(order)]
    return [
        Edges(kind, left[order[a:b]], right[order[a:b]]) for a, b in pairwise(bounds)
    ]


def compute_marginals(field: RandomField, potentials: Potentials) -> np.ndarray:
    """Return the marginal probability of each state at each node."""
    return _softmax(_pass_messages(field, potentials)[0])


def fit(
    field: RandomField,
    labels: np.ndarray,
    steps: int,
    decay: float,
    states: int,
    kinds: int = 1,
    impartial: Sequence[int] = (),
) -> Potentials:
    """Fit the potentials by maximum likelihood, with L2 regularization of strength ``decay``.

    The gradient is each feature's expected count minus its observed count. If the field has cycles,
    loopy belief propagation approximates the expectations. Edge kinds listed in ``impartial`` use a
    Potts model, which learns a single penalty for any two states that differ.
    """
    n_features = sum(size for _, size in field.features)
    potentials = Potentials(
        np.zeros((states, n_features), np.float32),
        np.zeros((kinds, states, states), np.float32),
    )
    one_hot = (labels == np.arange(states)[:, None]).astype(np.float32)
    observed = np.zeros_like(potentials.pair)
    for kind, left, right in field.stages:
        observed[kind] += one_hot[:, left] @ one_hot[:, right].T

    def compute_gradients() -> Sequence[np.ndarray]:
        beliefs, to_left, to_right = _pass_messages(field, potentials)
        unary_grad = [
            np.concatenate(
                [np.bincount(values, error, size) for values, size in field.features]
            )
            for error in (_softmax(beliefs) - one_hot).astype(float) * field.evidence
        ]
        pair_grad = -observed
        factors = np.exp(potentials.pair)
        for (kind, left, right), msg_to_left, msg_to_right in zip(
            field.stages, to_left, to_right
        ):
            left_probs = _softmax(beliefs.take(left, axis=1) - msg_to_left)
            right_probs = _softmax(beliefs.take(right, axis=1) - msg_to_right)
            left_probs /= (left_probs * (factors[kind] @ right_probs)).sum(axis=0)
            pair_grad[kind] += factors[kind] * (left_probs @ right_probs.T)
        for kind in impartial:
            pair_grad[kind] = (1 - np.eye(states)) * (
                pair_grad[kind].sum() - pair_grad[kind].trace()
            )
        return (
            np.array(unary_grad) + decay * potentials.unary,
            pair_grad + decay * potentials.pair,
        )

    minimize_with_adam(potentials, compute_gradients, steps, rate=0.25)
    return potentials


def _pass_messages(
    field: RandomField, potentials: Potentials
) -> tuple[np.ndarray, list, list]:
    """Run sum-product, returning log beliefs and each stage's left and right log messages."""
    beliefs, offset = 0, 0
    for values, size in field.features:
        beliefs += potentials.unary[:, offset : offset + size].take(values, axis=1)
        offset += size
    beliefs *= field.evidence
    factors = np.exp(potentials.pair)

    def send_message(
        source, target, factor, reverse_message, previous_message
    ) -> np.ndarray:
        message = np.log(
            factor @ _softmax(beliefs.take(source, axis=1) - reverse_message)
        )
        for belief, delta in zip(beliefs, message - previous_message):
            np.add.at(belief, target, delta)
        return message

    indexed_stages = list(enumerate(field.stages))
    to_left = [0] * len(indexed_stages)
    to_right = [0] * len(indexed_stages)
    for _ in range(field.sweeps):
        for i, (kind, left, right) in reversed(indexed_stages):
            to_left[i] = send_message(
                right, left, factors[kind], to_right[i], to_left[i]
            )
        for i, (kind, left, right) in indexed_stages:
            to_right[i] = send_message(
                left, right, factors[kind].T, to_left[i], to_right[i]
            )
    return beliefs, to_left, to_right


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
