"""Shared training utilities: bounded sampling and an Adam optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.9


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by content hash for reproducibility."""
    if max_rows < 1:
        raise ValueError("A training sample needs room for at least one row.")
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Minimize a loss with Adam and learning rate decay, updating ``parameters`` in place."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * min(1, 2 * (1 - (step - 1) / num_steps))
        for param, grad, mean, mean_sq in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            mean += (1 - _MEAN_DECAY) * (grad - mean)
            mean_sq += (1 - _SQUARE_DECAY) * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
