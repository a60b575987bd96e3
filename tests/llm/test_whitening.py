import math
from fractions import Fraction

import numpy as np
import pytest

from tastemesh.llm import queries
from tastemesh.llm.tables import read_table
from tastemesh.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    quantize,
    whiten,
)
from tests.helpers import assert_rows_equal, rows, table
from tests.llm.corpus import get_physical_plan, with_conflicting_columns


def embeddings(spark, vectors, element_type="bigint"):
    input_rows = [(index % 5 or None, vector) for index, vector in enumerate(vectors)]
    return table(spark, f"vec_id bigint, embedding array<{element_type}>", input_rows)


def make_correlated_vectors(count, size, scale, mean=0):
    rng = np.random.default_rng(1)
    correlated = rng.normal(size=(count, size)) @ rng.normal(size=(size, size))
    return (correlated * scale + mean).astype(np.int64).tolist()


def reference_whitening(vectors):
    """Return deviations, eigenvalues and whitened vectors computed from exact integer products."""
    x, n = np.array(vectors, object), len(vectors)
    scaled = n * x - x.sum(axis=0)
    covariance = [
        [float(Fraction(entry, n**3)) for entry in row] for row in scaled.T @ scaled
    ]
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(covariance)
    )
    whitened = (scaled / n).astype(float) @ eigenvectors / np.sqrt(eigenvalues)
    return (scaled * scaled).sum(axis=1).tolist(), eigenvalues, whitened


def assert_equal_up_to_sign(actual, expected):
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize(
    "spread, mean",
    [(100, 0), (3, 10**12), (10**10, -(10**11))],
    ids=["plain", "far", "huge"],
)
def test_whitening_matches_exact_reference_across_magnitudes(spark, spread, mean):
    vectors = make_correlated_vectors(60, 6, spread, mean)
    vectors += vectors[:1] * 30
    df = with_conflicting_columns(
        embeddings(spark, vectors), "whitened", "deviation", "size"
    )
    model = fit_whitening(df, 4)
    expected_deviations, eigenvalues, expected = reference_whitening(vectors)
    whitened_df = whiten(df, model)
    actual, actual_deviations = zip(*rows(whitened_df, "whitened", "deviation"))
    assert list(map(int, actual_deviations)) == expected_deviations
    assert_equal_up_to_sign(np.array(actual), expected[:, :4])
    assert model.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )
    assert identity_error(whitened_df) < 1e-10 and "Exchange" not in get_physical_plan(
        whitened_df
    )


def test_fit_is_bitwise_identical_across_partition_counts(spark):
    df = embeddings(spark, make_correlated_vectors(200, 5, 1000))
    baseline, repartitioned = (fit_whitening(df.repartition(count)) for count in (1, 7))
    assert np.array_equal(
        baseline.components, repartitioned.components
    ) and baseline.components.shape == (5, 5)


def test_quantize_drops_invalid_vectors_and_floors_values(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 0.0],
    ]
    df = embeddings(spark, [*invalid_vectors, [0.5, -0.0001], []], "double")
    assert rows(quantize(df, offset=10), "embedding") == [([522, 9],), ([],)]
    with pytest.raises(ValueError):
        quantize(df, scale=0)


def test_uses_most_common_dimension_and_prefers_larger_on_tie(spark):
    df = embeddings(spark, [None, [], [], [], [5], [9], [1, 7], [3, 7], [1, 2, 3]])
    model = fit_whitening(df, 8)
    whitened_df = whiten(df, model)
    assert (model.count, model.sums, model.explained) == (2, (4, 14), [1, 0])
    assert_rows_equal(
        rows(whitened_df, "whitened", "deviation"), [([-1.0, 0.0], 4), ([1.0, 0.0], 4)]
    )
    assert identity_error(whitened_df) == 1


def test_whitens_components_with_equal_variance(spark):
    df = embeddings(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]])
    model = fit_whitening(df)
    assert model.explained == [0.5, 0.5] and identity_error(whiten(df, model)) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 5])
def test_handles_empty_and_zero_variance_input(spark, vectors):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert rows(whitened_df, "whitened", "deviation") == [([0.0, 0.0], 0)] * model.count
    assert model.count == sum(map(bool, vectors)) and not any(model.explained)
    assert identity_error(whitened_df) == bool(model.count)


def test_identity_error_uses_covariance_of_input_vectors(spark):
    points = np.random.default_rng(2).normal(3, 2, size=(50, 3))
    df = table(
        spark, "whitened array<double>", [(p,) for p in points.tolist()]
    ).repartition(4)
    expected = np.abs(np.cov(points.T, bias=True) - np.eye(3)).max()
    assert identity_error(df) == pytest.approx(expected)


def test_query_matches_reference_whitening(spark, data_dir):
    ids, vectors = zip(*sorted(rows(read_table(spark, data_dir, "embeddings"))))
    _, eigenvalues, expected = reference_whitening(
        [[math.floor(1024 * c) for c in v] for v in vectors]
    )
    result_df = queries.whitened_components(spark, data_dir)
    actual = np.array(
        sorted(rows(result_df, "vec_id", "component", "whitened", "explained"))
    )
    assert actual[:, :2].tolist() == [
        [vec_id, n] for vec_id in ids for n in range(1, 9)
    ]
    assert_equal_up_to_sign(actual[:, 2].reshape(-1, 8), expected[:, :8])
    assert actual[:, 3] == pytest.approx(
        np.tile(eigenvalues[:8] / eigenvalues.sum(), len(ids))
    )
    [(error,)] = rows(result_df.select("identity_error").distinct())
    assert error < 1e-10


@pytest.mark.parametrize("count", [40, 0], ids=["fitted", "empty"])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, count):
    vectors = make_correlated_vectors(50, 4, 3, 10**12)
    path = f"{tmp_path}/whitening.json"
    model = fit_whitening(embeddings(spark, vectors[:count]), 3)
    model.save(spark, path)
    loaded_model = Whitening.load(spark, path)
    assert all(
        np.array_equal(value, getattr(loaded_model, name))
        for name, value in vars(model).items()
    )
    unseen_df = embeddings(spark, vectors[40:])
    actual = rows(whiten(unseen_df, loaded_model), "deviation", "whitened")
    assert len(actual) == (10 if count else 0)
    assert_rows_equal(actual, rows(whiten(unseen_df, model), "deviation", "whitened"))
    with pytest.raises(FileExistsError):
        model.save(spark, path)
