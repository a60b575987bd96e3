"""PCA whitening for embeddings, using a covariance matrix computed with exact arithmetic.

Vectors are quantized to integers. The only second moments aggregated are sums of squares, for each
centered dimension and for each pairwise sum of dimensions. By the polarization identity,
``cov(i, j) = (var(i + j) - var(i) - var(j)) / 2``. In floating point this would suffer catastrophic
cancellation, but the sums are exact, which also makes the fit deterministic across partitionings
and retries.

Only aggregates whose size depends on the number of dimensions are shuffled or collected.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, expr, floor, forall, transform

from tastemesh.functions.arrow import map_chunks, to_list_array, to_matrix
from tastemesh.functions.geometry import iter_row_slices
from tastemesh.llm.batches import map_rows
from tastemesh.runtime import files

SCALE = 1024
# With entries up to this magnitude, the sum of squares over 10**12 vectors fits in 38 digits.
MAX_ENTRY = 2**40

_EXACT_INTEGER_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    Attributes:
        count: Number of training vectors.
        sums: Exact per-dimension sums of the training vectors.
        variances: Variance of each component, in descending order. Rounding noise is set to 0.
        components: Unit eigenvectors as columns, each with its largest-magnitude entry positive.
        trace: Total variance across all dimensions.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or 0 if all vectors are identical."""
        return (self.variances / (self.trace or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file at full precision.

        New vectors map to the same space as long as they use the same quantization settings.
        """
        files.write_bytes(
            spark, path, json.dumps(vars(self), default=np.ndarray.tolist).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`."""
        saved = json.loads(files.read_bytes(spark, path))
        sums = tuple(saved["sums"])
        variances = np.array(saved["variances"], float)
        components = np.array(saved["components"], float).reshape(
            len(sums), len(variances)
        )
        return cls(saved["count"], sums, variances, components, saved["trace"])


def quantize(
    vectors: DataFrame, column: str = "embedding", scale: float = SCALE, offset: int = 0
) -> DataFrame:
    """Quantize each vector entry x to the integer ``floor(scale * x) + offset``.

    A row is dropped if its vector is null or has an entry that is null, non-finite or beyond
    `MAX_ENTRY` after scaling. Duplicate rows and other columns are preserved, and empty input
    produces an empty result.
    """
    if not (scale > 0 and abs(offset) < MAX_ENTRY):
        raise ValueError(f"The scale {scale} or the offset {offset} is out of range.")
    entries = col(column).cast("array<double>")
    is_valid = forall(entries, lambda x: F.abs(x * scale) < MAX_ENTRY - abs(offset))
    quantized = transform(entries, lambda x: floor(x * scale) + offset)
    return vectors.filter(is_valid).withColumn(column, quantized)


def fit_whitening(
    vectors: DataFrame, max_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top principal components of vectors produced by `quantize`.

    Only vectors of the most common length are used, with ties going to the longer length.
    Duplicates are counted, while null and empty vectors are ignored. If no vectors remain, the
    model has zero dimensions. Uses the population covariance (divisor n). Components with equal
    variance are returned in an arbitrary but deterministic order.

    Args:
        vectors: Input DataFrame. It is scanned twice.
        max_components: Maximum number of components to keep. Defaults to one per dimension.
        column: Name of the vector column.
    """
    if max_components is not None and max_components < 1:
        raise ValueError(f"At least one component is needed, not {max_components}.")
    count, sums = _count_and_sum_vectors(vectors, column)
    if not count:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _compute_covariance(
        _filter_by_size(vectors, column, len(sums)).select(column), count, sums
    )
    eigvals, eigvecs = (result[..., ::-1] for result in np.linalg.eigh(covariance))
    eigvals = np.where(
        eigvals > eigvals[0] * len(sums) * np.finfo(float).eps, eigvals, 0
    )
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(sums))]
    )
    return Whitening(
        count,
        sums,
        eigvals[:max_components],
        eigvecs[:, :max_components],
        covariance.trace(),
    )


def whiten(
    vectors: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` and ``deviation`` columns for each quantized vector.

    Each whitened coordinate is the centered vector's projection onto a component divided by that
    component's standard deviation, or 0 if it has no variance. ``deviation`` is the squared
    distance from the mean times the squared count, as an exact integer, or null if it overflows
    38 digits. Rows whose vector is null or does not match the model's dimension are dropped.
    Duplicate rows are preserved, existing output columns are overwritten, and no shuffle is needed.
    """
    count, (int_mean, remainders) = model.count, _integer_mean_and_remainder(
        model.count, model.sums
    )
    stddevs = np.sqrt(np.where(model.variances > 0, model.variances, np.inf))
    projection = vectors.sparkSession.sparkContext.broadcast(model.components / stddevs)

    def whiten_batches(batches: Iterator[pa.Array]):
        for batch in batches:
            for row_slice in iter_row_slices(len(batch), len(int_mean)):
                centered = to_matrix(pa.chunked_array([batch[row_slice]])) - int_mean
                squares, products = (
                    _exact_product_sums(centered.T, b)
                    for b in (centered.T, remainders[:, None])
                )
                constant = _exact_product_sums(remainders[:, None], remainders[:, None])
                deviations = count**2 * squares - 2 * count * products + constant
                yield {
                    "whitened": to_list_array(
                        (centered - remainders / count) @ projection.value
                    ),
                    "deviation": [
                        Decimal(value) if value < 10**38 else None
                        for value in deviations
                    ],
                }

    schema = f"whitened array<double>, deviation {_EXACT_INTEGER_TYPE}"
    return map_rows(
        _filter_by_size(vectors, column, len(int_mean)),
        col(column),
        whiten_batches,
        schema,
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    The result is 0 for empty input and 1 if a component has zero variance. Each chunk is centered
    on its own mean to compute its scatter matrix, and the between-chunk scatter is added afterwards.
    """

    def compute_moments(_, chunk: pa.Table):
        points = to_matrix(chunk["whitened"])
        mean = points.mean(axis=0)
        i, j = np.triu_indices(len(mean))
        within_scatter = (points - mean).T @ (points - mean)
        yield {
            "i": i,
            "j": j,
            "n": np.full(len(i), len(points)),
            "mean_i": mean[i],
            "mean_j": mean[j],
            "within": within_scatter[i, j],
        }

    schema = "i int, j int, n bigint, mean_i double, mean_j double, within double"
    between_scatter = (
        "sum(n * mean_i * mean_j) - sum(n * mean_i) * sum(n * mean_j) / sum(n)"
    )
    abs_error = expr(
        f"abs((sum(within) + {between_scatter}) / sum(n) - int(i = j)) AS miss"
    )
    grouped_moments = map_chunks(
        whitened.select("whitened"), [], compute_moments, schema
    ).groupBy("i", "j")
    return (
        grouped_moments.agg(abs_error).selectExpr("coalesce(max(miss), 0D)").first()[0]
    )


def _filter_by_size(vectors: DataFrame, column: str, size: int) -> DataFrame:
    return vectors.filter(array_size(column) == (size or None))


def _exact_sum_as_string(column: str) -> Column:
    """Sum a column exactly and cast to string to avoid precision loss on conversion to Python."""
    return F.sum(column).cast("string").alias(column)


def _count_and_sum_vectors(
    vectors: DataFrame, column: str
) -> tuple[int, tuple[int, ...]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""

    def compute_partial_sums(key, chunk: pa.Table):
        entries = to_matrix(chunk["entries"])
        totals = _exact_product_sums(entries, np.ones((len(entries), 1), np.int64))
        counts = np.full(len(totals), len(entries))
        yield {
            "i": np.arange(len(totals)),
            "n": counts,
            "total": list(map(Decimal, totals)),
        }

    with_size = vectors.select(
        array_size(column).alias("size"), col(column).alias("entries")
    )
    schema = f"i int, n bigint, total {_EXACT_INTEGER_TYPE}"
    partial_sums = map_chunks(
        with_size.filter("size > 0"), ["size"], compute_partial_sums, schema
    )
    dimension_sums = partial_sums.groupBy("size", "i").agg(
        F.sum("n").alias("n"), _exact_sum_as_string("total")
    )
    ordered_sums = expr("sort_array(collect_list(struct(i, total))).total AS sums")
    sums_by_size = dimension_sums.groupBy("n", "size").agg(ordered_sums)
    most_common = sums_by_size.orderBy(desc("n"), desc("size")).first()
    return (
        (most_common.n, tuple(map(int, most_common.sums))) if most_common else (0, ())
    )


def _compute_covariance(
    vectors: DataFrame, count: int, sums: tuple[int, ...]
) -> np.ndarray:
    """Compute the covariance matrix exactly, rounding each entry only once.

    Vectors are centered on the integer part of the mean to keep their squares small. The known
    contribution of the fractional part is then subtracted from each sum of squares.
    """
    (int_mean, remainders), size = _integer_mean_and_remainder(count, sums), len(sums)

    def sum_partition_squares(batches: Iterator[pa.RecordBatch]):
        totals = 0
        for batch in batches:
            totals = totals + _pairwise_sums_of_squares(
                to_matrix(pa.chunked_array([batch[0]])) - int_mean
            )
        if np.ndim(totals):
            squares = pa.array(map(Decimal, totals), pa.decimal128(38, 0))
            yield pa.record_batch({"entry": np.arange(len(totals)), "squares": squares})

    partial_sums = vectors.mapInArrow(
        sum_partition_squares, f"entry bigint, squares {_EXACT_INTEGER_TYPE}"
    )
    merged_sums = (
        partial_sums.groupBy("entry")
        .agg(_exact_sum_as_string("squares"))
        .toArrow()
        .sort_by("entry")
    )
    squares = np.array(
        [int(digits) for digits in merged_sums["squares"].to_pylist()], object
    )
    # Variances scaled by count**2.
    scaled_vars = count * squares - _pairwise_sums_of_squares(remainders[None])
    i, j = np.triu_indices(size)
    diagonal = scaled_vars[i == j]
    scaled_cov = np.where(
        i == j, 2 * scaled_vars, scaled_vars - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((size, size))
    covariance[i, j] = covariance[j, i] = scaled_cov / np.array(2 * count**2, object)
    return covariance


def _integer_mean_and_remainder(count: int, sums: tuple[int, ...]) -> np.ndarray:
    """Return the floored mean and the division remainder for each dimension."""
    return np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2).T


def _pairwise_sums_of_squares(matrix: np.ndarray) -> np.ndarray:
    """Return the sums of squares of columns and column pairs as a flattened upper triangle.

    Entry (i, i) is for column i, and entry (i, j) is for the sum of columns i and j.
    """
    triangle_rows = []
    for i in range(matrix.shape[1]):
        pair_sums = matrix[:, i:] + matrix[:, i, None]
        pair_sums[:, 0] = matrix[:, i]
        triangle_rows.append(_exact_product_sums(pair_sums, pair_sums))
    return np.concatenate(triangle_rows)


def _exact_product_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the column sums of ``a * b`` as Python ints, using int64 when it cannot overflow."""
    max_abs_a, max_abs_b = (
        max(int(operand.max()), -int(operand.min())) for operand in (a, b)
    )
    if max_abs_a * max_abs_b * len(a) < 2**63:
        return np.einsum("rc,rc->c", a, np.broadcast_to(b, a.shape)).astype(object)
    return (a.astype(object) * b.astype(object)).sum(axis=0)
