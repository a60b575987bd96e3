import logging
import math

import numpy as np
import pytest

from tastemesh.operators import vectors
from tests.helpers import VECTOR_SCHEMA, assert_rows_equal, rows, table

REQUEST_SCHEMA = "request_id bigint, user_id bigint, vector array<float>, num int"
VECTORS_2D = [(1, [1, 0]), (2, [2, 0]), (3, [1, 1]), (4, [-1, 0]), (5, [0, 0])]
DIAGONAL_COSINE = round(math.sqrt(0.5), 9)


def make_points_df(spark, points):
    return table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))


def test_embedding_table_keeps_valid_vectors_and_rejects_invalid(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(1, [3, 4]), (2, [0, 0]), (3, [1]), (4, [math.nan, 1])]
    )
    assert_rows_equal(
        rows(vectors.build_embedding_table(vectors_df, 2), "user_id", "norm"),
        [(1, 5.0), (2, 0.0)],
    )
    assert_rows_equal(
        rows(vectors.get_rejected_vectors(vectors_df, 2), "user_id"), [(3,), (4,)]
    )
    with pytest.raises(vectors.NoVectorsError):
        vectors.build_embedding_table(vectors_df, 7)


def test_lookup_flags_unknown_user_or_raises_with_user_id_in_strict_mode(spark):
    users_df = table(spark, "user_id bigint", [(5,), (5,), (77,), (None,)])
    vectors_df = table(spark, VECTOR_SCHEMA, VECTORS_2D)
    assert_rows_equal(
        rows(vectors.lookup_vectors(users_df, vectors_df)),
        [(5, True, [0, 0]), (77, False, None)],
    )
    with pytest.raises(KeyError, match="User 77"):
        vectors.lookup_vectors(users_df, vectors_df, strict=True)
