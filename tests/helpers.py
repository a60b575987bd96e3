"""Helpers for building small test DataFrames and comparing results."""

import math
import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.runtime.limits import SETTING_PREFIX

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"
TIMESTAMPED_RATING_SCHEMA = f"{RATING_SCHEMA}, ts_ms bigint"
PREDICTION_SCHEMA = "user_id bigint, item_id bigint, prediction double"
EDGE_SCHEMA = "src bigint, dst bigint, weight double"
VECTOR_SCHEMA = "user_id bigint, vector array<double>"
CENTER_SCHEMA = "cluster_id bigint, center array<double>"

FIVE_USER_HISTORIES = {
    1: {10: 5, 20: 3, 30: 2, 40: 4},
    2: {10: 3, 20: 4, 50: 1},
    3: {20: 2, 30: 5, 40: 4, 50: 1},
    4: {10: 4, 30: 1, 40: 5, 50: 2},
    5: {10: 5, 20: 1, 30: 2},
}


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(2)


def session_with_limits(spark, **limits):
    """Create a new session with the given size limit overrides."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(SETTING_PREFIX + name, value)
    return session


def flatten_histories(histories):
    """Flatten ``{user: {item: rating}}`` into ``(user, item, rating)`` rows."""
    return [
        (u, i, float(r)) for u, items in histories.items() for i, r in items.items()
    ]


def rows(df, *columns):
    """Collect the rows of a DataFrame as plain tuples."""
    return arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def arrow_to_rows(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(actual, expected, tolerance=2e-9):
    """Assert that two collections of rows match within a float tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def make_skewed_histories(seed, num_users=30, num_items=25):
    """Generate random half-star ratings skewed by one very active user and one popular item."""
    rng = random.Random(seed)
    user_items = {
        user: {0, *rng.sample(range(num_items), rng.randint(0, 5))}
        for user in range(1, num_users)
    }
    user_items[0] = set(range(num_items - 3))
    user_items[num_users] = {num_items}
    return {
        u: {i: rng.randint(2, 10) / 2 for i in items} for u, items in user_items.items()
    }


def _sort_key(row):
    exact_values = [repr(value) for value in row if isinstance(value, (int, str))]
    return exact_values, repr([round(v, 5) if isinstance(v, float) else v for v in row])


def _is_close(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
