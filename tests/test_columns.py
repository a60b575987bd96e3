import datetime
import math
import random

import numpy as np

from tastemesh.functions.columns import (
    is_finite,
    format_decimal,
    round_half_up,
    to_utc_date,
    vector_validation_error,
)
from tests.helpers import rows, table


def evaluate_column(spark, sql_type, values, column):
    df = table(spark, f"x {sql_type}", [(value,) for value in values])
    return [value for (value,) in rows(df, column)]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -2.5, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate_column(spark, "double", values, is_finite("x"))
        == [True] * 2 + [False] * 4
    )


def test_rounding_is_symmetric_and_has_no_negative_zero(spark):
    actual = evaluate_column(
        spark, "double", [1 / 1024, -1 / 1024, -1e-12, 1e300, None], round_half_up("x")
    )
    assert actual == [0.000976563, -0.000976563, 0.0, 1e300, None]
    assert math.copysign(1, actual[2]) == 1


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    dates = evaluate_column(
        session, "bigint", [-1, 0, 86_399_999, 86_400_000], to_utc_date("x")
    )
    assert [(date - datetime.date(1970, 1, 1)).days for date in dates] == [-1, 0, 0, 1]


def test_vector_validation_returns_error_codes(spark):
    vectors = [[0, 0], None, [], [1, 2, 3], [1, None], [1, math.nan], [-math.inf, 1]]
    errors = ["missing", "wrong_size", "wrong_size", "null_element"] + [
        "non_finite_element"
    ] * 2
    assert evaluate_column(
        spark, "array<float>", vectors, vector_validation_error("x", 2)
    ) == [None, *errors]


def test_format_decimal_uses_shortest_representation(spark):
    values = [
        4.0,
        0.0,
        -3.5,
        0.001,
        1e-4,
        -2.5e-7,
        1e7,
        123456789.25,
        2e23,
        0.1 + 0.2,
        1 / 3,
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate_column(spark, "double", values, format_decimal("x")) == expected


def test_format_decimal_round_trips(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(500)]
    formatted = evaluate_column(spark, "double", values, format_decimal("x"))
    assert [float(text) for text in formatted] == values
    shortest = [np.format_float_positional(value, trim="0") for value in values]
    assert [len(text) for text in formatted] == [len(text) for text in shortest]
