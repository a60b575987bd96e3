"""Column expressions shared by the operators. Operands are passed as SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    greatest,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    transform,
    when,
)

DAY_MS = 86_400_000

# Floating-point sums vary slightly with the order of addition. Rounding to this many decimals
# before ranking or comparing makes results independent of partitioning.
SCORE_DECIMALS = 9
DISTANCE_DECIMALS = 6


def explode_integers(values: Iterable[int]) -> Column:
    """Explode each input row into one row per integer in ``values``."""
    return explode(lit(list(values)).cast("array<int>"))


def is_finite(value: str) -> Column:
    """Check that a number is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return expr(f"(abs({value}) < double('inf')) IS TRUE")


def round_half_up(value: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a number to ``decimals`` places, with ties rounded away from zero.

    The built-in ``round`` allocates a decimal object for every double, which costs more than
    computing a prediction. It is used only as a fallback for numbers too large to scale exactly.
    """
    scale = f"1e{decimals}"
    return expr(f"""CASE WHEN abs({value}) < 1e{15 - decimals}
                 THEN signum({value}) * floor(abs({value}) * {scale} + 0.5D) / {scale} + 0D
                 ELSE round({value}, {decimals}) END""")


def to_utc_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return expr(f"date_from_unix_date(try_cast(floor({epoch_ms} / {DAY_MS}) AS int))")


def vector_norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm of a numeric array."""
    return expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def vector_validation_error(vector: str, size: int | None = None) -> Column:
    """Return an error code, or null if the array is a valid vector of ``size`` finite numbers."""
    size_mismatch = "false" if size is None else f"size({vector}) != {size}"
    return expr(f"""CASE WHEN {vector} IS NULL THEN 'missing'
                 WHEN {size_mismatch} THEN 'wrong_size'
                 WHEN forall({vector}, x -> abs(x) < double('inf')) THEN NULL
                 WHEN exists({vector}, x -> x IS NULL) THEN 'null_element'
                 ELSE 'non_finite_element' END""")


def format_decimal(value: str) -> Column:
    """Format a finite double as the shortest round-trip decimal string, without an exponent.

    The JVM's string representation is used when it is short and has no exponent. Other numbers are
    formatted with increasing precision until the string parses back to the same value.
    """
    jvm_string = expr(f"string({value})")
    candidates = f"transform(sequence(1, 17), n -> format_string('%.' || n || 'e', abs({value})))"
    scientific = expr(f"filter({candidates}, text -> double(text) = abs({value}))[0]")
    unsigned = transform(array(scientific), _expand_scientific_notation)[0]
    return when(jvm_string.rlike(r"\A-?[0-9.]{1,16}\z"), jvm_string).otherwise(
        concat(expr(f"if({value} < 0, '-', '')"), unsigned)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero = lit("0")
    padded = concat(repeat(zero, -exponent), digits, repeat(zero, exponent))
    with_decimal_point = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return regexp_replace(with_decimal_point, r"(\.[0-9]+?)0*\z", "$1")
