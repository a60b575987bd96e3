"""Column expressions for strings and arrays, all evaluated natively in the JVM."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    element_at,
    from_json,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_matches(text: Column, pattern: str = WORD) -> Column:
    """Count regex matches in the text. The default pattern counts words."""
    return regexp_count(text, lit(pattern)).cast("long")


def truncate_words(text: Column, num_words: Column) -> Column:
    """Truncate text after ``num_words`` words. The text must contain at least that many."""
    remainder = element_at(split(text, lit(WORD), (num_words + 1).cast("int")), -1)
    return left(text, length(text) - length(remainder))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0.

    Appending to an array copies it, so the sums are built in chunks of about sqrt(n) elements.
    """

    def append_chunk_sums(sums: Column, chunk: Column) -> Column:
        chunk_sums = aggregate(
            chunk,
            array(element_at(sums, -1)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return concat(sums, F.slice(chunk_sums, 2, size(chunk)))

    def compute_chunked_sums(values: Column) -> Column:
        chunk_size = sqrt(size(values)).cast("int") + 16
        starts = sequence(lit(1), greatest(size(values), lit(1)), chunk_size)
        chunks = transform(starts, lambda start: F.slice(values, start, chunk_size))
        return aggregate(chunks, array(lit(0).cast("long")), append_chunk_sums)

    return let(numbers, compute_chunked_sums)


def nested_literal(value: object, schema: str) -> Column:
    """Build a literal of a nested type. It is parsed once, during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names``, ignoring case as Spark does by default."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once."""
    temp_name = unique_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
