"""Record layouts, readers and a writer for line-delimited text files.

Parsing is strict: values are not trimmed or unquoted, extra trailing fields are ignored, and
every line is either parsed or rejected with a reason.
"""

import dataclasses
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, replace, split
from pyspark.sql.types import DoubleType

from tastemesh.functions.columns import format_decimal
from tastemesh.operators.events import EVENT_SCORES
from tastemesh.runtime import files

# Field validation patterns. The length limits guard against overflowing the target type.
_INTEGER_PATTERN = "[0-9]{1,18}"
_EPOCH_SECONDS_PATTERN = "[0-9]{1,12}"
_DECIMAL_PATTERN = r"[0-9]{1,9}(?:\.[0-9]{1,9})?"
_SIGNED_INTEGER_PATTERN = "-?[0-9]{1,19}"
_SIGNED_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


class Field(NamedTuple):
    """A layout field: its column name, validation regex and SQL type."""

    name: str
    pattern: str
    type: str


class Parsed(NamedTuple):
    """Typed records parsed from valid lines, and rejected lines with their ``reason``."""

    records: DataFrame
    rejected: DataFrame


@dataclasses.dataclass(frozen=True)
class Layout:
    """A line format: its leading fields, separator regex and characters removed before parsing."""

    fields: tuple[Field, ...]
    separator: str
    disregarded: str = ""

    def parse(self, lines: DataFrame) -> Parsed:
        """Parse the ``line`` column of a batch or streaming DataFrame, keeping extra columns."""
        text = col("line")
        for character in self.disregarded:
            text = replace(text, lit(character))
        record_pattern = self.separator.join(
            f"(?:{field.pattern})" for field in self.fields
        )
        is_valid = text.rlike(rf"\A{record_pattern}(?:{self.separator}|\z)")
        split_df = lines.withColumn(
            "parts", split(text, self.separator, len(self.fields) + 1)
        )

        casts = [
            f"try_cast(parts[{n}] AS {f.type}) AS {f.name}"
            for n, f in enumerate(self.fields)
        ]
        passthrough_columns = [
            name for name in lines.columns if name not in ("line", "file")
        ]
        return Parsed(
            split_df.filter(is_valid).selectExpr(*passthrough_columns, *casts),
            split_df.filter(~is_valid).select(
                *lines.columns, self._reason().alias("reason")
            ),
        )

    def keeping_text(self, name: str) -> "Layout":
        """Return a copy of this layout that keeps the named field as a raw string."""
        fields = tuple(
            f._replace(type="string") if f.name == name else f for f in self.fields
        )
        return dataclasses.replace(self, fields=fields)

    def _reason(self) -> Column:
        field_checks = " ".join(
            rf"WHEN parts[{n}] NOT RLIKE r'\A(?:{field.pattern})\z' THEN 'bad_{field.name}'"
            for n, field in enumerate(self.fields)
        )
        return expr(
            f"""CASE WHEN line = '' THEN 'empty_line'
                     WHEN size(parts) < {len(self.fields)} THEN 'too_few_fields' {field_checks} END"""
        )


# time,user,event,item
EVENT_LOG_LAYOUT = Layout(
    (
        Field("ts_ms", _INTEGER_PATTERN, "bigint"),
        Field("user_id", _INTEGER_PATTERN, "bigint"),
        Field("event_type", "|".join(EVENT_SCORES), "string"),
        Field("item_id", _INTEGER_PATTERN, "bigint"),
    ),
    separator=",",
)

# user item rating time, with the time in epoch seconds
RATING_LINE_LAYOUT = Layout(
    (
        Field("user_id", _INTEGER_PATTERN, "bigint"),
        Field("item_id", _INTEGER_PATTERN, "bigint"),
        Field("rating", _DECIMAL_PATTERN, "double"),
        Field("ts_s", _EPOCH_SECONDS_PATTERN, "bigint"),
    ),
    separator=r"\s+",
)

# (user,(item,rating,time))
RATING_TUPLE_LAYOUT = Layout(
    (
        Field("user_id", _INTEGER_PATTERN, "bigint"),
        Field("item_id", _INTEGER_PATTERN, "bigint"),
        Field("rating", _DECIMAL_PATTERN, "double"),
        Field("ts_ms", _INTEGER_PATTERN, "bigint"),
    ),
    separator=",",
    disregarded="()",
)

# Accepts any `format_rating_tuple` output, including negatives. Jobs use it to read their exports.
EXPORTED_TUPLE_LAYOUT = Layout(
    (
        Field("user_id", _SIGNED_INTEGER_PATTERN, "bigint"),
        Field("item_id", _SIGNED_INTEGER_PATTERN, "bigint"),
        Field("rating", _SIGNED_DECIMAL_PATTERN, "double"),
        Field("ts_ms", _SIGNED_INTEGER_PATTERN, "bigint"),
    ),
    separator=",",
    disregarded="()",
)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as one row per ``line``, with its source ``file``."""
    return select_file_and_line(spark.read.text(paths))


def select_file_and_line(text_df: DataFrame) -> DataFrame:
    """Select ``file, line`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")


def read_event_log(spark: SparkSession, path: str) -> Parsed:
    """Read comma-separated event files as ``ts_ms, user_id, event_type, item_id``."""
    return EVENT_LOG_LAYOUT.parse(read_lines(spark, path))


def read_rating_lines(spark: SparkSession, path: str) -> Parsed:
    """Read whitespace-separated rating files as ``user_id, item_id, rating, ts_ms``."""
    records, rejected = RATING_LINE_LAYOUT.parse(read_lines(spark, path))
    return Parsed(
        records.withColumn("ts_ms", expr("ts_s * 1000")).drop("ts_s"), rejected
    )


def read_rating_tuples(
    spark: SparkSession, path: str, layout: Layout = RATING_TUPLE_LAYOUT
) -> Parsed:
    """Read tuple-formatted text files as ``user_id, item_id, rating, ts_ms``."""
    return layout.parse(read_lines(spark, path))


def format_rating_tuple(ratings: DataFrame, time_column: str = "ts_ms") -> Column:
    """Format a rating as ``(user,(item,rating,time))``. Values round-trip without loss."""
    is_double = isinstance(ratings.schema["rating"].dataType, DoubleType)
    rating = format_decimal("rating") if is_double else expr("string(rating)")
    prefix = expr("'(' || user_id || ',(' || item_id || ','")
    return concat(prefix, rating, expr(f"',' || {time_column} || '))'")).alias("line")


def write_rating_tuples(
    ratings: DataFrame, path: str, single_file: bool = False
) -> None:
    """Atomically write ratings to a new directory of tuple-formatted text files.

    ``single_file`` sends all lines through one task, so use it only for small exports.
    """
    lines = ratings.select(format_rating_tuple(ratings))
    with files.publishing(ratings.sparkSession, path) as staging:
        (lines.repartition(1) if single_file else lines).write.text(staging)
