"""Size thresholds used to select execution plans."""

import math
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StringType

SETTING_PREFIX = "spark.tastemesh."

_ROW_OVERHEAD_BYTES = 16
_MIN_ROWS_PER_TASK = 50_000
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class Limits:
    """Size limits for tasks and broadcasts. They affect execution plans, never exact results.

    Each can be set on the session as ``spark.tastemesh.<name>``.

    Attributes:
        broadcast_bytes: Maximum size of a broadcast table.
        group_rows: Maximum rows per key sorted by one task. Larger groups are split.
        tile_rows: Maximum rows per key from each side in one tile of a many-to-many join.
        task_rows: Target output rows per task in a row-multiplying stage.
        fan_out: Maximum raters per item for Slope One to join them directly.
    """

    broadcast_bytes: int = 64 * 2**20
    group_rows: int = 100_000
    tile_rows: int = 1024
    task_rows: int = 1_000_000
    fan_out: int = 256

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session configuration."""
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


class TableSize(NamedTuple):
    """A table's row count and in-memory size, as exact values or upper bounds."""

    rows: int
    bytes: int
    exact: bool = True


def row_bytes(df: DataFrame) -> str:
    """Build a SQL expression estimating a row's in-memory size. Assumes arrays are numeric."""
    terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.schema)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"8L * coalesce(array_size(`{field.name}`), 0)")
    return " + ".join(terms)


def estimate_task_count(spark: SparkSession, num_rows: float) -> int:
    """Estimate the number of tasks for a stage that produces ``num_rows`` rows.

    Adaptive query execution sizes a stage by its input, so row-multiplying stages get too few tasks.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    required_tasks = math.ceil(num_rows / Limits.of(spark).task_rows)
    return min(max(1, parallelism, required_tasks), _MAX_TASKS)
