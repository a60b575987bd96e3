"""Many-to-one joins with size-checked broadcasts and hot-key salting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tastemesh.operators.groups import HotKeys, find_hot_keys
from tastemesh.runtime.scratch import fits_broadcast, materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    even_keys: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise `salted_join` is used.

    Args:
        df: The large side of the join. It is scanned again if the lookup is too large to broadcast.
        lookup_df: The side with few rows per key.
        on: Join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        even_keys: Assume ``df`` has no hot keys and skip the extra scan for skew detection.
    """
    on, lookup_df = list(on), materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return salted_join(
        df, lookup_df, on, None if even_keys else find_hot_keys(df, on), how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, salting hot keys and replicating their lookup rows for each salt."""
    if hot_keys is None:
        return df.join(lookup_df.hint("merge"), list(on), how)
    salted_df = add_salt(hot_keys.mark(df), "_parts", "_salt")
    replicated_df = replicate_for_salts(hot_keys.mark(lookup_df), "_parts", "_salt")
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def attach_totals(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of ``totals``, which has one row per ``by`` group, to that group's rows."""
    if by:
        return lookup_join(df, totals, by)
    totals_row = totals.first()
    return df.withColumns(
        {c.name: lit(totals_row[c.name]).cast(c.dataType) for c in totals.schema}
    )


def add_salt(df: DataFrame, num_salts_col: str, salt_col: str) -> DataFrame:
    """Assign each row a salt by hashing its contents, so task retries are deterministic."""
    salt = expr(f"int(pmod(xxhash64(*), coalesce({num_salts_col}, 1)))")
    return df.withColumn(salt_col, salt).drop(num_salts_col)


def replicate_for_salts(df: DataFrame, num_salts_col: str, salt_col: str) -> DataFrame:
    """Replicate each row once per salt value, with the count given by ``num_salts_col``."""
    salts = expr(f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))")
    return df.withColumn(salt_col, salts).drop(num_salts_col)
