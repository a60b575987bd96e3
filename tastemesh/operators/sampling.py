"""Deterministic random sampling of users."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.functions.columns import explode_integers
from tastemesh.operators.groups import top_n_per_group
from tastemesh.operators.joins import lookup_join


def sample_cohorts(
    df: DataFrame, size: int, cohort_ids: Iterable[int], seed: int = 0
) -> DataFrame:
    """Sample ``size`` distinct users (all, if fewer) for each cohort, as ``cohort, user_id``.

    Each cohort takes the users with the lowest hash of seed, cohort ID and user ID. The sample is
    therefore uniform, independent of other cohorts, and unaffected by row order or retries.
    """
    if size < 1:
        raise ValueError(f"A cohort needs at least one user, not {size}.")
    candidates = (
        df.select("user_id")
        .distinct()
        .withColumn("cohort", explode_integers(cohort_ids))
    )
    hashed = candidates.withColumn(
        "ticket", expr(f"xxhash64({seed}L, cohort, user_id)")
    )
    sampled = top_n_per_group(hashed, ["cohort"], ["ticket", "user_id"], size)
    return sampled.select("cohort", "user_id")


def sample_user_cohorts(
    df: DataFrame, size: int, cohort_ids: Iterable[int], seed: int = 0
) -> DataFrame:
    """Return all rows of each sampled user, once for every ``cohort`` the user belongs to."""
    return lookup_join(df, sample_cohorts(df, size, cohort_ids, seed), ["user_id"])
