"""Hyperparameter sweeps that measure cost and quality. All values of a setting share one plan."""

import dataclasses
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tastemesh.functions.columns import DAY_MS, explode_integers, round_half_up
from tastemesh.operators import metrics
from tastemesh.operators.canopy import Radii, canopy_centers, canopy_members
from tastemesh.operators.deviations import similarity_deviations
from tastemesh.operators.groups import with_window_columns
from tastemesh.operators.joins import union_all
from tastemesh.operators.kmeans import clustering_cost
from tastemesh.operators.metrics import combine_metrics_for_values
from tastemesh.operators.predictors import (
    compute_model_evidence,
    predict_clustered,
    predict_weighted,
)
from tastemesh.operators.ranking import top_n
from tastemesh.operators.ratings import TrainTestSplit, materialize_split, preprocess
from tastemesh.plans.clustering import RADIUS_PERCENTILES, choose_radii, cluster_vectors
from tastemesh.plans.embedding import (
    COHORT_EMBEDDING,
    Embedding,
    vectors_from_walks,
    walk_user_graph,
)
from tastemesh.plans.experiments import BY_COHORT, cohort_ratings
from tastemesh.runtime.parallel import parallel_map
from tastemesh.runtime.runs import RunFolder
from tastemesh.runtime.scratch import checkpointed, materialize, stored

ACTIVITY_THRESHOLDS = (0, 1, 2, 5, 10, 20, 50)
SIMILARITY_PERCENTS = (0, 20, 40, 60, 80)
DECAY_SCALES = {"day": DAY_MS, "thousand_days": 1000 * DAY_MS, "none": None}
CANOPY_RADII = (Radii(1.0, 0.8), Radii(1.3, 1.0), Radii(1.6, 1.3), Radii(2.0, 1.6))
LIST_LENGTHS = (1, 5, 10, 20, 50)
WALK_LENGTHS = (20, 100)
VECTOR_SIZES = (32, 120)
RADIUS_PERCENTILE_PAIRS = (Radii(20, 15), RADIUS_PERCENTILES, Radii(50, 40))


def activity_threshold_sweep(
    interactions: DataFrame, thresholds: Sequence[int] = ACTIVITY_THRESHOLDS
) -> DataFrame:
    """Count the users, ratings, items and co-rated ``pair_rows`` retained at each ``threshold``."""
    user_items = interactions.select("user_id", "item_id").distinct()
    aggregates = {"history": count("*"), "first_item": F.min("item_id")}
    # Count each user under one item only, so one small per-item aggregate yields all four counts.
    item_counts = (
        with_window_columns(user_items, ["user_id"], aggregates)
        .withColumn("threshold", explode_integers(thresholds))
        .filter("history > threshold")
        .groupBy("threshold", "item_id")
        .agg(
            expr("count_if(item_id = first_item) AS users"),
            expr("count(*) AS ratings"),
            expr("sum(history - 1) AS partners"),
        )
    )
    retained_counts = item_counts.groupBy("threshold").agg(
        expr("sum(users) AS n_users"),
        expr("sum(ratings) AS n_ratings"),
        expr("count(*) AS n_items"),
        expr("sum(partners) AS pair_rows"),
    )
    return combine_metrics_for_values("threshold", thresholds, retained_counts).fillna(
        0
    )


def similarity_threshold_sweep(
    split: TrainTestSplit, percents: Sequence[int] = SIMILARITY_PERCENTS
) -> DataFrame:
    """Return the model size (``n_pairs``), ``scored`` count and errors at each ``threshold_pct``.

    The model is built and applied once. Each pair is bucketed by the highest threshold it exceeds,
    and each threshold then sums the evidence from the buckets at or above it.
    """
    when_clauses = " ".join(
        f"WHEN sim > {p} / 100 THEN {p}" for p in sorted(percents, reverse=True)
    )
    model = similarity_deviations(
        split.train, threshold=min(percents) / 100, keep=checkpointed
    )
    model = stored(model.withColumn("band", expr(f"CASE {when_clauses} END")))

    def explode_thresholds(bucketed: DataFrame) -> DataFrame:
        return bucketed.withColumn("threshold_pct", explode_integers(percents)).filter(
            "threshold_pct <= band"
        )

    grouped_counts = explode_thresholds(model.groupBy("band").count()).groupBy(
        "threshold_pct"
    )
    evidence = compute_model_evidence(
        split.train, model, "sim", targets=split.test, apart=["band"]
    )
    predictions = (
        explode_thresholds(evidence)
        .groupBy("threshold_pct", "user_id", "item_id")
        .agg(round_half_up("try_divide(sum(total), sum(evidence))").alias("prediction"))
        .filter("prediction IS NOT NULL")
    )
    errors = metrics.rmse_mae(predictions, split.test, ["threshold_pct"])
    pair_counts = grouped_counts.agg(expr("sum(count) AS n_pairs"))
    return combine_metrics_for_values(
        "threshold_pct", percents, pair_counts, errors
    ).fillna(0, ["n_pairs"])


def decay_scale_sweep(
    ratings: DataFrame, scales: Mapping[str, int | None] = DECAY_SCALES
) -> DataFrame:
    """Evaluate weighted Slope One for each named ``decay`` scale. None disables decay."""
    ratings = materialize(ratings)
    preprocessed = union_all(
        preprocess(ratings, decay_scale_ms=scale).withColumn("run", lit(run_id))
        for run_id, scale in enumerate(scales.values())
    )
    train, test = materialize_split(preprocessed)
    run_metrics = metrics.evaluate(
        predict_weighted(train, ["run"], truth=test), test, ["run"]
    )
    decay_label = lit(list(scales))[col("run")].alias("decay")
    return combine_metrics_for_values("run", range(len(scales)), run_metrics).select(
        decay_label, "scored", *metrics.METRICS
    )


def canopy_threshold_sweep(
    vectors: DataFrame, radii: Sequence[Radii] = CANOPY_RADII
) -> DataFrame:
    """Return the canopy count, overlap and clustering cost for each ``setting``, numbered from 1."""
    group_keys = ["setting"]
    setting_ids = range(1, len(radii) + 1)
    vectors = materialize(vectors.withColumn("setting", explode_integers(setting_ids)))
    members = canopy_members(
        vectors,
        {(setting_id,): pair for setting_id, pair in zip(setting_ids, radii)},
        group_keys,
    )
    canopies = materialize(canopy_centers(members, group_keys))
    canopy_stats = canopies.groupBy(group_keys).agg(
        expr("count(*) AS n_canopies"),
        expr("sum(n_members) AS n_memberships"),
        expr("max(n_members) AS largest"),
    )
    costs = clustering_cost(
        vectors, canopies.withColumnRenamed("canopy_id", "cluster_id"), group_keys
    )
    return combine_metrics_for_values(
        "setting", setting_ids, canopy_stats, costs
    ).fillna(0)


def list_length_sweep(
    scores: DataFrame,
    truth: DataFrame,
    trials: DataFrame,
    lengths: Sequence[int] = LIST_LENGTHS,
) -> DataFrame:
    """Return hits, precision, recall and item coverage per ``trials`` row and ``list_length``."""
    group_keys = [*trials.columns, "list_length"]
    top_items = materialize(top_n(scores, max(lengths), trials.columns))
    recommendations = top_items.withColumn(
        "list_length", explode_integers(lengths)
    ).filter("rank <= list_length")
    metric_dfs = [
        trials.withColumn("list_length", explode_integers(lengths)),
        metrics.precision_recall(recommendations, truth, group_keys).select(
            *group_keys, "hits", "precision", "recall"
        ),
        metrics.listed_items(recommendations, group_keys),
    ]
    return metrics.combine_metrics(metric_dfs, group_keys)


def embedding_settings_sweep(
    spark: SparkSession,
    source: str,
    output: str,
    walk_lengths: Sequence[int] = WALK_LENGTHS,
    vector_sizes: Sequence[int] = VECTOR_SIZES,
    percentiles: Sequence[Radii] = RADIUS_PERCENTILE_PAIRS,
    base: Embedding = COHORT_EMBEDDING,
) -> DataFrame:
    """Run a grid search over a folder of cohorts, and return the clustered predictor's mean errors.

    Radii are ``percentiles`` of each cohort's distances. ``scored`` is also reported, because a
    setting with many small clusters can achieve a low error by scoring few rows.
    """
    run_params = {
        "lengths": walk_lengths,
        "sizes": vector_sizes,
        "radii": percentiles,
        "how": base,
    }
    run = RunFolder.for_files(
        spark, source, output, job="embedding_settings_sweep", **run_params
    )
    split = materialize_split(preprocess(cohort_ratings(run, source), BY_COHORT))
    vectors = _build_vectors_for_grid(
        split.train, run, walk_lengths, vector_sizes, base
    )

    radii = defaultdict(lambda: Radii(0, 0))
    embedding_keys = [*BY_COHORT, "walk_length", "vector_size"]
    for radii_id, radii_by_key in enumerate(
        choose_radii(vectors, embedding_keys, percentiles)
    ):
        radii.update({(*key, radii_id): value for key, value in radii_by_key.items()})
    group_keys = [*embedding_keys, "radii"]
    radii_ids = range(len(percentiles))
    clusters = cluster_vectors(
        vectors.withColumn("radii", explode_integers(radii_ids)), run, radii, group_keys
    )

    param_grid = {
        "walk_length": walk_lengths,
        "vector_size": vector_sizes,
        "radii": radii_ids,
    }
    errors = _clustered_errors(split, clusters, param_grid)
    percentile_columns = (
        lit([getattr(pair, name) for pair in percentiles])[col("radii")].alias(
            f"{name}_pct"
        )
        for name in ("loose", "tight")
    )
    columns = [
        "walk_length",
        "vector_size",
        *percentile_columns,
        *errors.drop(*param_grid).columns,
    ]
    return run.table("report", lambda: errors.select(columns))


def _build_vectors_for_grid(
    train: DataFrame,
    run: RunFolder,
    walk_lengths: Sequence[int],
    vector_sizes: Sequence[int],
    base: Embedding,
) -> DataFrame:
    """Train each cohort's user vectors for every ``walk_length`` and ``vector_size``.

    Random walks are generated only once, because a shorter walk is a prefix of a longer one.
    """
    max_length_config = dataclasses.replace(base, walk_length=max(walk_lengths))
    vertices, walks = walk_user_graph(train, run, max_length_config, BY_COHORT)
    walks = walks.withColumn("walk_length", explode_integers(walk_lengths))
    walks = walks.withColumn("path", expr("slice(path, 1, walk_length)"))
    group_keys = [*BY_COHORT, "walk_length"]

    def train_vectors(size: int) -> DataFrame:
        training_config = dataclasses.replace(base.training, vector_size=size)
        vectors = run.table(
            f"vectors-{size}",
            lambda: vectors_from_walks(walks, training_config, group_keys),
        )
        return vectors.withColumn("vector_size", lit(size))

    all_vectors = union_all(parallel_map(run.spark, train_vectors, vector_sizes))
    users = vertices.select(*BY_COHORT, "vertex", "user_id")
    return materialize(all_vectors.join(users, [*BY_COHORT, "vertex"]).drop("vertex"))


def _clustered_errors(
    split: TrainTestSplit, clusters: DataFrame, param_grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the errors for each parameter combination, averaged over cohorts with scored rows."""
    group_keys = [*BY_COHORT, *param_grid]
    train, test = (_expand_param_grid(subset, param_grid) for subset in split)
    metric_dfs = [
        test.groupBy(group_keys).agg(expr("count(*) AS test_rows")),
        clusters.groupBy(group_keys).agg(
            expr("count(DISTINCT cluster_id) AS clusters")
        ),
        metrics.rmse_mae(
            predict_clustered(train, clusters, group_keys, targets=test),
            test,
            group_keys,
        ),
    ]
    grouped_metrics = metrics.combine_metrics(metric_dfs, group_keys).groupBy(
        *param_grid
    )
    return grouped_metrics.agg(
        expr("count(*) AS n_cohorts"),
        expr("avg(coalesce(clusters, 0)) AS mean_clusters"),
        expr("sum(test_rows) AS test_rows"),
        expr("sum(scored) AS scored"),
        expr("coalesce(avg(rmse) FILTER (WHERE scored > 0), -1) AS rmse"),
        expr("coalesce(avg(mae) FILTER (WHERE scored > 0), -1) AS mae"),
        expr("count_if(scored > 0) AS scored_cohorts"),
    )


def _expand_param_grid(
    df: DataFrame, param_grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    for name, values in param_grid.items():
        df = df.withColumn(name, explode_integers(values))
    return df
