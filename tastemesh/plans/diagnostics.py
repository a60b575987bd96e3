"""Comparisons and audits of the predictors on a single train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastemesh.operators.joins import lookup_join, union_all
from tastemesh.operators.metrics import METRICS, catalog_coverage, evaluate
from tastemesh.operators.predictors import (
    attach_clusters,
    predict_bipolar,
    predict_clustered,
    predict_similarity,
    predict_weighted,
)
from tastemesh.operators.ratings import TrainTestSplit
from tastemesh.runtime.parallel import parallel_map
from tastemesh.runtime.scratch import materialize

_USER_ITEM_KEYS = ["user_id", "item_id"]


def heldout_predictions(split: TrainTestSplit) -> DataFrame:
    """Return all test rows with weighted Slope One ``evidence`` and ``prediction`` (null if none)."""
    predictions = predict_weighted(split.train, targets=split.test)
    joined = split.test.join(predictions, _USER_ITEM_KEYS, "left")
    return joined.selectExpr(
        *_USER_ITEM_KEYS, "rating", "coalesce(evidence, 0) AS evidence", "prediction"
    )


def unscored_pairs_audit(split: TrainTestSplit, clusters: DataFrame) -> DataFrame:
    """Count test rows and users by the per-cluster predictor's outcome: scored, or the reason not.

    Error metrics cover only scored rows, so they do not reveal rows that have no prediction.
    """
    clusters = materialize(clusters.select("user_id", "cluster_id"))
    train = materialize(attach_clusters(split.train, clusters))
    test = materialize(lookup_join(split.test, clusters, ["user_id"], "left"))
    targets = test.filter("cluster_id IS NOT NULL")
    checks = {
        "known": (split.train, ["item_id"]),
        "in_cluster": (train, ["cluster_id", "item_id"]),
        "reached": (
            predict_weighted(train, ["cluster_id"], targets=targets),
            _USER_ITEM_KEYS,
        ),
    }
    for flag, (lookup_df, join_keys) in checks.items():
        existing_keys = (
            lookup_df.select(join_keys).distinct().withColumn(flag, lit(True))
        )
        test = lookup_join(test, existing_keys, join_keys, "left")
    outcome = """CASE WHEN cluster_id IS NULL THEN 'no_cluster'
                      WHEN known IS NULL THEN 'new_item'
                      WHEN in_cluster IS NULL THEN 'item_outside_cluster'
                      WHEN reached IS NULL THEN 'no_evidence'
                      ELSE 'scored' END AS outcome"""
    return test.groupBy(expr(outcome)).agg(
        expr("count(*) AS n_rows"), expr("count(DISTINCT user_id) AS n_users")
    )


def compare_predictors(split: TrainTestSplit, clusters: DataFrame) -> DataFrame:
    """Return error metrics, precision, recall and ``coverage`` for each prediction ``method``."""
    train, test = split
    predictors = {
        "weighted": lambda: predict_weighted(train, truth=test),
        "bipolar": lambda: predict_bipolar(train, truth=test),
        "similarity": lambda: predict_similarity(train, truth=test),
        "clustered": lambda: predict_clustered(train, clusters, truth=test),
    }

    def evaluate_method(method: str) -> DataFrame:
        return evaluate(predictors[method](), test).withColumn("method", lit(method))

    method_metrics = union_all(
        parallel_map(train.sparkSession, evaluate_method, predictors)
    )
    with_coverage = catalog_coverage(method_metrics, train.unionByName(test))
    return with_coverage.select("method", "scored", *METRICS, "coverage")
