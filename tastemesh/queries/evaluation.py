"""Queries that rank and evaluate an external recommender's predictions for each trial."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.columns import SCORE_DECIMALS
from tastemesh.operators import metrics, ranking
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs

BY_TRIAL = ["trial"]

_ITEMS_PER_PAGE = 20

_TRIALS = "(SELECT DISTINCT trial AS g FROM candidate_scores)"
_TRUTH = f"(SELECT t.g, user_id, item_id, rating FROM {_TRIALS} t, {sql.RATINGS})"


def trial_quality_sql(list_length: int = 10) -> str:
    """Build SQL for all evaluation metrics per trial."""
    return sql.quality(sql.SCORES, _TRUTH, _TRIALS, list_length)


def prediction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's predictions into one ranked list."""
    return ranking.prediction_lists(inputs.scores(spark, data_dir), BY_TRIAL)


PREDICTION_LISTS_SQL = f"""
    SELECT g AS trial, user_id, count(*) AS n_items,
           list(struct_pack(item_id, prediction) ORDER BY prediction DESC, item_id) AS predictions
    FROM {sql.SCORES} GROUP BY ALL
"""


def prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the prediction lists, highest prediction first, to bound the row size."""
    return ranking.prediction_lists(
        inputs.scores(spark, data_dir), BY_TRIAL, _ITEMS_PER_PAGE
    )


PREDICTION_PAGES_SQL = f"""
    SELECT g AS trial, user_id, (place - 1) // {_ITEMS_PER_PAGE} AS page, count(*) AS n_items,
           list(struct_pack(item_id, prediction) ORDER BY place) AS predictions
    FROM (SELECT *, row_number() OVER (PARTITION BY g, user_id ORDER BY prediction DESC, item_id)
                        AS place
          FROM {sql.SCORES})
    GROUP BY ALL
"""


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten predictions."""
    ranked = ranking.top_n(
        inputs.scores(spark, data_dir), by=BY_TRIAL, tie_decimals=SCORE_DECIMALS
    )
    return ranked.select("trial", "user_id", "rank", "item_id", "prediction")


TOP_TEN_SQL = f"""
    SELECT g AS trial, user_id, row_number() OVER (
               PARTITION BY g, user_id ORDER BY round(prediction, 9) DESC, item_id)::INT AS rank,
           item_id, prediction
    FROM {sql.SCORES} QUALIFY rank <= 10
"""


def rmse_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute root mean squared error and mean absolute error against the actual ratings."""
    scores = inputs.scores(spark, data_dir)
    actuals = inputs.ratings(spark, data_dir)
    return _combine_trial_metrics(
        spark, data_dir, metrics.rmse_mae(scores, actuals, BY_TRIAL)
    )


ERRORS_SQL = f"SELECT g AS trial, scored, rmse, mae FROM {trial_quality_sql()}"


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall micro-averaged over users, treating rated items as relevant."""
    ranking_metrics = metrics.precision_recall(
        _top_n_lists(spark, data_dir), inputs.ratings(spark, data_dir), BY_TRIAL
    )
    return metrics.add_list_length_suffix(
        _combine_trial_metrics(spark, data_dir, ranking_metrics)
    )


PRECISION_RECALL_SQL = f"""
    SELECT g AS trial, n_users, recommended, relevant, hits, {sql.PRECISION_RECALL_COLUMNS} FROM {trial_quality_sql()}
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the rated catalog covered by the top-ten lists."""
    item_counts = _combine_trial_metrics(
        spark, data_dir, metrics.listed_items(_top_n_lists(spark, data_dir), BY_TRIAL)
    )
    return metrics.catalog_coverage(item_counts, inputs.ratings(spark, data_dir))


CATALOG_COVERAGE_SQL = f"""
    SELECT g AS trial, listed_items, catalog_items,
           listed_items / nullif(catalog_items, 0) AS coverage
    FROM {trial_quality_sql()}, (SELECT count(DISTINCT item_id) AS catalog_items FROM {sql.RATINGS})
"""


def average_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each evaluation metric across trials."""
    actuals = inputs.ratings(spark, data_dir)
    error_metrics = metrics.rmse_mae(inputs.scores(spark, data_dir), actuals, BY_TRIAL)
    ranking_metrics = metrics.precision_recall(
        _top_n_lists(spark, data_dir), actuals, BY_TRIAL
    )
    trial_metrics = _combine_trial_metrics(
        spark, data_dir, error_metrics, ranking_metrics
    )
    return metrics.add_list_length_suffix(metrics.average_trials(trial_metrics))


TRIAL_MEANS_SQL = f"""
    SELECT count(*) AS n_trials, avg(COLUMNS(*))
    FROM (SELECT rmse, mae, {sql.PRECISION_RECALL_COLUMNS} FROM {trial_quality_sql()})
"""


def _top_n_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_n(inputs.scores(spark, data_dir), by=BY_TRIAL)


def _combine_trial_metrics(
    spark: SparkSession, data_dir: str, *metric_dfs: DataFrame
) -> DataFrame:
    return metrics.combine_metrics(
        [inputs.trials(spark, data_dir), *metric_dfs], BY_TRIAL
    )
