"""Queries that build Slope One models and predict from the rating table."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.columns import round_half_up
from tastemesh.operators import deviations, predictors
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs

_ALL = sql.unsegmented(sql.RATINGS)
_BY_POLARITY = sql.segmented_by_polarity(sql.RATINGS)
_BY_CLUSTER = sql.clustered(sql.RATINGS)
_MODEL_COLUMNS = "item_j, item_i, round(dev, 9) AS dev, weight AS support"


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rater count and mean rating for each item."""
    return deviations.item_means(inputs.ratings(spark, data_dir))


ITEM_MEANS_SQL = f"""
    SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating
    FROM {sql.RATINGS} GROUP BY item_id
"""


def item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating difference and co-rater count for each item pair."""
    return round_deviations(deviations.item_deviations(inputs.ratings(spark, data_dir)))


ITEM_DEVIATIONS_SQL = f"SELECT {_MODEL_COLUMNS} FROM {sql.support_model(_ALL)}"


def predict_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's unrated items with weighted Slope One, where there is support."""
    return predictors.predict_weighted(inputs.ratings(spark, data_dir)).drop("evidence")


WEIGHTED_PREDICTIONS_SQL = (
    f"SELECT user_id, item_id, prediction FROM {sql.predictions(_ALL)}"
)


def rating_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as a like or dislike relative to the user's mean rating."""
    return deviations.rating_polarity(inputs.ratings(spark, data_dir).drop("ts_ms"))


RATING_POLARITY_SQL = f"""
    SELECT user_id, item_id, rating, user_mean, segment AS polarity FROM {_BY_POLARITY}
"""


def bipolar_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item deviations separately for liked and disliked items."""
    return round_deviations(
        deviations.bipolar_deviations(inputs.ratings(spark, data_dir))
    )


BIPOLAR_DEVIATIONS_SQL = f"""
    SELECT segment AS polarity, {_MODEL_COLUMNS} FROM {sql.support_model(_BY_POLARITY)}
"""


def predict_bipolar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's unrated items with bi-polar Slope One, where there is support."""
    return predictors.predict_bipolar(inputs.ratings(spark, data_dir)).drop("evidence")


BIPOLAR_PREDICTIONS_SQL = f"""
    SELECT user_id, item_id, prediction FROM {sql.predictions(_BY_POLARITY)}
"""


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs with a positive Pearson correlation."""
    model = deviations.similarity_deviations(inputs.ratings(spark, data_dir))
    return model.select("item_j", "item_i", "sim", "support")


ITEM_CORRELATIONS_SQL = f"""
    SELECT item_j, item_i, weight AS sim, support FROM {sql.similarity_model(_ALL)}
"""


def similarity_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation and similarity of each positively correlated item pair."""
    model = deviations.similarity_deviations(inputs.ratings(spark, data_dir))
    return round_deviations(model).drop("support")


SIMILARITY_DEVIATIONS_SQL = f"""
    SELECT item_j, item_i, round(dev, 9) AS dev, weight AS sim FROM {sql.similarity_model(_ALL)}
"""


def predict_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's unrated items with similarity-weighted Slope One, where there is support."""
    return predictors.predict_similarity(inputs.ratings(spark, data_dir)).drop(
        "evidence"
    )


SIMILARITY_PREDICTIONS_SQL = f"""
    SELECT user_id, item_id, prediction FROM {sql.predictions(_ALL, sql.similarity_model(_ALL))}
"""


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ratings with the user's nearest initial center, dropping users without a vector."""
    ratings = inputs.ratings(spark, data_dir)
    clusters = inputs.clusters(spark, data_dir)
    return predictors.attach_clusters(ratings, clusters)


CLUSTERED_RATINGS_SQL = f"""
    SELECT user_id, item_id, rating, ts_ms, segment AS cluster_id FROM {_BY_CLUSTER}
"""


def cluster_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Slope One model per user cluster."""
    clustered_ratings = attach_clusters(spark, data_dir)
    return round_deviations(
        deviations.item_deviations(clustered_ratings, ["cluster_id"])
    )


CLUSTER_DEVIATIONS_SQL = f"""
    SELECT segment AS cluster_id, {_MODEL_COLUMNS} FROM {sql.support_model(_BY_CLUSTER)}
"""


def predict_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unrated items with weighted Slope One, using only ratings from the user's cluster."""
    ratings = inputs.ratings(spark, data_dir)
    clusters = inputs.clusters(spark, data_dir)
    predictions = predictors.predict_clustered(ratings, clusters)
    return predictions.select("user_id", "item_id", "cluster_id", "prediction")


CLUSTERED_PREDICTIONS_SQL = f"""
    SELECT user_id, item_id, cluster_id, prediction
    FROM {sql.predictions(_BY_CLUSTER)} JOIN {sql.CLUSTERS} USING (user_id)
"""


def round_deviations(model: DataFrame) -> DataFrame:
    """Round a model's deviations for output. Predictions use the unrounded values."""
    return model.withColumn("dev", round_half_up("dev"))
