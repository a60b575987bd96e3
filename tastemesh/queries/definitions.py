"""Reference definitions in DuckDB SQL, used to compose the queries' SQL statements.

They follow the standard formulas rather than the Spark execution plans. Relations carry a
dataset ID column ``g``, which is 0 when there is only one dataset.
"""

SCORE = "CASE event_type WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END"

EVENTS = f"""(
    SELECT *, {SCORE} AS score FROM shop_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL AND score > 0)"""

VALID_RATINGS = """(
    SELECT 0 AS g, user_id, item_id, rating, ts_ms FROM user_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(rating))"""

SCORES = """(
    SELECT trial AS g, user_id, item_id, max(prediction) AS prediction FROM candidate_scores
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(prediction) GROUP BY ALL)"""

VECTORS = """(
    SELECT user_id, vector::DOUBLE[] AS vector, load_date FROM user_vectors
    WHERE len(vector) = 120 AND len([x FOR x IN vector IF isfinite(x)]) = 120)"""

CENTERS = """(
    SELECT * FROM start_centers
    WHERE len(center) = 120 AND len([x FOR x IN center IF isfinite(x)]) = 120)"""

CLUSTERS = f"""(
    SELECT user_id, vector, cluster_id, list_distance(vector, center) AS distance
    FROM {VECTORS}, {CENTERS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster_id) = 1)"""


def latest_ratings(ratings: str) -> str:
    """Build SQL for the latest rating per user and item, breaking ties by highest rating."""
    return f"""(
        FROM {ratings} QUALIFY row_number() OVER (
            PARTITION BY g, user_id, item_id ORDER BY ts_ms DESC, rating DESC) = 1)"""


def strongest(events: str) -> str:
    """Build SQL for the highest score per user and item, breaking ties by latest timestamp."""
    return f"""(
        SELECT user_id, item_id, score AS rating, ts_ms FROM {events} QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY score DESC, ts_ms DESC) = 1)"""


def active(ratings: str) -> str:
    """Build SQL that filters to users with more than five ratings."""
    return f"(FROM {ratings} QUALIFY count(*) OVER (PARTITION BY user_id) > 5)"


def prepared_ratings(ratings: str, scale_ms: int | None = 86_400_000) -> str:
    """Build SQL for normalized, time-decayed ratings with a train/test ``split`` column."""
    decay = (
        "1"
        if scale_ms is None
        else f"(1 - 2 / pi() * atan((newest - ts_ms) / {scale_ms}))"
    )
    return f"""(
        SELECT g, user_id, item_id, (rating - low) / (high - low) * {decay} AS rating, ts_ms,
               if(place <= 8 * n // 10, 'train', 'test') AS split
        FROM (SELECT *, min(rating) OVER u AS low, max(rating) OVER u AS high, count(*) OVER u AS n,
                     row_number() OVER (u ORDER BY ts_ms, item_id) AS place,
                     max(ts_ms) OVER (PARTITION BY g) AS newest
              FROM {ratings} WINDOW u AS (PARTITION BY g, user_id))
        WHERE low < high)"""


def select_split(split_ratings: str, split_name: str) -> str:
    """Build SQL that selects the 'train' or 'test' rows."""
    return f"(FROM {split_ratings} WHERE split = '{split_name}')"


def unsegmented(ratings: str) -> str:
    """Build SQL that puts all ratings in one ``segment``. Pairs only form within a segment."""
    return f"(SELECT *, 0 AS segment FROM {ratings})"


def segmented_by_polarity(ratings: str) -> str:
    """Build SQL that sets each rating's ``segment`` to its polarity."""
    return f"""(
        SELECT *, avg(rating) OVER (PARTITION BY g, user_id) AS user_mean,
               if(rating - user_mean > 1e-9, 'like', 'dislike') AS segment FROM {ratings})"""


def clustered(ratings: str) -> str:
    """Build SQL that sets each rating's ``segment`` to its user's nearest initial center."""
    return f"(SELECT r.*, cluster_id AS segment FROM {ratings} r JOIN {CLUSTERS} USING (user_id))"


def support_model(segmented_ratings: str) -> str:
    """Build SQL for each ordered item pair's deviation, with the co-rater count as ``weight``."""
    return f"""(
        WITH rated AS MATERIALIZED (FROM {segmented_ratings})
        SELECT g, segment, j.item_id AS item_j, i.item_id AS item_i,
               avg(j.rating - i.rating) AS dev, count(*) AS weight
        FROM rated j JOIN rated i USING (g, segment, user_id)
        WHERE j.item_id != i.item_id GROUP BY ALL)"""


def similarity_model(segmented_ratings: str, threshold: str = "0") -> str:
    """Build SQL for each correlated item pair's deviation, with the correlation as ``weight``."""
    return f"""(
        WITH rated AS MATERIALIZED (
            SELECT *, rating - avg(rating) OVER (PARTITION BY g, item_id) AS c FROM {segmented_ratings})
        SELECT g, segment, j.item_id AS item_j, i.item_id AS item_i,
               avg(j.rating - i.rating) AS dev, count(*) AS support,
               round(sum(j.c * i.c) / sqrt(sum(j.c * j.c) * sum(i.c * i.c)), 9) AS weight
        FROM rated j JOIN rated i USING (g, segment, user_id)
        WHERE j.item_id != i.item_id GROUP BY ALL
        HAVING least(sum(j.c * j.c), sum(i.c * i.c)) >= 1e-24 AND weight > {threshold})"""


def predictions(segmented_ratings: str, model: str | None = None) -> str:
    """Build SQL for Slope One predictions of unrated items, using `support_model` by default."""
    return f"""(
        FROM (SELECT r.g, user_id, item_j AS item_id, sum(weight) AS evidence,
                     round(sum((rating + dev) * weight) / sum(weight), 9) AS prediction
              FROM {segmented_ratings} r JOIN {model or support_model(segmented_ratings)} m
                ON r.g = m.g AND r.segment = m.segment AND r.item_id = m.item_i
              GROUP BY ALL)
        ANTI JOIN {segmented_ratings} USING (g, user_id, item_id))"""


def top_n(predicted_ratings: str, n: int = 10) -> str:
    """Build SQL for each user's top ``n`` predictions with their ``rank``."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY g, user_id ORDER BY prediction DESC, item_id)::INT AS rank
        FROM {predicted_ratings} QUALIFY rank <= {n})"""


def quality(
    predicted_ratings: str, actual_ratings: str, datasets: str, n: int = 10
) -> str:
    """Build SQL for all evaluation metrics, with one row per ``g`` in ``datasets``."""
    return f"""(
        WITH guess AS MATERIALIZED (FROM {predicted_ratings}), fact AS MATERIALIZED (FROM {actual_ratings}),
        listed AS {top_n("guess", n)},
        errors AS (
            SELECT g, count(*) AS scored, sqrt(avg((prediction - rating) ** 2)) AS rmse,
                   avg(abs(prediction - rating)) AS mae
            FROM guess JOIN fact USING (g, user_id, item_id) GROUP BY g)
        SELECT g, coalesce(scored, 0) AS scored, coalesce(rmse, -1) AS rmse,
               coalesce(mae, -1) AS mae,
               (SELECT count(DISTINCT user_id) FROM listed l SEMI JOIN fact USING (g, user_id)
                WHERE l.g = s.g) AS n_users,
               (SELECT count(*) FROM listed l SEMI JOIN fact USING (g, user_id)
                WHERE l.g = s.g) AS recommended,
               (SELECT count(*) FROM fact f SEMI JOIN listed USING (g, user_id)
                WHERE f.g = s.g) AS relevant,
               (SELECT count(*) FROM listed l SEMI JOIN fact USING (g, user_id, item_id)
                WHERE l.g = s.g) AS hits,
               (SELECT count(DISTINCT item_id) FROM listed l WHERE l.g = s.g) AS listed_items
        FROM (SELECT DISTINCT g FROM {datasets}) s LEFT JOIN errors USING (g))"""


RATINGS = latest_ratings(VALID_RATINGS)
PREPARED = prepared_ratings(RATINGS)
TRAIN = select_split(PREPARED, "train")
TEST = select_split(PREPARED, "test")
PRECISION_RECALL_COLUMNS = """hits / nullif(recommended, 0) AS precision_at_10,
            hits / nullif(relevant, 0) AS recall_at_10"""
