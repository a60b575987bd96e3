"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_events": """event_id bigint, ts_ms bigint, user_id bigint, event_type string,
                      item_id bigint, load_date date""",
    "event_lines": "line_id bigint, file_name string, line string",
    "rating_lines": "line_id bigint, file_name string, line string",
    "cohort_lines": "line_id bigint, cohort int, line string",
    "user_ratings": "user_id bigint, item_id bigint, rating double, ts_ms bigint, load_date date",
    "candidate_scores": "trial int, user_id bigint, item_id bigint, prediction double",
    "user_links": "src bigint, dst bigint, weight double",
    "user_sequences": "sequence_id bigint, tokens array<string>",
    "user_vectors": "user_id bigint, vector array<float>, load_date date",
    "model_files": "model_id bigint, folder string, line string, word string, vector array<float>",
    "start_centers": "cluster_id bigint, center array<double>",
    "vector_requests": "request_id bigint, user_id bigint, vector array<float>, num int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
