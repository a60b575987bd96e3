"""Streaming clustering jobs for user vectors. Each returns the current snapshot of its output."""

from pyspark.sql import DataFrame

from tastemesh.operators.kmeans import assign_nearest
from tastemesh.operators.vectors import USER_VECTOR_SIZE, filter_valid_vectors
from tastemesh.plans.incremental import CenterStore
from tastemesh.runtime import files
from tastemesh.runtime.runs import RunFolder
from tastemesh.streaming.inbox import FileStreamSource


def assign_clusters(
    inbox: FileStreamSource,
    centers: DataFrame,
    output: str,
    size: int = USER_VECTOR_SIZE,
) -> DataFrame:
    """Append each incoming user's nearest fixed center to ``labels``, partitioned by batch."""
    labels = RunFolder(inbox.spark, f"{output}/labels")

    def process_batch(vectors: DataFrame, batch_id: int) -> None:
        labels.table(f"batch={batch_id}", lambda: assign_nearest(vectors, centers))

    inbox.run(
        filter_valid_vectors(inbox.table("user_vectors"), size), output, process_batch
    )
    reader = inbox.spark.read.schema(
        "user_id bigint, cluster_id bigint, distance double"
    )
    label_paths = [labels.root] if files.exists(inbox.spark, labels.root) else []
    return reader.parquet(*label_paths).drop("batch")


def kmeans(
    inbox: FileStreamSource,
    centers: DataFrame,
    output: str,
    size: int = USER_VECTOR_SIZE,
) -> DataFrame:
    """Run streaming k-means, updating each center to the running mean of its assigned vectors."""
    store = CenterStore(centers, f"{output}/centers")

    def process_batch(vectors: DataFrame, batch_id: int) -> None:
        store.apply(batch_id, vectors)

    inbox.run(
        filter_valid_vectors(inbox.table("user_vectors"), size), output, process_batch
    )
    return store.read()
