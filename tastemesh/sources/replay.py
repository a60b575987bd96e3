"""Restore job input files from archived tables, for backfills and reruns.

Only the storage format changes; row contents are preserved.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import translate

from tastemesh.runtime import files
from tastemesh.runtime.scratch import new_scratch_path

MODEL_SUBFOLDER_PREFIX = "folder="


def restore_lines(archive: DataFrame, partition_columns: Sequence[str] = ()) -> str:
    """Write ``line`` as text files partitioned by ``partition_columns`` and return the path."""
    path = new_scratch_path(archive.sparkSession, "lines")
    archive.select(*partition_columns, "line").write.partitionBy(
        *partition_columns
    ).text(path)
    return path


def restore_models(archive: DataFrame) -> str:
    """Write archived models to ``model_id=<id>/folder=<name>`` and return the root path."""
    path = new_scratch_path(archive.sparkSession, "models")
    vectors_df = archive.filter("folder = 'data'").select(
        "model_id", "folder", "word", "vector"
    )
    vectors_df.write.partitionBy("model_id", "folder").parquet(path)
    # Replace line breaks with tabs to keep each record on one line; both are JSON whitespace.
    line = translate("line", "\r\n", "\t\t")
    text_df = archive.filter("folder != 'data'").select("model_id", "folder", line)
    text_df.write.mode("append").partitionBy("model_id", "folder").text(path)
    return path


def replay(
    archive: DataFrame,
    batch_key: Column,
    consume: Callable[[str], DataFrame],
    file_format: str = "parquet",
) -> DataFrame:
    """Replay an archive into a new input directory in batches, calling ``consume`` after each.

    Args:
        archive: The rows to replay. The ``text`` format writes only the ``line`` column.
        batch_key: An integer expression that assigns rows to batches and orders the batches.
        consume: Processes the files in the given input directory. Its last result is returned.
        file_format: ``parquet`` or ``text``.
    """
    spark = archive.sparkSession
    root = new_scratch_path(spark, "replay")
    df = archive.select(
        "line" if file_format == "text" else "*", batch_key.alias("delivery")
    )
    df.write.partitionBy("delivery").format(file_format).save(f"{root}/waiting")
    staged_partitions = files.list_child_names(spark, f"{root}/waiting")
    if not staged_partitions:
        return consume(f"{root}/waiting")
    for batch_id in sorted(
        int(name.removeprefix("delivery=")) for name in staged_partitions
    ):
        files.move(
            spark, f"{root}/waiting/delivery={batch_id}", f"{root}/inbox/{batch_id}"
        )
        result = consume(f"{root}/inbox")
    return result
