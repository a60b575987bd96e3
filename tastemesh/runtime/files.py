"""File and folder operations on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """Return ``path, modificationTime, length, content`` for non-empty files under ``patterns``.

    Only the columns that a query selects are read.
    """
    try:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load(list(patterns))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(error.getMessageParameters()["path"]) from None
        raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` rather than overwrite the target."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` once the block succeeds.

    This prevents readers from seeing partial output.
    """
    if exists(spark, target):
        raise FileExistsError(target)
    staging_path = _new_staging_path(posixpath.dirname(target.rstrip("/")))
    yield staging_path
    move(spark, staging_path, target)


@contextmanager
def publishing_parts(
    spark: SparkSession, folder: str, names: Mapping[str, str]
) -> Iterator[str]:
    """Stage a write like `publishing`, but publish each subfolder separately in ``folder``.

    ``names`` maps each staged subfolder to its final name. Missing subfolders are published empty.
    """
    staging_path = _new_staging_path(folder)
    yield staging_path
    for staged_name, final_name in names.items():
        fs, hadoop_path = _get_filesystem_and_path(
            spark, f"{staging_path}/{staged_name}"
        )
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
        move(spark, f"{staging_path}/{staged_name}", f"{folder}/{final_name}")
    remove_temp_folder(spark, staging_path)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named temporary folder that the caller just created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a staging path, then rename it to ``path``."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()


def _new_staging_path(folder: str) -> str:
    return posixpath.join(folder, f"_staging-{uuid.uuid4().hex}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
