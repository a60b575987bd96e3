"""Run output directories that let an interrupted job resume from its completed outputs."""

import dataclasses
import json
import logging
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tastemesh.runtime import files
from tastemesh.runtime.scratch import stored

logger = logging.getLogger(__name__)

_MANIFEST, _SCHEMA = "_run.json", "_schema.json"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class RunMismatchError(RuntimeError):
    """Raised when an output directory belongs to a run with different inputs or settings."""


@dataclasses.dataclass(frozen=True)
class RunFolder:
    """A job's output directory. Each output is committed once, atomically, and reused on reruns."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, **settings: object) -> "RunFolder":
        """Initialize a run directory, or resume an existing run with the same settings.

        Settings are JSON values, dataclasses or DataFrames. A DataFrame is recorded as a checksum,
        so completed outputs are never reused after the input changes. For a plain file scan, the
        checksum covers each file's path, length and modification time; otherwise, the rows.
        """
        run = cls(spark, root.rstrip("/"))
        manifest = json.dumps(settings, sort_keys=True, default=_fingerprint_setting)
        if not run.has(_MANIFEST):
            files.write_bytes(spark, run.path(_MANIFEST), manifest.encode())
        elif (
            existing := files.read_bytes(spark, run.path(_MANIFEST)).decode()
        ) != manifest:
            raise RunMismatchError(
                f"{root} belongs to the run {existing}, not to {manifest}. Choose a new output folder."
            )
        return run

    @classmethod
    def for_files(
        cls, spark: SparkSession, source: str, root: str, **settings: object
    ) -> "RunFolder":
        """Open a run directory, adding a fingerprint of the files at ``source`` to its settings."""
        return cls.open(
            spark,
            root,
            source=source,
            files=_fingerprint_files(spark, source),
            **settings,
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output has been committed."""
        return files.exists(self.spark, self.path(name))

    def child(self, name: str) -> "RunFolder":
        """Return a nested `RunFolder` for the outputs of one part of the run."""
        return RunFolder(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a Parquet output, first writing the result of ``build`` if it does not exist."""
        reader = self.spark.read
        if not self.has(name):
            df = build()
            with files.publishing(self.spark, self.path(name)) as staging:
                df.write.parquet(staging)
            logger.info("stored %s", self.path(name))
            reader = reader.schema(df.schema)
        return stored(reader.parquet(self.path(name)))

    def table_by(
        self, column: str, name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `table`, but partition the output by ``column`` to enable partition pruning.

        The schema is saved separately because an empty partitioned table has no data files.
        """
        if not self.has(name):
            df = build()
            with files.publishing(self.spark, self.path(name)) as staging:
                df.hint("rebalance", column).write.parquet(staging, partitionBy=column)
                files.write_bytes(
                    self.spark, f"{staging}/{_SCHEMA}", df.schema.json().encode()
                )
            logger.info("stored %s", self.path(name))
        schema = json.loads(
            files.read_bytes(self.spark, self.path(f"{name}/{_SCHEMA}"))
        )
        return stored(
            self.spark.read.schema(StructType.fromJson(schema)).parquet(self.path(name))
        )

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows and log the row count for each ``reason``."""
        quarantined_df = self.table(name, lambda: rejected_df)
        if logger.isEnabledFor(logging.INFO):
            reason_counts = dict(quarantined_df.groupBy("reason").count().collect())
            logger.info(
                "set aside in %s: %s", self.path(name), reason_counts or "nothing"
            )


def checksum() -> Column:
    """Return an aggregate checksum over all columns that is independent of row order."""
    return expr("string(sum(cast(xxhash64(*) AS decimal(20, 0)))) AS checksum")


def _fingerprint_setting(setting: object) -> object:
    if not isinstance(setting, DataFrame):
        return dataclasses.asdict(setting)
    is_scan = setting._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if is_scan and (uris := setting.inputFiles()):
        paths = (_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
        return {
            "schema": setting.schema.simpleString(),
            **_fingerprint_files(setting.sparkSession, *paths),
        }
    return setting.select(count("*").alias("rows"), checksum()).first().asDict()


def _fingerprint_files(spark: SparkSession, *patterns: str) -> dict:
    return _fingerprint_setting(
        files.list_files(spark, *patterns).select("path", "length", "modificationTime")
    )
