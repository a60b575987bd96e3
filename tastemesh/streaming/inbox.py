"""Read a directory as a file stream and process its micro-batches."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tastemesh.sources.lines import select_file_and_line
from tastemesh.sources.tables import SCHEMAS
from tastemesh.sources.upserts import UpsertedTable

BatchJob = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for fully written files moved into a directory or its subdirectories.

    Attributes:
        spark: The Spark session.
        folder: The input directory to monitor.
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        every: The trigger interval, such as ``"5 minutes"``. By default, the query processes the
            available files and stops, and the next run resumes from its checkpoint.
        state_partitions: The number of state store partitions, which cannot change after the
            first run. Defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def table(self, name: str) -> DataFrame:
        """Stream Parquet files using the declared schema of the named input table."""
        return self._reader().schema(SCHEMAS[name]).parquet(self.folder)

    def lines(self) -> DataFrame:
        """Stream text files as ``file, line``."""
        return select_file_and_line(self._reader().text(self.folder))

    def run(self, stream: DataFrame, output: str, process_batch: BatchJob) -> None:
        """Call ``process_batch(df, batch_id)`` for each micro-batch of a stream.

        The checkpoint location is ``<output>/progress``. After a restart, Spark replays the
        uncommitted batch with the same batch ID and rows.
        """
        self._start(stream, output, process_batch, partitions=None).awaitTermination()

    def keep_aggregates(
        self, aggregates: DataFrame, output: str, table: UpsertedTable
    ) -> None:
        """Run a streaming aggregation and upsert each micro-batch's updated rows into ``table``."""

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            if batch_id in table.batches():
                # Spark commits a batch's state only when its rows are consumed, even on a retry.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, lambda: updates_df)

        self._start(
            aggregates, output, process_batch, self.state_partitions
        ).awaitTermination()

    def _start(
        self,
        stream: DataFrame,
        output: str,
        process_batch: BatchJob,
        partitions: int | None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # Shuffle partitions can't be set per query; a query copies the session's value at startup.
        with _query_start_lock:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, partitions or original_partitions
            )
            try:
                return writer.option("checkpointLocation", f"{output}/progress").start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
