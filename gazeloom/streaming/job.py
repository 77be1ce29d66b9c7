"""Base class and file source shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gazeloom.runtime import work_files
from gazeloom.sources.folders import small_file_read_settings, escape_glob

FILES_PER_BATCH = 20_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read a folder as a file stream, including late-arriving files. Files must be written atomically."""
    # By default Spark ignores new files with a modification time over a week older than the latest file seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=FILES_PER_BATCH, **options
    )
    return reader.load(escape_glob(folder), file_format, schema)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an ``interval`` like ``"1 minute"`` or running until caught up."""
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            work_files()(self.apply)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/offsets")
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        with small_file_read_settings(self.spark):
            self.start(stream, interval).awaitTermination()
