"""File source, checkpointing and sinks shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kitchenscope.sources.csv_files import build_stream_options
from kitchenscope.sources.scratch import materialize, scratch_scope

# Micro-batch size limit when processing a backlog, unless the caller sets `files_per_batch`.
BATCH_BYTES = 64 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Stream rows from the Parquet or CSV files that arrive in a directory or match a glob."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(
            **build_stream_options(spark, path, multi_line), enforceSchema=False
        )
    if files_per_batch:
        return reader.load(path, maxFilesPerTrigger=files_per_batch)
    return reader.load(path, maxBytesPerTrigger=BATCH_BYTES)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's directory for output tables and checkpoints, and its trigger interval.

    Without an `interval`, such as "5 minutes", the job stops after processing all available data.
    Restarting with the same `folder` resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def append_to(self, stream_df: DataFrame, table_name: str) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        return (
            self._writer(stream_df)
            .format("parquet")
            .start(f"{self.folder}/{table_name}")
        )

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch's materialized new or updated rows and batch ID.

        The last batch is replayed after a failure, so `handler` must be idempotent.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Use the caller's session, since AQE is disabled in a stateful stream's session.
                handler(materialize(batch_df, spark), batch_id)

        return (
            self._writer(stream_df)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)
