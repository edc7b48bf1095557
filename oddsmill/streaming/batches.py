"""File stream readers and micro-batch execution with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from oddsmill import files
from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.session import short_lived_scratch

# Minimum number of micro-batches that a stream adds to a merged table before rewriting it.
BATCHES_PER_REWRITE = 32
# A backlog is processed in batches of about this size, so a restart repeats at most one of them.
BYTES_PER_BATCH = 64 << 30


def build_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
    consumed: str | None = None,
) -> DataStreamReader:
    """Build a file stream reader that limits batches by file count if given, otherwise by size.

    Every trigger lists the landing directory. To keep the listing fast, set `consumed` to a
    directory outside it. When a batch starts, Spark then moves the previous batch's files there,
    unmodified and under their full paths. In that case no other stream may read the landing
    directory.
    """
    # By default Spark would skip files that appear to be more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if consumed:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=consumed)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
    consumed: str | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, using the schema of `table_name`."""
    if files.is_file(spark, path):
        # A streaming source path must be a directory or a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = build_file_stream_reader(spark, files_per_batch, bytes_per_batch, consumed)
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location (`folder`) and trigger interval (`poll`) of a streaming query.

    If `poll` is an interval such as '1 minute', the query runs until stopped. Otherwise it
    terminates after processing all data that was available when it started.
    """

    folder: str
    poll: str | None = None

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Call `process_batch(batch_df, batch_id)` for each micro-batch.

        After a restart, Spark replays the unfinished batch with the same rows and batch id.
        """

        def process_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with short_lived_scratch(batch_df.sparkSession):
                process_batch(batch_df, f"{stream_id}-{batch_number}")

        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(process_with_batch_id).trigger(
            **trigger
        )
        writer.option("checkpointLocation", self.folder).start().awaitTermination()
