"""Stream sources and the run loop shared by the streaming jobs.

Feeds arrive as Parquet files in a landing folder; a stream reads the files of
one feed (chosen by a file-name pattern) with the feed's declared schema.
Every job writes through `foreachBatch` with a checkpoint folder, so a
restarted job resumes after the last committed micro-batch, and every sink
write is keyed by absolute values or by batch id so a replayed batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources.storage import is_directory
from ratingscope.sources.tables import table_path


def read_feed_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of one feed.

    By default the feed is the table `<folder>/<table>.parquet`: a folder of
    part files is streamed as it is, new files included; a single file is
    picked out of `folder` by name. With `pattern`, the files of `folder`
    whose names match it are streamed instead.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    path = table_path(folder, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_until_caught_up(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update") -> None:
    """Process everything available now through `sink`, then stop."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def append_until_caught_up(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None) -> None:
    """Append a stream's rows to a Parquet folder with Spark's exactly-once file sink, then stop.

    The sink's own log lists the committed files, so a replayed batch adds
    nothing and readers of `path` see each row once.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
