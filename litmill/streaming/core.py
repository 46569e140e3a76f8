"""Shared pieces of the streaming jobs: file sources and run-to-completion triggers.

Every stream reads Parquet files as they land in a folder, keeps its
progress in a checkpoint folder and runs with ``availableNow``: each run
processes everything that has landed since the last one and stops, which
is how a scheduled daily job uses Structured Streaming.  Stopping a run at
any point and starting it again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder`` whose names match ``pattern``.

    A matching folder stands for a table of several files: those that land in it are read too.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain path for a folder, but a glob for files and folders alike.
    return r.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def run_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
                wait: bool = True) -> StreamingQuery:
    """Feed every micro-batch to ``handler(df, batch_id)`` until all landed input is processed."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        q.awaitTermination()
    return q
