"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def landed_stream(spark: SparkSession, source_dir: str, table: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files ``<source_dir>/<table>*.parquet`` as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(source_dir, f"{table}*.parquet"))


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything landed so far in micro-batches, then stop.

    The checkpoint records which files each batch id covered, so running
    again later resumes with the files that landed since.
    """
    query = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")
