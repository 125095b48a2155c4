"""Continuous ingest of landed price responses.

Each micro-batch is parsed exactly as the batch ingest does; its bars and
its failed responses are written under the batch id, so a replayed batch
replaces its own output and the union over batches equals the batch ingest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from equilake.sinks.tables import run_concurrently
from equilake.sources import payloads
from equilake.streaming.common import batch_path, landed_stream, run_available

RESPONSE_SCHEMA = ("response_id bigint, ticker string, start_date string, status int, "
                   "body string, fetched_at timestamp")


def ingest_stream(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Ingest every price response landed so far; resumable from ``out_dir``."""
    stream = landed_stream(spark, source_dir, "price_responses", RESPONSE_SCHEMA,
                           max_files_per_trigger)
    bars_root, failures_root = os.path.join(out_dir, "bars"), os.path.join(out_dir, "failures")

    def process(batch: DataFrame, batch_id: int) -> None:
        run_concurrently({
            "bars": lambda: payloads.ingest_price_payloads(batch).write.mode("overwrite").parquet(
                batch_path(bars_root, batch_id)),
            "failures": lambda: payloads.price_response_failures(batch).write.mode(
                "overwrite").parquet(batch_path(failures_root, batch_id)),
        })

    run_available(stream, process, os.path.join(out_dir, "_checkpoint"))


def ingested_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """All bars ingested so far, in the batch ingest's columns."""
    cols = ["response_id", "ticker", "dt", "open", "high", "low", "close", "adj_close",
            "volume", "fetched_at"]
    return spark.read.parquet(os.path.join(out_dir, "bars")).select(*cols)
