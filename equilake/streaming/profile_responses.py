"""Keep the profile table current from a stream of landed profile responses.

A streaming aggregate keeps, per ticker, the valid profile with the latest
``fetched_at`` (ties: larger response id) in Spark's state store; each
micro-batch rewrites the keyed table from that state. The max is
order-independent, so arrival order does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from equilake.schemas import PROFILE_COLUMNS
from equilake.sources import payloads
from equilake.streaming.common import batch_path, landed_stream, run_available

RESPONSE_SCHEMA = "response_id bigint, ticker string, status int, body string, fetched_at timestamp"


def profile_stream(spark: SparkSession, source_dir: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Fold every profile response landed so far into the profile table."""
    stream = landed_stream(spark, source_dir, "profile_responses", RESPONSE_SCHEMA,
                           max_files_per_trigger)
    valid = payloads.ingest_profile_payloads(stream)
    latest = payloads.pick_profile_per_ticker(valid)
    versions = os.path.join(out_dir, "profiles")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(
            batch_path(versions, batch_id))
        # Publish the version only once it is complete.
        batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long").write.mode(
            "overwrite").parquet(os.path.join(out_dir, "current_version"))

    run_available(latest, process, os.path.join(out_dir, "_checkpoint"), output_mode="complete")


def current_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of the profile table."""
    version = spark.read.parquet(os.path.join(out_dir, "current_version")).first()["batch_id"]
    return spark.read.parquet(batch_path(os.path.join(out_dir, "profiles"), version)).select(
        *PROFILE_COLUMNS)


