"""Streaming jobs over landed tables, each run until everything landed so far is done.

``source_dir`` (default: ``data_dir``) is the landing folder; files named
``<table>*.parquet`` in it are the stream. Outputs and checkpoints go to a
fresh run folder unless ``out_dir`` names an earlier one to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilake.plans.loads import INGESTED_BARS_SQL
from equilake.session import run_dir
from equilake.sources.tables import read_table
from equilake.streaming import bar_files, price_jumps, price_responses, profile_responses


def stream_price_responses(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                           out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed price responses as they arrive; same rows as the batch ingest."""
    out = out_dir or run_dir(spark, "stream_price_responses")
    price_responses.ingest_stream(spark, source_dir or data_dir, out, max_files_per_trigger)
    return price_responses.ingested_bars(spark, out)


def stream_bar_files_upsert(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                            out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert landed bar files into the price table continuously."""
    out = out_dir or run_dir(spark, "stream_bar_files_upsert")
    base = read_table(spark, data_dir, "daily_prices")
    bar_files.upsert_stream(spark, source_dir or data_dir, out, base, max_files_per_trigger)
    return bar_files.current_prices(spark, out)


def stream_profile_responses(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                             out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the profile table current from landed profile responses."""
    out = out_dir or run_dir(spark, "stream_profile_responses")
    profile_responses.profile_stream(spark, source_dir or data_dir, out, max_files_per_trigger)
    return profile_responses.current_profiles(spark, out)


def price_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.1, source_dir: str | None = None,
                      out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for every ticker and day whose adjusted close jumped in a landed response."""
    out = out_dir or run_dir(spark, "price_jump_alerts")
    price_jumps.alert_stream(spark, source_dir or data_dir, out, threshold, max_files_per_trigger)
    return price_jumps.raised_alerts(spark, out)


PRICE_JUMP_ALERTS_SQL = (
    "WITH bars AS (SELECT response_id, ticker, dt, fetched_at, arg_max(struct_pack(x := adj_close), pos).x AS adj_close "
    "FROM (" + INGESTED_BARS_SQL + ") GROUP BY ALL), "
    "changes AS (SELECT *, lag(adj_close) OVER (PARTITION BY response_id ORDER BY dt) AS previous_adj_close "
    "FROM bars WHERE isfinite(adj_close) AND adj_close > 0) "
    "SELECT ticker, dt, j.first_seen, j.previous_adj_close, j.adj_close, j.change FROM (SELECT ticker, dt, arg_min(struct_pack("
    "first_seen := fetched_at, previous_adj_close, adj_close, change := adj_close / previous_adj_close - 1), "
    "(fetched_at, response_id)) AS j FROM changes WHERE abs(adj_close / previous_adj_close - 1) >= 0.1 GROUP BY ALL)"
)
