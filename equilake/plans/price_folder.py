"""First load of the price table from a landing folder of raw bar files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import ticker_from_file_name
from equilake.operators.loads import conform_prices, winning_bars
from equilake.operators.prices import table_summary
from equilake.plans.prices import load_prices
from equilake.session import run_dir
from equilake.sinks import tables as sinks
from equilake.sources.raw_bars import decode_raw_files
from equilake.sources.tables import read_table, table_path


def load_price_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every raw bar file of ``raw_files`` into a price table, which is created when absent.

    The output folder gets the table, a report per file (loaded, or error with
    its reason), counts of both and a summary. Lookups and screens read the new
    table when given that folder. Loading the same files again changes nothing.
    """
    out = out_dir or run_dir(spark, "load_price_folder")
    table, staging = table_path(out, "daily_prices"), os.path.join(out, "_staging")
    files = sinks.stage(decode_raw_files(read_table(spark, data_dir, "raw_files")), staging)
    report = files.select(
        "file_id", ticker_from_file_name("file_name").alias("ticker"), "landed_at", F.size("bars").alias("rows"),
        F.when(F.col("error").isNull(), "loaded").otherwise("error").alias("status"), "error")
    bars = files.where("error IS NULL").select("file_id", "file_name", "landed_at", F.inline("bars"))
    winners = winning_bars(conform_prices(bars, keep_file=True), ["landed_at", "file_id"])
    if sinks.table_exists(spark, table):
        sinks.upsert_prices(spark, table, winners, staging)
    else:
        sinks.create_price_table(winners, table)
    loaded = load_prices(spark, out)
    results = {"load_report": report, "load_counts": report.groupBy("status").count(), "summary": table_summary(loaded)}
    for name, result in results.items():
        result.write.mode("overwrite").parquet(os.path.join(out, name))
    return loaded
