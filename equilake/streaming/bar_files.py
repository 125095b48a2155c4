"""Continuous upsert of landed bar files into the price table.

A file's rows may span micro-batches and files may land out of order, and a
file is rejected whole if any of its dates is bad, so a later batch can
retract rows an earlier batch applied. Each batch therefore:

1. stores its conformed rows as candidates (partitioned by year) and its
   per-file row and bad-row counts, both under its batch id;
2. derives the status of all files from their counts so far;
3. rebuilds the years of its files: touched tickers from the base table and their
   accepted candidates, all others as they stand;
4. writes these years as a new version and then names that version in an index,
   also for years that are left without a row.

After the whole stream the table equals a batch load of all files, in any
arrival order. A replayed batch replaces its own outputs, and a version that a
stop left unfinished is never named in the index.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import nan_to_null, parse_vendor_date, ticker_from_file_name
from equilake.operators.loads import upsert_rows, winning_bars
from equilake.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from equilake.sinks.tables import stage, table_exists, with_year, write_partitioned
from equilake.streaming.common import batch_path, landed_stream, run_available

BAR_FILE_SCHEMA = ("file_id bigint, file_name string, landed_at timestamp, date string, "
                   "open double, high double, low double, close double, volume bigint, "
                   "adjOpen double, adjHigh double, adjLow double, adjClose double, "
                   "adjVolume bigint, divCash double, splitFactor double")


def _candidates(batch: DataFrame) -> DataFrame:
    dt = parse_vendor_date("date")
    return batch.select(
        "file_id", "landed_at", ticker_from_file_name("file_name").alias("ticker"),
        dt.alias("dt"), *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        nan_to_null("adjClose").alias("adj_close"), "volume", F.year(dt).alias("year"))


def file_report(counts: DataFrame) -> DataFrame:
    """One row per file from its counts in all batches: rows, bad rows, and loaded or rejected."""
    return (counts.groupBy("file_id")
            .agg(F.max("ticker").alias("ticker"), F.max("landed_at").alias("landed_at"),
                 F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad_rows"))
            .withColumn("status", F.when(F.col("bad_rows") == 0, "loaded").otherwise("rejected")))


def write_version(prices: DataFrame, years: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write ``prices`` as a new version and make it the current one of ``years``."""
    version = f"v{uuid.uuid4().hex}"
    write_partitioned(with_year(prices), os.path.join(out_dir, "prices", f"version={version}"), ["year"],
                      ["ticker", "dt"], create=True)
    (years.select("year", F.lit(version).alias("version")).coalesce(1)
     .write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "versions"), batch_id)))


def prices_before(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The table as it stood before a batch (default: as it stands), with ``year``.

    The index gives one version per year, few enough to become a partition filter.
    """
    index = spark.read.schema("year int, version string, batch_id long").parquet(os.path.join(out_dir, "versions"))
    if batch_id is not None:
        index = index.where(F.col("batch_id") < batch_id)
    current = index.groupBy("year").agg(F.max_by("version", "batch_id").alias("version")).collect()
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PRICE_SCHEMA)}, version string, year int"
    stored = spark.read.schema(schema).parquet(os.path.join(out_dir, "prices"))
    wanted = F.concat_ws("/", "version", "year").isin([f"{r.version}/{r.year}" for r in current])
    return stored.where(wanted).select(*PRICE_COLUMNS, "year")


BASE = -1  # the batch id of the table before the stream


def upsert_stream(spark: SparkSession, source_dir: str, out_dir: str, base: DataFrame,
                  max_files_per_trigger: int | None = None) -> None:
    """Upsert every bar file landed so far; ``current_prices`` reads the result.

    ``base`` is the stored table before any file of the stream; it is copied
    once. ``<out_dir>/load_report`` has one row per file after each run.
    """
    cand_root, counts_root = os.path.join(out_dir, "candidates"), os.path.join(out_dir, "file_counts")
    staging = os.path.join(out_dir, "_staging")
    if not table_exists(spark, batch_path(os.path.join(out_dir, "versions"), BASE)):
        write_version(base.select(*PRICE_COLUMNS), with_year(base).select("year").distinct(), out_dir, BASE)

    def process(batch: DataFrame, batch_id: int) -> None:
        cands = stage(_candidates(batch), staging)
        (cands.where(F.col("dt").isNotNull())
         .write.mode("overwrite").partitionBy("year").parquet(batch_path(cand_root, batch_id)))
        (cands.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("dt").isNull()).alias("bad_rows"),
                                      F.max("ticker").alias("ticker"),
                                      F.max("landed_at").alias("landed_at"),
                                      F.collect_set("ticker").alias("tickers"),
                                      F.collect_set("year").alias("years"))
         .write.mode("overwrite").parquet(batch_path(counts_root, batch_id)))
        counts = spark.read.parquet(counts_root).where(F.col("batch_id") <= batch_id)
        # Years and tickers touched by this batch's files, including earlier rows of files it
        # rejects; one value per year partition, so the years are few.
        files = counts.join(cands.select("file_id").distinct(), "file_id", "left_semi")
        tickers = files.select(F.explode("tickers").alias("ticker")).distinct()
        touched = stage(files.select(F.explode("years").alias("year")).distinct(), staging)
        years = [r.year for r in touched.collect()]
        if not years:
            return
        in_years = F.col("year").isin(years)
        loaded = file_report(counts).where(F.col("status") == "loaded").select("file_id")
        accepted = (spark.read.parquet(cand_root).where((F.col("batch_id") <= batch_id) & in_years)
                    .join(tickers, "ticker", "left_semi").join(loaded, "file_id", "left_semi"))
        first = prices_before(spark, out_dir, 0).where(in_years).join(tickers, "ticker", "left_semi")
        others = prices_before(spark, out_dir, batch_id).where(in_years).join(tickers, "ticker", "left_anti")
        rebuilt = upsert_rows(first.select(*PRICE_COLUMNS), winning_bars(accepted, ["landed_at", "file_id"]),
                              ["ticker", "dt"])
        write_version(others.select(*PRICE_COLUMNS).unionByName(rebuilt), touched, out_dir, batch_id)

    stream = landed_stream(spark, source_dir, "bar_files", BAR_FILE_SCHEMA, max_files_per_trigger)
    run_available(stream, process, os.path.join(out_dir, "_checkpoint"))
    if table_exists(spark, counts_root):
        file_report(spark.read.parquet(counts_root)).write.mode("overwrite").parquet(os.path.join(out_dir, "load_report"))


def current_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    return prices_before(spark, out_dir).select(*PRICE_COLUMNS)
