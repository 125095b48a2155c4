"""Alerts for jumps of the adjusted close in landed price responses, as they arrive.

A response holds a ticker's history, so each is judged by itself: its jumps come
from array functions on its own row, without a shuffle. Only jumps are kept as state, the
earliest response for each ticker and day. An earlier response may arrive
later and then takes an alert's place, so no watermark ever closes one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import parse_vendor_date, trimmed_upper
from equilake.operators.prices import date_lit
from equilake.sources.payloads import DEFAULT_START, parsed_bars
from equilake.streaming.common import batch_path, landed_stream, run_available
from equilake.streaming.price_responses import RESPONSE_SCHEMA

ALERT_COLUMNS = ["first_seen", "response_id", "previous_adj_close", "adj_close", "change"]
ALERTS = ("ticker string, dt date, first_seen timestamp, response_id long, previous_adj_close double, "
          "adj_close double, change double")


def usable_bars(responses: DataFrame) -> DataFrame:
    """Each response with its ``bars``: (dt, adj_close) in the order of days, the last element of a day only."""
    def dated(bar: Column, place: Column) -> Column:
        return F.struct(parse_vendor_date(bar["date"]).alias("dt"), place.alias("place"), bar["adjClose"].alias("adj_close"))

    def last_of_day(bar: Column, place: Column) -> Column:
        return ~F.coalesce(F.get("bars", place + 1)["dt"] == bar["dt"], F.lit(False))

    bars = F.sort_array(F.filter(F.transform(parsed_bars(), dated), lambda bar: bar["dt"] >= date_lit(DEFAULT_START)))
    return (responses.select(trimmed_upper("ticker").alias("ticker"), "fetched_at", "response_id", bars.alias("bars"))
            .withColumn("bars", F.filter("bars", last_of_day))
            .withColumn("bars", F.filter("bars", lambda bar: (bar["adj_close"] > 0) & (bar["adj_close"] < float("inf")))))


def price_jumps(responses: DataFrame, threshold: float) -> DataFrame:
    """Days on which the adjusted close differs by ``threshold`` or more from the day before in the same response."""
    def against_previous(bar: Column, place: Column) -> Column:
        previous = F.get("bars", place - 1)["adj_close"]
        return F.struct(bar["dt"].alias("dt"), previous.alias("previous_adj_close"), bar["adj_close"].alias("adj_close"),
                        (bar["adj_close"] / previous - 1).alias("change"))

    jumps = F.filter(F.transform("bars", against_previous), lambda bar: F.abs(bar["change"]) >= threshold)
    return (usable_bars(responses).select("ticker", F.col("fetched_at").alias("first_seen"), "response_id", F.inline(jumps)))


def earliest(jumps: DataFrame) -> DataFrame:
    """For each ticker and day the jump of the response that was fetched first."""
    return (jumps.groupBy("ticker", "dt").agg(F.min(F.struct(*ALERT_COLUMNS)).alias("alert"))
            .select("ticker", "dt", "alert.*"))


def alert_stream(spark: SparkSession, source_dir: str, out_dir: str, threshold: float = 0.1,
                 max_files_per_trigger: int | None = None) -> None:
    """Judge every response landed so far; a later call on ``out_dir`` goes on with those landed since.

    Each batch writes the alerts that it raised or that it gave an earlier response.
    """
    stream = landed_stream(spark, source_dir, "price_responses", RESPONSE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "alerts"), batch_id))

    run_available(earliest(price_jumps(stream, threshold)), write, os.path.join(out_dir, "_checkpoint"), "update")


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far, one for each ticker and day."""
    raised = spark.read.schema(ALERTS).parquet(os.path.join(out_dir, "alerts"))
    return earliest(raised).drop("response_id")
