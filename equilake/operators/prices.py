"""Lookups, windows and summaries over the stored price table.

All operators take the price table (``ticker, dt, open, high, low, close,
adj_close, volume``) as a DataFrame. Filters compare bare columns so that
they reach the Parquet scan; per-ticker work shuffles on ``ticker`` only,
and a ticker holds at most one row per trading day, so no group grows with
the size of the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions import nan_to_null
from equilake.schemas import PRICE_COLUMNS

DateLike = str | _dt.date


def date_lit(d: DateLike) -> Column:
    """A DATE literal from ``YYYY-MM-DD`` text or a ``date``."""
    return F.lit(str(d)).cast("date")


def clean_prices(prices: DataFrame) -> DataFrame:
    """The eight price columns with NaN turned into NULL."""
    return prices.select(
        "ticker", "dt",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        "volume",
    )


def prices_on_date(prices: DataFrame, d: DateLike) -> DataFrame:
    """Close of every ticker that has a bar on exactly ``d``."""
    return (prices.where(F.col("dt") == date_lit(d))
            .select("ticker", "dt", nan_to_null("close").alias("close")))


def prices_between(prices: DataFrame, a: DateLike, b: DateLike) -> DataFrame:
    """All bars with ``a <= dt <= b``; an empty range gives no rows."""
    return (prices.where((F.col("dt") >= date_lit(a)) & (F.col("dt") <= date_lit(b)))
            .select(*PRICE_COLUMNS))


def ticker_tail(prices: DataFrame, ticker: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` rows of one ticker (argument upper-cased), newest first."""
    return (prices.where(F.col("ticker") == F.lit(ticker.upper()))
            .select(*PRICE_COLUMNS)
            .orderBy(F.col("dt").desc())
            .limit(limit))


def recent_prices(prices: DataFrame, ticker: str, days: int = 10) -> DataFrame:
    """Public recent-prices lookup: like ``ticker_tail`` with ``dt`` named ``date``."""
    return ticker_tail(prices, ticker, days).withColumnRenamed("dt", "date")


def ticker_history(prices: DataFrame, ticker: str) -> DataFrame:
    """A ticker's full history, oldest first."""
    return (prices.where(F.col("ticker") == F.lit(ticker.upper()))
            .select(*PRICE_COLUMNS)
            .orderBy("dt"))


def recent_prices_all(prices: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` bars of every ticker with their rank (1 = newest).

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so only ``n`` rows per ticker and map task cross the network.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("dt").desc())
    return (prices.select(*PRICE_COLUMNS)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def moving_average_all(prices: DataFrame, rows: int = 20) -> DataFrame:
    """Mean of non-null close over each row and up to ``rows - 1`` rows before it.

    Rows, not calendar days; early rows average what exists.
    """
    w = (Window.partitionBy("ticker").orderBy("dt")
         .rowsBetween(-(rows - 1), Window.currentRow))
    close = nan_to_null("close")
    return prices.select("ticker", "dt", close.alias("close"),
                         F.avg(close).over(w).alias(f"ma_{rows}"))


def moving_average(prices: DataFrame, ticker: str, newest: int = 100,
                   rows: int = 20) -> DataFrame:
    """``moving_average_all`` for one ticker, keeping its newest ``newest`` rows."""
    one = prices.where(F.col("ticker") == F.lit(ticker.upper()))
    return (moving_average_all(one, rows)
            .orderBy(F.col("dt").desc())
            .limit(newest))


def table_summary(prices: DataFrame) -> DataFrame:
    """One row: exact distinct tickers, rows, earliest and latest date."""
    return prices.agg(
        F.count_distinct("ticker").alias("total_tickers"),
        F.count(F.lit(1)).alias("total_rows"),
        F.min("dt").alias("earliest_date"),
        F.max("dt").alias("latest_date"),
    )


def approx_table_summary(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``table_summary`` with a HyperLogLog++ ticker count (one pass, no distinct shuffle)."""
    return prices.agg(
        F.approx_count_distinct("ticker", rsd).cast("long").alias("approx_tickers"),
        F.count(F.lit(1)).alias("total_rows"),
        F.min("dt").alias("earliest_date"),
        F.max("dt").alias("latest_date"),
    )


def ticker_coverage(prices: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most recently updated tickers (ties by ticker) with day counts."""
    return (prices.groupBy("ticker")
            .agg(F.max("dt").alias("latest_date"), F.count(F.lit(1)).alias("days"))
            .orderBy(F.col("latest_date").desc_nulls_last(), F.col("ticker").asc_nulls_last())
            .limit(top))


def ticker_stats(prices: DataFrame) -> DataFrame:
    """Per ticker: day count, date range, mean close and price extremes."""
    return (clean_prices(prices).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("num_days"),
                 F.min("dt").alias("start_date"),
                 F.max("dt").alias("end_date"),
                 F.avg("close").alias("avg_close"),
                 F.max("high").alias("max_high"),
                 F.min("low").alias("min_low")))


def period_volume(prices: DataFrame, date_from: DateLike, date_to: DateLike) -> DataFrame:
    """Per ticker with rows in range: mean of non-null volume and row count."""
    return (prices_between(prices, date_from, date_to).groupBy("ticker")
            .agg(F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("days")))


def price_summary(prices: DataFrame, date_from: DateLike | None = None,
                  date_to: DateLike | None = None) -> DataFrame:
    """Per-ticker summary over a date range (the whole table by default).

    Extremes carry their dates, ties taking the latest date. The change runs
    from the first to the last bar and is NULL with fewer than two bars, a
    NULL close at either end or a zero start close.
    """
    df = clean_prices(prices)
    if date_from is not None:
        df = df.where(F.col("dt") >= date_lit(date_from))
    if date_to is not None:
        df = df.where(F.col("dt") <= date_lit(date_to))
    day = F.unix_date("dt")
    agg = df.groupBy("ticker").agg(
        F.min("dt").alias("start_date"),
        F.max("dt").alias("end_date"),
        F.count(F.lit(1)).alias("num_days"),
        F.avg("close").alias("avg_close"),
        F.max("high").alias("max_high"),
        F.max_by("dt", F.when(F.col("high").isNotNull(), F.struct("high", day))).alias("max_high_date"),
        F.min("low").alias("min_low"),
        F.min_by("dt", F.when(F.col("low").isNotNull(), F.struct("low", -day))).alias("min_low_date"),
        F.sum("volume").alias("total_volume"),
        F.avg("volume").alias("avg_volume"),
        F.min_by("close", "dt").alias("_first_close"),
        F.max_by("close", "dt").alias("_last_close"),
    )
    valid = ((F.col("num_days") >= 2) & F.col("_first_close").isNotNull()
             & F.col("_last_close").isNotNull() & (F.col("_first_close") != 0))
    change = F.col("_last_close") - F.col("_first_close")
    return agg.select(
        "ticker", "start_date", "end_date", "num_days", "avg_close",
        "max_high", "max_high_date", "min_low", "min_low_date",
        F.col("total_volume").cast("long").alias("total_volume"), "avg_volume",
        F.when(valid, change).alias("price_change"),
        F.when(valid, F.try_divide(change, F.col("_first_close")) * 100).alias("pct_change"),
    )


def implied_splits(prices: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Days on which a ticker's raw-to-adjusted close factor jumps: implied splits.

    ``factor = close / adj_close`` is the cumulative adjustment the vendor
    applied to earlier raw prices. Between two consecutive usable bars of a
    ticker, ``ratio = previous factor / factor`` is about 1 on ordinary days
    (dividends move it slightly) and equals the split ratio on a split day
    (2.0 for 2-for-1, 0.1 for a 1-for-10 reverse split). Rows whose ratio
    differs from 1 by more than ``tolerance`` (relative, either way) are
    returned. Bars without a positive close and adjusted close are skipped.
    The window holds one ticker's history, bounded by its trading days.
    """
    close, adj = nan_to_null("close"), nan_to_null("adj_close")
    usable = (prices.select("ticker", "dt", close.alias("close"), adj.alias("adj_close"))
              .where((F.col("close") > 0) & (F.col("adj_close") > 0))
              .withColumn("factor", F.col("close") / F.col("adj_close")))
    w = Window.partitionBy("ticker").orderBy("dt")
    ratio = F.col("prev_factor") / F.col("factor")
    hi = 1.0 + float(tolerance)
    return (usable.withColumn("prev_dt", F.lag("dt").over(w))
            .withColumn("prev_factor", F.lag("factor").over(w))
            .where(F.col("prev_factor").isNotNull())
            .withColumn("ratio", ratio)
            .where((F.col("ratio") > F.lit(hi)) | (F.col("ratio") < F.lit(1.0 / hi)))
            .select("ticker", "dt", "prev_dt", "close", "adj_close", "ratio"))
