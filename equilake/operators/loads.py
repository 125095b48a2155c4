"""Conforming landed bars and choosing the rows a load writes.

A landed file is the set of ``bar_files`` rows sharing ``file_id``. A file
with any NULL or unparsable date is rejected whole. Among accepted rows the
winner for each ``(ticker, dt)`` is chosen with one max-over-struct
aggregate: it is associative, so map-side partial aggregation collapses a
ticker that was landed thousands of times before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions import nan_to_null, parse_vendor_date, ticker_from_file_name
from equilake.schemas import PRICE_COLUMNS

VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def conform_prices(bar_files: DataFrame, keep_file: bool = False) -> DataFrame:
    """Raw bars with a parsable date as the eight price columns (repeats kept).

    ``adjClose`` becomes ``adj_close``, NaN becomes NULL, other fields are
    dropped. ``keep_file`` also keeps ``file_id`` and ``landed_at``.
    """
    cols = [ticker_from_file_name("file_name").alias("ticker"),
            parse_vendor_date("date").alias("dt"),
            *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
            nan_to_null("adjClose").alias("adj_close"),
            F.col("volume")]
    if keep_file:
        cols += ["file_id", "landed_at"]
    return bar_files.select(*cols).where(F.col("dt").isNotNull())


def load_report(bar_files: DataFrame) -> DataFrame:
    """One row per landed file: rows, rows with a bad date, and loaded/rejected."""
    bad = parse_vendor_date("date").isNull()
    return (bar_files.groupBy("file_id")
            .agg(F.max(ticker_from_file_name("file_name")).alias("ticker"),
                 F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(bad).alias("bad_rows"))
            .withColumn("status", F.when(F.col("bad_rows") == 0, F.lit("loaded"))
                        .otherwise(F.lit("rejected"))))


def accepted_bars(bar_files: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Conformed rows of files whose every date parses, with file id and landing time."""
    report = report if report is not None else load_report(bar_files)
    loaded = report.where(F.col("status") == "loaded").select("file_id")
    return conform_prices(bar_files.join(loaded, "file_id", "left_semi"), keep_file=True)


def winning_bars(bars: DataFrame, order: list[str], key: Sequence[str] = ("ticker", "dt")) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` then by the values.

    NULL values rank lowest. ``order`` names the arrival columns, e.g.
    ``["landed_at", "file_id"]`` for files or ``["fetched_at",
    "response_id", "pos"]`` for responses.
    """
    rank = F.struct(*order, *VALUE_COLUMNS)
    return (bars.groupBy(*key).agg(F.max(rank).alias("w"))
            .select(*key, *[F.col("w")[c].alias(c) for c in VALUE_COLUMNS]))


def upsert_rows(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert or replace: incoming rows win whole; stored rows without one stay.

    ``incoming`` must be unique on ``key``; the result then is too, and
    applying the same input again changes nothing.
    """
    cols = stored.columns
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*cols))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Add only rows whose key is not stored yet; stored rows always win."""
    cols = stored.columns
    return stored.unionByName(incoming.select(*cols).join(stored.select(*key), key, "left_anti"))


def load_price_rows(bar_files: DataFrame, stored: DataFrame) -> DataFrame:
    """The price table after loading every accepted landed file into ``stored``."""
    winners = winning_bars(accepted_bars(bar_files), ["landed_at", "file_id"])
    return upsert_rows(stored.select(*PRICE_COLUMNS), winners, ["ticker", "dt"])


def dividend_history(bar_files: DataFrame) -> DataFrame:
    """Cash dividends per ticker and day from accepted landed files.

    For each ``(ticker, dt)`` the latest accepted file (by ``landed_at``, then
    ``file_id``) gives the amount; days where that file reports no positive
    ``divCash`` are not dividends.
    """
    report = load_report(bar_files)
    loaded = report.where(F.col("status") == "loaded").select("file_id")
    rows = (bar_files.join(loaded, "file_id", "left_semi")
            .select(ticker_from_file_name("file_name").alias("ticker"),
                    parse_vendor_date("date").alias("dt"), "landed_at", "file_id",
                    nan_to_null("divCash").alias("div_cash")))
    latest = (rows.groupBy("ticker", "dt")
              .agg(F.max(F.struct("landed_at", "file_id", "div_cash")).alias("w")))
    return (latest.select("ticker", "dt", F.col("w.div_cash").alias("div_cash"))
            .where(F.col("div_cash") > 0))


def bar_versions(bar_files: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of every daily bar, with the time span in which it was the known one.

    The stored row comes first (``known_from`` NULL), then the rows of accepted files
    in the order of landing. A row that repeats the values before it is no new
    version; a value that comes back after a change is. The newest versions
    (``known_to`` NULL) are the table that a load of all files gives.
    """
    landed = accepted_bars(bar_files).select("ticker", "dt", "landed_at", "file_id", F.struct(*VALUE_COLUMNS).alias("bar"))
    first = stored.select("ticker", "dt", F.lit(None).cast("timestamp").alias("landed_at"),
                          F.lit(None).cast("long").alias("file_id"), F.struct(*VALUE_COLUMNS).alias("bar"))
    # Dealt by day once: the choice inside a file and the order of files both need no more.
    rows = (landed.unionByName(first).repartition("ticker", "dt")
            .groupBy("ticker", "dt", "landed_at", "file_id").agg(F.max("bar").alias("bar")))
    day = Window.partitionBy("ticker", "dt").orderBy("landed_at", "file_id")
    clean = F.struct(*[nan_to_null(f"bar.{c}").alias(c) for c in VALUE_COLUMNS[:-1]], "bar.volume")
    changed = (rows.withColumn("clean", clean)
               .withColumn("same", F.col("clean").eqNullSafe(F.lag("clean").over(day))).where(~F.col("same")))
    return changed.select("ticker", "dt", F.row_number().over(day).alias("version"), "bar.*",
                          F.col("landed_at").alias("known_from"), F.lead("landed_at").over(day).alias("known_to"))


def adjusted_close_check(prices: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Stored adjusted closes next to closes rebuilt from landed splits and cash dividends.

    A landed day multiplies all closes before it by 1 / split - dividend / previous close.
    ``rebuilt_close`` is NULL for tickers without landed bars and where such a
    factor isn't positive; ``ratio`` is adj_close / rebuilt_close. Numbers that
    aren't finite count as NULL.
    """
    def finite(name: str) -> F.Column:
        return F.when(~F.isnan(name) & (F.abs(name) < float("inf")), F.col(name))

    rank = F.struct("landed_at", "file_id", finite("close").alias("close"), finite("divCash").alias("dividend"),
                    finite("splitFactor").alias("split"))
    landed = (bar_files.withColumn("ticker", ticker_from_file_name("file_name"))
              .withColumn("dt", parse_vendor_date("date")).where("dt IS NOT NULL")
              .groupBy("ticker", "dt").agg(F.max(rank).alias("bar")).select("ticker", "dt", "bar.*"))
    before = Window.partitionBy("ticker").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(before)
    split = F.when(F.col("split") > 0, F.col("split")).otherwise(1.0)
    factor = 1 / split - F.coalesce(F.col("dividend") / previous, F.lit(0.0))
    factors = landed.select("ticker", "dt", factor.alias("factor"))
    # From the newest day back, a stored row before the landed one of its day: it meets later days only.
    back = (Window.partitionBy("ticker").orderBy(F.desc("dt"), F.col("factor").isNotNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = (prices.select("ticker", "dt", finite("close").alias("close"), finite("adj_close").alias("adj_close"))
            .unionByName(factors, allowMissingColumns=True))
    known = F.count("factor").over(Window.partitionBy("ticker")) > 0
    positive = F.coalesce(F.min("factor").over(back) > 0, F.lit(True))
    rebuilt = F.col("close") * F.coalesce(F.product("factor").over(back), F.lit(1.0))
    return (both.withColumn("rebuilt_close", F.when(known & positive, rebuilt)).where("factor IS NULL")
            .select("ticker", "dt", "close", "adj_close", "rebuilt_close",
                    F.try_divide("adj_close", "rebuilt_close").alias("ratio")))
