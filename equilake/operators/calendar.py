"""Trading days as the stored prices show them, and the days that tickers miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every stored day with ``trades``, whether at least half of the open tickers have a row, and ``number``,
    the trading days up to it.

    A ticker is open from its first stored day to its last. One row per day of the
    calendar is left for the running counts.
    """
    spans = prices.groupBy("ticker").agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    steps = spans.select(F.inline(F.array(
        F.struct(F.col("first").alias("dt"), F.lit(1).alias("step"), F.lit(0).alias("stored")),
        F.struct(F.date_add("last", 1).alias("dt"), F.lit(-1).alias("step"), F.lit(0).alias("stored")))))
    stored = prices.groupBy("dt").agg(F.count_distinct("ticker").alias("stored")).select("dt", F.lit(0).alias("step"), "stored")
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.unionByName(stored).groupBy("dt").agg(F.sum("step").alias("step"), F.sum("stored").alias("stored"))
            .withColumn("open", F.sum("step").over(so_far)).where("stored > 0")
            .withColumn("trades", F.col("stored") * 2 >= F.col("open"))
            .select("dt", "trades", F.count_if("trades").over(so_far).alias("number")))


def calendar_gaps(prices: DataFrame, calendar: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker misses between its first and last row.

    ``landed`` has (ticker, dt) of landed bars, repeats allowed; ``landed_days`` counts the missing
    days that are among them. ``calendar`` is that of ``trading_calendar``.
    """
    days = prices.select("ticker", "dt").distinct().join(calendar, "dt")
    by_day = Window.partitionBy("ticker").orderBy("dt")
    # Stored days that aren't trading days count only as the ends of a ticker's span.
    first, last = F.lag("dt").over(by_day).isNull(), F.lead("dt").over(by_day).isNull()
    ends = days.withColumn("first", first).withColumn("last", last).where(F.col("trades") | F.col("first") | F.col("last"))
    following = F.when(~F.col("trades") & F.col("last") & ~F.col("first"), F.col("number") + 1).otherwise(F.col("number"))
    gaps = (ends.select("ticker", "dt", "number", F.lag("number").over(by_day).alias("before"), following.alias("next"))
            .where(F.col("next") - F.col("before") > 1))
    missing = gaps.select("ticker", F.col("before").alias("gap"), F.explode(F.sequence(F.col("before") + 1, F.col("next") - 1)).alias("number"))
    trading = calendar.where("trades").select("number", "dt")
    found = landed.select("ticker", "dt").distinct().withColumn("landed", F.lit(1))
    return (missing.join(trading, "number").join(found, ["ticker", "dt"], "left").groupBy("ticker", "gap")
            .agg(F.min("dt").alias("gap_start"), F.max("dt").alias("gap_end"), F.count("*").alias("missing_days"),
                 F.count("landed").alias("landed_days")).drop("gap"))
