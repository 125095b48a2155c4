"""Portfolio backtests over the stored daily prices.

Tickers are first reduced to one price per month, so everything after the first
aggregate works on a small part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_number(date: str) -> F.Column:
    """Months counted through the years, so that neighbours differ by one."""
    return F.year(date) * 12 + F.month(date)


def first_day(month: str) -> F.Column:
    """The first day of a numbered month."""
    return F.make_date(F.floor((F.col(month) - 1) / 12).cast("int"), F.pmod(F.col(month) - 1, F.lit(12)) + 1, F.lit(1))


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Per ticker and month the last adjusted close that is finite and above 0."""
    usable = (F.col("adj_close") > 0) & ~F.isnan("adj_close") & (F.col("adj_close") < float("inf"))
    return (prices.where(usable).groupBy("ticker", month_number("dt").alias("month"))
            .agg(F.max_by("adj_close", "dt").alias("price")))


def momentum_backtest(prices: DataFrame, lookback: int = 3, parts: int = 5) -> DataFrame:
    """Monthly returns of the strongest tickers against all tickers, equally weighted.

    For month m every ticker with a price in m-1 and in m-1-``lookback`` can be held. The
    1/``parts`` of them (rounded up) that rose most between those months is held
    through m; equal rises go to the smaller ticker. A ticker without a price in m
    returns 0, so later data never decides who is held. ``growth`` is what one unit has become.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("month")
    earlier = F.first("price").over(by_ticker.rangeBetween(-lookback, -lookback))
    later = F.first("price").over(by_ticker.rangeBetween(1, 1))
    last_month = prices.select(F.max(month_number("dt"))).scalar()
    eligible = (month_end_prices(prices)
                .select("ticker", (F.col("month") + 1).alias("month"),
                        (F.col("price") / earlier - 1).alias("signal"),
                        F.coalesce(later / F.col("price") - 1, F.lit(0.0)).alias("return"))
                .where(F.col("signal").isNotNull() & (F.col("month") <= last_month)))
    # One month's tickers at a time: their number doesn't grow with the history.
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy(F.desc("signal"), "ticker"))
    held = F.col("place") <= F.ceil(F.col("count") / parts)
    monthly = (eligible.withColumn("place", place).withColumn("count", F.count("*").over(month))
               .groupBy("month")
               .agg(F.count("*").alias("eligible"), F.count_if(held).alias("held"),
                    F.avg(F.when(held, F.col("return"))).alias("portfolio_return"),
                    F.avg("return").alias("market_return")))
    # One row per month is left for the running product.
    growth = F.product(1 + F.col("portfolio_return")).over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.withColumn("growth", growth)
            .select(first_day("month").alias("month"), "eligible", "held", "portfolio_return", "market_return", "growth"))


def monthly_features(prices: DataFrame) -> DataFrame:
    """Per ticker and month its return, 11-month momentum, volatility of daily returns and the next month's return.

    Prices that aren't finite and above 0 don't count; ``month`` is the month's number.
    """
    usable = prices.where((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")))
    by_day, by_month = (Window.partitionBy("ticker").orderBy(c) for c in ("dt", "month"))
    monthly = (usable.select("ticker", "dt", "adj_close", month_number("dt").alias("month"),
                             (F.col("adj_close") / F.lag("adj_close").over(by_day) - 1).alias("daily"))
               .groupBy("ticker", "month").agg(F.max_by("adj_close", "dt").alias("price"), F.stddev_samp("daily").alias("volatility")))

    def price(months: int) -> F.Column:
        return F.first("price").over(by_month.rangeBetween(months, months))

    return monthly.select("ticker", "month", (F.col("price") / price(-1) - 1).alias("return_1m"),
                          (price(-1) / price(-12) - 1).alias("momentum"), "volatility",
                          (price(1) / F.col("price") - 1).alias("next_return"))


def with_known_figures(features: DataFrame, figures: DataFrame, columns: list[str]) -> DataFrame:
    """Add to each ticker and month the figures last known on the month's last day.

    ``figures`` has ticker, ``known_from`` and ``columns``. Both are put in one order per ticker and the newest is
    carried forward, so what becomes known later never reaches an earlier month.
    """
    known = figures.select("ticker", month_number("known_from").alias("month"), F.struct("known_from", *columns).alias("figures"))
    so_far = (Window.partitionBy("ticker").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    both = features.withColumn("panel", F.lit(True)).unionByName(known, allowMissingColumns=True)
    latest = F.max_by("figures", "figures.known_from").over(so_far)
    return (both.withColumn("figures", latest).where("panel")
            .select(*features.columns, *[F.col(f"figures.{c}").alias(c) for c in columns]))
