"""Daily returns compared over time and between tickers.

A usable price is an adjusted close that is finite and above 0. A return is a usable
price over the ticker's usable price before it, minus 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.schemas import PERIODIC_FORMS


def usable_prices(prices: DataFrame) -> DataFrame:
    usable = (F.col("adj_close") > 0) & (F.col("adj_close") < float("inf"))
    return prices.where(usable).select("ticker", "dt", "adj_close")


def filing_windows(prices: DataFrame, filed_dates: DataFrame, days: int) -> DataFrame:
    """For every ticker and filing date the returns in the ``days`` before and after.

    ``filed_dates`` (column ``filed_date``) are distinct. Each price meets only the
    filing dates near its own day, through a table of day pairs that the
    calendar bounds; the rest is one aggregate on (ticker, filed_date).
    """
    near = filed_dates.select("filed_date", F.explode(F.sequence(
        F.date_sub("filed_date", days), F.date_add("filed_date", days))).alias("dt"))
    before = F.when(F.col("dt") < F.col("filed_date"), F.col("dt"))
    since = F.when(F.col("dt") >= F.col("filed_date"), F.col("dt"))
    window = (usable_prices(prices).join(near, "dt").groupBy("ticker", "filed_date")
              .agg(F.count("*").alias("trading_days"), F.min_by("adj_close", "dt").alias("first"),
                   F.max_by("adj_close", before).alias("base"), F.max_by("adj_close", since).alias("last")))
    return window.select("ticker", "filed_date", "trading_days",
                         F.when(F.col("base").isNotNull(), F.col("base") / F.col("first") - 1).alias("return_before"),
                         (F.col("last") / F.col("base") - 1).alias("return_after"))


def periodic_filings(dim_filing: DataFrame) -> DataFrame:
    """Quarterly and annual filings with a filing date."""
    return (dim_filing.where(F.col("form").isin(*PERIODIC_FORMS) & F.col("filed_date").isNotNull())
            .select("accn", "cik", "filed_date"))


def filing_returns(filings: DataFrame, tickers: DataFrame, windows: DataFrame) -> DataFrame:
    """Returns around each filing for every ticker of its company, next to the market's over the same days."""
    market = windows.groupBy("filed_date").agg(F.avg("return_after").alias("market_return"))
    return (filings.join(tickers, "cik").join(windows, ["ticker", "filed_date"]).join(market, "filed_date")
            .select("accn", "ticker", "filed_date", "trading_days", "return_before", "return_after", "market_return",
                    (F.col("return_after") - F.col("market_return")).alias("excess_return")))


#: Tickers of a block; two blocks meet in one task.
BLOCK = 512
PAIRS = "ticker string, peer string, correlation double, common_days long"


def recent_returns(prices: DataFrame, days: int) -> DataFrame:
    """Per ticker its returns of the last ``days`` days, each with the number of days to the table's latest."""
    latest = prices.select(F.max("dt")).scalar()
    previous = F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("dt"))
    returns = usable_prices(prices).select("ticker", F.date_diff(latest, "dt").alias("age"), (F.col("adj_close") / previous - 1).alias("value"))
    return (returns.where((F.col("age") < days) & F.col("value").isNotNull())
            .groupBy("ticker").agg(F.collect_list("age").alias("ages"), F.collect_list("value").alias("values")))


def correlations(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of all rows of ``x`` with all rows of ``y``, and the days they share.

    Days without a return are NaN. Pairs with fewer than ``least`` shared days, or with returns that are
    all equal on them, get NaN.
    """
    known = [~np.isnan(m) for m in (x, y)]
    # Without each ticker's mean the sums below lose no digits.
    values = [np.where(k, m - np.nanmean(m, axis=1, keepdims=True), 0.0) for k, m in zip(known, (x, y), strict=True)]
    masks = [k.astype(float) for k in known]
    n = masks[0] @ masks[1].T
    shared = np.maximum(n, 1)
    sums = values[0] @ masks[1].T, masks[0] @ values[1].T
    squares = values[0] ** 2 @ masks[1].T, masks[0] @ (values[1] ** 2).T
    spread = [s2 - s * s / shared for s2, s in zip(squares, sums, strict=True)]
    enough = n >= least
    for i, j in np.argwhere(enough & ((spread[0] < 1e-9 * squares[0]) | (spread[1] < 1e-9 * squares[1])
                                      | (squares[0] == 0) | (squares[1] == 0))):
        both = known[0][i] & known[1][j]
        enough[i, j] = np.ptp(x[i, both]) > 0 and np.ptp(y[j, both]) > 0
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (values[0] @ values[1].T - sums[0] * sums[1] / shared) / np.sqrt(spread[0] * spread[1])
    return np.where(enough, np.clip(found, -1.0, 1.0), np.nan), n.astype(np.int64)


def closest(names: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, most: int) -> pa.Table:
    """The ``most`` best peers of each name; ``peers`` are sorted, so the smaller of equal ones comes first."""
    order = np.argsort(-np.round(found, 12), axis=1, kind="stable")[:, :most]
    rows = np.arange(len(names))[:, None]
    good = ~np.isnan(found[rows, order])
    return pa.table([pa.array(x[good]) for x in (np.broadcast_to(names[:, None], order.shape), peers[order],
                                                 found[rows, order], n[rows, order])],
                    names=["ticker", "peer", "correlation", "common_days"])


def correlation_peers(prices: DataFrame, days: int = 365, least: int = 100, most: int = 5) -> DataFrame:
    """For each ticker the ``most`` others whose returns over the last ``days`` days correlate best with its own.

    Every ticker competes with every other. Tickers are dealt into blocks; a
    task takes two blocks, works out all their correlations as matrix
    products and keeps only the best of each ticker. A correlation needs ``least`` shared days.
    """
    blocks = prices.select(F.ceil(F.count_distinct("ticker") / BLOCK)).scalar().cast("int")
    block, other = F.pmod(F.hash("ticker"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (recent_returns(prices, days).withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_by("ticker").combine_chunks()
        out = np.full((rows.num_rows, days), np.nan)
        for i, (ages, values) in enumerate(zip(rows["ages"], rows["values"], strict=True)):
            out[i, ages.values.to_numpy()] = values.values.to_numpy()
        return rows["ticker"].to_numpy(zero_copy_only=False), out

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (matrix(rows.filter(pc.equal(rows["block"], number))) for number in key)
        found, n = correlations(low[1], high[1], least)
        if key[0] == key[1]:
            # One half is taken for both, so a pair has one correlation, and none with itself.
            upper = np.triu(np.ones(found.shape, bool), 1)
            found = np.where(upper, found, np.where(upper.T, found.T, np.nan))
            return closest(low[0], low[0], found, n, most)
        return pa.concat_tables([closest(low[0], high[0], found, n, most), closest(high[0], low[0], found.T, n.T, most)])

    pairs = dealt.groupBy("low", "high").applyInArrow(compare, PAIRS)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc(F.round("correlation", 12)), "peer"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("ticker", "rank", "peer", "correlation", "common_days"))
