"""Price lookups and summaries over the stored ``daily_prices`` table.

Each ``*_SQL`` constant states the same result in plain SQL over a view
named ``daily_prices``, with the job's default parameters; tests run it in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilake.operators import backtests
from equilake.operators import prices as ops
from equilake.schemas import PRICE_COLUMNS
from equilake.sinks.tables import read_price_table
from equilake.sources.tables import table_path


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars of a data folder, or of the output folder of a load."""
    return read_price_table(spark, table_path(data_dir, "daily_prices")).select(*PRICE_COLUMNS)


def prices_on_date(spark: SparkSession, data_dir: str, d: str = "2025-09-30") -> DataFrame:
    """Close of every ticker on one date."""
    return ops.prices_on_date(load_prices(spark, data_dir), d)


PRICES_ON_DATE_SQL = """
SELECT ticker, dt, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM daily_prices WHERE dt = DATE '2025-09-30'
"""


def prices_between(spark: SparkSession, data_dir: str, a: str = "2025-07-01",
                   b: str = "2025-09-30") -> DataFrame:
    """All bars in a date range, both ends included."""
    return ops.prices_between(load_prices(spark, data_dir), a, b)


PRICES_BETWEEN_SQL = """
SELECT ticker, dt, open, high, low, close, adj_close, volume
FROM daily_prices WHERE dt BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
"""


def recent_prices(spark: SparkSession, data_dir: str, ticker: str = "zvq",
                  days: int = 10) -> DataFrame:
    """The newest bars of one ticker, matched ignoring case, newest first."""
    return ops.recent_prices(load_prices(spark, data_dir), ticker, days)


RECENT_PRICES_SQL = """
SELECT ticker, dt AS date, open, high, low, close, adj_close, volume
FROM daily_prices WHERE ticker = upper('zvq') ORDER BY dt DESC LIMIT 10
"""


def ticker_tail(spark: SparkSession, data_dir: str, ticker: str = "zvq",
                limit: int = 10) -> DataFrame:
    """The newest rows of one ticker with the table's own columns."""
    return ops.ticker_tail(load_prices(spark, data_dir), ticker, limit)


TICKER_TAIL_SQL = """
SELECT ticker, dt, open, high, low, close, adj_close, volume
FROM daily_prices WHERE ticker = upper('zvq') ORDER BY dt DESC LIMIT 10
"""


def ticker_history(spark: SparkSession, data_dir: str, ticker: str = "ZVQ") -> DataFrame:
    """A ticker's full stored history, oldest first."""
    return ops.ticker_history(load_prices(spark, data_dir), ticker)


TICKER_HISTORY_SQL = """
SELECT ticker, dt, open, high, low, close, adj_close, volume
FROM daily_prices WHERE ticker = 'ZVQ' ORDER BY dt
"""


def recent_prices_all(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest n bars of every ticker, ranked newest first."""
    return ops.recent_prices_all(load_prices(spark, data_dir), n)


RECENT_PRICES_ALL_SQL = """
SELECT * FROM (
  SELECT ticker, dt, open, high, low, close, adj_close, volume,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY dt DESC) AS INTEGER) AS rank
  FROM daily_prices)
WHERE rank <= 10
"""


def moving_average(spark: SparkSession, data_dir: str, ticker: str = "ZVQ") -> DataFrame:
    """Twenty-row moving average of close for one ticker, newest 100 rows."""
    return ops.moving_average(load_prices(spark, data_dir), ticker)


_MA_BODY = """
  SELECT ticker, dt, c AS close,
         avg(c) OVER (PARTITION BY ticker ORDER BY dt
                      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20
  FROM (SELECT ticker, dt, CASE WHEN isnan(close) THEN NULL ELSE close END AS c
        FROM daily_prices {where})
"""

MOVING_AVERAGE_SQL = ("SELECT * FROM (" + _MA_BODY.format(where="WHERE ticker = 'ZVQ'")
                      + ") ORDER BY dt DESC LIMIT 100")


def moving_average_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row moving average of close for every ticker and day."""
    return ops.moving_average_all(load_prices(spark, data_dir))


MOVING_AVERAGE_ALL_SQL = _MA_BODY.format(where="")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the stored price table."""
    return ops.table_summary(load_prices(spark, data_dir))


TABLE_SUMMARY_SQL = """
SELECT count(DISTINCT ticker) AS total_tickers, count(*) AS total_rows,
       min(dt) AS earliest_date, max(dt) AS latest_date
FROM daily_prices
"""


def approx_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table summary with an estimated distinct ticker count."""
    return ops.approx_table_summary(load_prices(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently updated tickers."""
    return ops.ticker_coverage(load_prices(spark, data_dir))


TICKER_COVERAGE_SQL = """
SELECT ticker, max(dt) AS latest_date, count(*) AS days
FROM daily_prices GROUP BY ticker
ORDER BY latest_date DESC NULLS LAST, ticker ASC NULLS LAST LIMIT 5
"""


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker day count, date range, mean close and extremes."""
    return ops.ticker_stats(load_prices(spark, data_dir))


_CLEAN_PRICES = """
  SELECT ticker, dt,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM daily_prices
"""

TICKER_STATS_SQL = f"""
SELECT ticker, count(*) AS num_days, min(dt) AS start_date, max(dt) AS end_date,
       avg(close) AS avg_close, max(high) AS max_high, min(low) AS min_low
FROM ({_CLEAN_PRICES}) GROUP BY ticker
"""


def period_volume(spark: SparkSession, data_dir: str, date_from: str = "2025-09-22",
                  date_to: str = "2025-09-30") -> DataFrame:
    """Per-ticker mean volume and row count inside one date range."""
    return ops.period_volume(load_prices(spark, data_dir), date_from, date_to)


PERIOD_VOLUME_SQL = """
SELECT ticker, avg(volume) AS avg_volume, count(*) AS days
FROM daily_prices WHERE dt BETWEEN DATE '2025-09-22' AND DATE '2025-09-30'
GROUP BY ticker
"""


def price_summary(spark: SparkSession, data_dir: str, date_from: str | None = None,
                  date_to: str | None = None) -> DataFrame:
    """Per-ticker price summary over a date range (default: whole table)."""
    return ops.price_summary(load_prices(spark, data_dir), date_from, date_to)


PRICE_SUMMARY_SQL = f"""
WITH p AS ({_CLEAN_PRICES}),
g AS (
  SELECT ticker, min(dt) AS start_date, max(dt) AS end_date, count(*) AS num_days,
         avg(close) AS avg_close, max(high) AS max_high, min(low) AS min_low,
         CAST(sum(volume) AS BIGINT) AS total_volume, avg(volume) AS avg_volume
  FROM p GROUP BY ticker),
hd AS (SELECT ticker, max(dt) AS max_high_date FROM p
       WHERE (ticker, high) IN (SELECT (ticker, max_high) FROM g) GROUP BY ticker),
ld AS (SELECT ticker, max(dt) AS min_low_date FROM p
       WHERE (ticker, low) IN (SELECT (ticker, min_low) FROM g) GROUP BY ticker),
fc AS (SELECT p.ticker, any_value(p.close) AS first_close FROM p JOIN g
       ON p.ticker = g.ticker AND p.dt = g.start_date GROUP BY p.ticker),
lc AS (SELECT p.ticker, any_value(p.close) AS last_close FROM p JOIN g
       ON p.ticker = g.ticker AND p.dt = g.end_date GROUP BY p.ticker)
SELECT g.ticker, start_date, end_date, num_days, avg_close, max_high, max_high_date,
       min_low, min_low_date, total_volume, avg_volume,
       CASE WHEN num_days >= 2 AND first_close IS NOT NULL AND last_close IS NOT NULL
            AND first_close <> 0 THEN last_close - first_close END AS price_change,
       CASE WHEN num_days >= 2 AND first_close IS NOT NULL AND last_close IS NOT NULL
            AND first_close <> 0 THEN (last_close - first_close) / first_close * 100
       END AS pct_change
FROM g LEFT JOIN hd USING (ticker) LEFT JOIN ld USING (ticker)
LEFT JOIN fc USING (ticker) LEFT JOIN lc USING (ticker)
"""


def implied_splits(spark: SparkSession, data_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Split days implied by jumps in the raw-to-adjusted close factor."""
    return ops.implied_splits(load_prices(spark, data_dir), tolerance)


IMPLIED_SPLITS_SQL = """
SELECT ticker, dt, prev_dt, close, adj_close, ratio FROM (
  SELECT ticker, dt, close, adj_close,
         lag(dt) OVER w AS prev_dt, lag(close / adj_close) OVER w / (close / adj_close) AS ratio
  FROM (SELECT ticker, dt, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
               CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
        FROM daily_prices)
  WHERE close > 0 AND adj_close > 0
  WINDOW w AS (PARTITION BY ticker ORDER BY dt))
WHERE ratio IS NOT NULL AND (ratio > 1.2 OR ratio < 1.0 / 1.2)
"""


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of the fifth of tickers that rose most over three months, against all tickers."""
    return backtests.momentum_backtest(load_prices(spark, data_dir))


MOMENTUM_BACKTEST_SQL = """
WITH p AS (
  SELECT ticker, year(dt) * 12 + month(dt) AS m, arg_max(adj_close, dt) AS price
  FROM daily_prices WHERE adj_close > 0 AND isfinite(adj_close) GROUP BY ALL),
e AS (
  SELECT a.m + 1 AS m, a.ticker, a.price / b.price - 1 AS signal,
         coalesce(c.price / a.price - 1, 0) AS r
  FROM p a JOIN p b ON b.ticker = a.ticker AND b.m = a.m - 3
  LEFT JOIN p c ON c.ticker = a.ticker AND c.m = a.m + 1
  WHERE a.m + 1 <= (SELECT max(year(dt) * 12 + month(dt)) FROM daily_prices)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY signal DESC, ticker)
            <= ceil(count(*) OVER (PARTITION BY m) / 5) AS held
  FROM e),
monthly AS (
  SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, count(*) AS eligible,
         count(*) FILTER (WHERE held) AS held, avg(r) FILTER (WHERE held) AS portfolio_return,
         avg(r) AS market_return
  FROM ranked GROUP BY m)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS growth FROM monthly
"""
