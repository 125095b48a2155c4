"""Studies of stored prices: event returns, peers by correlation, and missing days.

Each job's SQL statement says the same in plain terms and is what its test compares it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import normalize_cik, trimmed_upper
from equilake.operators import backtests, calendar, fundamentals, returns
from equilake.operators.loads import conform_prices
from equilake.plans.fundamentals import dedupe_by_key, latest_facts
from equilake.plans.fundamentals_sql import DEDUPE_BY_KEY_SQL
from equilake.plans.loads import CONFORM_PRICES_SQL
from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table


def filing_window_returns(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Each company's return before and after every quarterly and annual filing, against the market."""
    staging = run_dir(spark, "filing_window_returns")
    filings = stage(returns.periodic_filings(dedupe_by_key(spark, data_dir)), staging)
    windows = stage(returns.filing_windows(read_table(spark, data_dir, "daily_prices"),
                                           filings.select("filed_date").distinct(), days), staging)
    tickers = read_table(spark, data_dir, "cik_map").select(
        trimmed_upper("ticker").alias("ticker"), normalize_cik("cik").try_cast("long").alias("cik")).distinct()
    return returns.filing_returns(filings, tickers, windows)


FILING_WINDOW_RETURNS_SQL = f"""
WITH f AS MATERIALIZED (SELECT accn, cik, filed_date FROM ({DEDUPE_BY_KEY_SQL}) WHERE form IN ('10-Q', '10-K') AND filed_date IS NOT NULL),
t AS (SELECT DISTINCT upper(regexp_replace(ticker, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS ticker,
  TRY_CAST(regexp_replace(cik, '[^0-9]', '', 'g') AS BIGINT) AS cik FROM cik_map),
w AS (SELECT ticker, filed_date, count(*) AS n, arg_min(adj_close, dt) AS first, arg_max(adj_close, dt) FILTER (dt < filed_date) AS base,
  arg_max(adj_close, dt) FILTER (dt >= filed_date) AS last
  FROM daily_prices JOIN (SELECT DISTINCT filed_date FROM f) ON dt BETWEEN filed_date - 10 AND filed_date + 10
  WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY ALL),
m AS (SELECT filed_date, avg(last / base - 1) AS market FROM w GROUP BY ALL)
SELECT accn, ticker, filed_date, n AS trading_days, CASE WHEN base IS NOT NULL THEN base / first - 1 END AS return_before,
  last / base - 1 AS return_after, market AS market_return, last / base - 1 - market AS excess_return
FROM f JOIN t USING (cik) JOIN w USING (ticker, filed_date) JOIN m USING (filed_date)
"""


def return_correlation_peers(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """The five tickers whose daily returns moved most closely with each ticker's over the last year."""
    return returns.correlation_peers(read_table(spark, data_dir, "daily_prices"), days)


RETURN_CORRELATION_PEERS_SQL = """
WITH r AS (SELECT ticker, dt, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY dt) - 1 AS x
  FROM daily_prices WHERE isfinite(adj_close) AND adj_close > 0),
y AS (SELECT * FROM r WHERE x IS NOT NULL AND dt > (SELECT max(dt) FROM daily_prices) - 365),
c AS (SELECT a.ticker, b.ticker AS peer, corr(a.x, b.x) AS correlation, count(*) AS common_days
  FROM y a JOIN y b ON a.dt = b.dt AND a.ticker <> b.ticker GROUP BY ALL
  HAVING count(*) >= 100 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer) AS INTEGER) AS rank,
  peer, correlation, common_days FROM c QUALIFY rank <= 5
"""


def trading_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing inside each ticker's stored history, and how many of them landed files have."""
    prices = read_table(spark, data_dir, "daily_prices")
    days = stage(calendar.trading_calendar(prices), run_dir(spark, "trading_calendar"))
    return calendar.calendar_gaps(prices, days, conform_prices(read_table(spark, data_dir, "bar_files")))


TRADING_CALENDAR_GAPS_SQL = f"""
WITH p AS MATERIALIZED (SELECT DISTINCT ticker, dt FROM daily_prices),
span AS (SELECT ticker, min(dt) AS first, max(dt) AS last FROM p GROUP BY ticker),
days AS MATERIALIZED (SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT dt, count(*) AS stored FROM p GROUP BY dt)
  WHERE stored * 2 >= (SELECT count(*) FROM span WHERE dt BETWEEN first AND last)),
missing AS (SELECT ticker, dt, number, number - row_number() OVER (PARTITION BY ticker ORDER BY dt) AS gap
  FROM span JOIN days ON dt BETWEEN first AND last ANTI JOIN p USING (ticker, dt)),
landed AS (SELECT DISTINCT ticker, dt, 1 AS landed FROM ({CONFORM_PRICES_SQL}))
SELECT ticker, min(dt) AS gap_start, max(dt) AS gap_end, count(*) AS missing_days, count(landed) AS landed_days
FROM missing LEFT JOIN landed USING (ticker, dt) GROUP BY ticker, gap
"""


def monthly_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price and fundamental features per ticker without hindsight, and the next month's return."""
    staging = run_dir(spark, "monthly_feature_panel")
    flat = stage(latest_facts(spark, data_dir), staging)
    reports = stage(fundamentals.period_reports(fundamentals.numeric_facts(flat), fundamentals.filings(flat)), staging)
    tickers = (read_table(spark, data_dir, "cik_map")
               .groupBy(trimmed_upper("ticker").alias("ticker")).agg(F.min(normalize_cik("cik").try_cast("long")).alias("cik")))
    figures = fundamentals.trailing_year_versions(reports).join(tickers, "cik")
    panel = backtests.with_known_figures(backtests.monthly_features(read_table(spark, data_dir, "daily_prices")),
                                         figures, list(fundamentals.TRAILING_FACTS))
    return panel.select("ticker", backtests.first_day("month").alias("month"), "return_1m", "momentum", "volatility",
                        *fundamentals.TRAILING_FACTS, "next_return")


MONTHLY_PRICE_FEATURES_SQL = """
WITH d AS (SELECT ticker, dt, adj_close, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY dt) - 1 AS x
  FROM daily_prices WHERE isfinite(adj_close) AND adj_close > 0),
m AS (SELECT ticker, CAST(date_trunc('month', dt) AS DATE) AS month, arg_max(adj_close, dt) AS p, stddev_samp(x) AS volatility
  FROM d GROUP BY ALL)
SELECT m.ticker, m.month, m.p / a.p - 1 AS return_1m, a.p / y.p - 1 AS momentum, m.volatility, n.p / m.p - 1 AS next_return
FROM m LEFT JOIN m a ON a.ticker = m.ticker AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m y ON y.ticker = m.ticker AND y.month = m.month - INTERVAL 12 MONTH
LEFT JOIN m n ON n.ticker = m.ticker AND n.month = m.month + INTERVAL 1 MONTH
"""
