"""Studies of stored prices against SQL, and on small made-up tables."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilake.operators import calendar, fundamentals, returns
from equilake.plans import studies
from equilake.schemas import PRICE_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (studies.filing_window_returns, studies.FILING_WINDOW_RETURNS_SQL),
    (studies.return_correlation_peers, studies.RETURN_CORRELATION_PEERS_SQL),
    (studies.trading_calendar_gaps, studies.TRADING_CALENDAR_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    found = job(spark, data_dir)
    assert found.count() > 0
    assert_same_rows(found, duckdb_result(data_dir, sql))


def bars(rows):
    return [(t, d, None, None, None, None, x, None) for t, d, x in rows]


def test_peers_over_several_blocks(spark, monkeypatch):
    draw = random.Random(7)
    start, rows, series = dt.date(2024, 6, 3), [], {}
    for k in range(40):
        price = 100.0
        for day in range(150):
            # Flat tickers, one with a flat half, one with too few days, and gaps at random.
            if k in (0, 1) or (k == 2 and day > 20):
                price *= 1.0
            else:
                price *= 1 + draw.gauss(0, 0.01) + 0.01 * math.sin(day * (k % 5 + 1))
            if day == 0 or (draw.random() < 0.9 and not (k == 3 and day > 90)):
                rows.append((f"T{k:02}", start + dt.timedelta(day), price))
                series.setdefault(f"T{k:02}", []).append((day, price))
    table = spark.createDataFrame(bars(rows), PRICE_SCHEMA)
    change = {t: {b[0]: b[1] / a[1] - 1 for a, b in zip(s, s[1:], strict=False)} for t, s in series.items()}
    want = []
    for t, own in change.items():
        found = []
        for peer, other in change.items():
            days = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in days], [other[d] for d in days]
            if peer != t and len(days) >= 100 and min(x) < max(x) and min(y) < max(y):
                found.append((-np.corrcoef(x, y)[0, 1], peer, len(days)))
        want += [(t, i + 1, peer, pytest.approx(-c, abs=1e-9), n) for i, (c, peer, n) in enumerate(sorted(found)[:5])]
    monkeypatch.setattr(returns, "BLOCK", 9)
    found = sorted(map(tuple, returns.correlation_peers(table).collect()))
    assert found == want
    both = {(t, p): (c, n) for t, _, p, c, n in found}
    assert all(both[p, t] == v for (t, p), v in both.items() if (p, t) in both)


def test_spans_that_begin_or_end_on_a_day_without_trading(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10)]
    rows = [(t, d, 1.0) for t in "ABCDE" for d in days if d not in (days[2], days[5])]
    # X has rows on the two days without trading only, and Y misses one day.
    rows += [("X", days[2], 1.0), ("X", days[5], 1.0), *(("Y", d, 1.0) for d in (days[0], days[3], days[3]))]
    prices = spark.createDataFrame(bars(rows), PRICE_SCHEMA)
    landed = spark.createDataFrame([("X", days[3]), ("X", days[3]), ("Y", days[2])], "ticker string, dt date")
    found = calendar.calendar_gaps(prices, calendar.trading_calendar(prices), landed).collect()
    assert sorted(map(tuple, found)) == [("X", days[3], days[4], 2, 1), ("Y", days[1], days[1], 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_panel(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    panel = studies.monthly_feature_panel(spark, data_dir).cache()
    assert_same_rows(panel.drop("revenue_ttm", "net_income_ttm"), duckdb_result(data_dir, studies.MONTHLY_PRICE_FEATURES_SQL))

    # The fundamentals of a month are those of the whole job, had only the filings up to its end existed.
    flat = studies.latest_facts(spark, data_dir).cache()
    numeric, filings = fundamentals.numeric_facts(flat).cache(), fundamentals.filings(flat).cache()
    tickers = duckdb_result(data_dir, "SELECT upper(trim(ticker, chr(9) || chr(10) || chr(13) || ' ')) AS t, min(TRY_CAST("
                            "regexp_replace(cik, '[^0-9]', '', 'g') AS BIGINT)) AS cik FROM cik_map GROUP BY ALL HAVING cik IS NOT NULL")
    company = dict(zip(tickers["t"], tickers["cik"].astype(int), strict=True))
    seen = 0
    for first, last in ((dt.date(2023, 5, 1), dt.date(2023, 5, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                        (dt.date(2025, 8, 1), dt.date(2025, 8, 31))):
        known = fundamentals.trailing_year(fundamentals.reported_periods(numeric, filings.where(F.col("filed_date") <= F.lit(last))))
        latest = {}
        for r in known.orderBy("period_end").collect():
            latest[r.cik] = (r.revenue_ttm, r.net_income_ttm)
        for r in panel.where(F.col("month") == F.lit(first)).collect():
            assert (r.revenue_ttm, r.net_income_ttm) == latest.get(company.get(r.ticker), (None, None))
            seen += r.revenue_ttm is not None
    assert seen > 10
