"""Small hand-built inputs with odd rows, and the results worked out by hand."""

import datetime as dt

import pytest

from equilake.functions import hash_id, is_decimal_text, normalize_cik, normalize_symbol, parse_vendor_date
from equilake.operators import prices as P
from equilake.operators.quality import check_constraints
from equilake.schemas import PRICE_SCHEMA

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


@pytest.fixture(scope="module")
def bars(spark):
    nan = float("nan")
    rows = [
        ("AAA", D1, 1.0, 1.0, 1.0, 100.0, 100.0, 100), ("AAA", D2, 1.0, 1.0, 1.0, 125.0, 125.0, 200),
        ("BBB", D1, 1.0, 1.0, 1.0, 100.0, 100.0, 0), ("BBB", D2, 1.0, 1.0, 1.0, 75.0, 75.0, 500),
        ("CCC", D1, 1.0, 1.0, 1.0, 0.0, 0.0, 100), ("CCC", D2, 1.0, 1.0, 1.0, 10.0, 10.0, 100),
        ("DDD", D1, 1.0, 1.0, 1.0, 50.0, 50.0, 100),
        ("EEE", D1, 1.0, 1.0, 1.0, None, None, 100), ("EEE", D2, 1.0, 1.0, 1.0, 20.0, 20.0, 300),
        ("FFF", D1, 1.0, 1.0, 1.0, nan, nan, 100), ("FFF", D2, 1.0, 1.0, 1.0, 20.0, 20.0, None),
    ]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def test_price_summary_two_bars(spark):
    rows = [("TEST_AAPL", dt.date(2024, 1, 1), 150.0, 155.0, 149.0, 153.0, 153.0, 1000000),
            ("TEST_AAPL", dt.date(2024, 1, 2), 153.0, 157.0, 152.0, 156.0, 156.0, 1200000)]
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    s = P.price_summary(df).first()
    assert (s.num_days, s.avg_close, s.max_high, s.min_low) == (2, 154.5, 157.0, 149.0)
    assert (s.total_volume, s.avg_volume, s.price_change) == (2200000, 1100000.0, 3.0)
    assert s.pct_change == pytest.approx(1.9607843)
    ma = [r.ma_20 for r in P.moving_average_all(df).orderBy("dt").collect()]
    assert ma == [153.0, 154.5]


def test_price_summary_ties_take_latest_date_and_single_bar(spark):
    rows = [("T", dt.date(2024, 1, 1), 1.0, 5.0, 1.0, 2.0, 2.0, 1),
            ("T", dt.date(2024, 1, 2), 1.0, 5.0, 1.0, 3.0, 3.0, 1),
            ("U", dt.date(2024, 1, 2), 1.0, 5.0, 1.0, 3.0, 3.0, None)]
    got = {r.ticker: r for r in P.price_summary(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}
    assert got["T"].max_high_date == dt.date(2024, 1, 2) == got["T"].min_low_date
    assert got["U"].price_change is None and got["U"].total_volume is None


def test_symbol_rules(spark):
    raw = ["BRK.B", "brk^b", " BRK-B ", "NA", "\tMS^Q\r", "   ", ""]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.n for r in df.select(normalize_symbol("s").alias("n")).collect()]
    assert got == ["BRK-B", "BRK-B", "BRK-B", "NA", "MS-Q", None, None]
    twice = df.select(normalize_symbol(normalize_symbol("s")).alias("n")).collect()
    assert [r.n for r in twice] == got


def test_cik_rules(spark):
    raw = ["CIK-320193", "abc", "000000320193", " 320193 ", "", None]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.c for r in df.select(normalize_cik("s").alias("c")).collect()]
    assert got == ["0000320193", None, "000000320193", "0000320193", None, None]


def test_vendor_dates(spark):
    raw = ["2024-01-02T00:00:00.000Z", "2024-01-02", "2025-02-30T00:00:00.000Z", "01/02/2024",
           "", "n/a", None, "2024-02-29T23:59:59Z", "2024-01-02\n", "2024-01-02T99:99", "2024-01-02T23:60:00",
           "2024-01-02T24:00", "2024-01-02T00:00Z\n"]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.d for r in df.select(parse_vendor_date("s").alias("d")).collect()]
    assert got == [D1, D1, None, None, None, None, None, dt.date(2024, 2, 29), *[None] * 5]


def test_numbers_are_whole_texts(spark):
    df = spark.createDataFrame([(s,) for s in ["12", "-1.5E3", ".5", "12\n", "12 ", "1,2", "", None]], "s string")
    assert [r.n for r in df.select(is_decimal_text("s").alias("n")).collect()] == [True] * 3 + [False] * 5


def test_hash_ids(spark):
    df = spark.createDataFrame([("shares",), ("USD",), ("dei:EntityCommonStockSharesOutstanding",)],
                               "k string")
    got = [r.i for r in df.select(hash_id("k").alias("i")).collect()]
    assert got == [-1498349305466487468, 3826081199286264109, 6723976623744277404]


def test_implied_splits_by_hand(spark):
    rows = [("S", dt.date(2024, 1, d), 1.0, 1.0, 1.0, c, a, 1) for d, c, a in [
        (2, 300.0, 100.0), (3, 303.0, 101.0), (4, 102.0, 102.0), (5, 103.0, 103.0),
        (8, None, 50.0), (9, 10.4, 104.0), (10, 10.0, 0.0)]]
    got = P.implied_splits(spark.createDataFrame(rows, PRICE_SCHEMA)).orderBy("dt").collect()
    # Factor 3 -> 1 is a 3-for-1 split (ratio 3); factor 1 -> 0.1 gives ratio 10.
    assert [(r.dt, r.prev_dt, round(r.ratio, 6)) for r in got] == [
        (dt.date(2024, 1, 4), D2, 3.0), (dt.date(2024, 1, 9), dt.date(2024, 1, 5), 10.0)]


def test_only_numeric_facts_can_conflict(spark):
    facts = [("a", "10-Q", 2024, "Q1", "1"), ("a", "10-Q", 2024, "Q2", "text"), ("b", "10-Q", 2024, "Q1", "1"), ("b", "10-Q", None, "Q1", "2")]
    flat = spark.createDataFrame([(*f, i) for i, f in enumerate(facts)], "accn string, form string, fy int, fp string, val string, fact_id long")
    prices = spark.createDataFrame([], PRICE_SCHEMA)
    rows = check_constraints(prices, spark.createDataFrame([], "ticker string"), flat.where(is_decimal_text("val"))).collect()
    assert {(r.table_name, r.check_name): r.violations for r in rows}["dim_filing", "conflict"] == 1
