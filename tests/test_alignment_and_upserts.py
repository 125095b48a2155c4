"""As-of alignment, the fundamentals upsert and approximate summaries."""

import datetime as dt
import os

import pandas as pd

from equilake.functions import hash_id
from equilake.operators.fundamentals import align_prices_with_fundamentals, filed_figures
from equilake.plans import fundamentals, prices
from equilake.session import run_dir
from equilake.schemas import HEADLINE_FACTS
from tests import facts_rules as ref
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def test_alignment_never_looks_ahead(spark):
    bars = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, d), 10.0 + d) for d in (2, 3, 4, 5)]
        + [("BBB", dt.date(2024, 1, 3), float("nan"))],
        "ticker string, dt date, close double")
    quarters = spark.createDataFrame([
        (1, "AAA", 2023, "Q3", dt.date(2023, 9, 30), dt.date(2024, 1, 3), 100.0, 2.0, 5.0, 1.0),
        (1, "AAA", 2023, "Q4", dt.date(2023, 12, 31), dt.date(2024, 1, 5), 200.0, 4.0, 6.0, 2.0),
        (2, None, 2023, "Q4", dt.date(2023, 12, 31), dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0),
    ], "cik bigint, ticker string, fy int, fp string, period_end date, available_date date, "
       "shares_out double, eps_diluted double, revenue double, net_income double")
    got = {(r.ticker, r.dt): r for r in align_prices_with_fundamentals(bars, quarters).collect()}
    assert len(got) == 5
    assert got[("AAA", dt.date(2024, 1, 2))].fp is None
    assert got[("AAA", dt.date(2024, 1, 3))].fp == "Q3"
    assert got[("AAA", dt.date(2024, 1, 4))].market_cap == 14.0 * 100.0
    assert got[("AAA", dt.date(2024, 1, 5))].fp == "Q4"
    assert got[("AAA", dt.date(2024, 1, 5))].price_to_eps == 15.0 / 4.0
    assert got[("BBB", dt.date(2024, 1, 3))].close is None


def test_figures_are_of_the_reported_period_and_the_newest_public_one_counts(spark):
    """Facts made up for the test: a quarter, a late filing for an older one, an amendment and an 8-K."""
    concepts = {name: (concept, unit) for name, (concept, unit) in HEADLINE_FACTS.items()}
    day = dt.date
    facts = [  # accn, figure, start, end, value
        ("q2", "eps_diluted", day(2024, 4, 1), day(2024, 6, 30), 2.0),
        ("q2", "eps_diluted", day(2024, 1, 1), day(2024, 6, 30), 5.0),
        ("q2", "eps_diluted", day(2023, 4, 1), day(2023, 6, 30), 9.0),
        ("q2", "shares_out", None, day(2024, 7, 20), 100.0),
        ("late", "eps_diluted", day(2024, 1, 1), day(2024, 3, 31), 3.0),
        ("again", "eps_diluted", day(2024, 4, 1), day(2024, 6, 30), 1.0),
        ("event", "eps_diluted", day(2024, 7, 1), day(2024, 9, 30), 7.0),
    ]
    numeric = (spark.createDataFrame([(a, *concepts[f], s, e, v) for a, f, s, e, v in facts],
                                     "accn string, concept string, unit string, period_start date, "
                                     "period_end date, value double")
               .withColumn("concept_id", hash_id("concept")).withColumn("unit_id", hash_id("unit")))
    filings = spark.createDataFrame(
        [("q2", 1, "10-Q", 2024, "Q2", day(2024, 8, 1)), ("late", 1, "10-Q", 2024, "Q1", day(2024, 8, 5)),
         ("again", 1, "10-Q", 2024, "Q2", day(2024, 8, 9)), ("event", 1, "8-K", 2024, None, day(2024, 8, 2))],
        "accn string, cik bigint, form string, fy int, fp string, filed_date date")
    tickers = spark.createDataFrame([(1, "AAA"), (1, "AAA-B")], "cik bigint, ticker string")
    bars = spark.createDataFrame([(t, day(2024, 8, d), 10.0) for t in ("AAA", "AAA-B") for d in (1, 6, 9)]
                                 + [("AAA", day(2024, 7, 31), 10.0)], "ticker string, dt date, close double")
    found = align_prices_with_fundamentals(bars, filed_figures(numeric, filings).join(tickers, "cik")).collect()
    got = {(r.ticker, r.dt.day): (r.eps_diluted, r.shares_out) for r in found}
    assert got == {("AAA", 31): (None, None), **{(t, d): (eps, shares) for t in ("AAA", "AAA-B")
                   for d, eps, shares in [(1, 2.0, 100.0), (6, 2.0, 100.0), (9, 1.0, None)]}}


def test_alignment_keeps_every_bar(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = fundamentals.price_fundamental_alignment(spark, d)
    assert got.count() == prices.load_prices(spark, d).count()


def test_upsert_fundamentals_equals_brute_force(spark):
    d = os.path.join(data_root(), "odd")
    docs = ref.documents(d)
    newest = ref.latest(docs)
    newest_ids = {x["doc_id"] for x in newest}
    earlier = ref.latest([x for x in docs if x["doc_id"] not in newest_ids])
    first = ref.numeric(ref.flatten(earlier))
    second = ref.numeric(ref.flatten(newest))
    merged = {**{k: v for k, v in first.items() if k not in second}, **second}
    cols = ["fact_id", "cik", "accn", "concept_id", "unit_id", "period_start", "period_end",
            "frame", "value", "decimals", "created_at"]
    expected = pd.DataFrame([{**f, "value": float(f["val"]), "decimals": None,
                              "created_at": pd.Timestamp("2026-01-01")} for f in merged.values()])
    out = run_dir(spark, "t")
    for written in (1, 2):  # a second call on the same folder replaces every row by itself
        assert_same_rows(fundamentals.upsert_fundamentals(spark, d, out_dir=out), expected[cols])
        assert all(len(os.listdir(os.path.join(out, name))) == written
                   for name in ("dim_entity", "dim_filing", "dim_concept", "dim_unit", "fact_numeric", "fact_text"))


def test_approx_summary_within_five_percent(spark):
    for folder in ["sf0.01", "sf0.1"]:
        d = os.path.join(data_root(), folder)
        exact = prices.table_summary(spark, d).first()
        approx = prices.approx_table_summary(spark, d).first()
        assert abs(approx.approx_tickers - exact.total_tickers) <= 0.05 * exact.total_tickers
        assert (approx.total_rows, approx.earliest_date, approx.latest_date) == \
            (exact.total_rows, exact.earliest_date, exact.latest_date)


def test_lookups_ignore_case_and_unknown_tickers_are_empty(spark):
    d = os.path.join(data_root(), "sf0.01")
    assert prices.recent_prices(spark, d, ticker="zvq", days=4).count() == 4
    assert prices.recent_prices(spark, d, ticker="NOPE").count() == 0
    assert prices.moving_average(spark, d, ticker="nope").count() == 0
    assert prices.ticker_history(spark, d, ticker="nope").count() == 0
    empty = prices.prices_between(spark, d, a="2025-09-30", b="2025-01-01")
    assert empty.count() == 0
