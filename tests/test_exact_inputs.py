"""Odd but valid inputs, with results written by hand. All rows are made up for these tests."""

import datetime as dt
import os
import uuid

import pytest

from equilake.plans import fundamentals, loads
from equilake.schemas import PRICE_SCHEMA
from equilake.session import run_dir
from equilake.sinks import tables as sinks
from equilake.sources import facts, payloads

BAR = '{"date":"2024-01-02T00:00:00.000Z","close":2.5,"volume":%s}'
DAY = dt.datetime(2025, 11, 3)


def responses(spark, bodies):
    rows = [(i, "abc", 200, body, DAY) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, ticker string, status int, body string, fetched_at timestamp")


@pytest.mark.parametrize("after", [" garbage", "]", ',{"b":2}', ',"b":[2]', ",[1]"])
def test_text_after_a_body_makes_it_fail(spark, after):
    whole, more = f"[{BAR % 1}]", f"[{BAR % 1}]{after}"
    found = payloads.ingest_price_payloads(responses(spark, [whole, more]))
    assert [r.response_id for r in found.collect()] == [0]


def test_whole_numbers_written_with_a_fraction_or_exponent(spark):
    found = payloads.ingest_price_payloads(responses(spark, [f"[{BAR % v}]" for v in ("100.0", "1.5e6", "7", "null")]))
    assert {r.response_id: r.volume for r in found.collect()} == {0: 100, 1: 1_500_000, 2: 7, 3: None}


def test_profiles_need_a_text_name_and_a_whole_body(spark):
    bodies = ['{"name":"X"}', '{"name":123}', '{"name":{"a":1}}', '{"name":"X"} junk', '{"name":""}', "{}"]
    assert [r.response_id for r in payloads.ingest_profile_payloads(responses(spark, bodies)).collect()] == [0]


def document(values, number=1, accn="a-1"):
    listed = ",".join(f'{{"accn":"{accn}","end":"2024-0{i + 1}-01","val":{v}}}' for i, v in enumerate(values))
    return (f'{{"cik":5,"entityName":"E","facts":{{"g":{{"C{number}":{{"label":"a \\"val\\": 1.10","units":{{"USD":[{listed}]}}}},'
            f'"NoUnits":{{"label":"x"}}}}}}}}')


def documents(spark, texts):
    rows = [(i, "f.json", DAY + dt.timedelta(days=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, file_name string, fetched_at timestamp, document string")


def test_fact_values_keep_their_text(spark):
    values = ["1.10", "1E3", "0.1234567890123456789012", '"n/a"', "-5"]
    parsed = facts.parse_documents(documents(spark, [document(values)]))
    assert [r.val for r in facts.flatten_facts(parsed).orderBy("pos").collect()] == [
        "1.10", "1E3", "0.1234567890123456789012", "n/a", "-5"]


def test_a_concept_without_units_has_no_facts(spark):
    row = facts.read_company_facts(documents(spark, [document(["1", "2"])])).first()
    assert (row.n_concepts, row.n_facts) == (2, 2)


def lake(spark, source, **tables):
    """A copy of a data folder with some tables replaced."""
    out = run_dir(spark, "lake")
    for name in ("daily_prices", "bar_files", "price_responses", "listing_rows", "cik_map", "profile_responses"):
        df = tables.get(name)
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet")) if df is None else df
        df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    if "facts_documents" in tables:
        tables["facts_documents"].coalesce(1).write.parquet(os.path.join(out, "facts_documents.parquet"))
    return out


def test_all_documents_are_applied_and_calls_can_follow(spark, sf0001):
    texts = [document(["1"], 1, "a-1"), document(["2"], 2, "a-2"), document(["3"], 3, "a-3")]
    folder = lake(spark, sf0001, facts_documents=documents(spark, texts))
    out = os.path.join(run_dir(spark, "facts"), uuid.uuid4().hex)
    first = fundamentals.upsert_fundamentals(spark, folder, out).count()
    assert first == 3
    assert fundamentals.upsert_fundamentals(spark, folder, out).count() == 3


def test_loads_into_an_empty_price_table(spark, sf0001):
    folder = lake(spark, sf0001, daily_prices=spark.createDataFrame([], PRICE_SCHEMA))
    assert loads.partitioned_layout(spark, folder).count() == 0
    assert loads.load_price_files(spark, folder).count() > 0
    assert loads.upsert_prices(spark, folder).count() > 0


def test_a_day_on_which_every_response_fails_leaves_the_table(spark, sf0001):
    stored = spark.read.parquet(os.path.join(sf0001, "price_responses.parquet"))
    failed = stored.selectExpr("response_id", "ticker", "start_date", "500 status", "string(null) body", "fetched_at")
    folder = lake(spark, sf0001, price_responses=failed)
    before = spark.read.parquet(os.path.join(folder, "daily_prices.parquet")).count()
    assert loads.refresh_prices(spark, folder).count() == before
    assert loads.resume_price_refresh(spark, folder).count() == before


def test_a_run_for_another_day_takes_all_its_stale_tickers(spark, sf0001):
    out, alone = run_dir(spark, "days"), run_dir(spark, "day")
    loads.run_price_refresh(spark, sf0001, out, "2025-12-01")
    loads.run_price_refresh(spark, sf0001, out, "2025-12-09")
    loads.run_price_refresh(spark, sf0001, alone, "2025-12-09")
    done = [{r.ticker for r in spark.read.parquet(f"{x}/progress/as_of=2025-12-09").collect()} for x in (out, alone)]
    assert done[0] == done[1] and done[0]


def test_loading_the_same_rows_again_rewrites_no_file(spark, sf0001):
    out = run_dir(spark, "again")
    path = os.path.join(out, "daily_prices.parquet")
    prices = spark.read.parquet(os.path.join(sf0001, "daily_prices.parquet"))
    sinks.create_price_table(prices, path)
    before = set(sinks.read_price_table(spark, path).inputFiles())
    sinks.upsert_prices(spark, path, prices.limit(200), os.path.join(out, "_staging"))
    assert set(sinks.read_price_table(spark, path).inputFiles()) == before
