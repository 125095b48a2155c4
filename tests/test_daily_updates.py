"""Daily updates: the log against SQL, stops and restarts, and which year folders an upsert opens."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from equilake.plans import daily_updates, prices
from equilake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_SCHEMA
from equilake.session import run_dir
from equilake.sinks import tables
from tests.oracle import assert_same_rows, duckdb_result


def test_log_matches_sql(spark, odd_dir):
    assert_same_rows(daily_updates.replay_daily_updates(spark, odd_dir),
                     duckdb_result(odd_dir, daily_updates.REPLAY_DAILY_UPDATES_SQL))


def test_a_stopped_replay_goes_on_where_it_was(spark, sf0001, monkeypatch):
    out, apply, calls = run_dir(spark, "t"), tables.apply_changes, []

    def stops(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("lost")
        apply(*args, **kwargs)

    monkeypatch.setattr(tables, "apply_changes", stops)
    with pytest.raises(RuntimeError, match="lost"):
        daily_updates.replay_daily_updates(spark, sf0001, out_dir=out)
    log = daily_updates.replay_daily_updates(spark, sf0001, out_dir=out)
    assert_same_rows(log, duckdb_result(sf0001, daily_updates.REPLAY_DAILY_UPDATES_SQL))
    # Lookups read the table that the runs have left.
    last = log.orderBy(F.desc("run_date")).first()
    summary = prices.table_summary(spark, out).first()
    assert (summary.total_rows, summary.total_tickers, summary.latest_date) == (
        last.total_rows, last.total_tickers, last.latest_date)
    raw = spark.read.parquet(os.path.join(out, "raw"))
    assert raw.groupBy("ticker").agg(F.count_distinct("response_id").alias("n")).where("n > 1").isEmpty()


def bar(ticker, day, close):
    return (ticker, day, 1.0, 1.0, 1.0, close, close, 5)


def test_upserts_open_only_the_years_of_their_rows(spark):
    out = run_dir(spark, "t")
    path = os.path.join(out, "daily_prices.parquet")
    days = [dt.date(y, 3, 1) for y in (2021, 2022, 2023, 2024)]
    tables.create_price_table(spark.createDataFrame([bar("A", d, 1.0) for d in days], PRICE_SCHEMA), path)
    # A damaged file, made for this test: whoever opens the folder of 2021 fails.
    folder = os.path.join(path, "year=2021")
    for name in os.listdir(folder):
        os.remove(os.path.join(folder, name))
    with open(os.path.join(folder, "damaged.parquet"), "wb") as file:
        file.write(b"not a table")
    untouched = os.listdir(os.path.join(path, "year=2023"))
    new = [bar("A", days[1], 2.0), bar("A", days[2], 1.0), bar("B", dt.date(2025, 1, 2), 3.0)]
    incoming = spark.createDataFrame(new, PRICE_SCHEMA)
    tables.upsert_prices(spark, path, incoming, os.path.join(out, "staging"))
    stored = tables.read_price_table(spark, path).where("year > 2021").select("ticker", "dt", "close").collect()
    assert sorted(map(tuple, stored)) == [("A", days[1], 2.0), ("A", days[2], 1.0), ("A", days[3], 1.0), ("B", dt.date(2025, 1, 2), 3.0)]
    assert os.listdir(os.path.join(path, "year=2023")) == untouched

    changes = tables.changed_rows(tables.read_price_table(spark, path), tables.with_year(incoming.select(*PRICE_COLUMNS)), PRICE_KEY, "year")
    plan = changes._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert all(year in filters for year in ("2022", "2023", "2025"))


def test_stored_copies_of_a_replaced_bar_become_one(spark):
    out = run_dir(spark, "t")
    path, day = os.path.join(out, "daily_prices.parquet"), dt.date(2024, 5, 6)
    tables.create_price_table(spark.createDataFrame([bar("A", day, 1.0), bar("A", day, 2.0)], PRICE_SCHEMA), path)
    for _ in range(2):
        tables.upsert_prices(spark, path, spark.createDataFrame([bar("A", day, 2.0)], PRICE_SCHEMA), os.path.join(out, "staging"))
        assert [r.close for r in tables.read_price_table(spark, path).collect()] == [2.0]


def test_a_replay_compares_the_table_once_for_all_runs(spark, sf0001, monkeypatch):
    compare, calls = tables.changed_rows, []
    monkeypatch.setattr(tables, "changed_rows", lambda *args: calls.append(1) or compare(*args))
    assert daily_updates.replay_daily_updates(spark, sf0001).count() > 1
    assert len(calls) == 1


def test_changes_put_in_while_copying_give_the_same_table(spark):
    days = [dt.date(y, 3, 1) for y in (2022, 2023, 2024)]
    stored = [bar(t, d, 1.0) for t in "AB" for d in days]
    new = [bar("A", days[1], 2.0), bar("C", days[2], 3.0), bar("C", dt.date(2025, 1, 2), 4.0)]
    changes = tables.with_year(spark.createDataFrame(new, PRICE_SCHEMA)).withColumn("before", F.lit(None).cast("string"))
    expected = sorted({row[:2]: row for row in [*stored, *new]}.values())
    for few in (tables.FEW_CHANGES, 0):
        out = run_dir(spark, "t")
        path = os.path.join(out, "daily_prices.parquet")
        tables.create_price_table(spark.createDataFrame(stored, PRICE_SCHEMA), path)
        for _ in range(2):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(tables, "FEW_CHANGES", few)
                tables.apply_changes(spark, path, changes, PRICE_KEY, "year", os.path.join(out, "staging"), in_passing=True)
            assert sorted(map(tuple, tables.read_price_table(spark, path).drop("year").collect())) == expected
