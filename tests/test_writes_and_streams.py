"""Write-side jobs and streams: laws, brute-force results and plan checks."""

import datetime
import json
import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from equilake.plans import ingest, loads, streams
from equilake.session import run_dir
from tests.conftest import data_root
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
PRICE_COLS = ["ticker", "dt", "open", "high", "low", "close", "adj_close", "volume"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def _brute_upsert(stored: pd.DataFrame, incoming: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    """Latest incoming row per key by ``order`` replaces the stored row."""
    inc = incoming.copy()
    rank = [c for c in order] + ["open", "high", "low", "close", "adj_close", "volume"]
    keyed = inc.assign(**{f"_n_{c}": inc[c].isna() for c in rank[len(order):]})
    sort_cols = order + [x for c in rank[len(order):] for x in (f"_n_{c}", c)]
    asc = [True] * len(order) + [x for _ in rank[len(order):] for x in (False, True)]
    keyed = keyed.sort_values(sort_cols, ascending=asc, na_position="first")
    winners = keyed.groupby(["ticker", "dt"], dropna=False).tail(1)[PRICE_COLS]
    keys = set(zip(winners["ticker"], winners["dt"]))
    kept = stored[[(t, d) not in keys for t, d in zip(stored["ticker"], stored["dt"])]]
    return pd.concat([kept[PRICE_COLS], winners], ignore_index=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_prices_brute_force_and_idempotent(spark, folder):
    d = _dir(folder)
    out = run_dir(spark, "test-upsert")
    got = loads.upsert_prices(spark, d, out_dir=out)
    stored = spark.read.parquet(os.path.join(d, "daily_prices.parquet")).toPandas()
    from equilake.sources.payloads import ingest_price_payloads
    inc = ingest_price_payloads(spark.read.parquet(os.path.join(d, "price_responses.parquet")),
                                keep_pos=True).toPandas()
    expected = _brute_upsert(stored, inc, ["fetched_at", "response_id", "pos"])
    assert_same_rows(got, expected)
    first = got.toPandas()
    again = loads.upsert_prices(spark, d, out_dir=out)
    assert_same_rows(again, first)
    assert again.groupBy("ticker", "dt").count().where("count > 1").count() == 0 or folder == "odd"


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_price_files_twice_changes_nothing(spark, folder):
    d = _dir(folder)
    out = run_dir(spark, "test-load")
    first = loads.load_price_files(spark, d, out_dir=out).toPandas()
    from equilake.sources.tables import read_table
    loads.load_files_into(spark, read_table(spark, d, "bar_files"), os.path.join(out, "daily_prices.parquet"), out)
    assert_same_rows(spark.read.parquet(os.path.join(out, "daily_prices.parquet")).select(*PRICE_COLS), first)
    report = spark.read.parquet(os.path.join(out, "load_report"))
    rejected = report.where("status = 'rejected'").count()
    assert spark.read.parquet(os.path.join(out, "rejected_files")).select("file_id").distinct().count() == rejected


def test_partitioned_layout_prunes_and_round_trips(spark):
    d = _dir("sf0.01")
    out = run_dir(spark, "test-layout")
    got = loads.partitioned_layout(spark, d, out_dir=out)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    whole = spark.read.parquet(os.path.join(out, "daily_prices.parquet")).select(*PRICE_COLS)
    assert_same_rows(whole, spark.read.parquet(os.path.join(d, "daily_prices.parquet")).toPandas())


def test_sql_tables_law(spark):
    d = _dir("sf0.01")
    desc = loads.sql_tables(spark, d).collect()
    assert [(r.ordinal, r.column_name, r.data_type) for r in desc][:2] == [(1, "ticker", "string"),
                                                                           (2, "dt", "date")]
    n = loads.run_user_sql(spark, "SELECT count(*) AS n FROM fact_price_daily WHERE ticker = :t",
                           t="ZVQ").first().n
    assert n == spark.read.parquet(os.path.join(d, "daily_prices.parquet")).where("ticker = 'ZVQ'").count()


def test_write_raw_prices_replaces_whole_ticker(spark):
    d = _dir("sf0.01")
    out = run_dir(spark, "test-raw")
    resp = spark.read.parquet(os.path.join(d, "price_responses.parquet"))
    raw_path = os.path.join(out, "raw")
    ingest.land_raw_copies(ingest.payloads_for_tickers(resp.where("fetched_at < '2025-11-01'")), raw_path)
    final = ingest.land_raw_copies(ingest.payloads_for_tickers(resp), raw_path)
    expected = ingest.write_raw_prices(spark, d)
    assert_same_rows(final, expected.toPandas())


def _stage_landing(src: str, table: str, key: str, n_files: int, seed: int) -> str:
    """Split a table into files landed in a shuffled order, one key split across two files."""
    t = pq.read_table(src).to_pandas()
    keys = list(dict.fromkeys(t[key]))
    random.Random(seed).shuffle(keys)
    groups = [keys[i::n_files] for i in range(n_files)]
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    paths = []
    for i, g in enumerate(groups):
        part = t[t[key].isin(g)]
        if i == 0 and len(part) > 1:
            half = len(part) // 2
            for j, piece in enumerate([part.iloc[:half], part.iloc[half:]]):
                paths.append((piece, os.path.join(folder, f"{table}-{i:03d}-{j}.parquet")))
        else:
            paths.append((part, os.path.join(folder, f"{table}-{i:03d}.parquet")))
    random.Random(seed + 1).shuffle(paths)
    for k, (piece, path) in enumerate(paths):
        pq.write_table(pa.Table.from_pandas(piece, preserve_index=False,
                                            schema=pq.read_schema(src)), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def _hide_half(folder: str) -> list[tuple[str, str]]:
    names = sorted(os.listdir(folder))
    moved = []
    hold = tempfile.mkdtemp(prefix="held-")
    for n in names[len(names) // 2:]:
        os.rename(os.path.join(folder, n), os.path.join(hold, n))
        moved.append((os.path.join(hold, n), os.path.join(folder, n)))
    return moved


@pytest.mark.parametrize("folder", FOLDERS)
def test_streams_in_pieces_equal_batch(spark, folder):
    d = _dir(folder)
    cases = [
        ("bar_files", "file_id", streams.stream_bar_files_upsert, loads.load_price_files),
        ("price_responses", "response_id", streams.stream_price_responses,
         ingest.ingest_price_payloads),
        ("profile_responses", "response_id", streams.stream_profile_responses,
         ingest.write_profiles),
    ]
    for table, key, stream_job, batch_job in cases:
        landing = _stage_landing(os.path.join(d, f"{table}.parquet"), table, key, 5, seed=7)
        later = _hide_half(landing)
        out = run_dir(spark, f"test-stream-{table}")
        stream_job(spark, d, source_dir=landing, out_dir=out, max_files_per_trigger=1)
        for src, dst in later:
            os.rename(src, dst)
            os.utime(dst, None)
        got = stream_job(spark, d, source_dir=landing, out_dir=out, max_files_per_trigger=2)
        assert_same_rows(got, batch_job(spark, d).toPandas())


def test_stream_failures_side_output(spark):
    d = _dir("odd")
    out = run_dir(spark, "test-stream-failures")
    streams.stream_price_responses(spark, d, out_dir=out)
    failures = spark.read.parquet(os.path.join(out, "failures"))
    reasons = {r.reason for r in failures.collect()}
    assert reasons and all(isinstance(x, str) for x in reasons)
    body = pq.read_table(os.path.join(d, "price_responses.parquet")).to_pylist()

    def ok(r):
        if r["status"] != 200 or r["body"] is None:
            return False
        try:
            v = json.loads(r["body"])
        except ValueError:
            return False
        return isinstance(v, list) and len(v) > 0

    assert failures.count() == sum(1 for r in body if not ok(r))


def test_load_counts_side_output(spark):
    d = _dir("odd")
    out = run_dir(spark, "test-counts")
    loads.load_price_files(spark, d, out_dir=out)
    counts = spark.read.parquet(os.path.join(out, "load_counts")).first()
    report = spark.read.parquet(os.path.join(out, "load_report"))
    assert counts.files_loaded == report.where("status = 'loaded'").count()
    assert counts.files_rejected == report.where("status = 'rejected'").count() > 0


def test_stream_drops_the_year_of_a_file_that_is_rejected_later(spark):
    """Bars made up for the test: the second part of file 1 has a bad date, after the first was applied."""
    landing, out = run_dir(spark, "test-rejected-landing"), run_dir(spark, "test-rejected")
    landed = datetime.datetime(2025, 11, 3)
    columns = "file_id long, file_name string, landed_at timestamp, date string, close double"
    for i, rows in enumerate([[(1, "aaa.parquet", landed, "2031-01-02", 1.0), (2, "bbb.parquet", landed, "2025-11-03", 2.0)],
                              [(1, "aaa.parquet", landed, "n/a", 1.0)]]):
        part = os.path.join(landing, f"part-{i}")
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        os.rename(os.path.join(part, name), os.path.join(landing, f"bar_files-{i}.parquet"))
        got = streams.stream_bar_files_upsert(spark, _dir("sf0.001"), source_dir=landing, out_dir=out)
        assert got.where("year(dt) = 2031").count() == 1 - i
        assert got.where("ticker = 'BBB' AND dt = '2025-11-03'").count() == 1
    report = spark.read.parquet(os.path.join(out, "load_report")).select("file_id", "rows", "status").collect()
    assert sorted(map(tuple, report)) == [(1, 2, "rejected"), (2, 1, "loaded")]
