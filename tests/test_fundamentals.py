"""Fundamentals jobs against the plain-Python statement of their rules."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from equilake.plans import fundamentals as jobs
from tests import facts_rules as ref
from tests.conftest import data_root
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def frame(records, columns):
    return pd.DataFrame([{c: r[c] for c in columns} for r in records], columns=columns)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = os.path.join(data_root(), request.param)
    docs = ref.documents(d)
    return d, docs, ref.flatten(ref.latest(docs))


def test_read_company_facts(spark, case):
    d, docs, _ = case
    exp = []
    for doc in docs:
        n_c = sum(len(cs) for cs in doc["facts"].values())
        n_f = sum(len(arr) for cs in doc["facts"].values() for body in cs.values()
                  for arr in (body.get("units") or {}).values())
        exp.append({"doc_id": doc["doc_id"], "cik": doc["cik"], "entity_name": doc["entity_name"],
                    "n_concepts": n_c, "n_facts": n_f})
    cols = ["doc_id", "cik", "entity_name", "n_concepts", "n_facts"]
    assert_same_rows(jobs.read_company_facts(spark, d), frame(exp, cols))


def test_flatten_facts(spark, case):
    d, docs, _ = case
    cols = ["doc_id", "cik", "ns", "concept", "unit", "pos", "accn", "period_start", "period_end",
            "val", "filed_date", "fy", "fp", "form", "frame"]
    assert_same_rows(jobs.flatten_facts(spark, d), frame(ref.flatten(docs), cols))


def test_surrogate_ids(spark, case):
    d, docs, _ = case
    keys = set()
    for f in map(ref.with_ids, ref.flatten(docs)):
        keys |= {("concept", f"{f['ns']}:{f['concept']}"), ("unit", f["unit"]), ("fact", f["fact_key"])}
    exp = [{"kind": k, "key": v, "id": ref.H(v)} for k, v in keys]
    assert_same_rows(jobs.surrogate_ids(spark, d), frame(exp, ["kind", "key", "id"]))
    shares = jobs.surrogate_ids(spark, d).where("kind = 'unit' and key = 'shares'").collect()
    assert [r.id for r in shares] in ([], [-1498349305466487468])


def test_build_numeric_facts(spark, case):
    d, _, flat = case
    exp = [{**f, "value": float(f["val"]), "decimals": None,
            "created_at": pd.Timestamp("2026-01-01 00:00:00")} for f in ref.numeric(flat).values()]
    cols = ["fact_id", "cik", "accn", "concept_id", "unit_id", "period_start", "period_end",
            "frame", "value", "decimals", "created_at"]
    assert_same_rows(jobs.build_numeric_facts(spark, d), frame(exp, cols))


def test_build_text_facts(spark, case):
    d, _, flat = case
    exp = [{**f, "value_text": f["val"]} for f in ref.text_facts(flat).values()]
    cols = ["fact_id", "cik", "accn", "concept_id", "value_text"]
    assert_same_rows(jobs.build_text_facts(spark, d), frame(exp, cols))


def test_dedupe_by_key(spark, case):
    d, _, flat = case
    cols = ["accn", "cik", "form", "fp", "fy", "filed_date", "period_end", "frame"]
    assert_same_rows(jobs.dedupe_by_key(spark, d), frame(ref.filings(flat).values(), cols))


def test_insert_if_absent(spark, case):
    d, docs, _ = case
    exp = [{"concept_id": v[0], "ns": k[0], "name": k[1], "label": v[1], "description": v[2]}
           for k, v in ref.concepts(docs).items()]
    cols = ["concept_id", "ns", "name", "label", "description"]
    assert_same_rows(jobs.insert_if_absent(spark, d), frame(exp, cols))


def test_build_dimensions(spark, case):
    d, docs, _ = case
    cols = ["cik", "ticker", "entity_name", "industry"]
    assert_same_rows(jobs.build_dimensions(spark, d), frame(ref.entities(d, docs).values(), cols))


def test_fundamentals_long_and_mart(spark, case):
    d = case[0]
    cols = ["cik", "ticker", "fy", "fp", "period_end", "concept", "value"]
    assert_same_rows(jobs.fundamentals_long(spark, d), frame(ref.long_rows(d), cols))
    mcols = ["cik", "ticker", "fy", "fp", "period_end", "shares_out", "eps_diluted", "revenue",
             "net_income"]
    expected = frame(ref.mart(d), mcols)
    assert_same_rows(jobs.mart_quarterly(spark, d), expected)
    assert_same_rows(jobs.load_fundamentals(spark, d), expected)


def test_peer_comparison_and_series(spark, case):
    d, docs, _ = case
    ents = ref.entities(d, docs)
    mart = ref.mart(d)
    industries = Counter(e["industry"] for e in ents.values() if e["industry"])
    industry = industries.most_common(1)[0][0] if industries else "Semiconductors"
    peers = [m for m in mart if m["fy"] == 2025 and m["fp"] == "Q2"
             and ents.get(m["cik"], {}).get("industry") == industry]
    peers.sort(key=lambda m: (m["revenue"] is None, -(m["revenue"] or 0), m["ticker"] or ""))
    got = jobs.peer_comparison(spark, d, industry=industry)
    assert_same_rows(got, frame(peers, ["ticker", "revenue"]), ordered=True)
    with_ticker = [m for m in mart if m["ticker"] is not None]
    if with_ticker:
        t = min(with_ticker, key=lambda m: m["cik"])["ticker"]
        series = sorted([m for m in mart if m["ticker"] == t],
                        key=lambda m: (m["period_end"] is None, m["period_end"] or 0))
        exp = pd.DataFrame({"period_end": [m["period_end"] for m in series],
                            "value": [m["shares_out"] for m in series]})
        assert_same_rows(jobs.fundamental_series(spark, d), exp, ordered=True)


def test_archive_raw_filings(spark, case):
    d, _, flat = case
    groups = {}
    for f in flat:
        g = groups.setdefault((f["cik"], f["accn"]), [])
        g.append(f)
    exp = []
    for (cik, accn), fs in groups.items():
        filed = [f["filed_date"] for f in fs if f["filed_date"]]
        exp.append({"cik": cik, "year": min(filed).year if filed else None, "accn": accn,
                    "n_facts": len(fs)})
    got = jobs.archive_raw_filings(spark, d).drop("payload")
    assert_same_rows(got, frame(exp, ["cik", "year", "accn", "n_facts"]))


def test_check_constraints(spark, case):
    d, _, flat = case
    prices = ref.rows(d, "daily_prices")
    keys = [(r["ticker"], r["dt"]) for r in prices]
    ciks = [r["ticker"].strip(ref.WS).lower() for r in ref.rows(d, "cik_map")]
    num = [ref.with_ids(f) for f in flat if ref.DECIMAL.match(f["val"])]
    combos = {}
    for f in flat:
        combos.setdefault(f["accn"], set()).add((f["form"], f["fy"], f["fp"]))
    exp = pd.DataFrame([
        ("daily_prices", "null_key", sum(1 for t, x in keys if t is None or x is None)),
        ("daily_prices", "duplicate_key", len(keys) - len(set(keys))),
        ("cik_map", "duplicate_key", len(ciks) - len(set(ciks))),
        ("fact_numeric", "duplicate_key", len(num) - len({f["fact_id"] for f in num})),
        ("dim_filing", "conflict", sum(1 for c in combos.values() if len(c) > 1)),
    ], columns=["table_name", "check_name", "violations"])
    assert_same_rows(jobs.check_constraints(spark, d), exp)


def test_load_fundamentals_writes_audited_tables(spark):
    from equilake.session import run_dir

    d = os.path.join(data_root(), "sf0.01")
    out = run_dir(spark, "test-load-fundamentals")
    jobs.load_fundamentals(spark, d, out_dir=out).count()
    for name in ["dim_entity", "dim_filing", "dim_concept", "dim_unit", "fact_numeric",
                 "fact_text", "archive", "key_audit"]:
        assert os.path.isdir(os.path.join(out, name)), name
    assert any(n.startswith("year=") for n in os.listdir(os.path.join(out, "fact_numeric")))
    audit = {(r.table_name, r.check_name): r.violations
             for r in spark.read.parquet(os.path.join(out, "key_audit")).collect()}
    assert audit and all(v == 0 for v in audit.values()), audit


def joins_by_filing(df) -> list[str]:
    return re.findall(r"(\w+Join) \[accn", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", ["restated_figures", "price_fundamental_alignment", "fundamentals_long", "mart_quarterly"])
def test_filings_are_not_sent_whole_to_every_task(spark, sf0001, job):
    assert joins_by_filing(getattr(jobs, job)(spark, sf0001)) == ["SortMergeJoin"]


def test_one_task_writes_all_archive_folders_of_a_company(spark, sf0001):
    files = jobs.archive_raw_filings(spark, sf0001).inputFiles()
    written = {re.search(r"/cik=(\w+)/year=\w+/part-(\d+)", name).groups() for name in files}
    assert len(files) > len(written) == len({cik for cik, _ in written})


def test_series_of_a_company_does_not_send_filings_to_every_task(spark, sf0001):
    assert joins_by_filing(jobs.fundamental_series(spark, sf0001, "A")) == ["SortMergeJoin"]


def test_default_company_of_a_series_is_a_filter_not_a_join(spark, sf0001):
    plan = jobs.fundamental_series(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan and "Join" not in plan
