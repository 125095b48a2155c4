"""The log of the quarterly table against the table computed anew after every document."""

import json
import os

import pytest
from pyspark.sql import functions as F

from equilake.operators import fundamentals as ops
from equilake.plans import fundamentals
from equilake.session import run_dir
from equilake.sources import facts as src
from equilake.sources.payloads import ingest_profile_payloads

KEY = ["cik", "ticker", "fy", "fp", "period_end"]
DOCUMENTS = "doc_id long, file_name string, fetched_at timestamp, document string"


def marts(spark, folder, documents):
    """The table after each document, as {key: values}, in the order of fetches."""
    cik_map = spark.read.parquet(os.path.join(folder, "cik_map.parquet"))
    profiles = ingest_profile_payloads(spark.read.parquet(os.path.join(folder, "profile_responses.parquet"))).cache()
    order = [r.doc_id for r in documents.orderBy("fetched_at", "doc_id").select("doc_id").collect()]
    parsed = src.parse_documents(documents).cache()
    for i, doc_id in enumerate(order):
        applied = parsed.where(F.col("doc_id").isin(order[:i + 1]))
        flat = src.flatten_facts(src.latest_documents(applied)).cache()
        long = ops.fundamentals_long(ops.numeric_facts(flat), ops.filings(flat), ops.entities(applied, cik_map, profiles),
                                     ops.concepts(src.concept_entries(applied)))
        yield doc_id, {tuple(r)[:5]: tuple(r)[5:] for r in ops.mart_quarterly(long).collect()}


def expected(states):
    before, log = {}, set()
    for doc_id, now in states:
        for key in before.keys() | now.keys():
            if key not in before:
                log.add((doc_id, *key, "added", *now[key]))
            elif key not in now:
                log.add((doc_id, *key, "removed", *before[key]))
            elif now[key] != before[key]:
                log.add((doc_id, *key, "changed", *now[key]))
        before = now
    return log, before


def made_up(spark):
    """Documents made up for this test: restated, dropped and shared filings, and a second fetch without facts."""
    def fact(accn, val, form="10-Q", fp="Q1", end="2024-03-31"):
        return {"accn": accn, "end": end, "start": "2024-01-01", "val": val, "fy": 2024, "fp": fp, "form": form, "filed": "2024-05-01"}

    def document(cik, revenues, assets=()):
        concepts = {"Revenues": revenues, "Assets": assets}
        return json.dumps({"cik": cik, "entityName": f"C{cik}", "facts": {"us-gaap": {
            name: {"label": name, "description": name, "units": {"USD": list(facts)}} for name, facts in concepts.items() if facts}}})

    shared = fact("s-1", 7, fp="Q2", end="2024-06-30")
    documents = [
        document(1, [fact("a-1", 10), fact("a-2", 20, fp="Q2")]), document(2, [shared]),
        document(1, [fact("a-1", 11), fact("a-2", 20, fp="Q2"), shared | {"val": 9}]),
        document(1, [fact("a-1", 11), fact("a-1", 12, end="2024-02-01")], [shared]), document(2, []),
        document(1, [fact("a-1", 11), fact("a-1", 12, end="2024-02-01")], [shared]),
        document(3, [fact("b-1", "none"), fact("b-2", 5, form="8-K")]), document(3, [fact("b-1", 5), fact("b-3", 6)]),
        document(3, [fact("b-3", 4)]), "no document",
    ]
    rows = [(i, "f", f"2025-01-{10 + i // 2} 00:00:00", d) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, DOCUMENTS.replace("timestamp", "string")).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def logged(spark, out):
    changes = spark.read.parquet(os.path.join(out, "changes"))
    return {tuple(r) for r in changes.select("at.doc_id", *KEY, "change", *fundamentals.history.VALUES).collect()}


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_log_and_stored_table(spark, sf0001, odd_dir, source):
    folder = sf0001 if source == "made up" else odd_dir
    documents = made_up(spark) if source == "made up" else spark.read.parquet(
        os.path.join(folder, "facts_documents.parquet")).where("doc_id % 6 = 0")
    documents = documents.cache()
    log, last = expected(marts(spark, folder, documents))
    cik_map = spark.read.parquet(os.path.join(folder, "cik_map.parquet"))
    assert {change for *_, change, _, _, _, _ in log} >= ({"added", "changed", "removed"} if source == "made up" else {"added"})

    whole = run_dir(spark, "t")
    fundamentals.apply_documents(spark, documents, cik_map, whole)
    assert logged(spark, whole) == log
    assert {tuple(r)[:5]: tuple(r)[5:] for r in fundamentals.stored_mart(spark, whole).collect()} == last

    # The same in two parts, with the first one given again.
    parts, middle = run_dir(spark, "t"), documents.select(F.percentile_approx(F.struct("fetched_at").fetched_at.cast("double"), 0.5)).scalar()
    early = documents.where(F.col("fetched_at").cast("double") <= middle)
    for part in (early, early, documents):
        fundamentals.apply_documents(spark, part, cik_map, parts)
    assert logged(spark, parts) == log
    assert {tuple(r)[:5]: tuple(r)[5:] for r in fundamentals.stored_mart(spark, parts).collect()} == last
