"""Readers for landed files: round trips over small files the test writes."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from equilake.plans import fundamentals
from equilake.sources import facts as src
from equilake.sources.documents import read_facts_files
from equilake.sources.listings import read_listing_files, read_symbol_csv, read_symbol_text
from equilake.sources.raw_bars import raw_file_footers, read_raw_bar_folder
from tests.conftest import data_root


def test_raw_folder_with_mixed_types_missing_columns_and_a_corrupt_file(spark):
    d = tempfile.mkdtemp(prefix="raw-")
    pq.write_table(pa.table({"date": ["2024-01-02T00:00:00.000Z"], "open": [1.5], "close": [2.0],
                             "volume": [10], "adjClose": [2.0]}), os.path.join(d, "aapl.parquet"))
    pq.write_table(pa.table({"date": ["2024-01-02"], "open": [3], "close": [4], "volume": [11],
                             "adjClose": [4]}), os.path.join(d, "brk^b.parquet"))
    pq.write_table(pa.table({"date": ["2024-01-03"], "close": [5.0]}), os.path.join(d, "a+b.parquet"))
    with open(os.path.join(d, "bad.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately corrupt, made up for the test
    footers = raw_file_footers(spark, d)
    assert footers.where("error IS NOT NULL").count() == 1
    rows = {r.file_name: r for r in read_raw_bar_folder(spark, d, footers).collect()}
    assert set(rows) == {"aapl.parquet", "brk^b.parquet", "a+b.parquet"}
    assert rows["brk^b.parquet"].open == 3.0 and rows["brk^b.parquet"].volume == 11
    assert rows["a+b.parquet"].open is None and rows["a+b.parquet"].close == 5.0


def test_listing_files_round_trip(spark):
    d = tempfile.mkdtemp(prefix="lists-")
    with open(os.path.join(d, "nasdaq.csv"), "w") as fh:
        fh.write("Symbol,Security Name\nAAPL,Apple\nNA,Invented Fund\nBRK.B,Class B\n")
    with open(os.path.join(d, "nyse.txt"), "w") as fh:
        fh.write("IBM\r\n  \n\tGE \nibm\n")
    rows = read_listing_files(spark, {"nasdaq_csv": os.path.join(d, "nasdaq.csv"),
                                      "nyse_txt": os.path.join(d, "nyse.txt"),
                                      "sp500_csv": os.path.join(d, "missing.csv")})
    assert {r.symbol for r in read_symbol_csv(rows, "nasdaq_csv").collect()} == {"AAPL", "NA", "BRK.B"}
    assert {r.symbol for r in read_symbol_text(rows, "nyse_txt").collect()} == {"IBM", "GE", "ibm"}
    assert read_symbol_csv(rows, "sp500_csv").count() == 0


def test_facts_files_read_like_the_table(spark):
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "facts_documents.parquet")).to_pylist()
    d = tempfile.mkdtemp(prefix="facts-")
    for i, r in enumerate(table):
        with open(os.path.join(d, f"CIK{i:010d}.json"), "w") as fh:
            fh.write(r["document"])
    docs = read_facts_files(spark, d)
    assert docs.count() == len(table)
    got = src.read_company_facts(docs).select("cik", "n_concepts", "n_facts").collect()
    expected = fundamentals.read_company_facts(spark, os.path.join(data_root(), "sf0.001")) \
        .select("cik", "n_concepts", "n_facts").collect()
    assert sorted(got) == sorted(expected)
    assert all(json.loads(r.document) for r in docs.limit(1).collect())
