"""Fill-in-the-middle texts against a plain statement of the cuts. All texts are made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilake.llm.infilling import document_infilling, fill_in_middle, restored
from equilake.llm.wavelets import WaveletMatrix

TEXTS = [None, "", " ", "a", "é", "ü\n", "  two  words ", "a\n\nb\nc é\tß\n", "holds <P> a mark", "<<S", "日本 語\x0b文\r\n字",
         "lines\n" * 700, "long " * 60000, *(f"number {i} é\n of many\n" * (i % 7) for i in range(150)), "a", "a"]
STARTS = {"character": r"(?s).", "word": r"(?<![^ \t-\r])[^ \t-\r]", "line": r"(?s)(?<![^\n])."}


def plainly(doc_id, text, unit):
    """The same with ordinary string functions."""
    text = text or ""
    starts = sorted({0, *(m.start() for m in re.finditer(STARTS[unit], text))}) if text else []
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(starts)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(([*starts, len(text)])[x % (n + 1)] for x in h[:2])
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + "<M>" + text[a:b]


@pytest.mark.parametrize("unit", list(STARTS))
def test_cuts_equal_a_plain_version_and_texts_come_back(spark, unit):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, infilling string, n int")
    made = fill_in_middle(docs, unit=unit)
    assert made.columns == ["doc_id", "text", "n", "infilling"]
    back = restored(F.col("infilling.output"), F.col("infilling.form"))
    rows = made.select("doc_id", "infilling", back.alias("back")).collect()
    assert {r.doc_id: tuple(r.infilling) for r in rows} == {i: plainly(i, t, unit) for i, t in enumerate(TEXTS)}
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in rows)
    assert {r.infilling.form for r in rows} == {"plain", "psm", "spm"}


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert fill_in_middle(docs).first().infilling.form == "plain"
    assert fill_in_middle(docs.where("doc_id > 0")).count() == 0


def test_stored_documents(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in document_infilling(spark, sf0001).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        n, form, prefix, middle, output = plainly(doc_id, text, "character")
        assert tuple(rows[doc_id]) == (doc_id, n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                                       hashlib.sha256((text or "").encode()).hexdigest())


def test_wavelet_matrix_counts_and_finds():
    draw = random.Random(6)
    for length in (0, 1, 63, 64, 65, 900):
        symbols = np.array([draw.randrange(8) for _ in range(length)], np.uint8)
        matrix = WaveletMatrix(symbols, 3)
        for least in range(8):
            places = [i for i, s in enumerate(symbols) if s >= least]
            ranks = matrix.rank_from(least, np.arange(length + 1))
            assert ranks.tolist() == [sum(p < i for p in places) for i in range(length + 1)]
            assert matrix.select(least, None, np.arange(len(places) + 1)).tolist() == [*places, length]
        places = [i for i, s in enumerate(symbols) if 2 <= s < 5]
        assert matrix.select(2, 5, np.arange(len(places) + 1)).tolist() == [*places, length]
