"""Column functions against plain-Python statements of their rules, on random text."""

import datetime as dt
import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from equilake.functions import hash_id, normalize_cik, normalize_symbol, parse_vendor_date

ALPHABET = st.sampled_from(list("abcXYZ019.^-_ \t\r\nT:Z/") + ["é", "Å"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)


def py_symbol(s):
    if s is None:
        return None
    v = s.strip(" \t\r\n").replace("^", "-").replace(".", "-").upper()
    return v or None


def py_cik(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    return None if not d else (d if len(d) >= 10 else d.rjust(10, "0"))


def py_date(s):
    pattern = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?"
    if s is None or not re.fullmatch(pattern, s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def py_hash(s):
    v = int(hashlib.md5(s.encode("utf-8")).hexdigest()[:16], 16)
    return v - 2**64 if v >= 2**63 else v


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", fn("s").alias("o")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_symbols_and_ciks(spark, values):
    assert _run(spark, values, normalize_symbol) == [py_symbol(v) for v in values]
    assert _run(spark, values, lambda c: normalize_symbol(normalize_symbol(c))) == \
        [py_symbol(v) for v in values]
    assert _run(spark, values, normalize_cik) == [py_cik(v) for v in values]


DATES = st.lists(st.builds(
    lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", "T00:00:00.000Z", "T12:30", "T", " ", "x", "T00:00:00+05:30"])),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(DATES)
def test_vendor_dates(spark, values):
    assert _run(spark, values, parse_vendor_date) == [py_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=40))
def test_hash_ids(spark, values):
    assert _run(spark, values, hash_id) == [py_hash(v) for v in values]
