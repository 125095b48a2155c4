"""Collocations against a plain count of all phrases. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from equilake.llm import collocations as c
from equilake.session import run_dir

LOWER = {i: i + 32 for i in range(65, 91)}


def plainly(rows, least, share, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most])]
    return out


def made_up():
    draw = random.Random(12)
    common = ["New York City", "of the", "à la carte", "as well as the other", "x y z", "one\vtwo"]
    vocabulary = ["the", "of", "a", "é", "city", "New", "York", "(word)", "-", "日本"]
    rows = []
    for i in range(300):
        words = [draw.choice(common) if draw.random() < 0.4 else draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(w + draw.choice([" ", " ", " ", "\t", ". ", "\n"]) for w in words)))
    return [*rows, ("en", None), (None, ""), ("en", " .\n"), ("de", "only once"), ("fr", "of the " * 40000)]


@pytest.mark.parametrize(("least", "share", "most"), [(3, 100, 10**6), (10, 60, 15)])
def test_equals_a_plain_count(spark, monkeypatch, least, share, most):
    monkeypatch.setattr(c, "GATHERED", 5000)
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n int, words string")
    found = c.collocations(docs.repartition(6), run_dir(spark, "t"), least, share, most)
    assert sorted(map(tuple, found.collect())) == sorted(plainly(rows, least, share, most))


def test_stored_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, c.document_collocations(spark, sf001).collect())) == sorted(plainly(rows, 100, 100, 2000))


def test_association_is_exact_beyond_64_bits(spark):
    numbers = [(10**16 + 7, 10**17 - 3, 10**16 + 9, 10**16 + 11), (123456789012345, 98765432109876543, 223456789012345, 323456789012346)]
    rows = spark.createDataFrame(numbers, "a long, n long, l long, r long")
    found = [r[0] for r in rows.select(c.association(*map(F.col, "anlr"))).collect()]
    assert sorted(found) == sorted(1000 * a * n // (left * right) for a, n, left, right in numbers)


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string"), run_dir(spark, "t")).count() == 0
