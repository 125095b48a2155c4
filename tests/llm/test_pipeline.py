"""Every stage of the corpus pipeline on a few texts made up for these tests."""

import os
import random

import pytest

import corpus_pipeline
from equilake.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Columns of the user's own, named as stages name theirs.
MORE = ["copies", "language", "found", "ranges", "component_id"]


def documents(spark, texts, source=lambda i: "ab"[i % 2], lang="en"):
    rows = [(i, t, lang if isinstance(lang, str) else lang(i), source(i), len(t or ""), *MORE) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in MORE))


def sentences(count, seed, syllables, words=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(syllables, k=3)) for _ in range(words)) for _ in range(count)]


def apply(spark, name, docs, folder=""):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def test_language_drops_what_has_no_letter(spark):
    texts = sentences(150, 1, ["the", "ing", "of"]) + sentences(150, 2, ["der", "ung", "ß"]) + [None, "", "12 ½ !"]
    kept = apply(spark, "language", documents(spark, texts, lang=lambda i: "en" if i < 150 else "de"))
    assert kept.columns == COLUMNS + MORE
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {300, 301, 302} and len(ids) >= 297


def test_one_document_of_each_group_stays(spark):
    base = sentences(3, 3, list("abcdefgh"))
    texts = [*base, base[0], base[1].replace(base[1].split()[30], "changed", 1), base[0].upper(), None, None, ""]
    kept = apply(spark, "near copies", documents(spark, texts))
    assert set(kept.columns) == set(COLUMNS + MORE)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6, 7, 8]


def test_repeated_passages_are_cut(spark):
    base, passage = sentences(2, 4, list("abcdefgh"), 90), sentences(1, 5, list("abcdefgh"), 70)[0]
    kept = apply(spark, "repeated passages", documents(spark, [f"{base[0]} {passage}", f"{base[1]} {passage} end", None]))
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == COLUMNS + MORE
    assert rows[0].text == f"{base[0]} {passage}" and rows[1].text == f"{base[1]} end" and rows[2].text is None
    assert rows[1].n_chars == len(rows[1].text) and rows[1].ranges == "ranges"


def test_documents_with_benchmark_items_go(spark):
    folder = run_dir(spark, "t")
    items = sentences(2, 6, list("abcdefgh"), 20)
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    texts = ["clean", f"before {' '.join(items[1].split()[3:15])} after", None, " ".join(items[0].split()[:9])]
    kept = apply(spark, "benchmark leaks", documents(spark, texts), folder)
    assert kept.columns == COLUMNS + MORE
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_sources_come_to_their_weights(spark):
    docs = documents(spark, sentences(400, 7, list("abcd"), 10), source=lambda i: "abc"[i % 3])
    mixed = apply(spark, "source mix", docs)
    assert set(mixed.columns) == set(COLUMNS + MORE)
    taken = {r.source: r.words for r in mixed.groupBy("source").agg({"copies": "sum"}).toDF("source", "words").collect()}
    # Weights 3, 1, 2 of 600 documents; the first source stops at twice its size, and the others share the rest.
    assert taken == {"a": pytest.approx(268, abs=3), "b": pytest.approx(111, abs=3), "c": pytest.approx(221, abs=3)}
