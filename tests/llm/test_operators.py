"""Corpus operators against plain statements of their results. All texts are made up for these tests."""

import gzip
import hashlib
import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equilake.llm import decontamination, fingerprints, language, mixing, quality, token_counts, warc
from equilake.llm.linking import in_sketch, sketches
from equilake.llm.ngram_join import ngram_join
from equilake.llm.passages import cut
from equilake.llm.suffix_dedup import repeated_passages
from equilake.llm.words import hash_words
from equilake.session import run_dir

DOCS = "doc_id long, text string, component string, node string"
ODD = [None, "", "  \n ", "one", "ONE", "é ü", "a\tb\x0bc", "x " * 3000]


def made_up(count, words=90, seed=1):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefghijk", k=5)) for _ in range(words)) for _ in range(count)]


def table(spark, texts, schema=DOCS):
    """Documents with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "c", "n") for i, t in enumerate(texts)], schema)


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = "edited"
    return " ".join(words)


def test_words_are_what_white_space_separates():
    texts = ["Ab cD\n\tef", None, "", "ab", "ß\x0bx"]
    words = hash_words(pa.array(texts))
    assert words.first.tolist() == [0, 3, 3, 3, 4, 6]
    assert words.hashes[0] == words.hashes[3] and len(set(words.hashes.tolist())) == 5


def test_ngram_join_finds_every_link(spark):
    base = made_up(12)
    texts = [*ODD, *base, *(edited(t, range(0, 4 * k, 4)) for k, t in enumerate(base)),
             *(edited(base[0], [k]) for k in range(25)), base[0], base[0].upper()]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = ngram_join(table(spark, texts), run_dir(spark, "t"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_passages_are_found_where_they_repeat_and_cut(spark):
    base = made_up(30, 120)
    passage = made_up(1, 70, seed=9)[0]
    short = made_up(1, 40, seed=10)[0]
    texts = [*base, f"{base[0][:300]} {passage} {base[1][:200]}", f"{base[2][:100]}\n{passage.upper()}",
             base[3], f"{short} {base[4][:60]}", f"{base[5][:90]} {short}", *ODD]
    docs = table(spark, texts)
    found = repeated_passages(docs, run_dir(spark, "t"))
    ranges = defaultdict(list)
    for r in found.collect():
        ranges[r.doc_id].append((r.first_word, r.end_word))
    start = len(base[2][:100].split())
    assert ranges[31] == [(start, start + 70)]
    assert ranges[32] == [(0, 120)]
    assert set(ranges) <= {30, 31, 32}  # 30 has half of an earlier text too
    left = {r.doc_id: r.text for r in cut(docs, found).collect()}
    assert left[31] == base[2][:100] + "\n" and left[32] == ""
    assert all(left[i] == t for i, t in enumerate(texts) if i not in ranges)


def test_texts_without_a_repeat_have_no_passages(spark):
    assert repeated_passages(table(spark, made_up(3, 120)), run_dir(spark, "t")).isEmpty()


def test_passages_that_end_in_a_common_line_are_found(spark):
    footer, starts, ends = made_up(1, 30, seed=16)[0], made_up(40, 25, seed=17), made_up(680, 60, seed=18)
    texts = [*(f"{end} {footer} {end[::-1]}" for end in ends[:600]),
             *(f"{starts[i % 40]} {footer} {end}" for i, end in enumerate(ends[600:]))]
    found = repeated_passages(table(spark, texts), run_dir(spark, "t")).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == {(640 + i, 0, 55) for i in range(40)}


@pytest.mark.parametrize(("count", "most"), [(0, 4096), (5, 4096), (3000, 2**15)])
def test_sketches_are_as_large_as_their_ids_need(spark, count, most):
    ids = spark.range(count).select(F.xxhash64("id").alias("a"), (-F.col("id")).alias("b"))
    bits = sketches(ids)
    assert bits.shape[0] == 2 and bits.shape[1] <= most
    for found, column in zip(bits, ids.toArrow().columns, strict=True):
        assert in_sketch(found, column.to_numpy()).all()
    others = spark.range(10**6, 10**6 + 10000).select(F.xxhash64("id").alias("a")).toArrow()["a"].to_numpy()
    assert in_sketch(bits[0], others).mean() < 0.04


def test_benchmark_items_are_found_with_their_place(spark):
    items = [("q1", " ".join(f"w{i}" for i in range(14))), ("q2", "Short one?"), ("q3", "..."), (None, "x"), ("q4", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    inside = "Before, " + "; ".join(f"W{i}" for i in range(2, 13)) + " after"
    texts = [inside, "a SHORT   one!", "shorter one", " ".join(f"w{i}" for i in range(9)), *ODD]
    rows = {r.doc_id: r.contamination for r in decontamination.contamination(table(spark, texts), benchmark).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0]["items"]) == (13, 11, ["q1"])
    assert inside[rows[0].passages[0].start:rows[0].passages[0].end] == inside[8:-6]
    assert rows[1]["items"] == ["q2"] and rows[1].n_hit == 2
    assert all(rows[i].n_hit == 0 for i in range(2, len(texts)))


def test_contamination_equals_a_plain_search(spark, monkeypatch):
    draw = random.Random(21)
    words = [*"abcdefg", "É", "12"]
    items = [(f"i{k}", " ".join(draw.choices(words[:3 + k % 6], k=draw.randrange(0, 30)))) for k in range(60)]
    texts = [*ODD, *(", ".join(draw.choices(words, k=draw.randrange(80))) for _ in range(100))]
    for i in range(0, 100, 2):
        part = items[i % 60][1].split()
        at = draw.randrange(len(part) + 1)
        texts.append(f"{texts[i] or ''} {' '.join(part[at:at + draw.randrange(8, 14)]).upper()} {texts[i + 1] or ''}")
    for size in (10, 5, 1):
        want = {}
        for i, text in enumerate(texts):
            own = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
            hit, names = set(), set()
            for name, item in items:
                item = [w.lower() if w.isascii() else w for w in item.split()]
                length = min(size, len(item))
                runs = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)} if item else ()
                for k in range(len(own) - length + 1) if item else ():
                    if tuple(own[k:k + length]) in runs:
                        hit |= set(range(k, k + length))
                        names.add(name)
            want[i] = (len(own), len(hit), sorted(names))
        docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, _hits string")
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        rows = decontamination.contamination(docs, benchmark, size).collect()
        assert {r.doc_id: tuple(r.contamination)[:3] for r in rows} == want
        assert all(r["_hits"] == "h" for r in rows)


def test_benchmarks_too_large_for_one_automaton_take_more_passes(spark, monkeypatch):
    words = made_up(6, 20)
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(words)], "item_id string, text string")
    docs = table(spark, [words[0] + " " + words[5], words[3], "none"])
    whole = decontamination.contamination(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 150)
    assert decontamination.contamination(docs, benchmark).orderBy("doc_id").collect() == whole


def test_token_counts_come_from_the_cache(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [*ODD, *made_up(5), *made_up(5), "</s> <s> <unk>"]
    folder = run_dir(spark, "t")
    want = {i: len(token_counts.tokenizer(model).encode(t or "")) for i, t in enumerate(texts)}
    for _ in range(2):
        found = token_counts.token_counts(table(spark, texts), model, f"{folder}/cache", folder).collect()
        assert {r.doc_id: r.n_tokens for r in found} == want
        assert spark.read.parquet(f"{folder}/cache").count() == len({t or "" for t in texts})


def test_mix_comes_to_its_targets(spark):
    draw = random.Random(3)
    sources = ["b", "a", None, "c", "tiny"]
    rows = [(i, "w " * draw.randint(0, 300), sources[i % 4] if i < 1990 else "tiny") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, run_dir(spark, "t"), [3, 1, 2])
    groups = found.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()
    total = sum(g["size"] for g in groups)
    assert sum(g.target for g in groups) == pytest.approx(1.5 * total)
    assert all(g.target <= 2 * g["size"] + 1e-6 and abs(g.taken - g.target) <= max(5, 0.01 * g.target) for g in groups)
    assert {r.doc_id: r.copies for r in found.collect()} == {
        r.doc_id: r.copies for r in mixing.mix(docs.repartition(7), run_dir(spark, "t"), [3, 1, 2]).collect()}


def test_archives_give_back_every_page(spark):
    pages = [(i, f"http://x/{i}", t) for i, t in enumerate([*ODD, "<p>é</p>" * 50000, "ONE", None])] + [(99, None, "u\r\n\r\nv")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_dir(spark, "t"))
    found = warc.read_archives(archives).withColumns({"page_id": warc.page_of("record_id"), "refers_to": warc.page_of("refers_to")})
    rows = {r.page_id: r for r in found.collect()}
    assert set(rows) == {p[0] for p in pages} and all(r.intact for r in rows.values())
    for page, url, html in pages:
        data = (html or "").encode()
        last = max(p[0] for p in pages if (p[2] or "") == (html or ""))
        row = rows[page]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), warc.digest(data))
        assert row.refers_to == (None if page == last else last)
        assert row.payload == (data if page == last else None)


def test_damaged_and_foreign_records_are_rows(spark):
    """The records of other writers and the damage are made up for this test."""
    def foreign(kind, block, *more):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:uuid:1>", b"Content-Length: %d" % len(block), *more]
        return gzip.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n")

    whole = [warc.record(i, None, os.urandom(500), None, "2025-01-01T00:00:00Z") for i in range(4)]
    broken = bytearray(whole[1])
    broken[len(broken) // 2] ^= 255
    false = foreign(b"resource", b"abc", b"WARC-Block-Digest: sha1:" + warc.digest(b"abd").encode())
    http = foreign(b"response", b"HTTP/1.1 200 OK\r\n\r\nhello", b"Content-Type: application/http")
    data = [whole[0], bytes(broken), foreign(b"warcinfo", b"software: x"), http, false, b"no gzip", whole[2], whole[3][:-300]]
    path = f"{run_dir(spark, 't')}/x.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(data))
    rows = warc.read_archives(spark.createDataFrame([(f"file://{path}",)], "archive string")).collect()
    good = [(r.record_id, r.record_type, r.intact) for r in rows if r.intact is not False]
    assert good == [("<urn:page:0>", "response", True), ("<urn:uuid:1>", "warcinfo", None), ("<urn:uuid:1>", "response", None),
                    ("<urn:page:2>", "response", True)]
    assert [r.payload for r in rows if r.record_id == "<urn:uuid:1>"] == [b"software: x", b"hello", b"abc"]
    assert len(rows) >= 8 and rows[-1].intact is False


def test_a_second_run_encodes_nothing_new(spark, tmp_path):
    texts = table(spark, [*ODD, *made_up(5)])
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    cache = f"{run_dir(spark, 't')}/cache"
    first, second = (token_counts.document_token_counts(spark, str(tmp_path), cache=cache).orderBy("doc_id").collect() for _ in range(2))
    assert first == second and spark.read.parquet(cache).count() == len(set(ODD[1:])) + 5
    assert all(r.over_limit == (r.n_tokens > 4096) for r in first)


def test_fingerprints_of_edited_texts_stay_near(spark):
    draw = random.Random(4)
    vocabulary = made_up(1, 3000)[0].split()
    texts = [" ".join(draw.choices(vocabulary, k=300)) for _ in range(60)]
    docs = table(spark, texts)
    known = fingerprints.lexicon(docs)
    other = F.concat(F.col("text"), F.lit(" more words"))
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("text"), known), fingerprints.fingerprint(other, known))
    far = fingerprints.likeness(fingerprints.fingerprint(F.col("text"), known),
                                fingerprints.fingerprint(F.reverse(F.col("text")), known))
    low, high = docs.select(F.min(near), F.max(far)).first()
    assert low > 0.9 and high < 0.3


def test_classifiers_learn_from_labels(spark):
    draw = random.Random(5)
    kinds = {"aa": "the of and ing tion".split(), "bb": "der die ung keit sch".split()}
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=2)) for _ in range(60)) + ("!!" if k == "bb" else ""), k, int(k == "aa"))
            for i, k in ((i, "aa" if i % 2 else "bb") for i in range(400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    fit, rest = docs.where("doc_id % 4 < 2"), docs.where("doc_id % 4 >= 2")
    found = language.identify(rest, language.fit_languages(fit))
    assert found.where("language.lang = lang and language.accepted").count() > 195
    odd = language.identify(table(spark, [None, "", "12 !", "½ 12", "①", "_", "٣"]), language.fit_languages(fit)).collect()
    assert all((r.language.lang, r.language.accepted) == ("und", False) for r in odd)
    scores = quality.quality_scores(rest, quality.fit_quality(fit)).join(rest, "doc_id")
    assert scores.where("(score >= 0.5) = (quality = 1)").count() > 190


def test_ids_of_next_documents(spark):
    docs = table(spark, [str(i) for i in range(50)]).select("doc_id", "text")
    found = fingerprints.with_next(docs, run_dir(spark, "t"), "doc_id", "text", "next")
    assert {r.doc_id: r.next for r in found.collect()} == {i: str((i + 1) % 50) for i in range(50)}
    assert hashlib.sha256(b"").hexdigest() == docs.select(F.sha2(F.lit(""), 256)).first()[0]
