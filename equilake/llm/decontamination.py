"""Finding benchmark questions and answers in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from equilake.llm.words import pieces
from equilake.sources.tables import read_table

#: Bytes that stay when a text is normalised: digits, letters and parts of non-ASCII characters.
KEPT = bytes(i + 32 if 0x41 <= i <= 0x5A else i if chr(i).isalnum() or i > 0x7F else 32 for i in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text for one automaton, which then takes about 120 MB in every task; more is scanned for in further passes.
AUTOMATON_BYTES = 4_000_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
])


def normalized(text: str | None) -> list[bytes]:
    """The lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(KEPT).split()


class Benchmark:
    """An automaton over the words of benchmark items.

    Whatever run of ``size`` words of an item a text holds, it holds one of the
    item's blocks of half that length whole. So only the blocks, which don't
    overlap, are patterns, and what the automaton finds is extended to both
    sides along the item. Each known word is written as a few characters, its number in base
    ``DIGITS``; every place has digits of its own, so that no match begins inside a word.
    """

    DIGITS = 64

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.size = size
        same: dict[bytes, bytes] = {}
        self.items = [(name, [same.setdefault(w, w) for w in normalized(text)]) for name, text in items]
        known = sorted(same)
        self.width = 1
        while self.DIGITS ** self.width <= len(known):
            self.width += 1
        self.unknown, *codes = (self.code(i) for i in range(len(known) + 1))
        self.codes = dict(zip(known, codes, strict=True))
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item, (_, words) in enumerate(self.items):
            length = (size + 1) // 2 if len(words) >= size else len(words)
            for start in range(0, len(words) - length + 1, length) if words else ():
                places["".join(map(self.codes.get, words[start:start + length]))].append((item, start))
        self.machine = ahocorasick.Automaton()
        for block, found in places.items():
            self.machine.add_word(block, (len(block) // self.width, found))
        if places:
            self.machine.make_automaton()

    def code(self, number: int) -> str:
        return "".join(chr(self.DIGITS * (i + 1) + number // self.DIGITS ** i % self.DIGITS) for i in range(self.width))

    def occurrences(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Word ranges of a text in which at least ``size`` words of an item, or all that it has, stand in a row."""
        if not words or not len(self.machine):
            return []
        runs: dict[tuple[int, int], int] = {}
        out = []
        for last, (length, places) in self.machine.iter("".join(map(self.codes.get, words, repeat(self.unknown)))):
            for item, start in places:
                name, own = self.items[item]
                end = (last + 1) // self.width
                first = end - length
                # Text and item stay aligned within a run, so its other blocks need no second look.
                if runs.get((item, first - start), 0) >= end:
                    continue
                stop = start + length
                while start and first and own[start - 1] == words[first - 1]:
                    start, first = start - 1, first - 1
                while stop < len(own) and end < len(words) and own[stop] == words[end]:
                    stop, end = stop + 1, end + 1
                runs[item, first - start] = end
                if end - first >= min(self.size, len(own)):
                    out.append((first, end, name))
        return out


HITS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
                                 T.StructField("item", T.StringType())]))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text",
                  item_column: str = "item_id", item_text: str = "text",
                  result: str = "contamination") -> DataFrame:
    """Add to every document what it shares with benchmark items.

    Words are lower-case runs of letters, digits and non-ASCII characters. An
    item is found where ``size`` of its words occur in a row; an item of fewer
    words must occur whole, and one without words is never found. The new column
    ``result`` is a struct: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (ids as text, sorted) and ``passages`` (character
    ranges of the original text). Null and empty texts have no words. All other
    columns stay, and one already named ``result`` is replaced. Repeated rows
    are scanned like others, and either table may be empty.

    Every task holds an automaton of at most ``AUTOMATON_BYTES`` of benchmark
    text; larger benchmarks take several passes.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text"))
    items = items.where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // AUTOMATON_BYTES
    # What is found so far stands in the result's own column, which comes last.
    docs = docs.drop(result).withColumn(result, F.lit(None).cast(HITS))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k) if passes > 1 else items
        docs = scanned(docs, [tuple(r) for r in part.collect()], size, text, k == passes - 1)
    return docs


def scanned(docs: DataFrame, items: list[tuple[str, str]], size: int, text: str, last: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    result = docs.columns[-1]
    out = T.StructType([*docs.schema.fields[:-1], T.StructField(result, FOUND if last else HITS)])
    kind = to_arrow_type(out[result].dataType)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(shared.value, size)
        for piece in pieces(batches, text):
            rows = []
            before = piece.column(piece.num_columns - 1).to_pylist()
            for value, known in zip(piece.column(text).to_pylist(), before, strict=True):
                words = normalized(value)
                hits = [(h["first"], h["end"], h["item"]) for h in known or ()] + benchmark.occurrences(words)
                rows.append(summary(value, len(words), hits) if last else
                            [{"first": a, "end": b, "item": c} for a, b, c in hits])
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(rows, kind)], names=piece.schema.names)

    return docs.mapInArrow(scan, out)


def summary(text: str | None, count: int, hits: list[tuple[int, int, str]]) -> dict:
    ranges: list[list[int]] = []
    for first, end, _ in sorted(hits):
        if ranges and first <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([first, end])
    places = [m.span() for m in WORD.finditer(text)] if ranges else []
    return {"n_words": count, "n_hit": sum(b - a for a, b in ranges), "items": sorted({h[2] for h in hits}),
            "passages": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]}


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in runs of 10 words from the benchmark."""
    found = contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
                        F.size(c["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
                        (c["n_hit"] > 0).alias("contaminated"), c["passages"].alias("passages"))
