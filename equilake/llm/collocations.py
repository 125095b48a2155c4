"""Phrases whose words occur together much more often than by chance, by the stripes pattern.

A stripe belongs to a prefix and counts the words that come next. Its prefix is a
language and up to four words, so the stripe of the language alone holds its word
counts. Tasks count stripes of their own, which are then merged counter by counter;
each counter is a row, so that the stripe of a frequent word is spread over many
tasks. One structure then gives the frequency of every phrase (its last word's
counter), of its prefixes, and the greatest extension of each prefix.

Only frequent phrases can have frequent extensions. So the texts are read three times:
for words, for pairs of frequent words, and for longer runs of frequent pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.llm.words import SPACE, Words, hash_words, mix, pieces
from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: Most words of a phrase.
LONGEST = 5
#: Bytes that end a piece of text: sentence marks and line ends. Words are runs of what is neither these nor blank.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = ~(SPACE | ENDS)
#: Tasks know the frequent phrases by one bit each, of 2 ** FILTER_BITS (8 MB) at any corpus size. Others that
#: share such a bit are counted too, which costs time but changes nothing.
FILTER_BITS = 26
#: Counters that a task gathers before it merges and sends them.
GATHERED = 2_000_000
UNKNOWN = "und"
COUNTERS = "prefix long, next long, n long, word string"
_STEP = np.uint64(0xD1342543DE82EF95)


def extend(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases made longer by one word each."""
    return mix(prefixes * _STEP + following)


class Filter:
    """Tells which phrases may be frequent: it never misses one, and lets few others through."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray):
        self.words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.words[slots] = bits.view(np.uint64)

    def __call__(self, phrases: np.ndarray) -> np.ndarray:
        at = phrases >> np.uint64(64 - FILTER_BITS)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_filter(frequent: DataFrame) -> Filter:
    """The filter of all hashes in the column ``phrase``. What reaches the driver is bounded by FILTER_BITS."""
    at = F.shiftrightunsigned("phrase", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    bits = (frequent.groupBy(F.shiftright(at, 6).alias("slot")).agg(F.bit_or(bit).alias("bits"))).toArrow()
    return Filter(bits["slot"].to_numpy(), bits["bits"].to_numpy())


class Runs:
    """The words of some texts, and which of them follow each other within a piece."""

    def __init__(self, piece: pa.RecordBatch):
        self.words: Words = hash_words(piece.column("text"), WORD_BYTES)
        self.hashes = self.words.hashes
        counts = np.diff(self.words.first)
        roots = extend(np.zeros(len(counts), np.uint64), piece.column("language").to_numpy().view(np.uint64))
        self.languages = np.repeat(roots, counts)
        place = np.append(0, np.cumsum(ENDS[self.words.data]))[self.words.starts]
        text = np.repeat(np.arange(len(counts)), counts)
        self.joined = (place[1:] == place[:-1]) & (text[1:] == text[:-1])
        self.single = extend(self.languages, self.hashes)


Found = tuple[np.ndarray, np.ndarray]


def words_of(piece: pa.RecordBatch, known: Filter | None) -> Iterator[Found]:
    """Every word after its language, and every language once for each of its words."""
    runs = Runs(piece)
    yield runs.languages, runs.hashes
    counts = np.diff(runs.words.first)
    yield np.zeros(len(runs.hashes), np.uint64), np.repeat(piece.column("language").to_numpy().view(np.uint64), counts)


def pairs_of(piece: pa.RecordBatch, known: Filter) -> Iterator[Found]:
    """Every word after another one, where both are frequent."""
    runs = Runs(piece)
    frequent = known(runs.single)
    at = np.flatnonzero(runs.joined & frequent[:-1] & frequent[1:])
    yield runs.single[at], runs.hashes[at + 1]


def longer_of(piece: pa.RecordBatch, known: Filter) -> Iterator[Found]:
    """Every word after two to four others, where all pairs in the phrase are frequent."""
    runs = Runs(piece)
    phrases = extend(runs.single[:-1], runs.hashes[1:])
    paired = runs.joined & known(phrases)
    at = np.flatnonzero(paired)
    phrases = phrases[at]
    for length in range(2, LONGEST):
        goes_on = at + length - 1 < len(paired)
        at, phrases = at[goes_on], phrases[goes_on]
        goes_on = paired[at + length - 1]
        at, phrases = at[goes_on], phrases[goes_on]
        yield phrases, runs.hashes[at + length]
        phrases = extend(phrases, runs.hashes[at + length])


def spelled(piece: pa.RecordBatch, known: Filter) -> dict[int, str]:
    """The words of frequent pairs by their hashes."""
    runs = Runs(piece)
    paired = np.flatnonzero(runs.joined & known(extend(runs.single[:-1], runs.hashes[1:])))
    hashes, first = np.unique(runs.hashes[np.append(paired, paired + 1)], return_index=True)
    places = np.append(paired, paired + 1)[first]
    data = runs.words.data
    return {int(h): data[runs.words.starts[i]:runs.words.ends[i]].tobytes().lower().decode()
            for h, i in zip(hashes, places, strict=True)}


def merged(found: list[Found]) -> pa.RecordBatch:
    """Equal counters of a task's stripes added up."""
    prefixes, following = (np.concatenate(x) for x in zip(*found, strict=True))
    _, first, counts = np.unique(extend(prefixes, following), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(prefixes[first].view(np.int64)), pa.array(following[first].view(np.int64)), pa.array(counts),
         pa.nulls(len(first), pa.string())], names=["prefix", "next", "n", "word"])


def stripes(docs: DataFrame, find: Callable, known: Filter | None = None, spell: bool = False) -> DataFrame:
    """Counters (prefix, next, n) of what ``find`` yields; with ``spell`` also rows (next, word)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[Found] = []
        names: dict[int, str] = {}
        for piece in pieces(batches, "text"):
            gathered.extend(find(piece, shared.value))
            if spell:
                new = {h: w for h, w in spelled(piece, shared.value).items() if h not in names}
                names |= new
                if new:
                    empty = pa.nulls(len(new), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [empty, pa.array(np.array(list(new), np.uint64).view(np.int64)), empty, pa.array(new.values())],
                        names=["prefix", "next", "n", "word"])
            if sum(len(p) for p, _ in gathered) > GATHERED:
                yield merged(gathered)
                gathered = []
        if gathered:
            yield merged(gathered)

    return docs.mapInArrow(count, COUNTERS)


def frequent(counters: DataFrame, least: int, folder: str) -> DataFrame:
    """Merged counters of at least ``least`` with the hash of their ``phrase``."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, following = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(extend(prefix, following).view(np.int64))],
                                             names=[*batch.schema.names, "phrase"])

    total = counters.groupBy("prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stage(total.mapInArrow(identify, "prefix long, next long, n long, phrase long"), folder)


def association(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down, exactly for counts of up to 17 digits."""
    a, n, left, right = (c.cast("decimal(17,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def collocations(docs: DataFrame, folder: str, least: int = 100, share: int = 100, most: int = 2000,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` phrases of two to five words with the strongest association in each language.

    Words lie between blanks, A-Z count as a-z, and phrases don't reach over line ends or
    ``.,;:!?``. Phrases that occur ``least`` times are candidates. A cut splits one in two; the
    association of its parts is 1000 * a * n / (l * r), for ``a`` occurrences of the phrase,
    ``l`` and ``r`` of its parts and ``n`` words in the language, rounded down. The weakest cut counts,
    of equal ones the first. Phrases are left out if at least ``share`` of 100 of their
    occurrences lie inside one longer candidate.

    Columns: lang, rank, phrase, a, l, r, n, score. A null language is ``und``, null
    and empty texts have no words, repeated rows count each, other columns are ignored, and an
    empty table gives an empty result. Equal scores are ranked by occurrences, then by phrase.
    ``folder`` must be shared by all executors.
    """
    named = F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.xxhash64(named).alias("language"), F.col(text).alias("text"))
    languages = docs.select(F.xxhash64(named).alias("language"), named.alias("lang")).distinct()

    words = frequent(stripes(texts, words_of), least, folder)
    pairs = frequent(stripes(texts, pairs_of, frequent_filter(words)), least, folder)
    counted = stage(stripes(texts, longer_of, frequent_filter(pairs), spell=True), folder)
    longer = frequent(counted.where("word is null"), least, folder)
    names = stage(counted.where("word is not null").groupBy("next").agg(F.min("word").alias("word")), folder)

    # A phrase is spelled out word by word along its prefixes; all of these are frequent too.
    roots = (words.where("prefix = 0").join(languages, F.col("next") == F.col("language"))
             .select("phrase", F.array("language").alias("words"), F.lit("").alias("text"), F.col("n").alias("total"), "lang"))
    level, levels = roots, []
    for counters in [words, pairs, *[longer] * (LONGEST - 2)]:
        before = level.select(F.col("phrase").alias("prefix"), "words", "text", "total", "lang")
        level = stage(counters.join(before, "prefix").join(names, "next").select(
            "phrase", F.concat("words", F.array("next")).alias("words"),
            F.ltrim(F.concat_ws(" ", "text", "word")).alias("text"), "total", "lang", "n"), folder)
        levels.append(level)
    return strongest(reduce(DataFrame.unionByName, levels), share, most)


def strongest(phrases: DataFrame, share: int, most: int) -> DataFrame:
    """Rank phrases, given with the frequencies of all their parts; ``words`` begins with the language."""
    size = F.size("words")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.concat(F.slice("words", 1, 1), F.slice("words", F.lit(start) + 1, length))

    # Whatever a longer phrase holds, one longer by a single word holds too, at least as often.
    held = (phrases.where(size > 3).select("n", F.explode(F.array(part(1, size - 2), part(2, size - 2))).alias("words"))
            .groupBy("words").agg(F.max("n").alias("held")))
    kept = (phrases.where(size > 2).join(held, "words", "left")
            .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("n") * share)))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 2)).alias("cut")).select(
        "*", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, size - 1 - F.col("cut")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select(F.col("words").alias(name), F.col("n").alias(count)), name)
    score = association(F.col("n"), F.col("total"), F.col("l"), F.col("r")).alias("score")
    scored = (cuts.groupBy("phrase", "lang", "text", "n", "total").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
              .select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "weakest.l", "weakest.r",
                      F.col("total").alias("n"), "weakest.score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 100 times."""
    return collocations(read_table(spark, data_dir, "documents"), run_dir(spark, "collocations"))
