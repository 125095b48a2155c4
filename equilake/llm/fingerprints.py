"""I-Match document fingerprints, in Spark's own functions only.

Only terms whose document frequency lies in a chosen band count: neither the
words of every text nor the rare ones that small edits change. The lexicon of
these terms is thinned at random many times, and each time the sorted terms that
a text has of it are hashed. Texts that differ a little still share hashes.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: Shares of all documents between which the document frequency of a term must lie. A lexicon has at most
#: (mean number of terms of a text) / LOW terms, however many documents there are.
LOW, HIGH = 0.002, 0.2
#: A subset keeps one of so many terms, and there are SUBSETS of each kind. Of short texts the first kind
#: finds enough terms; in long ones only the last kind's subsets can outlive an edit.
THINNING = (64, 256, 1024)
SUBSETS = 32
#: Subsets of one kind that must have terms for their agreement to count by itself.
ENOUGH = 6
#: The lexicon is looked up by hash in so many slots.
SLOTS = 4096


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """Distinct hashed lower-case words of a text; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", low: float = LOW, high: float = HIGH) -> Column:
    """The hashed terms of the band as a constant: an array of slots, each with the terms that fall in it.

    Its size has a bound (see LOW), so it can go to every task.
    """
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    total = docs.count()
    rows = (counts.where(F.col("count").between(max(2.0, low * total), max(2.0, high * total)))
            .groupBy(F.pmod("term", F.lit(SLOTS)).cast("int").alias("slot"))
            .agg(F.sort_array(F.collect_list("term")).alias("terms")).collect())
    found = {r["slot"]: r["terms"] for r in rows}
    return F.from_json(F.lit(json.dumps([found.get(i, []) for i in range(SLOTS)])), "array<array<bigint>>")


def fingerprint(text: Column, slots: Column) -> Column:
    """A hash for each random subset of the lexicon, null where the text has none of its terms.

    A text without any term of the lexicon is known by all of its terms, and one
    without words has only nulls.
    """
    def in_lexicon(found: Column) -> Column:
        return F.filter(found, lambda t: F.array_contains(F.get(slots, F.pmod(t, F.lit(SLOTS)).cast("int")), t))

    def hashed(kept: Column, thinning: int) -> Column:
        def subset(t: Column) -> Column:
            return F.pmod(F.xxhash64(t, F.lit(thinning)), F.lit(thinning))

        return let(F.filter(kept, lambda t: subset(t) < SUBSETS), lambda few: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda number: let(
                F.filter(few, lambda t: subset(t) == number),
                lambda part: F.when(F.size(part) > 0, F.hash(part)))))

    kept = let(terms(text), lambda found: let(in_lexicon(found), lambda known: F.sort_array(
        F.when(F.size(known) > 0, known).otherwise(found))))
    return let(kept, lambda k: F.concat(*(hashed(k, thinning) for thinning in THINNING)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among subsets that either text has terms of.

    The kind of subsets that agrees most counts, of those with enough terms. Two texts without words are alike.
    """
    def share(x: Column, y: Column, least: int) -> Column:
        either = F.zip_with(x, y, lambda p, q: F.when(p.isNotNull() | q.isNotNull(), p.eqNullSafe(q)))
        return let(F.filter(either, lambda e: e.isNotNull()), lambda used: F.when(
            F.size(used) >= least, F.size(F.filter(used, lambda e: e)) / F.size(used)))

    kinds = [share(F.slice(a, i * SUBSETS + 1, SUBSETS), F.slice(b, i * SUBSETS + 1, SUBSETS), ENOUGH)
             for i in range(len(THINNING))]
    return F.coalesce(F.greatest(*kinds), share(a, b, 1), F.lit(1.0))


def written(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda x: F.coalesce(F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))), F.lit(""))), ".")


def with_next(docs: DataFrame, folder: str, id_column: str, text: str, name: str) -> DataFrame:
    """Add the text of the next document by ascending id; the last is followed by the first.

    Documents are dealt by ranges of ids of equal size, and only the first text
    of each range is passed to the range before.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_column, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [0])))), lambda c: c < F.col(id_column)))
    dealt = docs.withColumn("_range", place)
    heads = stage(dealt.groupBy("_range").agg(F.min_by(F.struct(text), id_column).alias("_head")), folder)
    order = Window.orderBy("_range")
    heads = heads.select("_range", F.coalesce(F.lead("_head").over(order), F.first("_head").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_head"))
    inside = Window.partitionBy("_range").orderBy(id_column)
    following = dealt.withColumn("_next", F.lead(F.struct(text)).over(inside)).join(heads, "_range")
    return following.withColumn(name, F.coalesce("_next", "_head")[text]).drop("_range", "_next", "_head")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edit of each and against the next document.

    The edit replaces the last half of a text by the beginning of the next one.
    Null texts count as empty, equal texts have equal fingerprints, and an empty
    table gives an empty result. Ids occur once.
    """
    folder = run_dir(spark, "fingerprints")
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = lexicon(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"),
                      F.substring("next", F.lit(1), half))
    rows = with_next(docs, folder, "doc_id", "text", "next").withColumn("edited", edited)
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("text"), known).alias("own"),
                       fingerprint(F.col("edited"), known).alias("other"))
    prints = stage(rows, folder)
    following = with_next(prints.select("doc_id", "own"), folder, "doc_id", "own", "next")
    return prints.join(following.select("doc_id", "next"), "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
        written(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
