"""Mixing sources to target weights with the cube method of balanced sampling."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: Documents of one source that are balanced together before what remains meets that of other blocks.
BLOCK = 5000
WORDS = r"[^\x20\x09-\x0D]+"
DONE = 1e-9


def targets(sizes: DataFrame, weights: list[float], share: float, most: float, folder: str) -> DataFrame:
    """(source, source_size, documents, target) for every source of ``sizes`` (source, size).

    Sources in code point order, null last, take the ``weights`` in turn. They
    divide ``share`` times all words by weight; none gets over ``most`` times its
    own, and what that leaves is divided again.
    """
    totals = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")),
                   folder)
    ranked = (totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
              .map(lambda x: (*x[0], float(weights[x[1] % len(weights)]))))
    table = stage(sizes.sparkSession.createDataFrame(
        ranked, "source string, source_size long, documents long, weight double"), folder)
    limit = F.col("source_size") * most
    level = 0.0
    while True:  # words for each unit of weight, until no further source reaches its limit
        full = limit <= F.col("weight") * level
        left, weight = table.agg(
            F.sum("source_size") * share - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or left / weight <= level * (1 + 1e-12):
            break
        level = left / weight
    share_of = F.when(limit <= F.col("weight") * level, limit).otherwise(F.col("weight") * level)
    return table.select("source", "source_size", "documents", share_of.alias("target"))


def flight(sizes: list[float], chances: list[float], draw: random.Random) -> list[float]:
    """Settle chances to 0 or 1, three open documents at a time.

    Every step moves the three along the direction that changes neither the
    expected words nor the expected number of documents, until one is settled.
    At most two stay open at the end, the last ones given.
    """
    chances = list(chances)
    held: list[int] = []
    for i in range(len(chances)):
        if DONE < chances[i] < 1 - DONE:
            held.append(i)
        while len(held) == 3:
            a, b, c = (sizes[k] for k in held)
            way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            ahead = min((1 - chances[k] if w > 0 else chances[k]) / abs(w) for k, w in zip(held, way, strict=True) if w)
            back = min((chances[k] if w > 0 else 1 - chances[k]) / abs(w) for k, w in zip(held, way, strict=True) if w)
            step = ahead if draw.random() * (ahead + back) < back else -back
            for k, w in zip(held, way, strict=True):
                chances[k] = min(1.0, max(0.0, chances[k] + step * w))
            held = [k for k in held if DONE < chances[k] < 1 - DONE]
    return chances


def landing(sizes: list[float], chances: list[float]) -> list[float]:
    """Settle the last open documents, at most two, so that the words stay near what was expected.

    What is then missing or too much is made up with the few documents that bring the sum nearest.
    """
    picks = [float(round(p)) for p in chances]
    missing = sum(s * (p - q) for s, p, q in zip(sizes, chances, picks, strict=True))
    for _ in range(8):
        best = min(range(len(sizes)), key=lambda i: abs(missing - sizes[i] * (1 - 2 * picks[i])), default=None)
        if best is None or abs(missing - sizes[best] * (1 - 2 * picks[best])) >= abs(missing):
            break
        missing -= sizes[best] * (1 - 2 * picks[best])
        picks[best] = 1 - picks[best]
    return picks


def mix(docs: DataFrame, folder: str, weights: list[float], share: float = 1.5, most: int = 2, seed: int = 1,
        id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Choose how often the mix takes each document so that sources come to their targets.

    Returns (id, size, source_size, target, copies) for every row: ``size`` counts
    the words between white space, ``source_size`` and ``target`` hold for the
    document's source (see ``targets``), and ``copies`` is 0 to ``most``. A source
    that needs r times its words takes each document floor(r) times and some once
    more. The cube method picks those such that the words and the number of
    documents of the source stay as expected. Null and empty texts have size 0, null is a
    source of its own, and a source without words has target 0. Rows that repeat
    an id are chosen each by itself. Reruns give the
    same mix, however the rows lie. Other columns are ignored; an empty table
    gives an empty result. ``folder`` must be shared by all executors.
    """
    count = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = stage(docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"),
                              count.alias("size")), folder)
    goals = stage(targets(sizes, weights, share, most, folder), folder)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK)
    place = F.xxhash64(F.lit(seed), "id")
    rows = (sizes.alias("s").join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
            .select("id", "s.source", "size", F.floor(rate).cast("double").alias("base"),
                    (rate - F.floor(rate)).alias("chance"), F.pmod(place, blocks).alias("block"), place.alias("place")))

    def settle(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            # Small documents come last, so that what stays open weighs little.
            group = group.sort_values(["size", "place", "id"], ascending=[False, True, True])
            draw = random.Random(f"{seed} {group['place'].iloc[0]} {len(group)}")
            values = group["size"].astype(float).tolist()
            chances = flight(values, group["chance"].tolist(), draw)
            if last and group["chance"].between(DONE, 1 - DONE).any():
                chances = landing(values, chances)
            return group.assign(chance=chances)
        return run

    settled = []
    while True:
        last = rows.where("block > 0").isEmpty()
        rows = stage(rows.groupBy("source", "block").applyInPandas(settle(last), rows.schema), folder)
        still = F.col("chance").between(DONE, 1 - DONE)
        settled.append(rows.where(~still))
        if last:
            break
        rows = rows.where(still)
        # Each block leaves two documents at most, so this round has far fewer blocks.
        left = rows.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        rows = stage(rows.alias("r").join(left.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")))
                     .select("id", "r.source", "size", "base", "chance",
                             F.pmod(F.xxhash64("place"), F.col("blocks")).alias("block"), "place"), folder)
    done = settled[0]
    for more in settled[1:]:
        done = done.union(more)
    return (done.alias("d").join(goals.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    (F.col("base") + F.round("chance")).cast("int").alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighted 3, 1, 2 in turn."""
    mixed = mix(read_table(spark, data_dir, "documents"), run_dir(spark, "mix"), [3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
