"""Finding all pairs of similar sets without comparing all pairs of a group.

Sets are known by a 64-bit id made from their members, so exact copies are one
set. Every set is filed under several keys such that similar sets share one.
Under a key, each set is first compared with one central set only; pairs that
this leaves in different components are compared in a second step. Overlaps
are counted by fragments of the order of members and summed for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.graph import components
from equilake.llm.words import mix
from equilake.sinks.tables import stage

#: Tells for arrays of set ids and of the documents they were found in which of them are wanted.
Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Yields the id and the sorted distinct members of every wanted set in some record batches.
Sets = Callable[[Iterator[pa.RecordBatch], Wanted], Iterator[tuple[int, np.ndarray]]]
#: Yields rows (key, place, node, members): under which keys a set is filed, how many of its members
#: come before each key in the global order, and how many there are.
Keyed = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Most bits of a sketch of wanted sets, 8 MB for any number of sets, and the bits that Spark puts in one bitmap.
SKETCH_BITS = 2**26
BITMAP_BITS = 2**15

#: Leaves the last 16 bits of a key zero, which shuffles compress. Sets that share a key by chance are told apart
#: when they are compared.
KEY_MASK = np.int64(-1 << 16)
BANDED = "key long, place int, node long, members int, bits long"
WIDE_BITS = [f"bits_{i}" for i in range(16)]


def set_ids(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A signed 64-bit id for each set; set i has the distinct members ``first[i]:first[i + 1]``, at least one."""
    sums = np.add.reduceat(mix(members), first[:-1]) if len(first) > 1 else np.zeros(0, np.uint64)
    return mix(sums + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(ids: DataFrame) -> np.ndarray:
    """A row of bits for each column of ``ids``, with a bit for each value by its last bits.

    There are at least 32 bits for each row of ``ids``, until the size reaches
    its limit. Beyond some millions of ids they hold back fewer rows, and the
    exact join that follows does more of the work.
    """
    size = min(max(1 << (32 * ids.count()).bit_length(), BITMAP_BITS), SKETCH_BITS)
    slots = F.array(*[F.col(c).bitwiseAND(F.lit(size - 1)) + i * size + 1 for i, c in enumerate(ids.columns)])
    rows = (ids.select(F.explode(slots).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    out = np.zeros((len(ids.columns) * size // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows:
        out[row["part"] - 1] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out.reshape(len(ids.columns), -1)


def in_sketch(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slots = ids & (8 * len(bits) - 1)
    return (bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


def shared_keys(rows: DataFrame, percent: int) -> DataFrame:
    """The filed rows whose key has several sets, each with the first set of its key.

    Rows are dealt by ranges of all columns, so a key with very many sets is
    spread over tasks; each task then has a first set of its own for it. Of two
    similar sets the smaller one has their first common key early, so a key that
    all its sets have late can't be one: ``may_lead`` is false there.
    """
    late = F.col("place") * (100 + percent) > F.col("members") * (100 - percent)
    order = ["key", late, "place", "node"]
    columns = ["key", "place", "node", "members"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lead = opening = None
        opened = True
        for batch in batches:
            new = np.column_stack([batch.column(c).to_numpy() for c in columns]).astype(np.int64)
            rows = new if held is None else np.concatenate([held, new])
            same = np.append(rows[1:, 0] == rows[:-1, 0], True)
            twice = np.append(False, (rows[1:, [0, 2]] == rows[:-1, [0, 2]]).all(1))
            heads = np.append(True, ~same[:-1])
            if lead is not None and lead[0] == rows[0, 0]:
                heads[0] = False
            first = np.maximum.accumulate(np.where(heads, np.arange(len(rows)), -1))
            leads = rows[first]
            if lead is not None:
                leads[first < 0] = lead
            keep = (same | ~heads) & ~twice
            keep[0] |= opened
            opened = False
            # The first key of a task may have early sets in the task before.
            opening = rows[0, 0] if opening is None else opening
            # The last row waits: whether it stands alone shows in the next batch.
            yield batch_of(rows[:-1][keep[:-1]], leads[:-1][keep[:-1]], opening)
            held, lead = rows[-1:], leads[-1]
        if held is not None:
            yield batch_of(held, lead[None], opening)

    def batch_of(rows: np.ndarray, leads: np.ndarray, opening: int) -> pa.RecordBatch:
        early = leads[:, 1] * (100 + percent) <= leads[:, 3] * (100 - percent)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*rows.T, *leads[:, [2, 3, 1]].T,
                                   early | (rows[:, 0] == opening))], names=names)

    names = [*columns, "lead", "lead_members", "lead_place", "may_lead"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        runs, ", ".join(f"{c} long" for c in names[:-1]) + ", may_lead boolean")


def may_link(percent: int, members: str, place: str, others: str, other_place: str) -> F.Column:
    """Whether the key at these places can be the first one that two similar sets share.

    To be similar they must share ``both`` members, so they share one among all
    but the last ``both`` - 1 members of each.
    """
    both = F.ceil((F.col(members) + F.col(others)) * percent / (100 + percent))
    return (F.col(place) <= F.col(members) - both) & (F.col(other_place) <= F.col(others) - both)


def share_enough(pairs: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sets have as many keys in common as similar sets must have.

    A set of n members has all but its last ceil(n * percent / 100) - 1 as keys
    (``keys``: node, keys), and two sets share no more beyond the keys of one of
    them than it has other members.
    """
    def rest(members: str) -> F.Column:
        return F.ceil(F.col(members) * percent / 100) - 1

    both = F.ceil((F.col("members_a") + F.col("members_b")) * percent / (100 + percent))
    return (pairs.join(keys.toDF("a", "keys_a"), "a").join(keys.toDF("b", "keys_b"), "b")
            .where(F.size(F.array_intersect("keys_a", "keys_b")) >= both - F.greatest(rest("members_a"), rest("members_b")))
            .select(*pairs.columns))


def reader(docs: DataFrame, holders: DataFrame, nodes: DataFrame, sets: Sets,
           folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]:
    """A function from record batches of ``docs`` to the id and members of the sets in ``nodes`` (node).

    Each set is read from one document, as ``holders`` (node, holder) names it, so a
    set that very many documents have comes once. Few other sets come along.
    """
    wanted = stage(nodes.distinct().join(holders.groupBy("node").agg(F.min("holder").alias("holder")), "node"), folder)
    holder = F.col("holder").cast("long")
    places = wanted.select(holder, F.col("node").bitwiseXOR(holder).alias("place"))
    bits = docs.sparkSession.sparkContext.broadcast(sketches(places))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = in_sketch(bits.value[0], batch.column(0).to_numpy().astype(np.int64))
            if mask.any():
                yield batch.filter(pa.array(mask))

    return lambda batches: sets(held(batches), lambda ids, found_in: in_sketch(bits.value[1], ids ^ found_in))


def overlaps(pairs: DataFrame, docs: DataFrame, holders: DataFrame, sets: Sets, fragments: int,
             folder: str) -> DataFrame:
    """``pairs`` (a, b, members_a, members_b) with what they share and have together.

    Each fragment of the order of members is intersected by itself, and the
    counts are summed for each pair.
    """
    read = reader(docs, holders, pairs.select("a").union(pairs.select("b")).toDF("node"), sets, folder)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, members in read(batches):
            part = (members >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(fragments + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(edges[full], len(members)), pa.int32()), pa.array(members.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(full), node)), pa.array(full.astype(np.int32)), lists],
                names=["node", "fragment", "part"])

    # Both joins deal the parts by the same columns, so Spark reads and shuffles them once.
    parts = docs.mapInArrow(rows, "node long, fragment int, part array<long>")
    places = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1))))
    shared = (places.join(parts.toDF("a", "fragment", "part_a").hint("merge"), ["a", "fragment"])
              .join(parts.toDF("b", "fragment", "part_b").hint("merge"), ["b", "fragment"])
              .select(*pairs.columns, "fragment", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
              # A set can come from several documents.
              .groupBy(*pairs.columns, "fragment").agg(F.max("shared").alias("shared"))
              .groupBy(*pairs.columns).agg(F.sum("shared").alias("shared")))
    return shared.withColumn("union", F.col("members_a") + F.col("members_b") - F.col("shared"))


PAIR = ["a", "b", "members_a", "members_b"]


def first_pairs(postings: DataFrame) -> DataFrame:
    """Pairs of a set and the first set under one of its keys, with the number of such keys."""
    return (postings.where("node <> lead")
            .select(F.col("node").alias("a"), F.col("lead").alias("b"), F.col("members").alias("members_a"),
                    F.col("lead_members").alias("members_b")).groupBy(*PAIR).count())


def filed(docs: DataFrame, keyed: Keyed, percent: int, folder: str) -> DataFrame:
    return stage(shared_keys(docs.mapInArrow(keyed, "key long, place int, node long, members int"), percent), folder)


def linked(percent: int) -> F.Column:
    return F.col("shared") * 100 >= F.col("union") * percent


def may_be_similar(percent: int, one: str, other: str, bits: Sequence[str] = ("bits",)) -> F.Column:
    """Whether sizes and ``bits`` of two sets allow them to be similar.

    Each member flips one bit, so two sets differ in as many members at
    least as in bits, and similar sets differ in few.
    """
    differ = reduce(add, [F.bit_count(F.col(f"{one}{c}").bitwiseXOR(F.col(f"{other}{c}"))) for c in bits])
    members, others = F.col(f"{one}members"), F.col(f"{other}members")
    return ((F.least(members, others) * 100 >= F.greatest(members, others) * percent)
            & (differ * (100 + percent) <= (members + others) * (100 - percent)))


def with_wide_bits(rows: DataFrame, docs: DataFrame, holders: DataFrame, sets: Sets, folder: str) -> DataFrame:
    """Add the columns ``WIDE_BITS`` to ``rows`` (node and others): as ``bits``, but enough for sets of hundreds of members."""
    read = reader(docs, holders, rows.select("node"), sets, folder)

    def flipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read(batches)
        while some := list(islice(found, 1000)):
            out = np.zeros((len(some), 64 * len(WIDE_BITS)), np.uint8)
            for i, (_, members) in enumerate(some):
                out[i] = np.bincount((mix(members) % np.uint64(out.shape[1])).astype(np.int64), minlength=out.shape[1]) & 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([node for node, _ in some], pa.int64()), *(pa.array(x) for x in np.packbits(out, axis=1).view(np.int64).T)],
                names=["node", *WIDE_BITS])

    schema = ", ".join(f"{c} long" for c in ["node", *WIDE_BITS])
    return rows.join(docs.mapInArrow(flipped, schema).dropDuplicates(["node"]), "node")


def met(rows: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` (as ``BANDED``) whose key another set of similar size has too, each set once for a key."""
    columns = rows.columns

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, near_before = None, False
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in columns])
            rows = rows if held is None else np.concatenate([held, rows])
            rows = rows[np.append(True, (rows[1:, [0, 2]] != rows[:-1, [0, 2]]).any(1))]
            near = (rows[1:, 0] == rows[:-1, 0]) & (rows[:-1, 3] * 100 >= rows[1:, 3] * percent)
            keep = np.append(near_before, near) | np.append(near, False)
            # The last row waits: whether the next one is near shows in the next batch.
            yield batch_of(rows[:-1][keep[:-1]])
            held, near_before = rows[-1:], keep[-1]
        if near_before:
            yield batch_of(held)

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in rows.T], names=columns)

    order = ["key", "members", "node"]
    return rows.repartition("key").sortWithinPartitions(*order).mapInArrow(runs, ", ".join(f"{c} long" for c in columns))


def banded_components(docs: DataFrame, holders: DataFrame, keyed: Keyed, sets: Sets, percent: int,
                      folder: str) -> DataFrame:
    """Components of all sets with a Jaccard similarity of ``percent`` or more.

    Arguments are as for ``similar_components``; the rows of ``keyed`` also have
    ``bits``, in which each member of the set has flipped one of 64 bits. Under each key a
    set is first compared with two others of about its size.
    Then all pairs are compared that this leaves in different components and that
    sizes, places and bits allow to be similar, so no link is lost.
    """
    postings = stage(met(docs.mapInArrow(keyed, BANDED), percent), folder)
    about = F.floor(F.log("members") / math.log(100 / percent))
    one = F.struct("node", "members", "place", "bits")
    alike = Window.partitionBy("key", about)
    by_size = alike.orderBy("members", "node").rowsBetween(Window.unboundedPreceding, 0)
    # This order differs from key to key, so a set with several keys meets several others.
    partners = F.array(F.first(one).over(by_size), F.lag(one).over(alike.orderBy(F.xxhash64("key", "node"))))
    near = may_link(percent, "one.members", "one.place", "other.members", "other.place")
    pair = [F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b"),
            F.when(F.col("one.node") < F.col("other.node"), F.col("one.members")).otherwise(F.col("other.members")).alias("members_a"),
            F.when(F.col("one.node") < F.col("other.node"), F.col("other.members")).otherwise(F.col("one.members")).alias("members_b")]
    pairs = stage(postings.select(one.alias("one"), partners.alias("others")).select("one", F.explode("others").alias("other"))
                  .where("one.node <> other.node").where(near & may_be_similar(percent, "one.", "other.")).select(*pair).distinct(), folder)
    first = stage(overlaps(pairs, docs, holders, sets, 1, folder).where(linked(percent)).select("a", "b"), folder)
    found = stage(components(first, folder), folder)

    placed = stage(postings.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), folder)
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key"))
    mixed = stage(placed.join(mixed, "key", "left_semi").drop("bits"), folder)
    mixed = stage(with_wide_bits(mixed, docs, holders, sets, folder), folder)
    # Both sides are the same rows dealt by the same key, so Spark shuffles them once.
    apart = (F.col("one.key") == F.col("other.key")) & (F.col("one.node") < F.col("other.node")) & (
        F.col("one.component") != F.col("other.component"))
    rest = stage(mixed.alias("one").join(mixed.alias("other"), apart & near & may_be_similar(percent, "one.", "other.", WIDE_BITS)).select(*pair).distinct()
                 .join(pairs, ["a", "b"], "left_anti").select(*PAIR), folder)
    if rest.isEmpty():
        return found
    second = overlaps(rest, docs, holders, sets, 1, folder).where(linked(percent)).select("a", "b")
    return components(first.union(second), folder)


def similar_components(docs: DataFrame, holders: DataFrame, keyed: Keyed, sets: Sets, percent: int, folder: str,
                       fragments: int = 4) -> DataFrame:
    """Components of all sets of ``docs`` linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has an integer id first, and ``holders`` (node, holder) names
    documents that have each set. The keys of a set are its first members in one
    global order. Returns ``node`` and ``component`` for sets that have a link.
    """
    postings = filed(docs, keyed, percent, folder)
    near = may_link(percent, "members", "place", "lead_members", "lead_place")
    best = (first_pairs(postings.where(near)).groupBy("a", "members_a")
            .agg(F.max(F.struct("count", "b", "members_b")).alias("best")))
    pairs = best.select("a", F.col("best.b").alias("b"), "members_a", F.col("best.members_b").alias("members_b"))
    first = stage(overlaps(stage(pairs, folder), docs, holders, sets, fragments, folder), folder)
    found = components(first.where(linked(percent)), folder)

    # What else can link: sets under one key that are still in different components. Two sets whose
    # distances to the same third one differ by more than a link's distance can't be linked.
    known = first.select(F.col("a").alias("node"), F.col("b").alias("near"),
                         (F.col("shared") / F.col("union")).alias("likeness"))
    placed = stage(postings.where("may_lead").select("key", "place", "node", "members").join(found, "node", "left")
                   .join(known, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), folder)
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key"))
    mixed = stage(placed.join(mixed, "key", "left_semi"), folder)
    # Both sides are the same rows dealt by the same key, so Spark shuffles them once.
    one, other = mixed.alias("one"), mixed.alias("other")
    apart = ((F.col("one.near") == F.col("other.near"))
             & (F.abs(F.col("one.likeness") - F.col("other.likeness")) * 100 > 100 - percent + 1e-6))
    met = (F.col("one.near") == F.col("other.node")) | (F.col("other.near") == F.col("one.node"))
    rest = stage(one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.node") < F.col("other.node"))
                          & (F.col("one.component") != F.col("other.component"))
                          & may_link(percent, "one.members", "one.place", "other.members", "other.place")
                          & ~F.coalesce(apart | met, F.lit(False)))
                 .select(F.col("one.node").alias("a"), F.col("other.node").alias("b"),
                         F.col("one.members").alias("members_a"), F.col("other.members").alias("members_b"))
                 .distinct(), folder)
    open_sets = rest.select("a").union(rest.select("b")).toDF("node").distinct()
    keys = postings.select("node", "key").join(open_sets, "node").groupBy("node").agg(F.collect_set("key").alias("keys"))
    rest = stage(share_enough(rest, stage(keys, folder), percent), folder)
    if rest.isEmpty():
        return found
    second = stage(overlaps(rest, docs, holders, sets, fragments, folder).where(linked(percent)), folder)
    return components(first.where(linked(percent)).select("a", "b").union(second.select("a", "b")), folder)
