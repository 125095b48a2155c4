"""Similarity join of documents on their word n-grams, by vertical partitioning.

All n-grams have one global order, from rare to frequent. A document's rarest
n-grams are its keys: two documents that are similar enough must share one of
them. For the pairs that this finds, the order is cut into fragments, overlaps
are counted in each fragment separately and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.linking import KEY_MASK, Wanted, set_ids, similar_components
from equilake.llm.words import grams, hash_words, mix, pieces
from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: Counters that order the n-grams by frequency: several n-grams share each, so their number is fixed. A task
#: counts only n-grams that it has met before, as a Bloom filter of ``SEEN`` flags tells. So n-grams that stand alone
#: hardly fill up counters however many tasks there are, and frequent ones stand out at any size of the corpus.
COUNTERS = 2**24
SEEN = 2**26


@dataclass
class Sets:
    """Distinct n-grams of texts: set i has ``members[first[i]:first[i + 1]]``, sorted, and belongs to ``texts[i]``."""

    texts: np.ndarray
    nodes: np.ndarray
    members: np.ndarray
    first: np.ndarray


def gram_sets(texts: pa.Array, size: int) -> Sets:
    """The n-grams of every text that has words."""
    words = hash_words(texts)
    lengths = np.diff(words.first)
    used = np.flatnonzero(lengths)
    starts, lengths = words.first[:-1][used], lengths[used]
    counts = np.maximum(lengths - size + 1, 1)
    first = np.append(0, np.cumsum(counts))
    owner = np.repeat(np.arange(len(used)), counts)
    runs = grams(words.hashes, size) if len(words.hashes) else words.hashes
    at = np.arange(first[-1]) - first[:-1][owner] + starts[owner]
    members = runs[np.minimum(at, len(runs) - 1)]
    for i in np.flatnonzero(lengths < size):
        members[first[i]] = grams(words.hashes[starts[i]:starts[i] + lengths[i]], size)[0]
    for start, end in zip(first[:-1], first[1:], strict=True):
        members[start:end].sort()
    new = np.ones(len(members), bool)
    new[1:] = (members[1:] != members[:-1]) | (owner[1:] != owner[:-1])
    members = members[new]
    first = np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(used))))
    return Sets(used, set_ids(members, first), members, first)


def counter(members: np.ndarray) -> np.ndarray:
    return (mix(members) >> np.uint64(40)).astype(np.int64)


def summarized(docs: DataFrame, size: int, id_column: str, text: str) -> DataFrame:
    """A row (id, node, n_shingles) per document, and rows (slot, n) with how often a task met the repeated n-grams of a counter.

    ``node`` is null and ``n_shingles`` 0 without words.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(COUNTERS, np.int32), np.zeros(SEEN, bool)
        names = [id_column, "node", "n_shingles", "slot", "n"]
        ids = None
        for piece in pieces(batches, text):
            sets = gram_sets(piece.column(text), size)
            flags = [(mix(sets.members + np.uint64(i)) & np.uint64(SEEN - 1)).astype(np.int64) for i in (1, 2)]
            np.add.at(total, counter(sets.members[seen[flags[0]] & seen[flags[1]]]), 1)
            for flag in flags:
                seen[flag] = True
            nodes, counts = np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
            nodes[sets.texts], counts[sets.texts] = sets.nodes, np.diff(sets.first)
            ids = piece.column(id_column)
            empty = pa.nulls(piece.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nodes, mask=counts == 0), pa.array(counts), empty, empty], names=names)
        used = np.flatnonzero(total)
        if len(used):
            empty = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), ids.type), empty, empty, pa.array(used), pa.array(total[used].astype(np.int64) + 1)], names=names)

    return docs.mapInArrow(rows, f"`{id_column}` {kind}, node long, n_shingles long, slot long, n long")


def frequencies(found: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each counter are, from the rows (slot, n) of all tasks."""
    # The logarithm is enough for an order, and fits a byte.
    rank = F.floor(F.log2(F.sum("n")) * 4).cast("short").alias("rank")
    counts = found.groupBy(F.col("slot").cast("int").alias("slot")).agg(rank).toArrow()
    frequency = np.zeros(COUNTERS, np.uint8)
    frequency[counts["slot"].to_numpy()] = counts["rank"].to_numpy()
    return frequency


def ngram_join(docs: DataFrame, folder: str, size: int = 5, percent: int = 80,
               id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id) for every document: the size of its
    set and the smallest id that it reaches over links. Words lie between white
    space and A-Z count as a-z; a text of fewer than ``size`` words is one
    n-gram. Texts that are null, empty or blank have an empty set and link with
    nothing. Ids are integers. Repeated texts are one set, however many. An empty table gives an
    empty result; other columns are ignored. ``folder`` must be shared by all
    executors.
    """
    docs = docs.select(id_column, text)
    found = stage(summarized(docs, size, id_column, text), folder)
    order = docs.sparkSession.sparkContext.broadcast(frequencies(found.where("slot is not null")))
    sets = found.where("slot is null").select(id_column, "node", "n_shingles")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in pieces(batches, text):
            found = gram_sets(piece.column(text), size)
            ranks = order.value[counter(found.members)]
            rows = []
            for node, start, end in zip(found.nodes.tolist(), found.first[:-1], found.first[1:], strict=True):
                n = int(end - start)
                least = -(-n * percent // 100)
                # Of some small sets, only an equal one could be similar enough.
                if node not in seen and not n * 100 // percent == n == least:
                    keys = found.members[start:end][np.argsort(ranks[start:end], kind="stable")[:n - least + 1]]
                    rows.append((keys.view(np.int64) & KEY_MASK, np.arange(len(keys), dtype=np.int32),
                                 np.full(len(keys), node), np.full(len(keys), n, np.int32)))
                seen.add(node)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)],
                    names=["key", "place", "node", "members"])

    def members(batches: Iterator[pa.RecordBatch], wanted: Wanted) -> Iterator[tuple[int, np.ndarray]]:
        for piece in pieces(batches, text):
            found = gram_sets(piece.column(text), size)
            found_in = piece.column(0).to_numpy().astype(np.int64)[found.texts]
            for i in np.flatnonzero(wanted(found.nodes, found_in)):
                yield int(found.nodes[i]), found.members[found.first[i]:found.first[i + 1]]

    holders = sets.where("node is not null").select("node", F.col(id_column).alias("holder"))
    found = similar_components(docs, holders, keyed, members, percent, folder)
    nodes = (sets.where("node is not null").groupBy("node").agg(F.min(id_column).alias("first"))
             .join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    nodes = stage(nodes, folder)
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage(nodes.join(firsts, "component").select("node", "component_id"), folder)
    return (sets.join(named, "node", "left")
            .select(id_column, "n_shingles", F.coalesce("component_id", id_column).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their 4-word n-grams."""
    return ngram_join(read_table(spark, data_dir, "documents"), run_dir(spark, "ngram-join"), 4, 85)
