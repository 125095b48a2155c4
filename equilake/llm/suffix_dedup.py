"""Repeated passages across documents, found with a sparse suffix array.

Of all suffixes (the texts from each word on) only those stay that begin at a
minimiser: the word run with the smallest hash of its surroundings. Equal
passages therefore keep the same suffixes. These are sorted, neighbours are
compared, and their matches are extended to the left and right. Passages around
a run that this leaves open are then matched by their hashes, however far apart
their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.passages import merged, sliding
from equilake.llm.words import grams, hash_words, mix, pieces, powers
from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: Words that a suffix starts with and that its minimiser is chosen by.
RUN = 8
#: Sorted rows compared at a time.
BLOCK = 40_000
ORDER = ["run", "after", "doc", "place"]
SCHEMA = "passage long, doc long, first_word int, end_word int"
_FACTORS = np.random.default_rng(5).integers(1, 2**63, 2, dtype=np.uint64) | np.uint64(1)


def suffixes(docs: DataFrame, least: int, id_column: str, text: str) -> DataFrame:
    """A row for every retained suffix: its first run's hash and the words around that.

    ``after`` and ``before`` hold 16 bits for each word, nearest first; 0 stands
    for the end of the text.
    """
    reach = least - RUN

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            words = hash_words(piece.column(text))
            count = len(words.hashes)
            if count < least:
                continue
            lengths = np.diff(words.first)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(count) - words.first[:-1][owner]
            runs = grams(words.hashes, RUN)
            # Ties go to the first of equal runs.
            rank = (runs >> np.uint64(24) << np.uint64(24)) | (place[:len(runs)] & 0xFFFFFF).astype(np.uint64)
            low = sliding(rank, reach + 1, np.minimum)
            low[owner[:len(low)] != owner[least - 1:]] = 0  # a window over two texts
            padded = np.concatenate([np.zeros(reach, np.uint64), low, np.zeros(reach, np.uint64)])
            chosen = np.flatnonzero(sliding(padded, reach + 1, np.maximum) == rank)
            codes = np.maximum(words.hashes >> np.uint64(48), np.uint64(1)).astype(">u2")
            yield pa.RecordBatch.from_arrays([
                pa.array(runs[chosen].view(np.int64)),
                around(codes, owner, chosen, RUN + np.arange(reach)),
                around(codes, owner, chosen, -1 - np.arange(reach)),
                pa.array(piece.column(id_column).to_numpy()[owner[chosen]].astype(np.int64)),
                pa.array(place[chosen].astype(np.int32)),
            ], names=["run", "after", "before", "doc", "place"])

    def around(codes: np.ndarray, owner: np.ndarray, chosen: np.ndarray, steps: np.ndarray) -> pa.Array:
        at = chosen[:, None] + steps
        inside = (at >= 0) & (at < len(codes))
        at = np.where(inside, at, 0)
        inside &= owner[at] == owner[chosen][:, None]
        return binary(np.where(inside, codes[at], 0).astype(">u2"))

    return docs.mapInArrow(rows, "run long, after binary, before binary, doc long, place int")


def binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 2
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def codes_of(column: pa.Array, width: int) -> np.ndarray:
    if len(column) == 0:
        return np.zeros((0, width), ">u2")
    return np.frombuffer(b"".join(column.to_pylist()), ">u2").reshape(len(column), -1)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words are equal in each row of two tables of codes."""
    same = np.zeros((len(a), a.shape[1] + 1), bool)
    same[:, :-1] = (a == b) & (a != 0)
    return same.argmin(1)


def matches(run: np.ndarray, doc: np.ndarray, after: np.ndarray, before: np.ndarray,
            least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare sorted neighbours until none is left that repeats an earlier document.

    Of two neighbours from different documents that agree over ``least`` words,
    the one from the later document is a repeat and leaves the comparison, so
    that its neighbours meet. Returns the repeats with the words that they
    share before and from their place on; a row can be there twice.
    """
    gone = np.zeros(len(run), bool)
    live = np.arange(len(run))
    found = [(live[:0], live[:0], live[:0])]
    met = np.ones(max(len(run) - 1, 0), bool)
    while met.any():
        a, b = live[:-1][met], live[1:][met]
        near = (run[a] == run[b]) & (doc[a] != doc[b])
        a, b = a[near], b[near]
        back, ahead = agreement(before[a], before[b]), RUN + agreement(after[a], after[b])
        long = back + ahead >= least
        late = np.where(doc[a] > doc[b], a, b)[long]
        found.append((late, back[long], ahead[long]))
        gone[late] = True
        kept = np.flatnonzero(~gone[live])
        met = np.diff(kept) > 1  # these were not yet compared
        live = live[kept]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def open_passages(run: np.ndarray, after: np.ndarray, before: np.ndarray, least: int,
                  found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of ``least`` words around sorted runs that no match covers and other rows may have too.

    Returns the hash of each, its row and how many of its words come before the run.
    Rows of the first and last run may go on elsewhere, so all their passages are
    returned; of other runs, those that occur twice.
    """
    reach = least - RUN
    steps = np.arange(reach + 1)
    # No text goes on after its end, so a passage is inside if its outermost words are.
    inside = np.ones((len(run), reach + 1), bool)
    inside[:, 1:] &= before != 0
    inside[:, :-1] &= after[:, ::-1] != 0
    late, back, ahead = found
    order = np.argsort(late, kind="stable")
    again = np.append(False, late[order][1:] == late[order][:-1])[:len(order)]
    for part in (order[~again], order[again]):
        inside[late[part]] &= (steps > back[part, None]) | (least - steps > ahead[part, None])
    rows = np.flatnonzero(inside.any(1))
    same = run[rows][1:] == run[rows][:-1]
    ends = (run[rows] == run[:1]) | (run[rows] == run[-1:])
    rows = rows[np.append(False, same)[:len(rows)] | np.append(same, False)[:len(rows)] | ends]
    sums = []
    for codes, factor in zip((before[rows], after[rows]), _FACTORS, strict=True):
        total = np.zeros((len(rows), reach + 1), np.uint64)
        np.cumsum(codes.astype(np.uint64) * powers(factor, reach + 1)[1:reach + 1], axis=1, out=total[:, 1:])
        sums.append(total)
    hashes = mix(mix(sums[0] + run[rows].view(np.uint64)[:, None]) + sums[1][:, ::-1] + steps.astype(np.uint64))
    at, step = np.nonzero(inside[rows])
    hashes, at = hashes[at, step], rows[at]
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    keep = (counts[which] > 1) | (run[at] == run[:1]) | (run[at] == run[-1:])
    return hashes[keep].view(np.int64), at[keep], step[keep]


def compared(rows: DataFrame, least: int) -> DataFrame:
    """Ranges of repeated words from sorted suffixes, and open passages with their hash in ``passage``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= BLOCK:
                yield from block(pa.Table.from_batches(held))
                held = []
        if held:
            yield from block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows == 0:
            return
        run, doc, place = (table[c].to_numpy() for c in ("run", "doc", "place"))
        after, before = (codes_of(table[c].combine_chunks(), least - RUN) for c in ("after", "before"))
        found = late, back, ahead = matches(run, doc, after, before, least)
        yield ranges(pa.nulls(len(late), pa.int64()), doc[late], place[late] - back, place[late] + ahead)
        passage, at, step = open_passages(run, after, before, least, found)
        yield ranges(pa.array(passage), doc[at], place[at] - step, place[at] - step + least)

    def ranges(passage: pa.Array, doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [passage, pa.array(doc), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))],
            names=["passage", "doc", "first_word", "end_word"])

    return rows.sortWithinPartitions(*ORDER).mapInArrow(scan, SCHEMA)


def repeated_passages(docs: DataFrame, folder: str, least: int = 50,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``least`` words or more that an earlier document has too.

    Returns (id, first_word, end_word), counting the words between white space
    from 0, with A-Z as a-z; overlapping passages of a document are one. The
    document with the smallest id keeps a passage, and each reported word stands
    in a passage that a smaller id has. Ids are integers and occur once.
    Documents that are null, empty or shorter than ``least`` words have no
    passages; exact copies are one passage from start to end. Repeats inside one
    document don't count. Other columns are ignored. ``folder`` must be shared by all executors.
    """
    rows = suffixes(docs.select(id_column, text), least, id_column, text).repartitionByRange(*ORDER)
    found = stage(compared(rows, least), folder)
    passages = found.where("passage is not null")
    firsts = (passages.groupBy("passage").agg(F.min("doc").alias("keeper"), F.max("doc").alias("latest"))
              .where("keeper < latest").select("passage", "keeper"))
    ranges = (found.where("passage is null").drop("passage")
              .unionByName(passages.join(firsts, "passage").where("doc > keeper").drop("passage", "keeper"))
              .withColumnRenamed("doc", id_column))
    return merged(ranges, id_column)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"), run_dir(spark, "suffix-dedup"))
