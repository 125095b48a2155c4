"""Ranges of words within documents: merging them and cutting them from the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.words import hash_words, pieces


def merged(ranges: DataFrame, id_column: str = "doc_id", least: int = 1) -> DataFrame:
    """Join ranges [first_word, end_word) of a document that overlap or touch.

    Keeps joined ranges of at least ``least`` words.
    """
    before = Window.partitionBy(id_column).orderBy("first_word", "end_word")
    past = F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_word") <= past, 0).otherwise(1)
    return (ranges.select(id_column, "first_word", "end_word", opens.alias("opens"))
            .withColumn("part", F.sum("opens").over(before))
            .groupBy(id_column, "part")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
            .where(F.col("end_word") - F.col("first_word") >= least).drop("part"))


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut(docs: DataFrame, ranges: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove ranges of words, with the space after them, from the texts of ``docs``.

    All other characters stay as they are, documents without a range too. Other
    columns are kept, whatever their names.
    """
    ranged = spare_name(docs, "ranges")
    lists = (ranges.groupBy(id_column)
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias(ranged)))
    joined = docs.join(lists, id_column, "left")
    place = joined.columns.index(text)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            texts = piece.column(text).to_pylist()
            marks = piece.column(ranged).to_pylist()
            touched = [i for i, x in enumerate(marks) if x]
            if touched:
                words = hash_words(piece.column(text).take(pa.array(touched)))
                for k, i in enumerate(touched):
                    base, (low, high) = words.text_starts[k], words.first[k:k + 2]
                    starts = words.starts[low:high] - base
                    raw, kept, at = texts[i].encode(), [], 0
                    for mark in marks[i]:
                        kept.append(raw[at:starts[mark["first_word"]]])
                        end = mark["end_word"]
                        at = starts[end] if end < len(starts) else len(raw)
                    texts[i] = b"".join([*kept, raw[at:]]).decode()
            columns = piece.columns
            columns[place] = pa.array(texts, piece.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns[:-1], names=piece.schema.names[:-1])

    return joined.mapInArrow(shorten, joined.drop(ranged).schema).select(*docs.columns)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
