"""A quality classifier that compresses texts with dictionaries of good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.llm.labelled import balanced_sample, remainder
from equilake.llm.words import pieces
from equilake.sources.tables import read_table

#: Labelled rows used of each class: some for the dictionaries, and a third for calibration.
SAMPLE = 4000
#: Those of each class whose whole texts make up its dictionary.
TEXTS = 200
#: Texts are compressed in blocks, so that the dictionary counts in all parts of a long one.
BLOCK, LEVEL = 500, 6


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the line that turns a difference into log-odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0


@lru_cache(maxsize=4)
def compressor(text: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)


def difference(text: str | None, model: QualityModel) -> float:
    """By how many bytes for each of its own a text compresses better with good text than with bad."""
    data = (text or "").encode()
    good, bad = compressor(model.good), compressor(model.bad)
    total = 0
    for i in range(0, len(data), BLOCK):
        part = data[i:i + BLOCK]
        total += len(bad.compress(part)) - len(good.compress(part))
    return total / max(len(data), 1)


def differences(docs: DataFrame, model: QualityModel, text: str, name: str) -> DataFrame:
    """``docs`` with the difference of every whole text in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            values = [difference(x, shared.value) for x in piece.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in rest), pa.array(values, pa.float64())],
                                             names=[*rest, name])

    return docs.mapInArrow(run, T.StructType([*docs.select(*rest).schema.fields, T.StructField(name, T.DoubleType())]))


def line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y (0 or 1) on x by Newton steps, both classes weighing as in the data."""
    scale = x.std() or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    weights, prior = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - prior @ weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + prior, slope)
    return weights[0] / scale, weights[1]


def fit_quality(labelled: DataFrame, id_column: str = "doc_id", text: str = "text",
                label: str = "quality", texts: int = TEXTS) -> QualityModel:
    """Fit a model on rows labelled 1 (good) or 0 (bad), at most about ``SAMPLE`` of each.

    The dictionary of a class consists of ``texts`` of its rows, each with its
    whole text. Rows with another label or none are left out, and repeated rows count
    each. Without both labels, all scores are 0.5.
    """
    rows = (labelled.select(id_column, F.coalesce(text, F.lit("")).alias(text), F.col(label).cast("int").alias(label))
            .where(F.col(label).isin(0, 1)))
    rows = balanced_sample(rows, label, id_column, SAMPLE)
    order = F.xxhash64(F.lit("part"), id_column)
    first = F.row_number().over(Window.partitionBy(label).orderBy(order, text))
    chosen = rows.where(F.pmod(order, F.lit(3)) > 0).withColumn("first", first).where(F.col("first") <= texts).collect()
    texts = {0: b"", 1: b""}
    for row in sorted(chosen, key=lambda r: r["first"]):
        texts[row[label]] += row[text].encode() + b"\n"
    if min(map(len, texts.values())) < 8:
        return QualityModel(b"", b"")
    model = QualityModel(texts[1], texts[0])
    rest = differences(rows.where(F.pmod(order, F.lit(3)) == 0), model, text, "x").select("x", label).toPandas()
    if rest[label].nunique() < 2:
        return QualityModel(b"", b"")
    return QualityModel(texts[1], texts[0], *line(rest["x"].to_numpy(), rest[label].to_numpy(float)))


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) for every row: how likely its whole text is good, from 0 to 1.

    Null and empty texts get the score of a text that compresses alike both
    ways. Repeated rows get equal scores, very long texts count whole, and an
    empty table gives an empty result. Other columns are ignored.
    """
    if not model.good:
        return docs.select(id_column, F.lit(0.5).alias("score"))
    found = differences(docs.select(id_column, text), model, text, "difference")
    odds = F.col("difference") * model.slope + model.offset
    return found.select(id_column, (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """Quality scores of all documents, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = remainder("doc_id", 4) == 2
    # The sample is chosen before any text is read; its bound makes it safe to broadcast.
    sample = balanced_sample(labels.where(~held_out & F.col("quality").isin(0, 1)), "quality", "doc_id", SAMPLE)
    model = fit_quality(docs.join(F.broadcast(sample), "doc_id"))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
