"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.llm.labelled import balanced_sample, remainder
from equilake.llm.words import mix, pieces, text_bytes
from equilake.sources.tables import read_table

#: Labelled texts used of each language; a quarter of them calibrate.
SAMPLE = 400
#: Subwords share so many embeddings of so many dimensions.
BUCKETS, DIMENSIONS = 4096, 16
#: Bytes of a subword.
SIZES = (2, 3, 4)
ROWS = 500
UNKNOWN = "und"
_LOWER = np.full(256, 32, np.uint64)
_LOWER[0x80:] = np.arange(0x80, 256)
_LOWER[0x61:0x7B] = _LOWER[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each subword for each language; sharpness and the least score that is accepted."""

    languages: tuple[str, ...]
    table: np.ndarray
    offset: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0


def subwords(texts: pa.Array) -> np.ndarray:
    """How often each bucket's subwords occur in each text, as a share of all of the text's subwords."""
    data, offsets = text_bytes(texts)
    codes = _LOWER[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.zeros(len(texts) * BUCKETS)
    for size in SIZES:
        count = len(codes) - size + 1
        if count < 1:
            continue
        value = np.full(count, size, np.uint64)
        for j in range(size):
            value = (value << np.uint64(8)) | codes[j:j + count]
        inside = (owner[:count] == owner[size - 1:]) & (codes[size // 2:size // 2 + count] != 32)
        slots = (mix(value[inside]) >> np.uint64(52)).astype(np.int64) + owner[:count][inside] * BUCKETS
        out += np.bincount(slots, minlength=len(out))
    out = out.reshape(len(texts), BUCKETS)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def small(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text):
        for i in range(0, piece.num_rows, ROWS):
            yield piece.slice(i, ROWS)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on embeddings and softmax weights; returns their product and the offset."""
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (x.shape[1], DIMENSIONS))
    weights, offset = draw.normal(0, 0.1, (DIMENSIONS, classes)), np.zeros(classes)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 32)):
            bag = x[rows]
            mean = bag @ embeddings
            error = softmax(mean @ weights + offset)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= rate / 10 * mean.T @ error
            offset -= rate / 10 * error.sum(0)
            embeddings -= rate * bag.T @ back
    return embeddings @ weights, offset


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "lang",
                  lost: float = 0.001) -> LanguageModel:
    """Fit a model on labelled texts, at most about ``SAMPLE`` of each language.

    The held-back quarter sets the sharpness of the scores, and the least score
    to accept such that the share ``lost`` of rightly recognised texts is
    rejected. Rows without a label or a letter are left out.
    """
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small(batches, text):
            values = subwords(piece.column(text)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [piece.column(label), piece.column("place"), pa.array([row.tobytes() for row in values], pa.binary())],
                names=["label", "place", "bag"])

    rows = labelled.select(id_column, text, F.col(label).cast("string").alias(label))
    rows = rows.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # A text takes BUCKETS * 4 bytes on its way to the driver, and stays packed there.
    sample = (balanced_sample(rows, label, id_column, SAMPLE)
              .select(text, label, F.xxhash64(F.lit("place"), id_column).alias("place"))
              .mapInArrow(bags, "label string, place long, bag binary").toArrow()
              .sort_by([("place", "ascending"), ("label", "ascending")]))
    languages = tuple(sorted(set(sample["label"].to_pylist())))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    x = np.stack([np.frombuffer(bag.as_buffer(), np.float32) for bag in sample["bag"]])
    y = np.searchsorted(languages, sample["label"].to_pylist())
    held = np.arange(len(x)) % 4 == 3
    table, offset = train(x[~held], y[~held], len(languages))
    if not held.any():
        return LanguageModel(languages, table, offset)
    logits, truth = x[held] @ table + offset, y[held]
    sharpness = min(2.0 ** np.arange(-3, 4, 0.25), key=lambda s: -np.log(
        np.maximum(softmax(logits * s)[np.arange(len(truth)), truth], 1e-12)).mean())
    scores = softmax(logits * sharpness)
    right = scores.max(1)[scores.argmax(1) == truth]
    least = float(np.quantile(right, lost)) * 0.9 if len(right) else 0.0
    return LanguageModel(languages, table, offset, float(sharpness), least)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", result: str = "language") -> DataFrame:
    """Add the language of every whole text as a struct ``result``: ``lang``, ``score`` and ``accepted``.

    ``lang`` is ``und`` with score 0 for null texts and texts without a letter,
    and these are never accepted; nor are texts whose score is below the model's
    least. All other columns stay, and one already named ``result`` is replaced.
    Repeated rows get equal results, very long texts count whole, and an empty
    table gives an empty result.
    """
    docs = docs.drop(result)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in small(batches, text):
            lettered = [any(map(str.isalpha, x or "")) for x in piece.column(text).to_pylist()]
            if known.languages:
                scores = softmax((subwords(piece.column(text)) @ known.table + known.offset) * known.sharpness)
                best, top = scores.argmax(1).tolist(), scores.max(1).tolist()
            rows = [{"lang": known.languages[best[i]], "score": top[i], "accepted": top[i] >= known.least}
                    if ok and known.languages else {"lang": UNKNOWN, "score": 0.0, "accepted": False}
                    for i, ok in enumerate(lettered)]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(rows, kind)],
                                             names=[*piece.schema.names, result])

    found = T.StructType.fromDDL("lang string, score double, accepted boolean")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(result, found)]))


def learnt_languages(docs: DataFrame) -> LanguageModel:
    """A model of the ``lang`` column, from the documents that aren't held out."""
    return fit_languages(docs.where(remainder("doc_id", 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learnt_languages(docs))
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.accepted").alias("accepted"))
