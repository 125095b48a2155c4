"""Fill-in-the-middle training texts: a document with its middle moved to the end.

Cuts lie between characters, words or lines. Every byte gets a class that says
what begins there, and a wavelet matrix over the classes counts and finds all of
these boundaries in one structure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.llm.wavelets import WaveletMatrix
from equilake.llm.words import SPACE, pieces, text_bytes
from equilake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What begins at a byte: nothing (inside a character), only a character, also a line, a line and a word, or a word.
INSIDE, CHARACTER, LINE, LINE_AND_WORD, WORD = range(5)
#: For each unit the first class that begins one, and the first after it that doesn't.
UNITS = {"character": (CHARACTER, None), "line": (LINE, WORD), "word": (LINE_AND_WORD, None)}

FORMATTED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType())])


def boundary_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of joined UTF-8 texts that begin at ``offsets``."""
    classes = np.where((data & 0xC0) != 0x80, CHARACTER, INSIDE).astype(np.uint8)
    spaces = SPACE[data]
    before = np.append(True, spaces[:-1])
    after_line = np.append(True, data[:-1] == 0x0A)
    heads = offsets[:-1][np.diff(offsets) > 0]
    before[heads] = after_line[heads] = True
    words = before & ~spaces
    classes[words] = WORD
    classes[after_line] = np.where(words[after_line], LINE_AND_WORD, LINE)
    return classes


def draws(id_column: str, seed: int) -> Column:
    """Four random numbers of 32 bits that depend on the id and the seed alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    return F.array(*[F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", plain: int = 10, suffix_first: int = 20,
                   id_column: str = "doc_id", text: str = "text", result: str = "infilling") -> DataFrame:
    """Add every whole text with its middle moved behind its suffix, as a struct ``result``.

    A text has ``n`` units: characters, or words or lines with all that follows
    them. Two random counts of units, from 0 to ``n``, are its cuts. ``form`` is
    ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` for
    ``suffix_first`` of 100 texts (suffix before prefix), or ``plain``, the
    text as it is, for ``plain`` of 100. Texts that are null (taken as empty) or empty, or that
    contain one of the marks, are plain too. ``prefix_chars`` and ``middle_chars``
    count characters and are null for plain texts; ``output`` is the text to train on.

    Everything random depends on the id and ``seed`` alone, so rows with the same
    id are cut alike (in proportion to their length); a null id makes a text plain. All other columns stay,
    and one already named ``result`` is replaced. An empty table gives an empty one.
    """
    classes = UNITS[unit]
    docs = docs.drop(result)
    names = docs.columns
    # Whatever the table's columns are called, the numbers come last and go again.
    drawn = docs.select("*", draws(id_column, seed).alias(result))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            numbers = piece.column(piece.num_columns - 1).to_pylist()
            rows = formatted(piece.column(text), numbers, classes, plain, suffix_first)
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], rows], names=[*names, result])

    return drawn.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField(result, FORMATTED)]))


def formatted(texts: pa.Array, numbers: list[list[int | None]],
              unit: tuple[int, int | None], plain: int, suffix_first: int) -> pa.Array:
    data, offsets = text_bytes(texts)
    matrix = WaveletMatrix(boundary_classes(data, offsets), 3)
    units, chars = matrix.rank(*unit, offsets), matrix.rank_from(CHARACTER, offsets)
    # The first unit begins with the text, whatever comes first in it.
    first = matrix.select(*unit, units[:-1])
    lost = ((first > offsets[:-1]) & (offsets[1:] > offsets[:-1])).astype(np.int64)
    n = np.diff(units) + lost
    known = [None not in h for h in numbers]
    h = np.array([x if ok else [0] * 4 for x, ok in zip(numbers, known, strict=True)], np.int64).reshape(-1, 4)
    counts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    cuts = [np.where(c == 0, offsets[:-1],
                     np.minimum(matrix.select(*unit, units[:-1] + c - lost), offsets[1:])) for c in counts.T]
    prefix = matrix.rank_from(CHARACTER, cuts[0]) - chars[:-1]
    middle = matrix.rank_from(CHARACTER, cuts[1]) - chars[:-1] - prefix
    whole = data.tobytes()
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    rows = []
    for i, (start, end, a, b) in enumerate(zip(offsets[:-1], offsets[1:], *cuts, strict=True)):
        value = whole[start:end]
        if not value or not known[i] or h[i, 2] % 100 >= 100 - plain or any(m in value for m in marks):
            rows.append((int(n[i]), "plain", None, None, value.decode()))
            continue
        parts = [marks[0] + whole[start:a], marks[1] + whole[b:end]]
        form = "spm" if h[i, 3] % 100 < suffix_first else "psm"
        joined = b"".join([*(parts[::-1] if form == "spm" else parts), marks[2], whole[a:b]])
        rows.append((int(n[i]), form, int(prefix[i]), int(middle[i]), joined.decode()))
    kind = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kind)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kind, strict=True)], FORMATTED.names)


def restored(output: Column, form: Column) -> Column:
    """The text as it was, from the training text and its form."""
    def between(mark: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), mark, -1)

    # Each mark stands in the output once, as texts that contain one are left plain.
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut between characters, with digests of the training text and of the text rebuilt from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    made = F.col("infilling")
    return docs.select("doc_id", made["n"].alias("n"), made["form"].alias("form"),
                       made["prefix_chars"].alias("prefix_chars"), made["middle_chars"].alias("middle_chars"),
                       F.sha2(made["output"], 256).alias("output_sha256"),
                       F.sha2(restored(made["output"], made["form"]), 256).alias("restored_sha256"))
