"""Words and word n-grams of whole columns of text, hashed to 64 bits with numpy.

Texts are handled as UTF-8 bytes straight from Arrow buffers, so a column is
split and hashed in a few vector operations. A word is a run of bytes from a
given set; bytes of non-ASCII characters belong to every such set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes taken through the vector code at a time; one longer text is taken alone.
CHUNK_BYTES = 200_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Words are what white space separates.
BETWEEN_SPACES = ~SPACE

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_RANDOM = np.random.default_rng(20240229)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of ``h`` over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers(int(base), 1 << max(n - 1, 1).bit_length())[:n]


@dataclass
class Words:
    """Hashes of all words of some texts; text i has words ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, the joined texts, and
    ``text_starts`` says where each text begins there.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and where each text starts (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES) -> Words:
    """Hash every word of every text; A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    last = ~inside[1:]
    last[heads[heads > 0] - 1] = True
    ends = np.flatnonzero(inside[:-1] & last) + 1
    if len(starts) == 0:
        hashes = np.zeros(0, np.uint64)
    else:
        codes = _CODES[data]
        codes *= powers(_BASE, len(data))
        codes *= inside[:-1]
        hashes = mix(np.add.reduceat(codes, starts) * powers(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets, data)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words than that make one run, none make none."""
    size = min(size, len(words))
    if size == 0:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for j in range(size):
        out = out * _BASE + words[j:len(words) - size + 1 + j]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece come to about ``CHUNK_BYTES``."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(ends, ends[start] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
