"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(column: str, parts: int) -> F.Column:
    """CRC-32 of a column as text, modulo ``parts``: a fixed way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def balanced_sample(rows: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of their id; all rows of rarer labels."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, most / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000)) < share * 1_000_000)
