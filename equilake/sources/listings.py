"""Symbol listing files as landed rows (``list_name, line_no, symbol, security_name``).

CSV listings (``sp500_csv``, ``nasdaq_csv``) carry a ``Symbol`` column;
text listings (``nyse_txt``) hold one symbol per line; ``extra_funds`` is a
hand-kept list. A list name with no rows behaves as a missing file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import strip_ws

CSV_LISTS = ["sp500_csv", "nasdaq_csv"]
TEXT_LISTS = ["nyse_txt"]


def read_symbol_csv(listing_rows: DataFrame, list_name: str = "nasdaq_csv") -> DataFrame:
    """Distinct raw ``Symbol`` values of one CSV listing, exactly as stored.

    The text ``NA`` is a symbol, not a missing value.
    """
    return (listing_rows.where((F.col("list_name") == F.lit(list_name))
                               & F.col("symbol").isNotNull())
            .select("symbol").distinct())


def read_symbol_text(listing_rows: DataFrame, list_name: str = "nyse_txt") -> DataFrame:
    """Distinct symbols of a one-per-line listing, stripped, blanks dropped."""
    stripped = strip_ws("symbol")
    return (listing_rows.where(F.col("list_name") == F.lit(list_name))
            .select(stripped.alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def read_listing_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Land listing files from storage as ``listing_rows``.

    ``paths`` maps a list name to a file: names ending in ``_csv`` are read as
    CSV with a header (``Symbol`` and, when present, ``Security Name``); any
    other name as text, one symbol per line. Missing files give no rows.
    """
    from pyspark.sql.utils import AnalysisException

    parts = []
    for name, path in paths.items():
        try:
            if name.endswith("_csv"):
                raw = spark.read.option("header", True).csv(path)
                sec = (F.col("`Security Name`") if "Security Name" in raw.columns
                       else F.lit(None).cast("string"))
                df = raw.select(F.col("Symbol").alias("symbol"), sec.alias("security_name"))
            else:
                df = spark.read.text(path).select(F.col("value").alias("symbol"),
                                                  F.lit(None).cast("string").alias("security_name"))
        except AnalysisException:
            continue
        parts.append(df.select(F.lit(name).alias("list_name"),
                               F.lit(None).cast("int").alias("line_no"),
                               "symbol", "security_name"))
    if not parts:
        return spark.createDataFrame([], "list_name string, line_no int, symbol string, "
                                         "security_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
