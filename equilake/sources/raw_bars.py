"""Landed raw bar files.

In storage each landed file is one Parquet file per ticker fetch, named
``<ticker>.parquet`` with the ticker only in the file name. As a table the
files arrive as rows of ``bar_files`` (``file_id, file_name, landed_at`` and
the raw vendor fields).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import parse_vendor_date, ticker_from_file_name
from equilake.schemas import VENDOR_BAR_SCHEMA

RAW_COLUMNS = ["date", "open", "high", "low", "close", "volume", "adjOpen", "adjHigh",
               "adjLow", "adjClose", "adjVolume", "divCash", "splitFactor"]


def scan_raw_prices(bar_files: DataFrame) -> DataFrame:
    """Every landed bar with its ticker from the file name; nothing dropped or fixed."""
    return bar_files.select(ticker_from_file_name("file_name").alias("ticker"),
                            "file_id", "landed_at", *RAW_COLUMNS)


FOOTER_SCHEMA = "path string, modification_time timestamp, columns string, error string"


def raw_file_footers(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed raw file with its column list (``name:type,...``) or read error.

    Files are listed with the ``binaryFile`` source without reading their
    contents; footers are read on the executors with pyarrow, so a corrupt
    file only marks itself.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", F.col("modificationTime").alias("modification_time")))

    def footers(batches):
        from urllib.parse import quote, urlparse

        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def open_file(path: str):
            if path.startswith("file:"):
                return pafs.LocalFileSystem().open_input_file(urlparse(path).path)
            fs, rel = pafs.FileSystem.from_uri(quote(path, safe=":/"))
            return fs.open_input_file(rel)

        for pdf in batches:
            cols, errors = [], []
            for path in pdf["path"]:
                try:
                    with open_file(path) as fh:
                        schema = pq.read_schema(fh)
                    cols.append(",".join(f"{f.name}:{f.type}" for f in schema))
                    errors.append(None)
                except Exception as exc:
                    cols.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "modification_time": pdf["modification_time"],
                                "columns": cols, "error": errors})

    return files.mapInPandas(footers, FOOTER_SCHEMA)


def read_raw_bar_folder(spark: SparkSession, folder: str, footers: DataFrame | None = None
                        ) -> DataFrame:
    """Read a folder of per-ticker raw files as ``bar_files`` rows.

    Raw files are written one per fetch with types inferred per file, so one
    file may hold integer prices where another holds doubles; one declared
    schema cannot read both. Files are grouped by their footer schema, each
    group is scanned once with its own types and cast to the vendor schema,
    and the groups are unioned. The ticker comes from the file name
    (URL-decoded as Spark reports it), the landing time from the file's
    modification time and the file id from a hash of its path. Columns a
    file lacks read as NULL; unreadable files are left to the footer report.
    """
    footers = footers if footers is not None else raw_file_footers(spark, folder)
    groups: dict[str, list[str]] = {}
    for row in footers.where(F.col("error").isNull()).select("path", "columns").collect():
        groups.setdefault(row["columns"], []).append(row["path"])
    target = {f.name: f.dataType for f in VENDOR_BAR_SCHEMA.fields}
    parts = []
    for columns, paths in groups.items():
        present = {c.split(":", 1)[0] for c in columns.split(",")}
        df = spark.read.parquet(*paths)
        name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
        parts.append(df.select(
            F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
            name.alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            *[(F.col(c).try_cast(t) if c in present else F.lit(None).cast(t)).alias(c)
              for c, t in target.items()]))
    if not parts:
        empty = "file_id bigint, file_name string, landed_at timestamp"
        return spark.createDataFrame([], empty).select(
            "*", *[F.lit(None).cast(t).alias(c) for c, t in target.items()])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Columns without which a raw file can't be loaded.
NEEDED_COLUMNS = ["date", "open", "high", "low", "close", "adjClose", "volume"]
_ARROW_TYPES = {"date": pa.string(), "volume": pa.int64()}
BARS = pa.struct([pa.field(c, _ARROW_TYPES.get(c, pa.float64())) for c in NEEDED_COLUMNS])


def bars_of_file(content: bytes | None) -> pa.StructArray:
    """The bars in the bytes of one Parquet file; columns may have any type that holds such values."""
    if content is None:
        raise ValueError("content isn't base64")
    table = pq.read_table(pa.BufferReader(content))
    if missing := [c for c in NEEDED_COLUMNS if c not in table.column_names]:
        raise ValueError(f"no column {', '.join(missing)}")
    columns = []
    for field in BARS:
        column = table[field.name].combine_chunks()
        if field.name == "date" and pa.types.is_timestamp(column.type):
            column = column.cast(pa.date32(), safe=False)
        if field.name == "volume" and not pa.types.is_integer(column.type):
            column = column.cast(pa.float64())
            column = pc.if_else(pc.is_finite(column), column, None)
        columns.append(column.cast(field.type, safe=False))
    return pa.StructArray.from_arrays(columns, fields=list(BARS))


def decode_raw_files(raw_files: DataFrame) -> DataFrame:
    """Each ``.parquet`` file of a landing folder with its bars, or the reason why it can't be loaded.

    ``raw_files`` has the file's bytes in base64 as ``content``. A file is read by
    itself, so files may differ in column types and a corrupt one only marks
    itself. A file with a date that is missing or doesn't parse is an error too.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("bytes")):
                bars, error = pa.array([], BARS), None
                try:
                    bars = bars_of_file(content.as_py())
                except (ValueError, OSError, NotImplementedError) as reason:  # Arrow's own errors are among these
                    error = f"{type(reason).__name__}: {reason}"
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("file_id"), row.column("file_name"), row.column("landed_at"),
                     pa.ListArray.from_arrays(pa.array([0, len(bars)], pa.int32()), bars), pa.array([error], pa.string())],
                    names=["file_id", "file_name", "landed_at", "bars", "error"])

    files = raw_files.where(F.col("path").endswith(".parquet")).select(
        "file_id", F.substring_index("path", "/", -1).alias("file_name"), "landed_at",
        F.try_to_binary("content", F.lit("base64")).alias("bytes"))
    fields = ", ".join(f"{c}: {'string' if c == 'date' else 'long' if c == 'volume' else 'double'}" for c in NEEDED_COLUMNS)
    decoded = files.mapInArrow(decode, "file_id long, file_name string, landed_at timestamp, "
                                       f"bars array<struct<{fields}>>, error string")
    undated = F.exists("bars", lambda bar: parse_vendor_date(bar["date"]).isNull())
    return decoded.withColumn("error", F.coalesce("error", F.when(undated, "a date is missing or doesn't parse")))
