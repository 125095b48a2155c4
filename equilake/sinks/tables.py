"""Partitioned Parquet tables with keyed replaces.

Spark has no ``MERGE`` on plain Parquet, so an upsert rewrites only the
partitions it touches: the new contents of those partitions are staged
first (which also cuts the lineage back to the inputs), then swapped in
with dynamic partition overwrite. Untouched partitions are never read or
written. One writer per table is assumed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_SCHEMA

PRICE_PARTITION = "year"
#: Changed rows whose keys every task can hold.
FEW_CHANGES = 200_000


def writer_count(spark: SparkSession) -> int:
    """Tasks for a write that fans out into many partition folders.

    Size-based coalescing would pack a small but widely partitioned output
    into one or two tasks that then create every folder in turn; the
    cluster's shuffle partition setting keeps the writers parallel.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_fanned_out(df: DataFrame, path: str, partition_cols: list[str],
                     sort_cols: list[str], dynamic: bool = False, create: bool = False, deal_by: int | None = None) -> None:
    """Write ``df`` partitioned by columns with many distinct values (one folder each).

    Rows are dealt to tasks by the first ``deal_by`` of these columns, else by all. Dealt by
    the first one, each outer folder is made and moved into place by one task, not by several.

    ``create`` refuses an existing ``path``; ``dynamic`` replaces only the
    partitions written.
    """
    out = (df.repartition(writer_count(df.sparkSession), *partition_cols[:deal_by])
           .sortWithinPartitions(*partition_cols, *sort_cols))
    writer = out.write.mode("errorifexists" if create else "overwrite").partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def run_concurrently(actions: dict[str, Callable[[], object]], max_jobs: int = 8) -> dict:
    """Submit independent Spark actions from threads so their jobs share the cluster.

    Each action is one write (or other action) that does not depend on the
    others; Spark schedules their tasks side by side. Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_jobs, len(actions)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path`` (any file system)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"  # a table written without a row
    return True


def with_year(prices: DataFrame) -> DataFrame:
    return prices.withColumn(PRICE_PARTITION, F.year("dt"))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      sort_cols: list[str] | None = None, dynamic: bool = False,
                      create: bool = False) -> None:
    """Write ``df`` partitioned, clustered by ``sort_cols`` inside each partition.

    A range repartition on the partition columns plus the leading sort
    column spreads a large partition over many tasks while keeping each
    output file to a narrow key range, so file and row-group statistics
    skip data on later lookups.
    """
    lead = [F.col(c) for c in [*partition_cols, *(sort_cols or [])[:1]]]
    out = df.repartitionByRange(*lead)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = out.write.mode("errorifexists" if create else "overwrite").partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def stage(df: DataFrame, staging_root: str) -> DataFrame:
    """Materialise ``df`` under ``staging_root`` and read it back.

    The returned frame depends only on the staged files, so a lost executor
    recomputes from there rather than from the whole lineage.
    """
    path = os.path.join(staging_root, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_price_table(prices: DataFrame, path: str) -> None:
    """Create a price table partitioned by year and sorted by ticker and date.

    Fails if something already exists at ``path``.
    """
    write_partitioned(with_year(prices.select(*PRICE_COLUMNS)), path, [PRICE_PARTITION],
                      ["ticker", "dt"], create=True)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored prices with their ``year``; a table without rows has no file to take a schema from."""
    stored = T.StructType([*PRICE_SCHEMA.fields, T.StructField(PRICE_PARTITION, T.IntegerType())])
    return spark.read.schema(stored).parquet(path)


def distinct_partitions(rows: DataFrame, column: str) -> list:
    """The partition values of ``rows``; a layout has few, however many rows there are."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def changed_rows(stored: DataFrame, incoming: DataFrame, key: list[str], partition_col: str,
                 besides: Sequence[str] = ()) -> DataFrame:
    """The rows of ``incoming`` that ``stored`` lacks or holds with other values.

    ``before`` has the values they replace and is null for new keys. Only the
    partitions of incoming rows are opened. ``incoming`` is read twice and must be
    unique on ``key``; a key that is stored several times counts as changed if one
    of its rows differs. Columns named in ``besides`` are kept but not compared.
    """
    values = [c for c in incoming.columns if c not in (*key, partition_col, *besides)]
    old = stored.where(F.col(partition_col).isin(distinct_partitions(incoming, partition_col)))
    old = old.select(*key, partition_col, F.struct(*values).alias("before"))
    found = incoming.join(old, [*key, partition_col], "left")
    differs = F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*values))
    return found.where(differs).dropDuplicates(key)


def apply_changes(spark: SparkSession, path: str, changes: DataFrame, key: list[str], partition_col: str,
                  staging_root: str, sort_cols: list[str] | None = None, removed: str = "false",
                  in_passing: bool = False) -> None:
    """Put changed rows into a partitioned table; applying them again changes nothing.

    Rows for which the condition ``removed`` holds are taken out of the table.

    Only partitions with a change are read and rewritten. Their values become a
    partition filter, which prunes the scan before any file is opened. With
    ``in_passing`` up to ``FEW_CHANGES`` rows are put in while the partitions are copied, without
    sorting them anew: for many small updates in a row, after which ``cluster`` sorts the table once.
    """
    counts = changes.groupBy(partition_col).count().collect()
    if not counts:
        return
    touched = [r[0] for r in counts]
    rows = changes.drop("before")
    affected = spark.read.schema(rows.schema).parquet(path).where(F.col(partition_col).isin(touched))
    if in_passing and sum(r[1] for r in counts) <= FEW_CHANGES:
        kept = affected.join(F.broadcast(rows.select(*key, partition_col)), [*key, partition_col], "left_anti")
        # Partitions are swapped after all of their rows have been read.
        (kept.unionByName(rows.where(f"NOT ({removed})").coalesce(1)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
        return
    kept = affected.join(rows.select(*key, partition_col), [*key, partition_col], "left_anti")
    merged = stage(kept.unionByName(rows.where(f"NOT ({removed})")), staging_root)
    write_partitioned(merged, path, [partition_col], sort_cols or key, dynamic=True)


def cluster(stored: DataFrame, path: str, partition_col: str, sort_cols: list[str], staging_root: str) -> None:
    """Sort the table ``stored`` at ``path`` anew, so that lookups skip files again."""
    write_partitioned(stage(stored, staging_root), path, [partition_col], sort_cols, dynamic=True)


def upsert_partitioned(spark: SparkSession, path: str, incoming: DataFrame, key: list[str],
                       partition_col: str, staging_root: str,
                       sort_cols: list[str] | None = None) -> None:
    """Insert or replace ``incoming`` (unique on ``key``) into a partitioned table.

    Rows that the table already holds are left out, so loading the same input
    again rewrites nothing. ``incoming`` is read twice: pass a staged table.
    """
    stored = spark.read.schema(incoming.schema).parquet(path)
    changes = stage(changed_rows(stored, incoming, key, partition_col), staging_root)
    apply_changes(spark, path, changes, key, partition_col, staging_root, sort_cols)


def upsert_prices(spark: SparkSession, path: str, incoming: DataFrame, staging_root: str) -> None:
    """Insert or replace bars on ``(ticker, dt)`` into a year-partitioned price table."""
    upsert_partitioned(spark, path, with_year(incoming.select(*PRICE_COLUMNS)),
                       PRICE_KEY, PRICE_PARTITION, staging_root)


def replace_keyed_table(df: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Replace a small keyed table whole (via staging) and return it read back."""
    staged = stage(df, staging_root)
    staged.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> bool:
    """Write a non-empty result as CSV with a header and no index column.

    Returns whether a file was written; an empty result writes nothing. An
    existing folder at ``path`` is an error, never replaced.
    """
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").option("header", True).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV folder back with the declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
