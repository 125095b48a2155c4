"""Key audits. Parquet enforces no keys, so writers keep them unique and these
checks count what slipped through: NULL keys, duplicate keys and filings
whose facts disagree on their form or fiscal period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions import trimmed_upper


def _check(table: str, check: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                             F.col("v").cast("long").alias("violations"))


def null_keys(df: DataFrame, key: list[str]):
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return df.agg(F.count_if(cond).alias("v"))


def duplicate_keys(df: DataFrame, key: list[str]):
    """Rows minus distinct keys, from one grouped count (partial aggregation)."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))


def conflicting_filings(facts: DataFrame):
    """Accession numbers whose facts carry more than one (form, fy, fp); NULL counts as a value."""
    combo = F.struct(F.coalesce("form", F.lit("\u0000")), F.coalesce(F.col("fy").cast("string"), F.lit("\u0000")),
                     F.coalesce("fp", F.lit("\u0000")))
    distinct_combos = facts.select("accn", combo.alias("c")).distinct()
    return (distinct_combos.groupBy("accn").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("v")))


def check_constraints(prices: DataFrame, cik_map: DataFrame, numeric_flat: DataFrame) -> DataFrame:
    """Five audit rows: price NULL and duplicate keys, CIK-map duplicate tickers,
    duplicate fact ids and filings whose numeric facts differ in form or period.

    ``numeric_flat`` are the numeric flattened facts of the latest documents with
    ``fact_id``, before de-duplication.
    """
    checks = [
        _check("daily_prices", "null_key", null_keys(prices, ["ticker", "dt"])),
        _check("daily_prices", "duplicate_key", duplicate_keys(prices, ["ticker", "dt"])),
        _check("cik_map", "duplicate_key",
               duplicate_keys(cik_map.select(F.lower(trimmed_upper("ticker")).alias("t")), ["t"])),
        _check("fact_numeric", "duplicate_key", duplicate_keys(numeric_flat, ["fact_id"])),
        _check("dim_filing", "conflict", conflicting_filings(numeric_flat)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphans(child: str, keys: DataFrame, parent: str, parent_keys: DataFrame) -> DataFrame:
    """One row: how many non-null ``keys`` there are, and how many rows and keys the parent lacks.

    Both frames have one column. Keys are counted before the join, so a key
    with very many rows is one row there.
    """
    used = keys.toDF("key").where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("n"))
    known = parent_keys.toDF("key").distinct().withColumn("known", F.lit(True))
    lost = F.when(F.col("known").isNull(), F.col("n"))
    return (used.join(known, "key", "left")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), F.coalesce(F.sum(lost), F.lit(0)).alias("orphans"),
                 F.count(lost).alias("orphan_keys"))
            .select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
