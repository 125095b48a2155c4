"""Fundamentals jobs over ``facts_documents``, ``cik_map`` and ``profile_responses``.

Only each company's latest document feeds the fact and filing tables; the
concept dimension and surrogate ids cover every document.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions import is_decimal_text
from equilake.operators import fundamentals as ops
from equilake.operators import mart_history as history
from equilake.operators import names
from equilake.operators.quality import check_constraints as audit
from equilake.operators.quality import orphans
from equilake.operators.universe import resolve_cik, ticker_ciks, universe_symbols
from equilake.session import run_dir
from equilake.sinks.tables import (
    apply_changes,
    run_concurrently,
    stage,
    table_exists,
    write_fanned_out,
    write_partitioned,
)
from equilake.sources import facts as src
from equilake.sources.payloads import ingest_profile_payloads, pick_profile_per_ticker
from equilake.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_documents(read_table(spark, data_dir, "facts_documents"))


def latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened facts of each company's latest document."""
    return src.flatten_facts(src.latest_documents(_parsed(spark, data_dir)))


def _staged(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """All parsed documents and the facts of the latest ones, each written once for the tables made from them."""
    staging = run_dir(spark, job)
    parsed = stage(_parsed(spark, data_dir), staging)
    return parsed, stage(src.flatten_facts(src.latest_documents(parsed)), staging)


def read_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: company id and name, concept and fact counts."""
    return src.read_company_facts(read_table(spark, data_dir, "facts_documents"))


def flatten_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported fact of every document."""
    return src.flatten_facts(_parsed(spark, data_dir)).select(*src.FLAT_FACT_COLUMNS)


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed ids of every concept, unit and fact key over all documents."""
    return ops.surrogate_ids(src.flatten_facts(_parsed(spark, data_dir)))


def build_numeric_facts(spark: SparkSession, data_dir: str, load_ts=ops.DEFAULT_LOAD_TS) -> DataFrame:
    """The numeric fact table of the latest documents."""
    return ops.numeric_facts(latest_facts(spark, data_dir), load_ts)


def build_text_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text fact table of the latest documents."""
    return ops.text_facts(latest_facts(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filing dimension: one row per accession number from its first fact."""
    return ops.filings(latest_facts(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The concept dimension: first stored label and description win."""
    return ops.concepts(src.concept_entries(_parsed(spark, data_dir)))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_profile_payloads(read_table(spark, data_dir, "profile_responses"))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension with ticker from the id map and industry from profiles."""
    return ops.entities(_parsed(spark, data_dir), read_table(spark, data_dir, "cik_map"),
                        _profiles(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    parsed, flat = _staged(spark, data_dir, "fundamentals")
    return {
        "fact_numeric": ops.numeric_facts(flat),
        "dim_filing": ops.filings(flat),
        "dim_entity": ops.entities(parsed, read_table(spark, data_dir, "cik_map"),
                                   _profiles(spark, data_dir)),
        "dim_concept": ops.concepts(src.concept_entries(parsed)),
    }


def fundamentals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric facts of 10-Q and 10-K filings with company, period and concept."""
    t = _star(spark, data_dir)
    return ops.fundamentals_long(t["fact_numeric"], t["dim_filing"], t["dim_entity"],
                                 t["dim_concept"])


def mart_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly wide table of four headline metrics per company and period."""
    return ops.mart_quarterly(fundamentals_long(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str, industry: str = "Semiconductors",
                    fy: int = 2025, fp: str = "Q2") -> DataFrame:
    """Revenue of every company in one industry for one fiscal period."""
    t = _star(spark, data_dir)
    mart = ops.mart_quarterly(ops.fundamentals_long(t["fact_numeric"], t["dim_filing"],
                                                    t["dim_entity"], t["dim_concept"]))
    return ops.peer_comparison(mart, t["dim_entity"], industry, fy, fp)


def fundamental_series(spark: SparkSession, data_dir: str, ticker: str | None = None,
                       metric: str = "shares_out") -> DataFrame:
    """One mart metric of one company over time.

    The mart is staged once, since choosing the default company and reading
    its rows both scan it.
    """
    mart = mart_quarterly(spark, data_dir)
    if ticker is None:
        mart = stage(mart, os.path.join(run_dir(spark, "fundamental_series"), "_staging"))
    return ops.fundamental_series(mart, metric, ticker)


def archive_raw_filings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive each company's latest facts by company, filing year and filing.

    The archive is written partitioned by ``cik`` and ``year`` and read back.
    """
    out = out_dir or run_dir(spark, "archive_raw_filings")
    path = os.path.join(out, "archive")
    write_archive(ops.archive_filings(latest_facts(spark, data_dir)), path)
    return read_archive(spark, path)


def write_archive(archive: DataFrame, path: str) -> None:
    """Write the archive with one folder per company and filing year."""
    write_fanned_out(archive, path, ["cik", "year"], ["accn"], create=True, deal_by=1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.option("basePath", path).parquet(path)
    year = F.when(F.col("year").cast("string") != "__HIVE_DEFAULT_PARTITION__",
                  F.col("year")).cast("int")
    return back.select(F.col("cik").cast("long").alias("cik"), year.alias("year"), "accn",
                       "n_facts", "payload")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of null keys, duplicate keys and conflicting filings."""
    _, flat = _staged(spark, data_dir, "check_constraints")
    numeric_flat = ops.with_ids(flat).where(is_decimal_text("val"))
    return audit(read_table(spark, data_dir, "daily_prices"), read_table(spark, data_dir, "cik_map"), numeric_flat)


def load_fundamentals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      load_ts=ops.DEFAULT_LOAD_TS) -> DataFrame:
    """Load the documents into the star schema and publish the quarterly mart.

    Documents are parsed and flattened once (staged), then the raw filings
    are archived by company and year, the dimension and fact tables written,
    their keys audited, and the mart computed from the written tables.
    """
    out = out_dir or run_dir(spark, "load_fundamentals")
    staging = os.path.join(out, "_staging")
    parsed = stage(_parsed(spark, data_dir), staging)
    flat = stage(src.flatten_facts(src.latest_documents(parsed)), staging)
    tables = {
        "dim_entity": ops.entities(parsed, read_table(spark, data_dir, "cik_map"),
                                   _profiles(spark, data_dir)),
        "dim_filing": ops.filings(flat),
        "dim_concept": ops.concepts(src.concept_entries(parsed)),
        "dim_unit": ops.units(src.flatten_facts(parsed)),
        "fact_numeric": ops.numeric_facts(flat, load_ts),
        "fact_text": ops.text_facts(flat),
    }
    writes = {name: (lambda df=df, name=name: df.write.mode("overwrite").parquet(
        os.path.join(out, name))) for name, df in tables.items() if name != "fact_numeric"}
    # The largest table is laid out by period year and clustered by company and
    # concept, so time-range and per-company reads skip files.
    writes["fact_numeric"] = lambda: write_partitioned(
        tables["fact_numeric"].withColumn("year", F.year("period_end")),
        os.path.join(out, "fact_numeric"), ["year"], ["cik", "concept_id"], create=True)
    writes["archive"] = lambda: write_archive(ops.archive_filings(flat), os.path.join(out, "archive"))
    run_concurrently(writes)
    written = {name: spark.read.parquet(os.path.join(out, name)) for name in tables}
    keys = {"dim_entity": ["cik"], "dim_filing": ["accn"], "dim_concept": ["concept_id"],
            "dim_unit": ["unit_id"], "fact_numeric": ["fact_id"], "fact_text": ["fact_id"]}
    audit_written(written, keys).write.mode("overwrite").parquet(os.path.join(out, "key_audit"))
    long = ops.fundamentals_long(written["fact_numeric"], written["dim_filing"],
                                 written["dim_entity"], written["dim_concept"])
    return ops.mart_quarterly(long)


def audit_written(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """NULL and duplicate key counts of written tables, plus orphan facts."""
    from equilake.operators.quality import _check, duplicate_keys, null_keys

    rows = []
    for name, key in keys.items():
        rows.append(_check(name, "null_key", null_keys(tables[name], key)))
        rows.append(_check(name, "duplicate_key", duplicate_keys(tables[name], key)))
    orphans = (tables["fact_numeric"].join(tables["dim_filing"], "accn", "left_anti")
               .agg(F.count(F.lit(1)).alias("v")))
    rows.append(_check("fact_numeric", "orphan_filing", orphans))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def price_fundamental_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily bar with the newest quarterly or yearly figures public on that day.

    Figures are visible from the day on which their own 10-Q or 10-K was filed, so
    a backtest never looks ahead. Every ticker of a company gets them. Adds
    market value (close times shares outstanding) and price over diluted EPS.
    """
    _, flat = _staged(spark, data_dir, "price_fundamental_alignment")
    figures = ops.filed_figures(ops.numeric_facts(flat), ops.filings(flat))
    tickers = ticker_ciks(read_table(spark, data_dir, "cik_map")).select("ticker", F.col("cik").try_cast("long").alias("cik"))
    prices = read_table(spark, data_dir, "daily_prices").select("ticker", "dt", "close")
    return ops.align_prices_with_fundamentals(prices, figures.join(tickers, "cik"))


def trailing_year_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-twelve-month revenue and net income per company at every reported period end."""
    _, flat = _staged(spark, data_dir, "trailing_year")
    periods = ops.reported_periods(ops.numeric_facts(flat), ops.filings(flat))
    return ops.trailing_year(stage(periods, run_dir(spark, "trailing_year")))


def standalone_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and net income of every single quarter, including fourth quarters."""
    _, flat = _staged(spark, data_dir, "standalone_quarters")
    periods = ops.reported_periods(ops.numeric_facts(flat), ops.filings(flat))
    return ops.standalone_quarters(stage(periods, run_dir(spark, "standalone_quarters")))


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported figure that a later filing restated with another value."""
    parsed, flat = _staged(spark, data_dir, "restated_figures")
    return ops.restated_figures(ops.numeric_facts(flat), ops.filings(flat), ops.concepts(src.concept_entries(parsed)), ops.units(flat))


def match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A company for every listed symbol with a profile that the id map can't resolve, by similar names."""
    unresolved = resolve_cik(universe_symbols(read_table(spark, data_dir, "listing_rows")),
                             read_table(spark, data_dir, "cik_map")).where("cik IS NULL").select("symbol")
    profiles = pick_profile_per_ticker(_profiles(spark, data_dir)).select(F.col("ticker").alias("symbol"), "name")
    staging = run_dir(spark, "match_company_names")
    wanted = stage(unresolved.join(profiles, "symbol").withColumn("form", names.plain_form("name")), staging)
    companies = build_dimensions(spark, data_dir).where("cik IS NOT NULL AND entity_name IS NOT NULL")
    found = names.match_names(wanted, stage(companies.select("cik", "entity_name"), staging))
    return wanted.join(found, "form", "left").select("symbol", "name", "cik", "entity_name", "similarity")


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose filing, concept, unit, company or listing doesn't exist, for nine references between tables."""
    parsed, flat = _staged(spark, data_dir, "orphan_audit")
    prices = read_table(spark, data_dir, "daily_prices")
    profiles = _profiles(spark, data_dir)
    tables = {
        "fact_numeric": ops.numeric_facts(flat).select("accn", "concept_id", "unit_id"),
        "fact_text": ops.text_facts(flat).select("accn", "concept_id"),
        "dim_filing": ops.filings(flat).select("accn", "cik"),
        "dim_concept": ops.concepts(src.concept_entries(parsed)).select("concept_id"),
        "dim_unit": ops.units(src.flatten_facts(parsed)).select("unit_id"),
        "dim_entity": ops.entities(parsed, read_table(spark, data_dir, "cik_map"), profiles).select("cik", "ticker"),
    }
    staging = run_dir(spark, "orphan_audit")
    tables = run_concurrently({name: (lambda df=df: stage(df, staging)) for name, df in tables.items()})
    tables |= {"daily_prices": prices, "profiles": profiles,
               "universe": universe_symbols(read_table(spark, data_dir, "listing_rows"))}
    rows = [orphans(f"{child}.{column}", tables[child].select(column), parent, tables[parent].select(key))
            for child, column, parent, key in REFERENCES]
    return reduce(DataFrame.unionByName, rows)


#: Column by column, the table and key that it refers to.
REFERENCES = [
    ("fact_numeric", "accn", "dim_filing", "accn"),
    ("fact_numeric", "concept_id", "dim_concept", "concept_id"),
    ("fact_numeric", "unit_id", "dim_unit", "unit_id"),
    ("fact_text", "accn", "dim_filing", "accn"),
    ("fact_text", "concept_id", "dim_concept", "concept_id"),
    ("dim_filing", "cik", "dim_entity", "cik"),
    ("dim_entity", "ticker", "universe", "symbol"),
    ("daily_prices", "ticker", "universe", "symbol"),
    ("daily_prices", "ticker", "profiles", "ticker"),
]


def upsert_fundamentals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the fundamentals tables current as documents arrive.

    All documents count, each company's in the order of their fetches, so the latest
    wins for every key and what only an older one has stays. One aggregate per table
    finds the winners, and each table is written once, however many documents there are. A document
    inserts or replaces companies on ``cik``, filings on ``accn`` and numeric and
    text facts on ``fact_id``, and adds concepts and units not seen before. A
    later call on the same ``out_dir`` goes on from the tables there. Returns the
    numeric fact table.
    """
    from equilake.operators.loads import insert_if_absent as add_new
    from equilake.operators.loads import upsert_rows

    out = out_dir or run_dir(spark, "upsert_fundamentals")
    staging = os.path.join(out, "_staging")
    # A company's newest document has its lowest number.
    turn = F.row_number().over(Window.partitionBy("cik").orderBy("fetched_at", "doc_id"))
    parsed = stage(_parsed(spark, data_dir).withColumn("turn", -turn), staging)
    flat = stage(src.flatten_facts(parsed).join(parsed.select("doc_id", "turn"), "doc_id"), staging)
    incoming = {
        "dim_entity": ops.entities(parsed, read_table(spark, data_dir, "cik_map"), _profiles(spark, data_dir)),
        "dim_filing": ops.filings(flat, ["turn"]),
        "fact_numeric": ops.numeric_facts(flat, before=["turn"]),
        "fact_text": ops.text_facts(flat, ["turn"]),
        "dim_concept": ops.concepts(src.concept_entries(parsed)),
        "dim_unit": ops.units(flat),
    }
    version, versions = 0, os.path.join(out, "versions")
    if table_exists(spark, versions):  # it names a version once all of its tables are written
        version = spark.read.parquet(versions).agg(F.max("version")).first()[0]
        keys = {"dim_entity": "cik", "dim_filing": "accn", "fact_numeric": "fact_id", "fact_text": "fact_id",
                "dim_concept": "concept_id", "dim_unit": "unit_id"}
        for name, rows in incoming.items():
            merge = add_new if name in ("dim_concept", "dim_unit") else upsert_rows
            incoming[name] = merge(spark.read.parquet(os.path.join(out, name, f"version={version}")), rows, [keys[name]])
    paths = {name: os.path.join(out, name, f"version={version + 1}") for name in incoming}
    run_concurrently({name: (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path))
                      for name, df in incoming.items()})
    spark.range(1).select(F.lit(version + 1).alias("version")).write.mode("append").parquet(versions)
    return spark.read.parquet(paths["fact_numeric"])


def apply_documents(spark: SparkSession, documents: DataFrame, cik_map: DataFrame, out: str) -> None:
    """Bring the quarterly table under ``out`` up to date with documents that have arrived, and log its changes.

    ``filings`` keeps what the latest document of each company says, so earlier documents
    aren't parsed again, and only parts of the table with a change are rewritten. Documents
    that a later fetch of their company has overtaken change nothing. The
    folder ``state`` names the last complete version of both.
    """
    staging, state = os.path.join(out, "_staging"), os.path.join(out, "state")
    version = 0
    if table_exists(spark, state):
        version = spark.read.parquet(state).agg(F.max("version")).first()[0]
    parsed = src.parse_documents(documents)
    time = F.struct("fetched_at", "doc_id")
    new = parsed.select("doc_id", "cik", time.alias("at"))
    contents = stage(history.filing_contents(src.flatten_facts(parsed)), staging)
    if version:
        kept = spark.read.parquet(os.path.join(out, "filings", f"version={version}"))
        known = spark.read.parquet(os.path.join(out, "companies", f"version={version}"))
        latest = known.select(F.struct("cik").alias("company"), F.col("at").alias("latest"))
        new = (new.withColumn("company", F.struct("cik")).join(latest, "company", "left")
               .where(F.col("latest").isNull() | (F.col("at") > F.col("latest"))).select("doc_id", "cik", "at"))
        companies = new.unionByName(known)
        contents = contents.join(new.select("doc_id"), "doc_id", "left_semi").unionByName(kept)
    else:
        companies = new
    by_time = Window.partitionBy("cik").orderBy("at")
    spans = stage(companies.withColumn("until", F.lead("at").over(by_time)), staging)
    spanned = stage(contents.join(spans, "doc_id"), staging)
    changes = stage(history.mart_changes(spanned, cik_map).join(
        new.select("at"), "at", "left_semi"), staging)

    version += 1
    current = F.col("until").isNull()
    last = changes.groupBy(*history.ROW).agg(F.max(F.struct("at", "change", *history.VALUES)).alias("last"))
    rows = stage(last.select(*history.ROW, "last.*").drop("at")
                 .withColumn("row", F.to_json(F.struct(*history.ROW))).withColumn("part", F.pmod(F.hash("cik"), F.lit(MART_PARTS))), staging)
    run_concurrently({
        "filings": lambda: spanned.where(current).select(*contents.columns).write.mode("overwrite").parquet(
            os.path.join(out, "filings", f"version={version}")),
        "companies": lambda: spans.where(current).drop("until").write.mode("overwrite").parquet(
            os.path.join(out, "companies", f"version={version}")),
        "log": lambda: changes.write.mode("overwrite").parquet(os.path.join(out, "changes", f"version={version}")),
    })
    mart = os.path.join(out, "mart")
    if table_exists(spark, mart):
        apply_changes(spark, mart, rows, ["row"], "part", staging, removed="change = 'removed'")
    else:
        write_partitioned(rows.where("change <> 'removed'"), mart, ["part"], ["row"])
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(state)


#: Parts of the stored quarterly table, by company.
MART_PARTS = 16


def stored_mart(spark: SparkSession, out: str) -> DataFrame:
    """The quarterly table that ``apply_documents`` keeps."""
    schema = f"cik long, ticker string, fy int, fp string, period_end date, {', '.join(f'{v} double' for v in history.VALUES)}"
    return spark.read.schema(schema).parquet(os.path.join(out, "mart")).drop("part")


def mart_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the quarterly metrics table current and log what each company document added, changed or removed."""
    out = out_dir or run_dir(spark, "mart_changes")
    apply_documents(spark, read_table(spark, data_dir, "facts_documents"), read_table(spark, data_dir, "cik_map"), out)
    return spark.read.parquet(os.path.join(out, "changes")).select("at.doc_id", *history.ROW, "change", *history.VALUES)
