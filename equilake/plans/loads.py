"""Write-side jobs: scanning and loading landed files, upserts, layout, export,
SQL registration and the daily refresh.

The stored price table lives in a job's output folder as ``daily_prices.parquet``,
partitioned by ``year`` and sorted by ``(ticker, dt)``, so lookups and screens
read it when they are given that folder. It is seeded from the input's
``daily_prices`` when the folder is new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import nan_to_null, parse_vendor_date, trimmed_upper
from equilake.operators import loads as ops
from equilake.operators.prices import table_summary, ticker_coverage
from equilake.operators.screens import PRICE_SCREEN_COLUMNS
from equilake.operators.universe import stale_symbols, universe_symbols
from equilake.plans.ingest import EXPLODED_BARS_SQL, VENDOR_DATE_SQL, land_raw_copies
from equilake.plans.screens import price_change_screen
from equilake.schemas import PRICE_COLUMNS, RAW_STORE_SCHEMA
from equilake.session import run_dir
from equilake.sinks import tables as sinks
from equilake.sources import payloads
from equilake.sources.raw_bars import scan_raw_prices as scan_bars
from equilake.sources.tables import read_table, table_path

DEFAULT_AS_OF = "2025-12-01"


def scan_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw bar with its ticker from the file name."""
    return scan_bars(read_table(spark, data_dir, "bar_files"))


SCAN_RAW_PRICES_SQL = """
SELECT upper(regexp_replace(file_name, '(?i)\\.parquet$', '')) AS ticker, file_id, landed_at,
       date, open, high, low, close, volume, adjOpen, adjHigh, adjLow, adjClose, adjVolume,
       divCash, splitFactor
FROM bar_files
"""

_FILE_DATE = ("CASE WHEN regexp_full_match(date, "
              r"'\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?') "
              "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END")
_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_CONFORMED = (
    "SELECT upper(regexp_replace(file_name, '(?i)\\.parquet$', '')) AS ticker, "
    + _FILE_DATE + " AS dt, " + _NAN.format(c="open") + " AS open, "
    + _NAN.format(c="high") + " AS high, " + _NAN.format(c="low") + " AS low, "
    + _NAN.format(c="close") + " AS close, " + _NAN.format(c="adjClose") + " AS adj_close, "
    "volume, file_id, landed_at FROM bar_files"
)


def conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars with a parsable date as the eight price-table columns."""
    return ops.conform_prices(read_table(spark, data_dir, "bar_files"))


CONFORM_PRICES_SQL = ("SELECT ticker, dt, open, high, low, close, adj_close, volume FROM ("
                      + _CONFORMED + ") WHERE dt IS NOT NULL")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, bad-date rows and whether it loads or is rejected."""
    return ops.load_report(read_table(spark, data_dir, "bar_files")).select(
        "file_id", "ticker", "landed_at", "rows", "bad_rows", "status")


_REPORT = (
    "SELECT file_id, max(ticker) AS ticker, max(landed_at) AS landed_at, count(*) AS rows, "
    "count(*) FILTER (WHERE dt IS NULL) AS bad_rows, "
    "CASE WHEN count(*) FILTER (WHERE dt IS NULL) = 0 THEN 'loaded' ELSE 'rejected' END AS status "
    "FROM (" + _CONFORMED + ") GROUP BY file_id"
)
LOAD_REPORT_SQL = _REPORT


def seed_price_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Create the stored table from ``daily_prices`` unless it already exists."""
    if not sinks.table_exists(spark, path):
        sinks.create_price_table(read_table(spark, data_dir, "daily_prices"), path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_price_table(spark, path).select(*PRICE_COLUMNS)


def load_price_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed bar file into the stored price table.

    Writes a per-file load report and success/error counts, sets rejected
    files' rows aside, upserts the winning bars of accepted files (only
    touched year partitions are rewritten) and writes a summary. Loading the
    same files again changes nothing.
    """
    out = out_dir or run_dir(spark, "load_price_files")
    table = table_path(out, "daily_prices")
    load_files_into(spark, read_table(spark, data_dir, "bar_files"), table, out,
                    seed=lambda: seed_price_table(spark, data_dir, table))
    return read_prices(spark, table)


def load_files_into(spark: SparkSession, bar_files: DataFrame, table: str, out: str,
                    seed=None) -> None:
    """Report, set aside rejected files, upsert accepted ones and summarise.

    Independent steps run side by side: creating the table (``seed``) with
    the report, and the rejected-file copy with the upsert.
    """
    staging = os.path.join(out, "_staging")
    report_path = os.path.join(out, "load_report")
    first = {"report": lambda: ops.load_report(bar_files).write.mode("overwrite").parquet(
        report_path)}
    if seed is not None:
        first["seed"] = seed
    sinks.run_concurrently(first)
    report = spark.read.parquet(report_path)
    rejected = report.where(F.col("status") == "rejected").select("file_id")
    winners = ops.winning_bars(ops.accepted_bars(bar_files, report), ["landed_at", "file_id"])
    counts = report.agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.sum(F.when(F.col("status") == "loaded", F.col("rows"))).alias("rows_loaded"),
        F.sum("bad_rows").alias("bad_rows"))
    sinks.run_concurrently({
        "counts": lambda: counts.write.mode("overwrite").parquet(os.path.join(out, "load_counts")),
        "rejected": lambda: bar_files.join(rejected, "file_id", "left_semi").write.mode(
            "overwrite").parquet(os.path.join(out, "rejected_files")),
        "upsert": lambda: sinks.upsert_prices(spark, table, sinks.stage(winners, staging), staging),
    })
    table_summary(read_prices(spark, table)).write.mode("overwrite").parquet(
        os.path.join(out, "summary"))


_WINNERS = (
    "SELECT ticker, dt, w.open, w.high, w.low, w.close, w.adj_close, w.volume FROM ("
    "SELECT ticker, dt, arg_max(struct_pack(open, high, low, close, adj_close, volume), k) AS w "
    "FROM (SELECT *, (landed_at, file_id, "
    "open IS NOT NULL, coalesce(open, 0), "
    "high IS NOT NULL, coalesce(high, 0), low IS NOT NULL, coalesce(low, 0), "
    "close IS NOT NULL, coalesce(close, 0), adj_close IS NOT NULL, coalesce(adj_close, 0), "
    "volume IS NOT NULL, coalesce(volume, 0)) AS k FROM (" + _CONFORMED + ") "
    "WHERE file_id IN (SELECT file_id FROM (" + _REPORT + ") WHERE status = 'loaded')) "
    "GROUP BY ticker, dt)"
)

LOAD_PRICE_FILES_SQL = (
    "WITH w AS (" + _WINNERS + ") "
    "SELECT ticker, dt, open, high, low, close, adj_close, volume FROM daily_prices p "
    "WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = p.ticker AND w.dt = p.dt) "
    "UNION ALL SELECT * FROM w"
)


def upsert_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert or replace ingested vendor bars into the stored table on (ticker, dt).

    Per key the bar from the latest response wins (ties: larger response id,
    then later array element). Only year partitions holding a new bar are
    rewritten; applying the same input twice equals applying it once.
    """
    out = out_dir or run_dir(spark, "upsert_prices")
    table, staging = table_path(out, "daily_prices"), os.path.join(out, "_staging")
    bars = payloads.ingest_price_payloads(read_table(spark, data_dir, "price_responses"),
                                          keep_pos=True)
    winners = ops.winning_bars(bars, ["fetched_at", "response_id", "pos"])
    # Parsing the responses and creating the table do not depend on each other.
    staged = sinks.run_concurrently({
        "winners": lambda: sinks.stage(winners, staging),
        "seed": lambda: seed_price_table(spark, data_dir, table),
    })["winners"]
    sinks.upsert_prices(spark, table, staged, staging)
    return read_prices(spark, table)


INGESTED_BARS_SQL = (
    "SELECT ticker, dt, pos, response_id, fetched_at, " + _NAN.format(c="b.open") + " AS open, "
    + _NAN.format(c="b.high") + " AS high, " + _NAN.format(c="b.low") + " AS low, "
    + _NAN.format(c="b.close") + " AS close, " + _NAN.format(c="b.adjClose") + " AS adj_close, "
    "b.volume AS volume FROM (SELECT *, " + VENDOR_DATE_SQL + " AS dt FROM (" + EXPLODED_BARS_SQL + ")) "
    "WHERE dt IS NOT NULL AND dt >= DATE '2000-01-01'"
)


def _upsert_sql(incoming: str, order: str) -> str:
    winners = (
        "SELECT ticker, dt, w.open, w.high, w.low, w.close, w.adj_close, w.volume FROM ("
        "SELECT ticker, dt, arg_max(struct_pack(open, high, low, close, adj_close, volume), "
        "(" + order + ", open IS NOT NULL, coalesce(open, 0), high IS NOT NULL, "
        "coalesce(high, 0), low IS NOT NULL, coalesce(low, 0), close IS NOT NULL, "
        "coalesce(close, 0), adj_close IS NOT NULL, coalesce(adj_close, 0), "
        "volume IS NOT NULL, coalesce(volume, 0))) AS w FROM (" + incoming + ") GROUP BY ticker, dt)"
    )
    return (
        "WITH w AS (" + winners + ") "
        "SELECT ticker, dt, open, high, low, close, adj_close, volume FROM daily_prices p "
        "WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = p.ticker AND w.dt = p.dt) "
        "UNION ALL SELECT * FROM w"
    )


UPSERT_PRICES_SQL = _upsert_sql(INGESTED_BARS_SQL, "fetched_at, response_id, pos")

_STALE_LATEST = (
    "WITH u AS (SELECT DISTINCT nullif(upper(replace(replace(regexp_replace(symbol, "
    "'^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^', '-'), '.', '-')), '') AS symbol "
    "FROM listing_rows), "
    "fresh AS (SELECT DISTINCT upper(regexp_replace(file_name, '(?i)\\.parquet$', '')) AS t "
    "FROM bar_files WHERE CAST(timezone('UTC', landed_at) AS DATE) >= DATE '2025-12-01'), "
    "stale AS (SELECT symbol FROM u WHERE symbol IS NOT NULL AND symbol NOT IN "
    "(SELECT t FROM fresh)), "
    "r AS (SELECT response_id, upper(regexp_replace(ticker, '^[ \t\r\n]+|[ \t\r\n]+$', '', "
    "'g')) AS t, fetched_at FROM price_responses) "
    "SELECT arg_max(response_id, (fetched_at, response_id)) AS rid FROM r "
    "WHERE t IN (SELECT symbol FROM stale) GROUP BY t"
)

REFRESH_PRICES_SQL = _upsert_sql(
    "SELECT * FROM (" + INGESTED_BARS_SQL + ") WHERE response_id IN (" + _STALE_LATEST + ")", "pos")


def partitioned_layout(spark: SparkSession, data_dir: str, years=(2024, 2025),
                       out_dir: str | None = None) -> DataFrame:
    """Write the price table partitioned by year; read back only ``years``."""
    out = out_dir or run_dir(spark, "partitioned_layout")
    table = table_path(out, "daily_prices")
    sinks.create_price_table(read_table(spark, data_dir, "daily_prices"), table)
    return (sinks.read_price_table(spark, table)
            .where(F.col("year").isin(*[int(y) for y in years]))
            .select(*PRICE_COLUMNS, F.col("year").cast("int").alias("year")))


PARTITIONED_LAYOUT_SQL = ("SELECT *, CAST(year(dt) AS INTEGER) AS year FROM daily_prices "
                          "WHERE year(dt) IN (2024, 2025)")


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the default price screen as CSV with a header and read it back typed."""
    out = out_dir or run_dir(spark, "export_csv")
    path = os.path.join(out, "price_change_screen.csv")
    screen = price_change_screen(spark, data_dir)
    schema = screen.schema
    if not sinks.export_csv(screen, path):
        return spark.createDataFrame([], schema)
    return sinks.read_csv(spark, path, schema).select(*PRICE_SCREEN_COLUMNS)


PRICE_TABLE_NAME = "fact_price_daily"


def register_price_table(spark: SparkSession, prices: DataFrame,
                         name: str = PRICE_TABLE_NAME) -> bool:
    """Expose the stored prices to user SQL as ``name``, unless already registered.

    Returns whether it was created now.
    """
    if spark.catalog.tableExists(name):
        return False
    prices.select(*PRICE_COLUMNS).createTempView(name)
    return True


def run_user_sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run user SQL over the registered tables with named, bound parameters (``:name``)."""
    return spark.sql(query, args=params or None)


def describe_table(spark: SparkSession, name: str = PRICE_TABLE_NAME) -> DataFrame:
    """One row per column of a registered table: ordinal, name and SQL type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored prices for user SQL and describe the table."""
    register_price_table(spark, read_table(spark, data_dir, "daily_prices"))
    return describe_table(spark)


SQL_TABLES_SQL = """
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' END AS data_type
FROM duckdb_columns() WHERE table_name = 'daily_prices'
"""


def _refresh_targets(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Stale symbols with their latest response id (whatever its outcome)."""
    stale = stale_symbols(universe_symbols(read_table(spark, data_dir, "listing_rows")),
                          read_table(spark, data_dir, "bar_files"), as_of)
    responses = read_table(spark, data_dir, "price_responses").select(
        "response_id", trimmed_upper("ticker").alias("symbol"), "fetched_at")
    latest = (responses.join(stale, "symbol", "left_semi").groupBy("symbol")
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("m")))
    return latest.select(F.col("symbol").alias("ticker"), F.col("m.response_id").alias("response_id"))


PROGRESS_SCHEMA = ("ticker string, response_id bigint, ok boolean, status int, reason string, "
                   "batch int")


def _progress_path(out: str, as_of: str) -> str:
    return os.path.join(out, "progress", f"as_of={as_of}")


def land_stage(spark: SparkSession, data_dir: str, out: str, as_of: str,
               batches: int = 1, stop_after: int | None = None) -> None:
    """Land raw copies for stale tickers in batches, persisting per-ticker progress.

    Tickers already in the progress of the same ``as_of`` are skipped, so a
    restart after a stop neither fetches them again nor loses them, and a run
    for another day takes every stale ticker. Failed responses are
    listed in ``<out>/failures`` and leave the ticker's stored rows alone.
    """
    progress_path = _progress_path(out, as_of)
    staging = os.path.join(out, "_staging")
    targets = _refresh_targets(spark, data_dir, as_of)
    if sinks.table_exists(spark, progress_path):
        done = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).select("ticker")
        targets = targets.join(done, "ticker", "left_anti")
    targets = sinks.stage(targets.withColumn(
        "batch", F.pmod(F.xxhash64("ticker"), F.lit(batches)).cast("int")), staging)
    responses = read_table(spark, data_dir, "price_responses")
    for b in range(batches):
        if stop_after is not None and b >= stop_after:
            return
        chosen = targets.where(F.col("batch") == b).select("ticker", "response_id")
        batch_responses = responses.join(chosen.select("response_id"), "response_id", "left_semi")
        outcome = sinks.stage(
            payloads.price_response_outcome(batch_responses)
            .select("response_id", trimmed_upper("ticker").alias("ticker"), "status", "reason", "ok"),
            staging)
        good = batch_responses.join(outcome.where(F.col("ok")).select("response_id"),
                                    "response_id", "left_semi")
        land_raw_copies(good, os.path.join(out, "raw"))
        # One append per batch, after its raw copies are in place: the batch's
        # tickers count as finished only once this commits.
        (chosen.join(outcome.select("response_id", "ok", "status", "reason"), "response_id")
         .withColumn("batch", F.lit(b))
         .write.mode("append").parquet(progress_path))
    if sinks.table_exists(spark, progress_path):
        (spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).where(~F.col("ok"))
         .select("ticker", "response_id", "status", "reason")
         .write.mode("overwrite").parquet(os.path.join(out, "failures")))


def conformed_raw_bars(raw: DataFrame, start: str, *besides: str) -> DataFrame:
    """Bars of the raw store from ``start`` on as price columns, with their place in the response and columns ``besides``."""
    return (raw.select(*besides, "ticker", "pos", parse_vendor_date("date").alias("dt"),
                       *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
                       nan_to_null("adjClose").alias("adj_close"), "volume")
            .where(F.col("dt").isNotNull() & (F.col("dt") >= F.lit(start).cast("date"))))


def load_stage(spark: SparkSession, data_dir: str, out: str, start: str, as_of: str) -> None:
    """Upsert the landed raw copies of this run's refreshed tickers; summarise."""
    table, staging = table_path(out, "daily_prices"), os.path.join(out, "_staging")
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(out, as_of)).where(F.col("ok"))
    raw = spark.read.schema(RAW_STORE_SCHEMA).parquet(os.path.join(out, "raw")).join(
        progress.select("ticker", "response_id"), ["ticker", "response_id"], "left_semi")
    winners = ops.winning_bars(conformed_raw_bars(raw, start), ["pos"])
    staged = sinks.run_concurrently({
        "winners": lambda: sinks.stage(winners, staging),
        "seed": lambda: seed_price_table(spark, data_dir, table),
    })["winners"]
    sinks.upsert_prices(spark, table, staged, staging)
    final = read_prices(spark, table)
    sinks.run_concurrently({
        "summary": lambda: table_summary(final).write.mode("overwrite").parquet(
            os.path.join(out, "summary")),
        "coverage": lambda: ticker_coverage(final).write.mode("overwrite").parquet(
            os.path.join(out, "coverage")),
    })


def run_price_refresh(spark: SparkSession, data_dir: str, out: str, as_of: str = DEFAULT_AS_OF,
                      start: str = "2000-01-01", fetch: bool = True, load: bool = True,
                      batches: int = 1, stop_after: int | None = None) -> None:
    """The daily update: land stale tickers' responses, then load them.

    ``fetch=False`` or ``load=False`` runs one stage alone; an exception in
    the landing stage propagates before loading starts. Landing runs in
    ``batches`` hash groups of tickers, recording progress after each, and
    ``stop_after`` ends the run after that many batches.
    """
    if fetch:
        land_stage(spark, data_dir, out, as_of, batches=batches, stop_after=stop_after)
        if stop_after is not None:
            return
    if load:
        load_stage(spark, data_dir, out, start, as_of)


def refresh_prices(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   start: str = "2000-01-01", out_dir: str | None = None) -> DataFrame:
    """Run the daily update end to end and return the final price table."""
    out = out_dir or run_dir(spark, "refresh_prices")
    run_price_refresh(spark, data_dir, out, as_of, start)
    return read_prices(spark, table_path(out, "daily_prices"))


def resume_price_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         start: str = "2000-01-01", out_dir: str | None = None) -> DataFrame:
    """Stop the update after its first landing batch, then restart it to the end.

    The restart skips tickers whose progress was saved; the final table
    equals that of an uninterrupted run.
    """
    out = out_dir or run_dir(spark, "resume_price_refresh")
    run_price_refresh(spark, data_dir, out, as_of, start, batches=2, stop_after=1)
    run_price_refresh(spark, data_dir, out, as_of, start, batches=2)
    return read_prices(spark, table_path(out, "daily_prices"))


def dividend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash dividends per ticker and day from accepted landed bar files."""
    return ops.dividend_history(read_table(spark, data_dir, "bar_files"))


DIVIDEND_HISTORY_SQL = (
    "SELECT ticker, dt, w.div_cash AS div_cash FROM (SELECT ticker, dt, arg_max("
    "struct_pack(div_cash), (landed_at, file_id, div_cash IS NOT NULL, coalesce(div_cash, 0))) AS w "
    "FROM (SELECT upper(regexp_replace(file_name, '(?i)\\.parquet$', '')) AS ticker, "
    + _FILE_DATE + " AS dt, landed_at, file_id, "
    + _NAN.format(c="divCash") + " AS div_cash FROM bar_files "
    "WHERE file_id IN (SELECT file_id FROM (" + _REPORT + ") WHERE status = 'loaded')) "
    "GROUP BY ticker, dt) WHERE w.div_cash > 0"
)


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time price history: each version of each bar and when it was the known one."""
    return ops.bar_versions(read_table(spark, data_dir, "bar_files"), read_table(spark, data_dir, "daily_prices"))


_VALUES_RANK = ", ".join(f"{c} IS NOT NULL, coalesce({c}, 0)" for c in ops.VALUE_COLUMNS)

BAR_VERSIONS_SQL = (
    "WITH b AS (SELECT ticker, dt, landed_at, file_id, "
    "arg_max(struct_pack(open, high, low, close, adj_close, volume), (" + _VALUES_RANK + ")) AS v "
    "FROM (" + _CONFORMED + ") WHERE file_id IN (SELECT file_id FROM (" + _REPORT + ") WHERE status = 'loaded') "
    "GROUP BY ALL UNION ALL SELECT ticker, dt, NULL, NULL, struct_pack("
    + ", ".join(f"{c} := " + _NAN.format(c=c) for c in ops.VALUE_COLUMNS[:-1])
    + ", volume := volume) FROM daily_prices), "
    "c AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS changed FROM b "
    "WINDOW w AS (PARTITION BY ticker, dt ORDER BY landed_at NULLS FIRST, file_id)) "
    "SELECT ticker, dt, CAST(row_number() OVER w AS INTEGER) AS version, v.open, v.high, v.low, v.close, "
    "v.adj_close, v.volume, landed_at AS known_from, lead(landed_at) OVER w AS known_to FROM c WHERE changed "
    "WINDOW w AS (PARTITION BY ticker, dt ORDER BY landed_at NULLS FIRST, file_id)"
)


def adjusted_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adjusted closes against closes rebuilt from landed splits and dividends."""
    return ops.adjusted_close_check(read_table(spark, data_dir, "daily_prices"),
                                    read_table(spark, data_dir, "bar_files"))


_FINITE = "CASE WHEN isfinite({c}) THEN {c} END"

ADJUSTED_CLOSE_CHECK_SQL = (
    "WITH rows AS (SELECT upper(regexp_replace(file_name, '(?i)\\.parquet$', '')) AS ticker, "
    + _FILE_DATE + " AS dt, landed_at, file_id, " + _FINITE.format(c="close") + " AS close, "
    + _FINITE.format(c="divCash") + " AS div, " + _FINITE.format(c="splitFactor") + " AS split FROM bar_files), "
    "landed AS (SELECT ticker, dt, arg_max(struct_pack(close, div, split), (landed_at, file_id, "
    + ", ".join(f"{c} IS NOT NULL, coalesce({c}, 0)" for c in ["close", "div", "split"])
    + ")) AS v FROM rows WHERE dt IS NOT NULL GROUP BY ALL), "
    "factors AS (SELECT ticker, dt, 1 / CASE WHEN v.split > 0 THEN v.split ELSE 1 END - coalesce(v.div / "
    "last_value(CASE WHEN v.close > 0 THEN v.close END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY dt "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f FROM landed), "
    "later AS (SELECT ticker, dt, product(f) OVER w AS f, min(f) OVER w AS least FROM factors "
    "WINDOW w AS (PARTITION BY ticker ORDER BY dt DESC)), "
    "p AS (SELECT ticker, dt, " + _FINITE.format(c="close") + " AS close, " + _FINITE.format(c="adj_close")
    + " AS adj_close FROM daily_prices) "
    "SELECT ticker, dt, close, adj_close, rebuilt_close, adj_close / nullif(rebuilt_close, 0) AS ratio FROM ("
    "SELECT p.*, CASE WHEN p.ticker IN (SELECT ticker FROM landed) AND coalesce(later.least > 0, true) "
    "THEN p.close * coalesce(later.f, 1) END AS rebuilt_close "
    "FROM p ASOF LEFT JOIN later ON p.ticker = later.ticker AND p.dt < later.dt)"
)
