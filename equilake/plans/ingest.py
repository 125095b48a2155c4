"""Ingest jobs for landed vendor responses: bars, raw copies and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import trimmed_upper
from equilake.operators.universe import universe_symbols
from equilake.schemas import PROFILE_COLUMNS, RAW_BAR_FIELDS, RAW_STORE_SCHEMA
from equilake.session import run_dir
from equilake.sinks.tables import replace_keyed_table, stage, table_exists, write_fanned_out
from equilake.sources import payloads
from equilake.sources.tables import read_table

INGEST_COLUMNS = ["response_id", "ticker", "dt", "open", "high", "low", "close", "adj_close",
                  "volume", "fetched_at"]


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_responses")


def ingest_price_payloads(spark: SparkSession, data_dir: str, start: str | None = "2000-01-01",
                          end: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One row per daily bar of each successful landed response.

    Failed responses (other status, empty, cut-off or non-array body, ``[]``)
    are written with their ticker and reason to ``<out>/failures`` and do not
    stop the others.
    """
    responses = _responses(spark, data_dir)
    out = out_dir or run_dir(spark, "ingest_price_payloads")
    payloads.price_response_failures(responses).write.mode("overwrite").parquet(
        os.path.join(out, "failures"))
    return payloads.ingest_price_payloads(responses, start, end)


_BAR_STRUCT = ('[{"date":"VARCHAR","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE",'
               '"close":"DOUBLE","volume":"BIGINT","adjOpen":"DOUBLE","adjHigh":"DOUBLE",'
               '"adjLow":"DOUBLE","adjClose":"DOUBLE","adjVolume":"BIGINT","divCash":"DOUBLE",'
               '"splitFactor":"DOUBLE"}]')
_OK_RESPONSE = ("status = 200 AND body IS NOT NULL AND json_valid(body) "
                "AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' "
                "AND json_array_length(body) >= 1 ELSE false END")
VENDOR_DATE_SQL = ("CASE WHEN regexp_full_match(b.date, "
                r"'\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?') "
                "THEN CAST(try_strptime(substr(b.date, 1, 10), '%Y-%m-%d') AS DATE) END")
_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

EXPLODED_BARS_SQL = (
    "SELECT response_id, upper(regexp_replace(ticker, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) "
    "AS ticker, fetched_at, b, CAST(pos - 1 AS INTEGER) AS pos FROM ("
    "SELECT *, unnest(from_json(body, '" + _BAR_STRUCT + "')) AS b, "
    "generate_subscripts(from_json(body, '" + _BAR_STRUCT + "'), 1) AS pos "
    "FROM price_responses WHERE " + _OK_RESPONSE + ")"
)

INGEST_PRICE_PAYLOADS_SQL = (
    "SELECT response_id, ticker, dt, " + _NAN.format(c="b.open") + " AS open, "
    + _NAN.format(c="b.high") + " AS high, " + _NAN.format(c="b.low") + " AS low, "
    + _NAN.format(c="b.close") + " AS close, " + _NAN.format(c="b.adjClose") + " AS adj_close, "
    "b.volume AS volume, fetched_at FROM (SELECT *, " + VENDOR_DATE_SQL + " AS dt FROM ("
    + EXPLODED_BARS_SQL + ")) WHERE dt IS NOT NULL AND dt >= DATE '2000-01-01'"
)


def ingest_profile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile rows of valid landed profile responses."""
    return payloads.ingest_profile_payloads(read_table(spark, data_dir, "profile_responses"))


_VALID_PROFILES = (
    "SELECT response_id, upper(regexp_replace(ticker, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) "
    "AS ticker, body->>'$.name' AS name, "
    "TRY_CAST(body->>'$.marketCapitalization' AS DOUBLE) AS market_cap, "
    "body->>'$.industry' AS industry, fetched_at, body FROM profile_responses "
    "WHERE status = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN "
    "json_type(body) = 'OBJECT' AND length(body->>'$.name') > 0 ELSE false END"
)

INGEST_PROFILE_PAYLOADS_SQL = _VALID_PROFILES


def write_raw_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw store with one copy per ticker: the bars of its last successful response.

    The store is partitioned by ticker and written with dynamic partition
    overwrite, so each refreshed ticker's folder is replaced whole and other
    tickers' copies stay.
    """
    out = out_dir or run_dir(spark, "write_raw_prices")
    raw = land_raw_copies(payloads_for_tickers(_responses(spark, data_dir)),
                          os.path.join(out, "raw"))
    return raw


def payloads_for_tickers(responses: DataFrame) -> DataFrame:
    """Per ticker, its last successful response (by fetched_at, then response_id)."""
    has_bars = F.coalesce(F.size(payloads.parsed_bars()) > 0, F.lit(False))
    ok = (responses.where(has_bars)
          .select("response_id", trimmed_upper("ticker").alias("ticker"), "fetched_at"))
    last = (ok.groupBy("ticker").agg(F.max(F.struct("fetched_at", "response_id")).alias("m"))
            .select(F.col("m.response_id").alias("response_id")))
    return responses.join(last, "response_id", "left_semi")


def land_raw_copies(responses: DataFrame, raw_path: str) -> DataFrame:
    """Write the bars of ``responses`` (at most one per ticker) to the raw store."""
    land_raw_bars(payloads.explode_price_bars(responses), raw_path)
    stored = responses.sparkSession.read.schema(RAW_STORE_SCHEMA).parquet(raw_path)
    return stored.select("ticker", "pos", *RAW_BAR_FIELDS, "response_id")


def land_raw_bars(bars: DataFrame, raw_path: str) -> None:
    """Replace the raw copy of every ticker in ``bars`` whole."""
    write_fanned_out(bars.select("ticker", "pos", *RAW_BAR_FIELDS, "response_id"), raw_path, ["ticker"], ["pos"], dynamic=True)


WRITE_RAW_PRICES_SQL = (
    "WITH e AS (" + EXPLODED_BARS_SQL + "), last AS (SELECT ticker, arg_max(response_id, "
    "(fetched_at, response_id)) AS rid FROM e GROUP BY ticker) "
    "SELECT e.ticker, pos, b.date, b.open, b.high, b.low, b.close, b.volume, b.adjOpen, "
    "b.adjHigh, b.adjLow, b.adjClose, b.adjVolume, b.divCash, b.splitFactor, response_id "
    "FROM e JOIN last ON e.ticker = last.ticker AND e.response_id = last.rid"
)


def write_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile table keyed on ticker: the latest valid profile of each ticker."""
    out = out_dir or run_dir(spark, "write_profiles")
    incoming = payloads.pick_profile_per_ticker(ingest_profile_payloads(spark, data_dir))
    return store_profiles(incoming, os.path.join(out, "profiles"), os.path.join(out, "_staging"))


def store_profiles(incoming: DataFrame, path: str, staging: str) -> DataFrame:
    """Merge incoming profiles into the keyed profile table; the later one wins."""
    spark = incoming.sparkSession
    if table_exists(spark, path):
        current = spark.read.parquet(path)
        merged = payloads.pick_profile_per_ticker(
            current.withColumn("response_id", F.lit(None).cast("long"))
            .unionByName(incoming.withColumn("response_id", F.lit(None).cast("long"))))
    else:
        merged = incoming
    return replace_keyed_table(merged.select(*PROFILE_COLUMNS), path, staging)


WRITE_PROFILES_SQL = (
    "SELECT ticker, p.name, p.market_cap, p.industry, p.fetched_at, p.body FROM ("
    "SELECT ticker, arg_max(struct_pack(name, market_cap, industry, fetched_at, body), "
    "(fetched_at, response_id)) AS p FROM (" + _VALID_PROFILES + ") "
    "GROUP BY ticker)"
)


def refresh_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the first valid landed profile of each universe symbol lacking one.

    Profiles never expire: a symbol already stored is skipped. Attempted,
    stored and failed counts go to ``<out>/counts``.
    """
    out = out_dir or run_dir(spark, "refresh_profiles")
    path = os.path.join(out, "profiles")
    universe = universe_symbols(read_table(spark, data_dir, "listing_rows"))
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(F.col("ticker").alias("symbol"))
        todo = universe.join(stored, "symbol", "left_anti")
    else:
        todo = universe
    todo = stage(todo, os.path.join(out, "_staging"))
    responses = read_table(spark, data_dir, "profile_responses")
    attempted = (responses.select(trimmed_upper("ticker").alias("symbol"))
                 .join(todo, "symbol", "left_semi").distinct())
    valid = payloads.ingest_profile_payloads(responses).join(
        todo.withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")
    first = payloads.pick_profile_per_ticker(valid, latest=False)
    first = stage(first, os.path.join(out, "_staging"))
    got = first.select(F.col("ticker").alias("symbol"), F.lit(True).alias("stored"))
    counts = (attempted.join(got, "symbol", "left")
              .agg(F.count(F.lit(1)).alias("attempted"),
                   F.count_if(F.coalesce(F.col("stored"), F.lit(False))).alias("stored")))
    (counts.withColumn("failed", F.col("attempted") - F.col("stored"))
     .write.mode("overwrite").parquet(os.path.join(out, "counts")))
    first.select(*PROFILE_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


REFRESH_PROFILES_SQL = (
    "WITH u AS (SELECT DISTINCT nullif(upper(replace(replace(regexp_replace(symbol, "
    "'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '^', '-'), '.', '-')), '') AS symbol "
    "FROM listing_rows), v AS (" + _VALID_PROFILES + ") "
    "SELECT ticker, p.name, p.market_cap, p.industry, p.fetched_at, p.body FROM ("
    "SELECT ticker, arg_min(struct_pack(name, market_cap, industry, fetched_at, body), "
    "(fetched_at, response_id)) AS p FROM v "
    "WHERE ticker IN (SELECT symbol FROM u) GROUP BY ticker)"
)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fetches that changed a ticker's name, market cap or industry."""
    from equilake.operators.profiles import profile_changes as changes

    return changes(ingest_profile_payloads(spark, data_dir))


PROFILE_CHANGES_SQL = (
    "SELECT ticker, prev_fetched_at, fetched_at, prev_name, name, prev_market_cap, market_cap, "
    "(market_cap - prev_market_cap) / prev_market_cap * 100 AS market_cap_change_pct, "
    "prev_industry, industry FROM (SELECT *, lag(fetched_at) OVER w AS prev_fetched_at, "
    "lag(name) OVER w AS prev_name, lag(market_cap) OVER w AS prev_market_cap, "
    "lag(industry) OVER w AS prev_industry FROM (" + _VALID_PROFILES + ") "
    "WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, response_id)) "
    "WHERE prev_fetched_at IS NOT NULL AND (name IS DISTINCT FROM prev_name "
    "OR market_cap IS DISTINCT FROM prev_market_cap OR industry IS DISTINCT FROM prev_industry)"
)
