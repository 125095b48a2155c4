"""Landed vendor responses: daily-bar payloads and company profiles.

A landed response is a row ``(response_id, ticker, status, body, fetched_at)``.
Parsing runs on executors with ``from_json``; a bad response only marks its
own ticker as failed and never stops the rest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.functions import nan_to_null, parse_vendor_date, trimmed_upper
from equilake.operators.prices import date_lit
from equilake.schemas import JSON_BAR_SCHEMA, PROFILE_BODY_SCHEMA, VENDOR_BAR_SCHEMA

DEFAULT_START = "2000-01-01"
BARS_TYPE = T.ArrayType(JSON_BAR_SCHEMA)


def whole_value(body, kind: T.DataType, end: str, is_end):
    """``body`` parsed as ``kind`` if it is one JSON value and nothing else, otherwise NULL.

    The parser ignores text after a value. The body is therefore read as the
    first of two elements, and the second, ``end``, must come right after it.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f",{end}]")), T.ArrayType(kind))
    checked = F.filter(F.array(both), lambda x: (F.size(x) == 2) & is_end(F.get(x, F.lit(1))))
    return F.get(F.get(checked, F.lit(0)), F.lit(0))


def parsed_bars():
    """The bar array of a 200 response whose body is a whole JSON array, else NULL.

    A lone object, a cut-off or otherwise malformed body and a body with more
    text after the array give NULL.
    """
    is_array = F.regexp_like(F.col("body"), F.lit(r"^\s*\["))
    bars = whole_value(F.col("body"), BARS_TYPE, '[{"date":"end"}]',
                       lambda x: F.get(x, F.lit(0))["date"] == "end")
    return F.when((F.col("status") == 200) & is_array, bars)


def price_response_outcome(responses: DataFrame) -> DataFrame:
    """Each response with ``n_bars``, ``ok`` and, when not ok, a ``reason``."""
    with_n = responses.withColumn("n_bars", F.size(parsed_bars()))
    n = F.col("n_bars")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
              .when(F.col("body").isNull(), F.lit("empty body"))
              .when(n.isNull() | (n < 0), F.lit("unparsable body"))
              .when(n == 0, F.lit("no bars")))
    return with_n.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def price_response_failures(responses: DataFrame) -> DataFrame:
    """Failed responses with their ticker and the reason."""
    return (price_response_outcome(responses).where(~F.col("ok"))
            .select("response_id", trimmed_upper("ticker").alias("ticker"), "status",
                    "reason", "fetched_at"))


def explode_price_bars(responses: DataFrame) -> DataFrame:
    """One row per bar element of each successful response, with its position.

    Columns: ``response_id, ticker, fetched_at, pos`` and the raw vendor
    fields (``date`` as text).
    """
    # Exploding the parsed array yields nothing for failed, empty or cut-off
    # responses, so each body is parsed exactly once here.
    return (responses.select("response_id", trimmed_upper("ticker").alias("ticker"), "fetched_at",
                             F.posexplode(parsed_bars()).alias("pos", "bar"))
            .select("response_id", "ticker", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    *[F.col("bar")[f.name].cast(f.dataType).alias(f.name)
                      for f in VENDOR_BAR_SCHEMA.fields]))


def ingest_price_payloads(responses: DataFrame, start: str | _dt.date | None = DEFAULT_START,
                          end: str | _dt.date | None = None, keep_pos: bool = False) -> DataFrame:
    """Bars of successful responses whose date parses and lies in ``[start, end]``.

    Columns: ``response_id, ticker, dt, open, high, low, close, adj_close,
    volume, fetched_at`` (plus ``pos`` with ``keep_pos``). Elements repeat
    as they repeat in the body.
    """
    bars = explode_price_bars(responses).withColumn("dt", parse_vendor_date("date"))
    cond = F.col("dt").isNotNull()
    if start is not None:
        cond = cond & (F.col("dt") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("dt") <= date_lit(end))
    cols = ["response_id", "ticker", "dt",
            *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
            nan_to_null("adjClose").alias("adj_close"), "volume", "fetched_at"]
    if keep_pos:
        cols.append("pos")
    return bars.where(cond).select(*cols)


def ingest_profile_payloads(responses: DataFrame) -> DataFrame:
    """Typed rows of valid profile responses.

    Valid: status 200 and a JSON object body with a non-empty text ``name``. The
    raw body is kept unchanged so fields not named here survive.
    """
    body = whole_value(F.col("body"), PROFILE_BODY_SCHEMA, '{"name":"end"}', lambda x: x["name"] == "end")
    name_type = F.expr("schema_of_variant(variant_get(try_parse_json(body), '$.name'))")
    is_object = F.regexp_like(F.col("body"), F.lit(r"^\s*\{"))
    parsed = (responses.where((F.col("status") == 200) & is_object & (name_type == "STRING"))
              .select("response_id", "ticker", "fetched_at", "body", body.alias("p")))
    return (parsed.where(F.length(F.col("p.name")) > 0)
            .select("response_id", trimmed_upper("ticker").alias("ticker"),
                    F.col("p.name").alias("name"),
                    F.col("p.marketCapitalization").alias("market_cap"),
                    F.col("p.industry").alias("industry"),
                    "fetched_at", "body"))


def pick_profile_per_ticker(profiles: DataFrame, latest: bool = True) -> DataFrame:
    """One profile per ticker: the latest (or, with ``latest=False``, the first)
    by ``fetched_at``, ties by ``response_id``.

    A max/min over a struct is an ordinary aggregate, so each map task keeps
    one candidate per ticker before the shuffle even when a ticker was
    fetched very many times.
    """
    rank = F.struct("fetched_at", "response_id", "name", "market_cap", "industry", "body")
    pick = F.max(rank) if latest else F.min(rank)
    return (profiles.groupBy("ticker").agg(pick.alias("p"))
            .select("ticker", "p.name", "p.market_cap", "p.industry", "p.fetched_at", "p.body"))
