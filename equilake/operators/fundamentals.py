"""The fundamentals star schema built from flattened company facts.

Tables: ``dim_entity`` (company), ``dim_filing`` (one row per accession
number), ``dim_concept``, ``dim_unit``, ``fact_numeric`` and ``fact_text``,
plus the quarterly wide mart. Surrogate ids hash natural keys, so the same
key gets the same id in every run without a shared sequence.

"First" rows are chosen with ``min`` over a struct whose leading fields are
the ordering, an ordinary aggregate with map-side partial aggregation, so a
filing or concept repeated across many documents never gathers in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions import hash_id, is_decimal_text, normalize_cik, trimmed_upper
from equilake.schemas import HEADLINE_FACTS, MART_METRICS, PERIODIC_FORMS

DEFAULT_LOAD_TS = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def with_ids(facts: DataFrame) -> DataFrame:
    """Add ``concept_id``, ``unit_id`` and ``fact_id`` to flattened facts.

    ``fact_id`` hashes ``accn:concept_id:unit_id:start:end`` over the raw
    date texts, an absent start counting as empty text.
    """
    concept_id = hash_id(F.concat_ws(":", "ns", "concept"))
    unit_id = hash_id(F.col("unit"))
    out = facts.withColumn("concept_id", concept_id).withColumn("unit_id", unit_id)
    key = F.concat_ws(":", F.col("accn"), F.col("concept_id").cast("string"),
                      F.col("unit_id").cast("string"),
                      F.coalesce(F.col("start_text"), F.lit("")), F.col("end_text"))
    return out.withColumn("fact_key", key).withColumn("fact_id", hash_id("fact_key"))


def surrogate_ids(facts: DataFrame) -> DataFrame:
    """Distinct ``(kind, key, id)`` for the concepts, units and facts seen."""
    keys = {"concept": F.concat_ws(":", "ns", "concept"), "unit": F.col("unit"), "fact": F.col("fact_key")}
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()])
    return (with_ids(facts).select(F.inline(named)).distinct().withColumn("id", hash_id("key")))


def _first_per(df: DataFrame, key: str, fields: list[str], before: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the first by the columns ``before``, then by (ns, concept, unit, pos, cik)."""
    order = F.struct(*before, "ns", "concept", "unit", "pos", "cik", *fields)
    return (df.groupBy(key).agg(F.min(order).alias("m"))
            .select(key, *[F.col("m")[c].alias(c) for c in ["cik", *fields]]))


def numeric_facts(facts: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                  before: Sequence[str] = ()) -> DataFrame:
    """``fact_numeric``: facts whose value is a whole decimal number, one per fact id."""
    f = with_ids(facts).where(is_decimal_text("val"))
    first = _first_per(f, "fact_id", ["accn", "concept_id", "unit_id", "period_start",
                                      "period_end", "frame", "val"], before)
    micros = int(load_ts.timestamp() * 1_000_000)
    return first.select(
        "fact_id", "cik", "accn", "concept_id", "unit_id", "period_start", "period_end", "frame",
        F.col("val").try_cast("double").alias("value"),
        F.lit(None).cast("int").alias("decimals"),
        F.timestamp_micros(F.lit(micros)).alias("created_at"),
    )


def text_facts(facts: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """``fact_text``: facts whose value is not a number, one per fact id."""
    f = with_ids(facts).where(~is_decimal_text("val"))
    first = _first_per(f, "fact_id", ["accn", "concept_id", "val"], before)
    return first.select("fact_id", "cik", "accn", "concept_id",
                        F.col("val").alias("value_text"))


def filings(facts: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """``dim_filing``: one row per accession number, from its first fact."""
    first = _first_per(facts, "accn", ["form", "fp", "fy", "filed_date", "period_end", "frame"], before)
    return first.select("accn", "cik", "form", "fp", "fy", "filed_date", "period_end", "frame")


def concepts(entries: DataFrame) -> DataFrame:
    """``dim_concept``: each (namespace, concept) with the label and description
    of the first document (by ``fetched_at``, then ``doc_id``) containing it."""
    first = (entries.groupBy("ns", "concept")
             .agg(F.min(F.struct("fetched_at", "doc_id", "label", "description")).alias("m")))
    return first.select(hash_id(F.concat_ws(":", "ns", "concept")).alias("concept_id"),
                        "ns", F.col("concept").alias("name"),
                        F.col("m.label").alias("label"), F.col("m.description").alias("description"))


def units(facts: DataFrame) -> DataFrame:
    """``dim_unit``: one row per unit text; ``detail`` is reserved and NULL."""
    return (facts.select(F.col("unit").alias("unit_key")).distinct()
            .select(hash_id("unit_key").alias("unit_id"), "unit_key",
                    F.lit(None).cast("string").alias("detail")))


def entities(parsed: DataFrame, cik_map: DataFrame, profiles: DataFrame) -> DataFrame:
    """``dim_entity``: one row per company id in the documents.

    The name comes from the company's latest document, the ticker from the
    supplied id map (the smallest ticker whose normalised id equals the
    company id) and the industry from that ticker's latest valid profile.
    """
    names = (parsed.groupBy("cik")
             .agg(F.max(F.struct("fetched_at", "doc_id", "entity_name")).alias("m"))
             .select("cik", F.col("m.entity_name").alias("entity_name")))
    tickers = (cik_map.select(trimmed_upper("ticker").alias("ticker"),
                              normalize_cik("cik").try_cast("long").alias("cik"))
               .where(F.col("cik").isNotNull())
               .groupBy("cik").agg(F.min("ticker").alias("ticker")))
    industry = (profiles.groupBy("ticker")
                .agg(F.max(F.struct("fetched_at", "response_id", "industry")).alias("m"))
                .select("ticker", F.col("m.industry").alias("industry")))
    return (names.join(tickers, "cik", "left").join(industry, "ticker", "left")
            .select("cik", "ticker", "entity_name", "industry"))


def fundamentals_long(fact_numeric: DataFrame, dim_filing: DataFrame, dim_entity: DataFrame,
                      dim_concept: DataFrame) -> DataFrame:
    """Numeric facts of 10-Q and 10-K filings with company, fiscal period and concept name.

    Filings are filtered before the join; the entity and concept dimensions
    are one row per company or concept and join on their keys. Filings and companies
    grow with the facts, so they are merged and never sent whole to every task.
    """
    periodic = (dim_filing.where(F.col("form").isin(*PERIODIC_FORMS))
                .select("accn", F.col("cik").alias("filing_cik"), "fy", "fp", "period_end"))
    return (fact_numeric.select("accn", "concept_id", "value")
            .join(periodic.hint("merge"), "accn")
            .join(dim_entity.select(F.col("cik").alias("filing_cik"), "ticker").hint("merge"), "filing_cik", "left")
            .join(dim_concept.select("concept_id", F.col("name").alias("concept")), "concept_id")
            .select(F.col("filing_cik").alias("cik"), "ticker", "fy", "fp", "period_end",
                    "concept", "value"))


def mart_quarterly(long: DataFrame) -> DataFrame:
    """Quarterly wide table: the largest value of each mart concept per
    (cik, ticker, fy, fp, period_end); NULL when a filing lacks it."""
    return (long.groupBy("cik", "ticker", "fy", "fp", "period_end")
            .agg(*[F.max(F.when(F.col("concept") == name, F.col("value"))).alias(metric)
                   for metric, name in MART_METRICS.items()]))


def peer_comparison(mart: DataFrame, dim_entity: DataFrame, industry: str, fy: int,
                    fp: str) -> DataFrame:
    """Revenue of every company of one industry for one fiscal period, largest first."""
    peers = dim_entity.where(F.col("industry") == F.lit(industry)).select("cik")
    return (mart.where((F.col("fy") == F.lit(int(fy))) & (F.col("fp") == F.lit(fp)))
            .join(peers, "cik", "left_semi")
            .select("ticker", "revenue")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("ticker").asc_nulls_last()))


def fundamental_series(mart: DataFrame, metric: str = "shares_out",
                       ticker: str | None = None) -> DataFrame:
    """One mart metric of one company by period end (NULL values kept).

    Without a ticker, the company with the smallest id that has a ticker is
    chosen by a subquery, whose single value filters the mart. A join would send
    a hash table for it to every task, of a size that depends on the memory.
    """
    if metric not in MART_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(MART_METRICS)}")
    if ticker is not None:
        rows = mart.where(F.col("ticker") == F.lit(ticker.upper()))
    else:
        first = (mart.where(F.col("ticker").isNotNull())
                 .agg(F.min_by("ticker", "cik").alias("ticker")))
        rows = mart.where(F.col("ticker") == first.scalar())
    return (rows.select("period_end", F.col(metric).alias("value"))
            .orderBy(F.col("period_end").asc_nulls_last()))


def archive_filings(facts: DataFrame) -> DataFrame:
    """Per (cik, accn): filing year, fact count and the facts as JSON text.

    The year is that of the earliest filed date among the filing's facts.
    Facts in the payload are sorted by namespace, concept, unit and position.
    """
    fact = F.struct("ns", "concept", "unit", "pos", "accn", "start_text", "end_text", "val",
                    "filed_date", "fy", "fp", "form", "frame")
    return (facts.groupBy("cik", "accn")
            .agg(F.year(F.min("filed_date")).alias("year"),
                 F.count(F.lit(1)).alias("n_facts"),
                 F.to_json(F.array_sort(F.collect_list(fact))).alias("payload")))


def metric_of(keys: dict[str, tuple[str, str]]) -> F.Column:
    """The name in ``keys`` whose (concept, unit) a numeric fact has, else NULL."""
    return F.coalesce(*[
        F.when((F.col("concept_id") == hash_id(F.lit(concept))) & (F.col("unit_id") == hash_id(F.lit(unit))), name)
        for name, (concept, unit) in keys.items()])


def filed_figures(fact_numeric: DataFrame, dim_filing: DataFrame) -> DataFrame:
    """What each 10-Q or 10-K reports of its own period, and the day on which it was filed.

    ``period_end`` is the latest end of a period in the filing. Revenue, net income
    and earnings per share are those of the shortest period that ends then, so
    neither year-to-date sums nor figures of the year before stand in for them.
    """
    figure = F.struct("period_end", "period_start", "value")
    lasts = F.col("period_start").isNotNull()
    facts = (fact_numeric.withColumn("metric", metric_of(HEADLINE_FACTS)).where("metric IS NOT NULL")
             .groupBy("accn")
             .agg(F.coalesce(F.max(F.when(lasts, F.col("period_end"))), F.max("period_end")).alias("reported"),
                  *[F.max(F.when(F.col("metric") == name, figure)).alias(name) for name in HEADLINE_FACTS]))
    own = {name: F.when((F.col(name).period_end == F.col("reported")) | F.lit(name == "shares_out"),
                        F.col(name).value) for name in HEADLINE_FACTS}
    filed = (dim_filing.where(F.col("form").isin(*PERIODIC_FORMS) & F.col("filed_date").isNotNull())
             .select("accn", "cik", "fy", "fp", F.col("filed_date").alias("available_date")))
    return (facts.join(filed.hint("merge"), "accn")
            .select("cik", "fy", "fp", F.col("reported").alias("period_end"), "available_date",
                    *[value.alias(name) for name, value in own.items()]))


def align_prices_with_fundamentals(prices: DataFrame, quarters: DataFrame) -> DataFrame:
    """As-of join: each daily bar with the newest period public on or before that day.

    Prices and filings are unioned per ticker and ordered by date (a filing
    sorts before a bar of the same day); a running maximum carries the newest
    period forward. So a late filing for an older period changes nothing, one that
    amends the newest period replaces it, and no future filing leaks into a past
    bar. The window holds one ticker's history, bounded by its trading days.
    """
    q_cols = ["period_end", "available_date", "cik", "fy", "fp", *MART_METRICS]
    q = quarters.where(F.col("ticker").isNotNull() & F.col("available_date").isNotNull())
    qs = q.select("ticker", F.col("available_date").alias("at"), F.lit(0).alias("kind"),
                  F.lit(None).cast("double").alias("close"),
                  F.struct(*q_cols).alias("q"))
    bars = prices.select("ticker", F.col("dt").alias("at"), F.lit(1).alias("kind"), "close",
                         F.lit(None).cast(qs.schema["q"].dataType).alias("q"))
    w = (Window.partitionBy("ticker").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (bars.unionByName(qs)
               .withColumn("cur", F.max("q").over(w))
               .where(F.col("kind") == 1))
    close = F.when(~F.isnan("close"), F.col("close"))
    return carried.select(
        "ticker", F.col("at").alias("dt"), close.alias("close"),
        *[F.col("cur")[c].alias(c) for c in ["cik", "fy", "fp", "period_end", "available_date", *MART_METRICS]],
        (close * F.col("cur.shares_out")).alias("market_cap"),
        F.try_divide(close, F.col("cur.eps_diluted")).alias("price_to_eps"),
    )


TRAILING_FACTS = {"revenue_ttm": HEADLINE_FACTS["revenue"], "net_income_ttm": HEADLINE_FACTS["net_income"]}
PERIOD = ["metric", "period_start", "period_end", "days"]
#: Days before its last one from which a trailing year can need a period.
REACH = 381


def period_reports(fact_numeric: DataFrame, dim_filing: DataFrame) -> DataFrame:
    """What each 10-Q and 10-K says of revenue and net income over periods of up to 380 days."""
    filed = dim_filing.where(F.col("form").isin(*PERIODIC_FORMS)).select("accn", "filed_date")
    return (fact_numeric.withColumn("metric", metric_of(TRAILING_FACTS))
            .withColumn("days", F.date_diff("period_end", "period_start"))
            .where(F.col("metric").isNotNull() & F.col("days").between(1, 380))
            .join(filed.hint("merge"), "accn").select("cik", *PERIOD, "filed_date", "accn", "value"))


def last_filed(reports: DataFrame, *key: str) -> DataFrame:
    """The value of each period in the report that was filed last."""
    return reports.groupBy(*key, *PERIOD).agg(F.max(F.struct("filed_date", "accn", "value")).value.alias("value"))


def reported_periods(fact_numeric: DataFrame, dim_filing: DataFrame) -> DataFrame:
    """Revenue and net income per company and period of up to 380 days, as last filed in a 10-Q or 10-K."""
    return last_filed(period_reports(fact_numeric, dim_filing), "cik")


def trailing_year(periods: DataFrame) -> DataFrame:
    """Revenue and net income of the year up to every reported period end.

    A reported year counts as it is. A shorter period counts with the year before it,
    less the part of that year which ends about a year earlier; NULL where either is missing.
    """
    key = ["cik", "metric"]
    longest = (periods.groupBy(*key, "period_end")
               .agg(F.max(F.struct("days", "period_start", "value")).alias("p")).select(*key, "period_end", "p.*"))
    years = longest.where("days >= 350").select(
        *key, F.date_add("period_end", 1).alias("period_start"), F.col("period_start").alias("year_start"),
        F.col("value").alias("year_value"))
    parts = periods.select(*key, F.col("period_start").alias("year_start"), F.col("period_end").alias("part_end"),
                           F.col("value").alias("part_value"))
    found = longest.join(years, [*key, "period_start"], "left").join(parts, [*key, "year_start"], "left")
    year_ago = F.date_diff("period_end", "part_end").between(360, 372)
    part = F.max(F.when(year_ago, F.struct("part_end", "part_value"))).part_value
    sums = (found.groupBy(*key, "period_end", "days", "value", "year_value").agg(part.alias("part"))
            .withColumn("ttm", F.when(F.col("days") >= 350, F.col("value"))
                        .otherwise(F.col("value") + F.col("year_value") - F.col("part"))))
    return sums.groupBy("cik", "period_end").agg(
        *[F.max(F.when(F.col("metric") == name, F.col("ttm"))).alias(name) for name in TRAILING_FACTS])


def standalone_quarters(periods: DataFrame) -> DataFrame:
    """Revenue and net income of single quarters, reported or as the difference of two longer periods.

    ``periods`` are those of ``reported_periods``. Without a quarter that ends on a day,
    the longest period up to it counts, less the part with the same start that ended a quarter earlier.
    """
    key = ["cik", "metric"]
    quarter = F.col("days").between(80, 100)
    length = F.struct("days", "value")
    ends = (periods.groupBy(*key, "period_end")
            .agg(F.max(F.when(quarter, length)).value.alias("quarter"), F.max(F.struct("days", "period_start", "value")).alias("longest"))
            .select(*key, "period_end", "quarter", F.col("longest.period_start").alias("period_start"), F.col("longest.value").alias("value")))
    parts = periods.select(*key, "period_start", F.col("period_end").alias("part_end"), F.col("value").alias("part"))
    quarter_ago = F.date_diff("period_end", "part_end").between(80, 100)
    found = (ends.join(parts, [*key, "period_start"]).groupBy(*key, "period_end", "quarter", "value")
             .agg(F.max(F.when(quarter_ago, F.struct("part_end", "part"))).part.alias("part")))
    value = F.coalesce("quarter", F.col("value") - F.col("part"))
    counted = found.select(*key, "period_end", F.struct(value.alias("value"), F.when(value.isNotNull(), F.col("quarter").isNull())
                                                        .alias("derived")).alias("of"))
    figures = {name.removesuffix("_ttm"): F.max(F.when(F.col("metric") == name, F.col("of"))) for name in TRAILING_FACTS}
    return (counted.groupBy("cik", "period_end").agg(*[figure.alias(name) for name, figure in figures.items()])
            .select("cik", "period_end", *[F.col(name).value.alias(name) for name in figures],
                    *[F.col(name).derived.alias(f"{name}_derived") for name in figures]))


def restated_figures(fact_numeric: DataFrame, dim_filing: DataFrame, dim_concept: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Reports of a figure whose value differs from the report before it, by filing date.

    A figure is a company's value of one concept and unit for one period. Filings grow
    with the facts, so they are merged and never sent whole to every task.
    """
    figure = ["cik", "concept_id", "unit_id", "period_start", "period_end"]
    filed = dim_filing.select("accn", "filed_date")
    by_filing = Window.partitionBy(*figure).orderBy("filed_date", "accn")
    reports = (fact_numeric.select(*figure, "accn", F.col("value").alias("new_value")).join(filed.hint("merge"), "accn")
               .withColumn("old_value", F.lag("new_value").over(by_filing)).withColumn("previous_accn", F.lag("accn").over(by_filing)))
    concepts = dim_concept.select("concept_id", F.concat_ws(":", "ns", "name").alias("concept"))
    change = F.try_divide(F.col("new_value") - F.col("old_value"), F.abs("old_value"))
    return (reports.where("previous_accn IS NOT NULL AND new_value <> old_value").join(concepts, "concept_id")
            .join(dim_unit.select("unit_id", F.col("unit_key").alias("unit")), "unit_id")
            .select("cik", "concept", "unit", "period_start", "period_end", "accn", "filed_date", "previous_accn",
                    "old_value", "new_value", change.alias("change")))


def trailing_year_versions(reports: DataFrame) -> DataFrame:
    """The trailing year of each company's latest period as it was known after every filing date.

    Columns: cik, known_from, period_end and the two sums. ``reports`` are those
    of ``period_reports``. A filing date needs only periods that end within the year
    before its latest one, so both are also matched by pieces of the calendar of that length.
    """
    dates = (reports.where("filed_date IS NOT NULL").groupBy("cik", "filed_date").agg(F.max("period_end").alias("latest"))
             .select("cik", F.col("filed_date").alias("known_from"), F.max("latest").over(
                 Window.partitionBy("cik").orderBy("filed_date").rowsBetween(Window.unboundedPreceding, 0)).alias("latest")))

    def piece(day: str) -> F.Column:
        return F.floor(F.unix_date(F.col(day)) / (REACH + 1))

    dates = dates.withColumn("piece", F.explode(F.array(piece("latest"), piece("latest") - 1)))
    known = (reports.withColumn("piece", piece("period_end")).join(dates, ["cik", "piece"])
             .where((F.col("filed_date") <= F.col("known_from"))
                    & F.date_diff("latest", "period_end").between(0, REACH)))
    # To the sums, a company on a filing date is a company of its own.
    versions = last_filed(known.withColumn("cik", F.struct("cik", "known_from", "latest")), "cik")
    return trailing_year(versions).where("period_end = cik.latest").select("cik.cik", "cik.known_from", "period_end", *TRAILING_FACTS)
