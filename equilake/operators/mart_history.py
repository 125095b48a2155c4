"""How the quarterly metrics table changes with every company document.

A document counts from its fetch to the company's next one, so everything
derived from it has a time span. Filings and rows of the table are followed along
these spans, all documents at once, and only where something changes. Times are
(fetched_at, doc_id), which also names the document that caused a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions import is_decimal_text, normalize_cik, trimmed_upper
from equilake.operators.fundamentals import with_ids
from equilake.schemas import MART_METRICS, PERIODIC_FORMS

ROW = ["cik", "ticker", "fy", "fp", "period_end"]
FILING = ["cik", "fy", "fp", "period_end"]
VALUES = list(MART_METRICS)


def filing_contents(facts: DataFrame) -> DataFrame:
    """What each document says of each filing, as far as the quarterly table needs it.

    ``head`` is the filing's first fact, ``figures`` are its metrics with the order in
    which equal facts are chosen, and ``numeric`` tells whether it has a number at all.
    """
    facts = with_ids(facts)
    order = [F.col(c) for c in ["ns", "concept", "unit", "pos", "cik"]]
    metric = F.coalesce(*[F.when(F.col("concept") == name, metric) for metric, name in MART_METRICS.items()])
    number = is_decimal_text("val")
    figure = F.struct("fact_id", F.struct(*order).alias("order"), metric.alias("metric"), F.col("val").try_cast("double").alias("value"))
    return facts.groupBy("doc_id", "accn").agg(
        F.min(F.struct(*order, "form", "fp", "fy", "filed_date", "period_end", "frame")).alias("head"),
        F.collect_list(F.when(number & metric.isNotNull(), figure)).alias("figures"),
        F.max(number).alias("numeric"))


def alive(event: str = "event") -> Column:
    return (F.col("at") <= F.col(event)) & (F.col("until").isNull() | (F.col("until") > F.col(event)))


def moments(spans: DataFrame, key: list[str]) -> DataFrame:
    """The times at which something begins or ends for each key."""
    return spans.select(*key, F.explode(F.array("at", "until")).alias("event")).where("event IS NOT NULL").distinct()


def joined_filings(contents: DataFrame) -> DataFrame:
    """Filings with what all documents alive at a time say of them.

    Most filings belong to one company, whose documents follow each other. Only
    those that several companies share need their documents put together.
    """
    shared = (contents.groupBy("accn").agg(F.count_distinct(F.struct("cik")).alias("companies"))
              .where("companies > 1").select("accn"))
    columns = ["accn", "at", "until", "head", "figures", "numeric"]
    alone = contents.join(shared, "accn", "left_anti").select(*columns)
    parts = contents.join(shared, "accn", "left_semi")
    times = moments(parts, ["accn"]).withColumn(
        "next", F.lead("event").over(Window.partitionBy("accn").orderBy("event")))
    together = (parts.join(times, "accn").where(alive()).groupBy("accn", "event", "next")
                .agg(F.min("head").alias("head"), F.flatten(F.collect_list("figures")).alias("figures"), F.max("numeric").alias("numeric")))
    return alone.unionByName(together.withColumnsRenamed({"event": "at", "next": "until"}).select(*columns))


def filed_values(filings: DataFrame) -> DataFrame:
    """The fiscal period and the metrics of 10-Q and 10-K filings with a number, over time; equal neighbours become one."""
    def greatest(name: str) -> Column:
        # Of facts with the same id the first one counts.
        counted = F.filter("sorted", lambda f, i: ~F.coalesce(F.get("sorted", i - 1)["fact_id"] == f["fact_id"], F.lit(False)))
        return F.array_max(F.transform(F.filter(counted, lambda f: f["metric"] == name), lambda f: f["value"]))

    values = (filings.where(F.col("numeric") & F.col("head.form").isin(*PERIODIC_FORMS))
              .withColumn("sorted", F.sort_array("figures"))
              .select("accn", "at", "until", *[F.col(f"head.{c}").alias(c) for c in FILING], *[greatest(v).alias(v) for v in VALUES])
              .withColumn("said", F.struct(*FILING, *VALUES)))
    by_time = Window.partitionBy("accn").orderBy("at")
    goes_on = F.col("at").eqNullSafe(F.lag("until").over(by_time)) & F.col("said").eqNullSafe(F.lag("said").over(by_time))
    return (values.withColumn("version", F.count_if(~goes_on).over(by_time)).groupBy("accn", "version", "said")
            .agg(F.min("at").alias("at"), F.max(F.struct(F.col("until").isNull().alias("open"), "until")).until.alias("until"))
            .select("at", "until", "said.*"))


def with_tickers(rows: DataFrame, cik_map: DataFrame) -> DataFrame:
    tickers = (cik_map.select(trimmed_upper("ticker").alias("ticker"), normalize_cik("cik").try_cast("long").alias("cik"))
               .where("cik IS NOT NULL").groupBy("cik").agg(F.min("ticker").alias("ticker")))
    return rows.join(tickers, "cik", "left")


def mart_changes(contents: DataFrame, cik_map: DataFrame) -> DataFrame:
    """Every row of the quarterly table that a document added, changed or removed.

    ``contents`` are ``filing_contents`` with the company and the time span of their
    document. Columns: ``at``, the row's key, ``change`` and its values after the document, of
    removed rows those before it.
    """
    filings = filed_values(joined_filings(contents)).withColumn("row", F.struct(*FILING))
    states = (moments(filings, ["row"]).join(filings.select("row", "at", "until", *VALUES), "row", "left")
              .groupBy("row", "event")
              .agg(F.max(alive()).alias("there"), F.struct(*[F.max(F.when(alive(), F.col(v))).alias(v) for v in VALUES]).alias("now")))
    by_time = Window.partitionBy("row").orderBy("event")
    before, was_there = F.lag("now").over(by_time), F.coalesce(F.lag("there").over(by_time), F.lit(False))
    change = (F.when(F.col("there") & ~was_there, "added").when(~F.col("there") & was_there, "removed")
              .when(F.col("there") & ~F.col("now").eqNullSafe(before), "changed"))
    changed = (states.select(F.col("event").alias("at"), "row", change.alias("change"),
                             F.when(F.col("there"), F.col("now")).otherwise(before).alias("values")).where("change IS NOT NULL"))
    return with_tickers(changed.select("at", "row.*", "change", "values.*"), cik_map).select("at", *ROW, "change", *VALUES)
