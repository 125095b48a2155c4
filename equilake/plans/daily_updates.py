"""The daily price update as a schedule runs it, day after day on one table, with a log of every change.

What all runs will change is found in one pass over the table and the bars. A run first writes
its rows of that, with the values they replace, and
then applies them to the table. Applying them twice changes nothing, so a run that was
stopped in between is simply finished by the next call.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions import nan_to_null, trimmed_upper, utc_date
from equilake.operators import loads as ops
from equilake.operators.universe import universe_symbols
from equilake.plans.ingest import EXPLODED_BARS_SQL, land_raw_bars
from equilake.plans.loads import INGESTED_BARS_SQL, conformed_raw_bars, seed_price_table
from equilake.schemas import PRICE_COLUMNS, PRICE_KEY
from equilake.session import run_dir
from equilake.sinks import tables as sinks
from equilake.sources import payloads
from equilake.sources.tables import read_table, table_path

DEFAULT_START = "2000-01-01"


def daily_outcomes(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Per UTC day and listed symbol the outcome of the day's latest response."""
    taken = (responses.withColumn("symbol", trimmed_upper("ticker")).join(universe, "symbol", "left_semi")
             .groupBy(utc_date("fetched_at").alias("run_date"), "symbol")
             .agg(F.max(F.struct("fetched_at", "response_id")).response_id.alias("response_id")))
    outcome = payloads.price_response_outcome(responses).select("response_id", "status", "reason", "ok")
    return taken.join(outcome, "response_id")


def run_days(spark: SparkSession, path: str) -> list[_dt.date]:
    """Days whose changes are written, in order."""
    if not sinks.table_exists(spark, path):
        return []
    return sorted(r.run_date for r in spark.read.schema("run_date date").parquet(path).collect())


def changes_by_day(stored: DataFrame, bars: DataFrame, staging: str) -> DataFrame:
    """The rows that each run changes, by ``run_date``, with the values they replace in ``before``.

    The first bar of a key is compared with ``stored``, each later one with what the run before it left.
    """
    incoming = ops.winning_bars(conformed_raw_bars(bars, DEFAULT_START, "run_date"), ["pos"], ["run_date", *PRICE_KEY])
    values = F.struct(*[c for c in PRICE_COLUMNS if c not in PRICE_KEY])
    in_order = Window.partitionBy(*PRICE_KEY).orderBy("run_date")
    incoming = sinks.stage(sinks.with_year(incoming.select("run_date", *PRICE_COLUMNS))
                           .withColumn("before", F.lag(values).over(in_order)), staging)
    first = sinks.changed_rows(stored, incoming.where("before IS NULL").drop("before"), PRICE_KEY,
                               sinks.PRICE_PARTITION, ["run_date"])
    return first.unionByName(incoming.where(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(values)))


def run_daily_updates(spark: SparkSession, data_dir: str, out: str, first_day: str, last_day: str) -> None:
    """Run every day with a response once, in order; days that already ran are left out.

    Under ``out``: the price table, ``raw`` (one copy per ticker, replaced
    whole), ``outcomes`` and ``changes`` by ``run_date``, and ``opening``, the tickers before the first run.
    """
    table, staging = table_path(out, "daily_prices"), os.path.join(out, "_staging")
    changes_root, runs = os.path.join(out, "changes"), os.path.join(out, "runs")
    responses = read_table(spark, data_dir, "price_responses").where(
        utc_date("fetched_at").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    done = run_days(spark, runs)
    if not done:
        seed_price_table(spark, data_dir, table)
        (sinks.read_price_table(spark, table).groupBy("ticker").agg(F.count("*").alias("rows"), F.max("dt").alias("latest"))
         .write.mode("overwrite").parquet(os.path.join(out, "opening")))
    else:  # the last run may have stopped before its changes were all in the table
        last = spark.read.parquet(os.path.join(changes_root, f"run_date={done[-1]}"))
        sinks.apply_changes(spark, table, last, PRICE_KEY, sinks.PRICE_PARTITION, staging)

    outcomes = sinks.stage(daily_outcomes(responses, universe_symbols(read_table(spark, data_dir, "listing_rows"))), staging)
    good = outcomes.where("ok").select("response_id", "run_date")
    # Every response is parsed once, for all days.
    exploded = payloads.explode_price_bars(responses).join(good, "response_id").where(~F.col("run_date").isin(done))
    bars = by_day(exploded, os.path.join(staging, f"bars-{len(done)}"))
    changes = by_day(changes_by_day(sinks.read_price_table(spark, table), bars, staging),
                     os.path.join(staging, f"changes-{len(done)}"))
    with_bars = {r.run_date for r in good.select("run_date").distinct().collect()}
    days = responses.select(utc_date("fetched_at").alias("run_date")).distinct().collect()
    left = sorted({r.run_date for r in days} - set(done))
    for day in left:
        log, today = os.path.join(changes_root, f"run_date={day}"), F.col("run_date") == day
        writes = {
            "changes": lambda today=today, log=log: changes.where(today).drop("run_date").write.mode("overwrite").parquet(log),
            "outcomes": lambda day=day, today=today: outcomes.where(today).drop("run_date").write.mode(
                "overwrite").parquet(os.path.join(out, "outcomes", f"run_date={day}")),
        }
        if day in with_bars:
            writes["raw"] = lambda today=today: land_raw_bars(bars.where(today), os.path.join(out, "raw"))
        sinks.run_concurrently(writes)
        spark.range(1).select(F.lit(day).alias("run_date")).write.mode("append").parquet(runs)
        sinks.apply_changes(spark, table, spark.read.parquet(log), PRICE_KEY, sinks.PRICE_PARTITION, staging, in_passing=True)
    if left:
        sinks.cluster(sinks.read_price_table(spark, table), table, sinks.PRICE_PARTITION, PRICE_KEY, staging)


def by_day(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written with a folder for each ``run_date`` and read back, so that a run reads only its own."""
    rows.write.mode("overwrite").partitionBy("run_date").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def update_log(opening: DataFrame, runs: DataFrame, outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per run: what it tried and changed, and the table's totals after it.

    Totals come from the changes, so the table isn't read again for any run.
    """
    def clean(prefix: str) -> F.Column:
        return F.struct(*[nan_to_null(f"{prefix}{c}") for c in ops.VALUE_COLUMNS[:-1]], f"{prefix}volume")

    added = F.col("before").isNull()
    changed = ~added & ~clean("before.").eqNullSafe(clean(""))
    counts = changes.groupBy("run_date").agg(F.count_if(added).alias("new_rows"), F.count_if(changed).alias("changed_rows"),
                                             F.max(F.when(added, F.col("dt"))).alias("latest"))
    tried = outcomes.groupBy("run_date").agg(F.count("*").alias("attempted"), F.count_if(~F.col("ok")).alias("failed"))
    new_tickers = (changes.where(added).groupBy("ticker").agg(F.min("run_date").alias("run_date"))
                   .join(opening, "ticker", "left_anti").groupBy("run_date").agg(F.count("*").alias("tickers")))
    before = [opening.agg(total).scalar() for total in (F.coalesce(F.sum("rows"), F.lit(0)), F.count("*"), F.max("latest"))]
    by_run = (runs.join(tried, "run_date", "left").join(counts, "run_date", "left")
              .join(new_tickers, "run_date", "left").fillna(0))
    # One row per run is left for the running totals.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_run.select(
        "run_date", "attempted", "failed", "new_rows", "changed_rows",
        (before[0] + F.sum("new_rows").over(so_far)).alias("total_rows"),
        (before[1] + F.sum("tickers").over(so_far)).alias("total_tickers"),
        F.greatest(before[2], F.max("latest").over(so_far)).alias("latest_date"))


def replay_daily_updates(spark: SparkSession, data_dir: str, first_day: str = "2025-10-01",
                         last_day: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """Run the daily update for every day with landed responses and log what each run changed.

    A later call on the same ``out_dir`` goes on after its last run, and lookups
    and screens read the updated table when they are given that folder.
    """
    out = out_dir or run_dir(spark, "daily_updates")
    run_daily_updates(spark, data_dir, out, first_day, last_day)

    def logged(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(os.path.join(out, name))

    values = "open double, high double, low double, close double, adj_close double, volume long"
    return update_log(logged("opening", "ticker string, rows long, latest date"), logged("runs", "run_date date"),
                      logged("outcomes", "symbol string, ok boolean, run_date date"),
                      logged("changes", f"ticker string, dt date, {values}, before struct<{values.replace(' ', ':').replace(',:', ',')}>, run_date date"))


_VALUES = ", ".join(ops.VALUE_COLUMNS)

REPLAY_DAILY_UPDATES_SQL = f"""
WITH u AS (SELECT DISTINCT nullif(upper(translate(regexp_replace(symbol, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
  '^.', '--')), '') AS t FROM listing_rows),
r AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, fetched_at, response_id,
  upper(regexp_replace(ticker, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS t FROM price_responses
  WHERE CAST(timezone('UTC', fetched_at) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'),
taken AS (SELECT run_date, t, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM r WHERE t IN (SELECT t FROM u) GROUP BY ALL),
good AS (SELECT DISTINCT response_id FROM ({{exploded}})),
bars AS (SELECT run_date, ticker, dt, arg_max(struct_pack({_VALUES}), pos) AS v
  FROM ({{ingested}}) JOIN taken USING (response_id) GROUP BY ALL
  UNION ALL SELECT NULL, ticker, dt, struct_pack({{clean}}, volume := volume) FROM daily_prices),
steps AS (SELECT run_date, ticker, dt, row_number() OVER w = 1 AS added, v IS DISTINCT FROM lag(v) OVER w AS differs
  FROM bars WINDOW w AS (PARTITION BY ticker, dt ORDER BY run_date NULLS FIRST)),
days AS (SELECT DISTINCT run_date FROM r)
SELECT run_date,
  (SELECT count(*) FROM taken WHERE taken.run_date = days.run_date) AS attempted,
  (SELECT count(*) FROM taken WHERE taken.run_date = days.run_date AND response_id NOT IN (FROM good)) AS failed,
  (SELECT count(*) FROM steps WHERE steps.run_date = days.run_date AND added) AS new_rows,
  (SELECT count(*) FROM steps WHERE steps.run_date = days.run_date AND NOT added AND differs) AS changed_rows,
  (SELECT count(*) FROM steps WHERE added AND coalesce(steps.run_date <= days.run_date, true)) AS total_rows,
  (SELECT count(DISTINCT ticker) FROM steps WHERE coalesce(steps.run_date <= days.run_date, true)) AS total_tickers,
  (SELECT max(dt) FROM steps WHERE coalesce(steps.run_date <= days.run_date, true)) AS latest_date
FROM days
""".format(exploded=EXPLODED_BARS_SQL, ingested=INGESTED_BARS_SQL, clean=", ".join(
    f"{c} := CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in ops.VALUE_COLUMNS[:-1]))
