"""Jump alerts against SQL, in any order of arrival and after a restart."""

import json
import os

import pytest

from equilake.plans import streams
from equilake.session import run_dir
from equilake.streaming.price_responses import RESPONSE_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    alerts = streams.price_jump_alerts(spark, data_dir)
    assert alerts.count() > 0
    assert_same_rows(alerts, duckdb_result(data_dir, streams.PRICE_JUMP_ALERTS_SQL))


def test_order_of_arrival_and_a_restart_change_nothing(spark, sf001):
    responses = spark.read.parquet(os.path.join(sf001, "price_responses.parquet"))
    landing, out = run_dir(spark, "landing"), run_dir(spark, "t")
    for i, part in enumerate(responses.orderBy("body").randomSplit([1.0] * 4, seed=3)):
        part.coalesce(1).write.parquet(os.path.join(landing, f"price_responses-{i}.parquet"))
        if i in (1, 3):
            alerts = streams.price_jump_alerts(spark, sf001, source_dir=landing, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(alerts, duckdb_result(sf001, streams.PRICE_JUMP_ALERTS_SQL))


def test_which_bars_count(spark):
    def response(number, hour, bars):
        body = json.dumps([{"date": day, "adjClose": close} for day, close in bars])
        return (number, " ab ", None, 200, body, f"2025-10-01 {hour:02}:00:00")

    # Made-up responses: a day twice, a missing and a zero close, days out of order, and an earlier response that comes last.
    rows = [response(1, 9, [("2025-09-03", 12.0), ("2025-09-01", 99.0), ("2025-09-01", 10.0), ("2025-09-02", None), ("2025-09-04", 0.0),
                            ("2025-09-05", 12.5), ("1999-12-31", 1.0)]),
            response(2, 7, [("2025-09-02", 11.0), ("2025-09-03", 13.0)]), response(3, 8, [("2025-09-03", 50.0)])]
    landing = run_dir(spark, "landing")
    spark.createDataFrame(rows, RESPONSE_SCHEMA.replace("timestamp", "string")).selectExpr(
        "* except (fetched_at)", "cast(fetched_at as timestamp) as fetched_at").write.parquet(
        os.path.join(landing, "price_responses.parquet"))
    found = streams.price_jump_alerts(spark, landing).collect()
    assert [(r.ticker, str(r.dt), r.first_seen.hour, r.previous_adj_close, r.adj_close) for r in found] == [
        ("AB", "2025-09-03", 7, 11.0, 13.0)]
