"""Bar versions, the check of adjusted closes and the momentum backtest."""

import os

import pytest

from equilake.plans import loads, prices
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (loads.bar_versions, loads.BAR_VERSIONS_SQL),
    (loads.adjusted_close_check, loads.ADJUSTED_CLOSE_CHECK_SQL),
    (prices.momentum_backtest, prices.MOMENTUM_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_newest_versions_are_the_loaded_table(spark, sf001):
    newest = loads.bar_versions(spark, sf001).where("known_to IS NULL").drop("version", "known_from", "known_to")
    loaded = loads.load_price_files(spark, sf001)
    assert newest.exceptAll(loaded).isEmpty()
    assert loaded.exceptAll(newest).isEmpty()
