"""Fundamentals jobs against their SQL statements, run in DuckDB."""

import os

import pytest

from equilake.plans import fundamentals as jobs
from equilake.plans import fundamentals_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (jobs.flatten_facts, sql.FLATTEN_FACTS_SQL, False),
    (jobs.read_company_facts, sql.READ_COMPANY_FACTS_SQL, False),
    (jobs.surrogate_ids, sql.SURROGATE_IDS_SQL, False),
    (jobs.build_numeric_facts, sql.BUILD_NUMERIC_FACTS_SQL, False),
    (jobs.build_text_facts, sql.BUILD_TEXT_FACTS_SQL, False),
    (jobs.dedupe_by_key, sql.DEDUPE_BY_KEY_SQL, False),
    (jobs.insert_if_absent, sql.INSERT_IF_ABSENT_SQL, False),
    (jobs.build_dimensions, sql.BUILD_DIMENSIONS_SQL, False),
    (jobs.fundamentals_long, sql.FUNDAMENTALS_LONG_SQL, False),
    (jobs.mart_quarterly, sql.MART_QUARTERLY_SQL, False),
    (jobs.peer_comparison, sql.PEER_COMPARISON_SQL, True),
    (jobs.fundamental_series, sql.FUNDAMENTAL_SERIES_SQL, True),
    (jobs.check_constraints, sql.CHECK_CONSTRAINTS_SQL, False),
    (jobs.trailing_year_fundamentals, sql.TRAILING_YEAR_SQL, False),
    (jobs.orphan_audit, sql.ORPHAN_AUDIT_SQL, False),
    (jobs.standalone_quarters, sql.STANDALONE_QUARTERS_SQL, False),
    (jobs.restated_figures, sql.RESTATED_FIGURES_SQL, False),
    (jobs.match_company_names, sql.MATCH_COMPANY_NAMES_SQL, False),
    (jobs.load_fundamentals, sql.MART_QUARTERLY_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, ordered, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, d), duckdb_result(d, statement), ordered=ordered)
