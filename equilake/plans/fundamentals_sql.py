"""The fundamentals jobs stated in plain SQL over ``facts_documents``, ``cik_map``
and ``profile_responses`` (DuckDB dialect), with default parameters.

Documents are walked with ``json_keys`` and ``unnest``; ids use the same
hash as the jobs: the first 16 hex digits of MD5, read as a signed 64-bit
integer.
"""

from __future__ import annotations

from equilake.plans.ingest import WRITE_PROFILES_SQL
from equilake.plans.universe import RESOLVE_CIK_SQL, SYMBOL_UNIVERSE_SQL


def _h(expr: str) -> str:
    u = f"CAST(CAST(('0x' || substr(md5({expr}), 1, 16)) AS UBIGINT) AS HUGEINT)"
    return (f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN {u} - 18446744073709551616 "
            f"ELSE {u} END AS BIGINT)")


_DECIMAL = r"regexp_full_match(val, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')"

_DOCS = ("SELECT doc_id, fetched_at, TRY_CAST(CAST(document AS JSON)->>'cik' AS BIGINT) AS cik, "
         "CAST(document AS JSON)->>'entityName' AS entity_name, "
         "CAST(document AS JSON)->'facts' AS facts FROM facts_documents")

_LATEST = ("SELECT * FROM (" + _DOCS + ") QUALIFY row_number() OVER "
           "(PARTITION BY cik ORDER BY fetched_at DESC, doc_id DESC) = 1")

_CONCEPTS = (
    "SELECT doc_id, fetched_at, cik, ns, concept, facts->ns->concept AS body FROM ("
    "SELECT doc_id, fetched_at, cik, facts, ns, unnest(json_keys(facts->ns)) AS concept FROM ("
    "SELECT doc_id, fetched_at, cik, facts, unnest(json_keys(facts)) AS ns FROM ({docs})))"
)


def _flat(docs: str) -> str:
    units = ("SELECT doc_id, cik, ns, concept, body->'units' AS units, "
             "unnest(json_keys(body->'units')) AS unit FROM (" + _CONCEPTS.format(docs=docs) + ")")
    arr = ("SELECT doc_id, cik, ns, concept, unit, "
           "unnest(CAST(units->unit AS JSON[])) AS f, "
           "unnest(range(CAST(json_array_length(units->unit) AS BIGINT))) AS pos FROM (" + units + ")")
    return (
        "SELECT doc_id, cik, ns, concept, unit, CAST(pos AS INTEGER) AS pos, f->>'accn' AS accn, "
        "TRY_CAST(f->>'start' AS DATE) AS period_start, TRY_CAST(f->>'end' AS DATE) AS period_end, "
        "f->>'val' AS val, TRY_CAST(f->>'filed' AS DATE) AS filed_date, "
        "TRY_CAST(f->>'fy' AS INTEGER) AS fy, f->>'fp' AS fp, f->>'form' AS form, "
        "f->>'frame' AS frame, f->>'start' AS start_text, f->>'end' AS end_text "
        "FROM (" + arr + ") WHERE f->>'accn' IS NOT NULL AND f->>'end' IS NOT NULL "
        "AND f->>'val' IS NOT NULL"
    )


_ALL_FLAT = _flat(_DOCS)
_LATEST_FLAT = _flat(_LATEST)

FLATTEN_FACTS_SQL = ("SELECT doc_id, cik, ns, concept, unit, pos, accn, period_start, period_end, "
                     "val, filed_date, fy, fp, form, frame FROM (" + _ALL_FLAT + ")")

READ_COMPANY_FACTS_SQL = (
    "WITH d AS (" + _DOCS + "), c AS (" + _CONCEPTS.format(docs=_DOCS) + "), "
    "n AS (SELECT doc_id, sum(json_array_length(body->'units'->unit)) AS n FROM ("
    "SELECT doc_id, body, unnest(json_keys(body->'units')) AS unit FROM c) GROUP BY doc_id) "
    "SELECT d.doc_id, d.cik, d.entity_name, "
    "CAST((SELECT count(*) FROM c WHERE c.doc_id = d.doc_id) AS INTEGER) AS n_concepts, "
    "CAST(coalesce((SELECT n FROM n WHERE n.doc_id = d.doc_id), 0) AS BIGINT) AS n_facts FROM d"
)


def _with_ids(flat: str) -> str:
    return (
        "SELECT *, " + _h("fact_key") + " AS fact_id FROM ("
        "SELECT *, accn || ':' || CAST(concept_id AS VARCHAR) || ':' || CAST(unit_id AS VARCHAR) "
        "|| ':' || coalesce(start_text, '') || ':' || end_text AS fact_key FROM ("
        "SELECT *, " + _h("ns || ':' || concept") + " AS concept_id, " + _h("unit")
        + " AS unit_id FROM (" + flat + ")))"
    )


SURROGATE_IDS_SQL = (
    "SELECT kind, key, " + _h("key") + " AS id FROM ("
    "SELECT DISTINCT 'concept' AS kind, ns || ':' || concept AS key FROM (" + _ALL_FLAT + ") "
    "UNION SELECT DISTINCT 'unit', unit FROM (" + _ALL_FLAT + ") "
    "UNION SELECT DISTINCT 'fact', fact_key FROM (" + _with_ids(_ALL_FLAT) + "))"
)

_ORDER = "(ns, concept, unit, pos, cik)"

BUILD_NUMERIC_FACTS_SQL = (
    "SELECT fact_id, r.cik, r.accn, r.concept_id, r.unit_id, r.period_start, r.period_end, "
    "r.frame, CAST(r.val AS DOUBLE) AS value, CAST(NULL AS INTEGER) AS decimals, "
    "TIMESTAMP '2026-01-01 00:00:00' AS created_at FROM ("
    "SELECT fact_id, arg_min(struct_pack(cik, accn, concept_id, unit_id, period_start, "
    "period_end, frame, val), " + _ORDER + ") AS r FROM (" + _with_ids(_LATEST_FLAT) + ") "
    "WHERE " + _DECIMAL + " GROUP BY fact_id)"
)

BUILD_TEXT_FACTS_SQL = (
    "SELECT fact_id, r.cik, r.accn, r.concept_id, r.val AS value_text FROM ("
    "SELECT fact_id, arg_min(struct_pack(cik, accn, concept_id, val), " + _ORDER + ") AS r "
    "FROM (" + _with_ids(_LATEST_FLAT) + ") WHERE NOT " + _DECIMAL + " GROUP BY fact_id)"
)

DEDUPE_BY_KEY_SQL = (
    "SELECT accn, r.cik, r.form, r.fp, r.fy, r.filed_date, r.period_end, r.frame FROM ("
    "SELECT accn, arg_min(struct_pack(cik, form, fp, fy, filed_date, period_end, frame), "
    + _ORDER + ") AS r FROM (" + _LATEST_FLAT + ") GROUP BY accn)"
)

INSERT_IF_ABSENT_SQL = (
    "SELECT " + _h("ns || ':' || concept") + " AS concept_id, ns, concept AS name, "
    "r.label, r.description FROM (SELECT ns, concept, arg_min(struct_pack("
    "label := body->>'label', description := body->>'description'), (fetched_at, doc_id)) AS r "
    "FROM (" + _CONCEPTS.format(docs=_DOCS) + ") GROUP BY ns, concept)"
)

_WS = r"'^[ \t\r\n]+|[ \t\r\n]+$'"
_NORM_CIK = ("CASE WHEN length(regexp_replace(cik, '[^0-9]', '', 'g')) = 0 THEN NULL "
             "ELSE TRY_CAST(regexp_replace(cik, '[^0-9]', '', 'g') AS BIGINT) END")
_VALID_PROFILES = (
    "SELECT response_id, upper(regexp_replace(ticker, " + _WS + ", '', 'g')) AS ticker, "
    "body->>'$.industry' AS industry, fetched_at FROM profile_responses WHERE status = 200 "
    "AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "AND length(body->>'$.name') > 0 ELSE false END"
)

BUILD_DIMENSIONS_SQL = (
    "WITH names AS (SELECT cik, arg_max(entity_name, (fetched_at, doc_id)) AS entity_name "
    "FROM (" + _DOCS + ") GROUP BY cik), "
    "t AS (SELECT " + _NORM_CIK + " AS cik, min(upper(regexp_replace(ticker, " + _WS
    + ", '', 'g'))) AS ticker FROM cik_map WHERE " + _NORM_CIK + " IS NOT NULL GROUP BY 1), "
    "p AS (SELECT ticker, arg_max(struct_pack(industry), (fetched_at, response_id)).industry "
    "AS industry FROM (" + _VALID_PROFILES + ") GROUP BY ticker) "
    "SELECT names.cik, t.ticker, names.entity_name, p.industry FROM names "
    "LEFT JOIN t ON names.cik = t.cik LEFT JOIN p ON t.ticker = p.ticker"
)

FUNDAMENTALS_LONG_SQL = (
    "WITH f AS (" + BUILD_NUMERIC_FACTS_SQL + "), g AS (" + DEDUPE_BY_KEY_SQL + "), "
    "e AS (" + BUILD_DIMENSIONS_SQL + "), c AS (" + INSERT_IF_ABSENT_SQL + ") "
    "SELECT g.cik, e.ticker, g.fy, g.fp, g.period_end, c.name AS concept, f.value "
    "FROM f JOIN g ON f.accn = g.accn AND g.form IN ('10-Q', '10-K') "
    "LEFT JOIN e ON g.cik = e.cik JOIN c ON f.concept_id = c.concept_id"
)

MART_QUARTERLY_SQL = (
    "SELECT cik, ticker, fy, fp, period_end, "
    "max(CASE WHEN concept = 'EntityCommonStockSharesOutstanding' THEN value END) AS shares_out, "
    "max(CASE WHEN concept = 'EarningsPerShareDiluted' THEN value END) AS eps_diluted, "
    "max(CASE WHEN concept = 'Revenues' THEN value END) AS revenue, "
    "max(CASE WHEN concept = 'NetIncomeLoss' THEN value END) AS net_income "
    "FROM (" + FUNDAMENTALS_LONG_SQL + ") GROUP BY ALL"
)

PEER_COMPARISON_SQL = (
    "SELECT m.ticker, m.revenue FROM (" + MART_QUARTERLY_SQL + ") m "
    "WHERE m.fy = 2025 AND m.fp = 'Q2' AND m.cik IN (SELECT cik FROM (" + BUILD_DIMENSIONS_SQL
    + ") WHERE industry = 'Semiconductors') ORDER BY m.revenue DESC NULLS LAST, m.ticker ASC"
)

FUNDAMENTAL_SERIES_SQL = (
    "WITH m AS (" + MART_QUARTERLY_SQL + ") SELECT period_end, shares_out AS value FROM m "
    "WHERE ticker = (SELECT arg_min(ticker, cik) FROM m WHERE ticker IS NOT NULL) "
    "ORDER BY period_end ASC NULLS LAST"
)

CHECK_CONSTRAINTS_SQL = (
    "WITH n AS (SELECT * FROM (" + _with_ids(_LATEST_FLAT) + ") WHERE " + _DECIMAL + ") "
    "SELECT 'daily_prices' AS table_name, 'null_key' AS check_name, "
    "count(*) FILTER (WHERE ticker IS NULL OR dt IS NULL) AS violations FROM daily_prices "
    "UNION ALL SELECT 'daily_prices', 'duplicate_key', "
    "count(*) - count(DISTINCT (ticker, dt)) FROM daily_prices "
    "UNION ALL SELECT 'cik_map', 'duplicate_key', count(*) - count(DISTINCT "
    "lower(regexp_replace(ticker, " + _WS + ", '', 'g'))) FROM cik_map "
    "UNION ALL SELECT 'fact_numeric', 'duplicate_key', count(*) - count(DISTINCT fact_id) FROM n "
    "UNION ALL SELECT 'dim_filing', 'conflict', count(*) FROM (SELECT accn FROM n GROUP BY accn "
    "HAVING count(DISTINCT (coalesce(form, chr(0)), coalesce(CAST(fy AS VARCHAR), chr(0)), "
    "coalesce(fp, chr(0)))) > 1)"
)

_PERIODS = (
    "WITH f AS (" + BUILD_NUMERIC_FACTS_SQL + "), g AS (" + DEDUPE_BY_KEY_SQL + "), "
    "p AS (SELECT f.cik, f.concept_id AS c, f.period_start AS s, f.period_end AS e, "
    "arg_max(value, (filed_date IS NOT NULL, coalesce(filed_date, DATE '0001-01-01'), f.accn)) AS v "
    "FROM f JOIN g ON f.accn = g.accn AND g.form IN ('10-Q', '10-K') "
    "WHERE unit_id = " + _h("'USD'") + " AND f.period_end - f.period_start BETWEEN 1 AND 380 "
    "AND concept_id IN (" + _h("'us-gaap:Revenues'") + ", " + _h("'us-gaap:NetIncomeLoss'") + ") GROUP BY ALL)"
)

TRAILING_YEAR_SQL = (
    _PERIODS + ", l AS (SELECT cik, c, e, min(s) AS s, arg_min(v, s) AS v FROM p GROUP BY ALL), "
    "t AS (SELECT cik, c, e, CASE WHEN e - s >= 350 THEN v ELSE v + (SELECT y.v - (SELECT arg_max(q.v, q.e) "
    "FROM p q WHERE q.cik = l.cik AND q.c = l.c AND q.s = y.s AND l.e - q.e BETWEEN 360 AND 372) FROM l y "
    "WHERE y.cik = l.cik AND y.c = l.c AND y.e = l.s - 1 AND y.e - y.s >= 350) END AS ttm FROM l) "
    "SELECT cik, e AS period_end, max(ttm) FILTER (WHERE c = " + _h("'us-gaap:Revenues'") + ") AS revenue_ttm, "
    "max(ttm) FILTER (WHERE c = " + _h("'us-gaap:NetIncomeLoss'") + ") AS net_income_ttm FROM t GROUP BY ALL"
)


def _orphans(child: str, column: str, parent: str, key: str) -> str:
    lost = f"{column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{child}.{column}' AS child, '{parent}' AS parent, count({column}) AS checked, "
            f"count({column}) FILTER (WHERE {lost}) AS orphans, "
            f"count(DISTINCT {column}) FILTER (WHERE {lost}) AS orphan_keys FROM {child}")


ORPHAN_AUDIT_SQL = (
    "WITH fact_numeric AS MATERIALIZED (" + BUILD_NUMERIC_FACTS_SQL + "), fact_text AS (" + BUILD_TEXT_FACTS_SQL + "), "
    "dim_filing AS MATERIALIZED (" + DEDUPE_BY_KEY_SQL + "), dim_concept AS (" + INSERT_IF_ABSENT_SQL + "), "
    "dim_unit AS (SELECT id AS unit_id FROM (" + SURROGATE_IDS_SQL + ") WHERE kind = 'unit'), "
    "dim_entity AS (" + BUILD_DIMENSIONS_SQL + "), universe AS (" + SYMBOL_UNIVERSE_SQL + "), "
    "profiles AS (" + _VALID_PROFILES + ") "
    + " UNION ALL ".join([
        _orphans("fact_numeric", "accn", "dim_filing", "accn"),
        _orphans("fact_numeric", "concept_id", "dim_concept", "concept_id"),
        _orphans("fact_numeric", "unit_id", "dim_unit", "unit_id"),
        _orphans("fact_text", "accn", "dim_filing", "accn"),
        _orphans("fact_text", "concept_id", "dim_concept", "concept_id"),
        _orphans("dim_filing", "cik", "dim_entity", "cik"),
        _orphans("dim_entity", "ticker", "universe", "symbol"),
        _orphans("daily_prices", "ticker", "universe", "symbol"),
        _orphans("daily_prices", "ticker", "profiles", "ticker")])
)

STANDALONE_QUARTERS_SQL = (
    _PERIODS + ", q AS (SELECT cik, c, e, min(s) AS s, arg_min(v, s) AS v, "
    "arg_min(v, s) FILTER (e - s BETWEEN 80 AND 100) AS own FROM p GROUP BY ALL), "
    "r AS (SELECT cik, e, c = " + _h("'us-gaap:Revenues'") + " AS revenue, own IS NULL AS derived, coalesce(own, v - "
    "(SELECT arg_max(p.v, p.e) FROM p WHERE p.cik = q.cik AND p.c = q.c AND p.s = q.s AND q.e - p.e BETWEEN 80 AND 100)) AS v FROM q) "
    "SELECT cik, e AS period_end, max(v) FILTER (revenue) AS revenue, max(v) FILTER (NOT revenue) AS net_income, "
    "bool_or(derived) FILTER (revenue AND v IS NOT NULL) AS revenue_derived, "
    "bool_or(derived) FILTER (NOT revenue AND v IS NOT NULL) AS net_income_derived FROM r GROUP BY ALL"
)

RESTATED_FIGURES_SQL = (
    "WITH f AS (SELECT f.cik, concept_id, unit_id, period_start, f.period_end, accn, filed_date, value AS new_value, "
    "lag(value) OVER w AS old_value, lag(accn) OVER w AS previous_accn FROM (" + BUILD_NUMERIC_FACTS_SQL + ") f "
    "JOIN (SELECT accn, filed_date FROM (" + DEDUPE_BY_KEY_SQL + ")) USING (accn) "
    "WINDOW w AS (PARTITION BY f.cik, concept_id, unit_id, period_start, f.period_end ORDER BY filed_date NULLS FIRST, accn)) "
    "SELECT cik, c.ns || ':' || c.name AS concept, u.key AS unit, period_start, period_end, accn, filed_date, previous_accn, "
    "old_value, new_value, (new_value - old_value) / nullif(abs(old_value), 0) AS change "
    "FROM f JOIN (" + INSERT_IF_ABSENT_SQL + ") c USING (concept_id) "
    "JOIN (SELECT id, key FROM (" + SURROGATE_IDS_SQL + ") WHERE kind = 'unit') u ON u.id = unit_id WHERE new_value <> old_value"
)

_FORM = "trim(regexp_replace(lower({c}), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))"
_PIECES = ("CASE WHEN form <> '' THEN list_distinct(list_transform(range(1, greatest(length(form) - 2, 1) + 1), "
           "lambda i: substr(form, i, 3))) ELSE [] END AS pieces")

MATCH_COMPANY_NAMES_SQL = (
    "WITH s AS (SELECT symbol, name, " + _FORM.format(c="name") + " AS form, " + _PIECES + " FROM (" + RESOLVE_CIK_SQL + ") "
    "JOIN (" + WRITE_PROFILES_SQL + ") ON symbol = ticker WHERE cik IS NULL), "
    "e AS (SELECT cik, entity_name, " + _FORM.format(c="entity_name") + " AS form, " + _PIECES + " FROM (" + BUILD_DIMENSIONS_SQL + ") "
    "WHERE entity_name IS NOT NULL), "
    "p AS (SELECT symbol, cik, entity_name, len(list_intersect(s.pieces, e.pieces)) AS n, "
    "n / (len(s.pieces) + len(e.pieces) - n) AS similarity FROM s, e WHERE n > 0), "
    "b AS (SELECT symbol, arg_max(struct_pack(cik, entity_name, similarity), (similarity, -cik)) AS b FROM p "
    "WHERE similarity >= 0.6 GROUP BY symbol) "
    "SELECT s.symbol, name, b.cik, b.entity_name, b.similarity FROM s LEFT JOIN b ON s.symbol = b.symbol"
)
