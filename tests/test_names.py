"""Names matched by shared pieces, against a comparison of all pairs. The names are made up for this test."""

import re

from equilake.operators.names import match_names, plain_form


def pieces(name):
    form = re.sub(r"[\W_]+", " ", name.lower()).strip()
    return {form[i:i + 3] for i in range(max(len(form) - 2, 1))} if form else set()


def test_best_company_of_all_pairs(spark):
    names = ["Acme Robotics, Inc.", "ACME ROBOTICS INC", "Acme Robots Inc", "Ünïted  Früit Co", "AB", "A", "!!", "", "Northern Light",
             "Light Northern", "North Light Holdings", "Zeta Inc", "Beta Inc", "Eta Inc", "日本電気", "日本電気 株式会社", "Acme & Robotics Inc."]
    companies = [(i, n) for i, n in enumerate([*names[3:], *names, "Zeta Incorporated", "Theta Inc"], 10)]
    table = spark.createDataFrame(companies, "cik long, entity_name string")
    wanted = spark.createDataFrame([(n,) for n in [*names, *names]], "name string").withColumn("form", plain_form("name"))
    for percent in (60, 35, 100):
        found = {r.form: (r.cik, r.entity_name, r.similarity) for r in match_names(wanted, table, percent).collect()}
        want = {}
        for name in names:
            own, form = pieces(name), re.sub(r"[\W_]+", " ", name.lower()).strip()
            scores = [(-len(own & pieces(n)) / len(own | pieces(n)), cik, n) for cik, n in companies if own | pieces(n)]
            score, cik, company = min(scores)
            if own and -score >= percent / 100:
                want[form] = (cik, company, -score)
        assert found == want
