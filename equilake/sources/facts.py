"""Company-facts documents: one JSON document per company fetch.

A document is ``{"cik", "entityName", "facts": {ns: {concept: {"label",
"description", "units": {unit: [fact, ...]}}}}}``. It is parsed on the
executors with a declared schema of nested maps, so namespaces, concepts and
units become map keys rather than one column per concept. Every fact field
is read as text; typed columns are derived after flattening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.schemas import FACTS_DOCUMENT_SCHEMA

FLAT_FACT_COLUMNS = ["doc_id", "cik", "ns", "concept", "unit", "pos", "accn", "period_start",
                     "period_end", "val", "filed_date", "fy", "fp", "form", "frame"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fetched_at, cik (bigint), entity_name, facts`` per document."""
    # A number read as text would be written anew (1.10 as 1.1), so numbers are quoted first.
    quoted = F.regexp_replace("document", r'(?<!\\)("val"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    j = F.from_json(quoted, FACTS_DOCUMENT_SCHEMA)
    return (docs.select("doc_id", "fetched_at", j.alias("j"))
            .select("doc_id", "fetched_at",
                    F.col("j.cik").try_cast("long").alias("cik"),
                    F.col("j.entityName").alias("entity_name"),
                    F.col("j.facts").alias("facts")))


def read_company_facts(docs: DataFrame) -> DataFrame:
    """Per document: company, number of (namespace, concept) pairs and fact objects."""
    parsed = parse_documents(docs)
    concepts = F.aggregate(F.map_values("facts"), F.lit(0), lambda acc, m: acc + F.size(m))
    facts = F.aggregate(
        F.map_values("facts"), F.lit(0).cast("long"),
        lambda acc, m: acc + F.aggregate(
            F.map_values(m), F.lit(0).cast("long"),
            lambda a2, c: a2 + F.aggregate(
                F.coalesce(F.map_values(c["units"]), F.array()), F.lit(0).cast("long"),
                lambda a3, arr: a3 + F.greatest(F.size(arr), F.lit(0)).cast("long"))))
    return parsed.select("doc_id", "cik", "entity_name",
                         F.coalesce(concepts, F.lit(0)).cast("int").alias("n_concepts"),
                         F.coalesce(facts, F.lit(0).cast("long")).alias("n_facts"))


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Each company's latest document (largest ``fetched_at``, ties larger ``doc_id``).

    Only ``(cik, fetched_at, doc_id)`` is aggregated; the winners' ids then
    filter the documents with a semi join.
    """
    latest = (parsed.groupBy("cik").agg(F.max(F.struct("fetched_at", "doc_id")).alias("m"))
              .select(F.col("m.doc_id").alias("doc_id")))
    return parsed.join(latest, "doc_id", "left_semi")


def concept_entries(parsed: DataFrame) -> DataFrame:
    """One row per (document, namespace, concept) with label and description."""
    return (parsed.select("doc_id", "fetched_at", "cik",
                          F.explode_outer("facts").alias("ns", "concepts"))
            .select("doc_id", "fetched_at", "cik", "ns",
                    F.explode("concepts").alias("concept", "c"))
            .select("doc_id", "fetched_at", "cik", "ns", "concept",
                    F.col("c.label").alias("label"), F.col("c.description").alias("description")))


def flatten_facts(parsed: DataFrame) -> DataFrame:
    """One row per fact object with non-null ``accn``, ``end`` and ``val``.

    ``pos`` is the 0-based position in its unit's array. Dates become DATE
    and ``fy`` INTEGER; ``val`` keeps its text. The raw ``start`` and ``end``
    texts are kept too, as ``start_text`` and ``end_text``, since they form
    the fact key.
    """
    # explode_outer at the first level: a plain explode makes the optimizer add a
    # non-empty filter on ``facts`` below the parse, parsing each document again.
    # The empty rows it keeps are dropped by the next level.
    units = (parsed.select("doc_id", "cik", F.explode_outer("facts").alias("ns", "concepts"))
             .select("doc_id", "cik", "ns", F.explode("concepts").alias("concept", "c"))
             .select("doc_id", "cik", "ns", "concept",
                     F.explode("c.units").alias("unit", "arr")))
    facts = (units.select("doc_id", "cik", "ns", "concept", "unit",
                          F.posexplode("arr").alias("pos", "f"))
             .where(F.col("f.accn").isNotNull() & F.col("f.end").isNotNull()
                    & F.col("f.val").isNotNull()))
    cols = [
        "doc_id", "cik", "ns", "concept", "unit", F.col("pos").cast("int").alias("pos"),
        F.col("f.accn").alias("accn"),
        F.try_to_date("f.start", "yyyy-MM-dd").alias("period_start"),
        F.try_to_date("f.end", "yyyy-MM-dd").alias("period_end"),
        F.col("f.val").alias("val"),
        F.try_to_date("f.filed", "yyyy-MM-dd").alias("filed_date"),
        F.col("f.fy").try_cast("int").alias("fy"),
        F.col("f.fp").alias("fp"), F.col("f.form").alias("form"), F.col("f.frame").alias("frame"),
        F.col("f.start").alias("start_text"), F.col("f.end").alias("end_text"),
    ]
    return facts.select(*cols)
