"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns them with the
same columns; the last adds how often the mix takes each document. Columns of the
user's own are kept. Documents with a null or empty text, or without a letter, go in the
first stage, as their language can't be told; later stages keep such texts. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.decontamination import contamination
from equilake.llm.language import identify, learnt_languages
from equilake.llm.mixing import mix
from equilake.llm.ngram_join import ngram_join
from equilake.llm.passages import cut, spare_name
from equilake.llm.suffix_dedup import repeated_passages
from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised, such as those without a letter."""
    name = spare_name(docs, "language")
    found = identify(docs, learnt_languages(docs), result=name)
    return found.where(F.col(name).accepted).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its 5-word runs."""
    groups = ngram_join(docs, run_dir(spark, "near-copies"), size=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; it keeps them."""
    shortened = cut(docs, repeated_passages(docs, run_dir(spark, "passages")))
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    name = spare_name(docs, "found")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"), result=name)
    return found.where(F.col(name).n_hit == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: adds ``copies``, in place of a column of that name, and drops what the mix doesn't take."""
    taken = mix(docs, run_dir(spark, "source-mix"), weights=[3, 1, 2])
    return docs.drop("copies").join(taken.where("copies > 0").select("doc_id", "copies"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), folder)
    return docs
