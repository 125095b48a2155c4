"""Company names that are written differently, matched by the three-character pieces they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 3


def plain_form(name: Column | str) -> Column:
    """Lower-case letters and digits, with one space for each run of anything else between them."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def name_pieces(form: Column) -> Column:
    """Distinct substrings of three characters; a shorter form is its own only piece, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(form) - PIECE + 1, F.lit(1)))
    return F.when(form != "", F.array_distinct(F.transform(starts, lambda i: F.substring(form, i, F.lit(PIECE))))).otherwise(
        F.array().cast("array<string>"))


def rarest_pieces(forms: DataFrame, percent: int) -> DataFrame:
    """For every form those of its pieces of which it shares one with any form that is ``percent`` similar.

    Similar sets share most pieces, so of each set only the rarest few have to be
    looked up, and pieces that stand in most names, such as those of "inc", rarely are.
    """
    pieces = forms.select("form", F.explode("pieces").alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    by_form = Window.partitionBy("form")
    ranked = (pieces.join(counts, "piece").withColumn("size", F.count("*").over(by_form))
              .withColumn("place", F.row_number().over(by_form.orderBy("n", "piece"))))
    return ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).select("form", "piece")


def match_names(wanted: DataFrame, companies: DataFrame, percent: int = 60) -> DataFrame:
    """For every ``form`` of ``wanted`` the company (cik, entity_name) with the most similar name.

    Similarity is the number of shared pieces over that of all pieces of both
    names; it must reach ``percent``, and equal ones go to the smaller ``cik``. Forms
    without such a company are left out. Equal names are compared once.
    """
    first = (companies.withColumn("form", plain_form("entity_name")).groupBy("form")
             .agg(F.min(F.struct("cik", "entity_name")).alias("company")))
    left = wanted.select("form").distinct().withColumn("pieces", name_pieces(F.col("form")))
    right = first.withColumn("pieces", name_pieces(F.col("form")))
    keys = rarest_pieces(left.select("form", "pieces").union(right.select("form", "pieces")).distinct(), percent)
    pairs = (keys.join(left.select("form"), "form").join(keys.join(right.select("form"), "form").withColumnRenamed("form", "other"), "piece")
             .select("form", "other").distinct())
    other = right.select(F.col("form").alias("other"), "company", F.col("pieces").alias("other_pieces"))
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    similarity = shared / (F.size("pieces") + F.size("other_pieces") - shared)
    best = F.max(F.struct("similarity", (-F.col("company.cik")).alias("order"), "company")).alias("best")
    return (pairs.join(left, "form").join(other, "other").withColumn("similarity", similarity)
            .where(F.col("similarity") >= percent / 100).groupBy("form").agg(best)
            .select("form", "best.company.cik", "best.company.entity_name", "best.similarity"))
