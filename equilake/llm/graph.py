"""Connected components of a link table, by repeated joins and minima."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.sinks.tables import stage


def components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every linked node.

    ``links`` has node columns ``a`` and ``b``; the result has ``node`` and
    ``component``, the smallest node that can be reached. Each round hangs the
    larger neighbours of every node on its smallest neighbour, then the smaller
    ones, so a chain of n nodes needs about log n rounds. A round only takes
    minima by node and joins, so a node with very many links isn't gathered in
    one place. Rounds are written to ``folder``, which must be shared.
    """
    ordered = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = stage(links.where("a <> b").select(*ordered).distinct(), folder)
    state = None
    for _ in itertools.count():
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        spread = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = spread.groupBy("high").agg(F.min("low").alias("least"))
        narrowed = spread.join(least, "high")
        hung = narrowed.where("low <> least").select(F.col("low").alias("high"), "least")
        edges = stage(hung.union(least).toDF("high", "low").distinct(), folder)
        previous, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == previous:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
