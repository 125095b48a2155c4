"""Company profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Each valid profile fetch whose name, market cap or industry differs from the
    ticker's previous valid fetch (by ``fetched_at``, then ``response_id``).

    ``profiles`` are typed valid profiles. NULLs compare as values, so an
    industry appearing or disappearing counts as a change. The window holds
    one ticker's fetches.
    """
    w = Window.partitionBy("ticker").orderBy("fetched_at", "response_id")
    prev = {c: F.lag(c).over(w) for c in ["fetched_at", "name", "market_cap", "industry"]}
    out = profiles.select("ticker", "response_id", "fetched_at", "name", "market_cap", "industry",
                          *[v.alias(f"prev_{k}") for k, v in prev.items()])
    changed = (~F.col("name").eqNullSafe(F.col("prev_name"))
               | ~F.col("market_cap").eqNullSafe(F.col("prev_market_cap"))
               | ~F.col("industry").eqNullSafe(F.col("prev_industry")))
    return (out.where(F.col("prev_fetched_at").isNotNull() & changed)
            .select("ticker", "prev_fetched_at", "fetched_at", "prev_name", "name",
                    "prev_market_cap", "market_cap",
                    (F.try_divide(F.col("market_cap") - F.col("prev_market_cap"),
                                  F.col("prev_market_cap")) * 100).alias("market_cap_change_pct"),
                    "prev_industry", "industry"))
