"""Connected components of links between ids, by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.tables import stored


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id that ``links`` (``a, b``) connects to a smaller one.

    Each round hangs the larger neighbours of every id, then the id and its smaller neighbours, under
    the least of them, until nothing changes; the rounds grow as the logarithm of the ids. Every
    round is kept in the shared folder, so a lost executor costs that round alone.
    """
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(ordered(links), "components/links")
    was, summary = None, _summary(now)
    while summary != was:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
        # Larger neighbours: each link goes from its greater end to the root of its smaller end.
        large = now.join(least.withColumnRenamed("a", "hub"), F.col("b") == F.col("hub")).select("a", F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least.withColumnRenamed("a", "hub"), F.col("a") == F.col("hub"))
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")))
        now = stored(ordered(small), "components/links")
        was, summary = summary, _summary(now)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
