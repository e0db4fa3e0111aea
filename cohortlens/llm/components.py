"""Connected components of a graph of links, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: one row (id, component) per id in ``links``.

    ``links`` has two id columns, a and b, without nulls. In each step every id points its larger
    neighbours, then its smaller ones, to the smallest neighbour, until all that is left are stars.
    That takes a few steps more than the logarithm of the longest path. Each step is written, so
    a lost executor repeats one step at most.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = saved(edges.join(lowest, F.col("b") == F.col("id")).select("a", F.col("low").alias("b")).where("a != b").distinct(), "larger")
        lowest = larger.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(lowest.select("id", "low")).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
