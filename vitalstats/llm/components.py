"""Connected components of a graph given as a table of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) of every id with a link.

    ``links`` has bigint columns ``a`` and ``b``; repeated links, loops and either direction are
    fine, nulls are not links. Alternates the "large star" and "small star" steps of Kiveris et
    al. (2014), which halve paths each time, until all that is left are stars around the smallest
    ids. The table of each round goes to the checkpoint folder, so a lost executor costs no earlier
    round. The least neighbour of an id is found by partial aggregation and joined back, so an id
    with very many links is not gathered in one task.
    """
    ends = lambda d: d.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = ends(links).distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = ends(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = ends(small.union(least.select("a", "m").toDF("a", "b"))).distinct().checkpoint()
        ids = links.select("a", F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
        if not ids.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").count():
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b").distinct().select("b", "b"))
