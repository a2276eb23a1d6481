"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import pinned


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two columns of ids), ``component`` being the smallest id
    that can be reached; links holding a null are ignored.

    Alternates two steps until nothing changes: every node tells its larger neighbours, then its smaller ones,
    about the smallest id it knows. Both are a minimum per node joined back to the links, so the neighbours of a
    node are never gathered, and the number of steps grows with the logarithm of the longest path.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, before = pinned(pairs), None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u")
        pairs = pinned(down.select(F.greatest("v", "m").alias("u"), F.col("m").alias("v")).where("u > v")
                       .union(low).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            break
        before = now
    tops = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
