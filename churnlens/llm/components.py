"""Connected components with joins and grouped minima, for graphs of any size and any hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of an edge.

    ``edges`` has two columns of one type that can be ordered. Edges with a
    null end or from a node to itself connect nothing. Every round moves links
    towards smaller nodes until each node points at the smallest one. Minima
    are taken before the shuffle, so a node with very many links stays cheap.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    while True:
        onward = _lowest(links).withColumnsRenamed({"high": "low", "lowest": "next"})
        found = links.join(onward, "low", "left")
        total = found.agg(F.count("low"), F.count_distinct("high"), F.count("next")).first()
        if total[0] == total[1] and not total[2]:
            break
        large = found.select("high", F.coalesce("next", "low").alias("low")).distinct()
        small = large.join(_lowest(large), "high")
        pairs = F.array(F.struct("high", F.col("lowest").alias("low")), F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))
        links = small.select(F.inline(pairs)).where("high != low").distinct().checkpoint()
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
