"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _star(links: DataFrame, whole: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them and the node.

    ``whole`` moves the larger neighbours (every node sees all its links),
    else the smaller ones (every node sees the links to smaller nodes).
    """
    seen = links.select("a", "b")
    if whole:
        seen = seen.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = seen.join(least, "a")
    if whole:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``; returns ``node`` and
    ``component`` for every node with a link to another. Alternates two
    steps that hang nodes on smaller ones until only stars are left, which
    takes about log n turns. A node with very many links costs a partial
    minimum and a join that can be split; no task holds its links.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = stored(_star(_star(links, True), False), "links")
