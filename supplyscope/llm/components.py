"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import materialize


def connect(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: columns node and root.

    ``links`` has the columns a and b of any ordered type. Each round hangs
    all neighbours of a node under its smallest neighbour, first the larger
    and then the smaller ones, until every component is a star. Minima combine
    before the shuffle, so a node with very many links is no bottleneck. Roots
    themselves are not listed. Rounds are written to the shared folder.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            return edges
        state = tuple(row)
        ends = edges.select("node", "root").union(edges.select(F.col("root"), F.col("node"))).toDF("at", "to")
        least = ends.groupBy("at").agg(F.least(F.min("to"), F.first("at")).alias("low"))
        larger = ends.where(F.col("to") > F.col("at")).join(least, "at").select(F.col("to").alias("at"), F.col("low").alias("to")).distinct()
        least = larger.groupBy("at").agg(F.min("to").alias("low"))
        moved = larger.join(least, "at").where("to <> low").select("to", "low")
        edges = materialize(moved.union(least.select("at", "low")).toDF("node", "root").distinct(), "links")
