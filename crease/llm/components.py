"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import temporary_tables, written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns ``a``, ``b``).

    Each round, every node points to its smallest neighbour, pointers are
    followed to their ends, and the links are redrawn between those ends. Links
    within a component vanish, and the work shrinks by at least half a round.
    Nodes without links, and links from a node to itself, are left out.
    """
    with temporary_tables(links.sparkSession):
        links = written(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
        while not links.isEmpty():
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            parents = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")).withColumnRenamed("a", "node"), "parents")
            while True:
                above = parents.select(F.col("node").alias("up"), F.col("up").alias("top"))
                jumped = written(parents.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "parents")
                parents = jumped.select("node", "up")
                if jumped.filter("moved").isEmpty():
                    break
            end_a = parents.select(F.col("node").alias("a"), F.col("up").alias("a_top"))
            end_b = parents.select(F.col("node").alias("b"), F.col("up").alias("b_top"))
            links = links.join(end_a, "a").join(end_b, "b").filter("a_top <> b_top")
            links = written(links.select(F.least("a_top", "b_top").alias("a"), F.greatest("a_top", "b_top").alias("b")).distinct(), "links")
            tops = parents.select(F.col("node").alias("component"), F.col("up").alias("top"))
            labels = labels.join(tops, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
            labels = written(labels, "labels")
        return written(labels, "components", result=True)
