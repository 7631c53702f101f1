"""A Merkle tree over a table: one digest for the whole, and a short proof for every row.

Rows of one group (a language, say) are the leaves of a subtree, in the order
of a key, and the groups' subroots are the leaves of the tree above. Each node
has up to ``FANOUT`` children: conditional aggregates spread them over one
column per slot, hashing the columns together gives the parent, and leaving out
a child's own column gives its siblings. Whoever holds a row and its siblings
can recompute the root, and so prove that the row belongs to the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import written

FANOUT = 8
NO_STEPS = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings on its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (0, 1, ... within ``tree``, by ``order``) and ``width`` (the tree's number of nodes).

    Rows are sorted over all tasks. A row's place is its distance from the
    tree's first row in its task, plus the rows of the tree in the tasks before,
    so that a tree of any size is numbered without passing through one task.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sorted_nodes")
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return ranged.join(written(parts, "parts"), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """A row per run of ``FANOUT`` nodes: ``slot_0`` and so on hold its ``node`` structs, ``digest`` their hash."""
    slots = [F.max(F.when(F.col("place") % FANOUT == s, F.col("node"))).alias(f"slot_{s}") for s in range(FANOUT)]
    width = F.ceil(F.col("width") / FANOUT).alias("width")
    parents = nodes.filter("width > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), width).agg(*slots)
    return parents.withColumn("digest", F.sha2(F.concat(*_digests()), 256))


def _digests() -> list[Column]:
    return [F.coalesce(F.col(f"slot_{s}.digest"), F.lit("")) for s in range(FANOUT)]


def _children(parents: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``node`` and ``path`` of all children of ``parents``, which have their own ``path``."""
    digests = _digests()

    def child(slot: int) -> Column:
        left, right = (F.concat(F.lit(""), *d) for d in (digests[:slot], digests[slot + 1 :]))
        step = F.struct(left.alias("left"), right.alias("right"))
        place = F.col("place") * FANOUT + slot
        return F.struct(place.alias("place"), F.col(f"slot_{slot}").alias("node"), step.alias("step"))

    children = parents.select("tree", "path", F.explode(F.array(*[child(s) for s in range(FANOUT)])).alias("c")).filter("c.node is not null")
    return children.select("tree", "c.place", "c.node", F.concat(F.array("c.step"), "path").alias("path"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes`` (``tree``, ``place``, ``width``, ``node``), until each tree has one node."""
    levels = []
    width = nodes.agg(F.max("width")).first()[0] or 0
    while width > 1:
        levels.append(written(_parents(nodes), f"level_{len(levels) + 1}"))
        nodes = levels[-1].select("tree", "place", "width", F.struct("digest").alias("node"))
        width = -(-width // FANOUT)
    return levels


def _tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the single node that each tree ends in."""
    tops = nodes.filter("width = 1").select("tree", "node.digest")
    for level in levels:
        tops = tops.unionByName(level.filter("width = 1").select("tree", "digest"))
    return tops


def _descend(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``node`` and ``path`` of all ``nodes``; ``above`` has the ``path`` of each tree's top."""
    paths = None
    for level in reversed(levels):
        known = level.filter("width = 1").join(above, "tree")
        if paths is not None:
            inner = level.filter("width > 1").join(paths.select("tree", "place", "path"), ["tree", "place"])
            known = known.unionByName(inner)
        paths = _children(known)
    alone = nodes.filter("width = 1").join(above, "tree").select("tree", "place", "node", "path")
    return alone if paths is None else paths.unionByName(alone)


def merkle_manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``digest``, ``subroot``, ``root``, ``path`` and ``kept`` (the columns in ``keep``) of every row.

    ``digest`` names the column with the rows' own digests (see
    ``record_digest``), ``group`` the one whose values have a subtree each, and
    ``order`` the columns that order the leaves in it. Subtrees are ordered by the
    group's text, byte by byte and null first. While a tree has several nodes,
    every ``FANOUT`` consecutive ones become one, the last run being shorter.
    ``path`` holds the siblings to the ``left`` and ``right`` on each level up
    to the root, the input of ``fold``. Rows with the same ``order`` are placed by
    their digests, and equal rows get a leaf each. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")  # "-" sorts first
    sort_key = F.struct(*[F.col(c) for c in order], F.col(digest)).alias("sort_key")
    node = F.struct(F.col(digest).alias("digest"), F.struct(*keep).alias("kept")).alias("node")
    leaves = written(rows.select(tree, sort_key, node), "leaves")
    leaves = _placed(leaves, ["sort_key"]).drop("sort_key")
    levels = _grow(leaves)

    subroots = written(_tops(leaves, levels), "subroots")
    upper = subroots.select(F.lit("").alias("tree"), F.struct("digest", F.col("tree").alias("group")).alias("node"), F.col("tree").alias("sort_key"))
    upper = _placed(upper, ["sort_key"]).drop("sort_key")
    upper_levels = _grow(upper)
    root = _tops(upper, upper_levels).select("tree", F.col("digest").alias("root"), F.array().cast(NO_STEPS).alias("path"))
    tops = _descend(upper, upper_levels, root.drop("root")).join(root.select("tree", "root"), "tree")
    tops = written(tops.select(F.col("node.group").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path"), "tops")

    placed = _descend(leaves, levels, tops.select("tree", "path")).join(tops.drop("path"), "tree")
    return placed.select("node.digest", "subroot", "root", "path", "node.kept")
