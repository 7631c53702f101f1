"""The Merkle manifest against a version that builds the tree in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from crease.llm.merkle import FANOUT, fold, merkle_manifest, record_digest, siblings_digest

SCHEMA = "id long, lang string, text string, path string, tree string, place long"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and each one's siblings to the left and right, from below."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for r, run in enumerate(runs):
            for s in range(len(run)):
                for i in below[r * FANOUT + s]:
                    paths[i].append(("".join(run[:s]), "".join(run[s + 1 :])))
        below = [sum(below[i : i + FANOUT], []) for i in range(0, len(below), FANOUT)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r[:3]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [build([leaf(r[:3]) for r in groups[g]]) for g in names]
    root, above = build([t[0] for t in trees])
    out = []
    for name, (subroot, paths), rest in zip(names, trees, above):
        out += [(r[0], leaf(r[:3]), subroot, root, digest(*(a + b for a, b in p + rest))) for r, p in zip(groups[name], paths)]
    return sorted(out)


def manifest(spark, rows: list[tuple]):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table = table.withColumn("digest", record_digest(F.col("id"), F.col("lang"), F.col("text")))
    return merkle_manifest(table, "digest", "lang", ["id"], keep=["id", "text", "path", "tree"])


def made_up_rows(groups: dict[str | None, int]) -> list[tuple]:
    order = random.Random(1)
    rows = [(order.randrange(10**6), g, order.choice([None, "", "É x", "word " * 20_000]), "p", "t", 7) for g, n in groups.items() for _ in range(n)]
    return rows + rows[:3]  # repeated rows


@pytest.mark.parametrize("groups", [{"en": 1}, {"en": 9}, {None: 65, "": 8, "en": 600, "é": 1, "zh": 64}, {f"l{i}": 2 for i in range(70)}])
def test_equals_a_tree_built_in_python(spark, groups):
    rows = made_up_rows(groups)
    found = manifest(spark, rows)
    got = found.select("kept.id", "digest", "subroot", "root", siblings_digest(F.col("path")))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    found = manifest(spark, made_up_rows({"en": 100, "fr": 3}))
    changed = record_digest(F.col("kept.id"), F.lit("en"), F.concat(F.coalesce("kept.text", F.lit("")), F.lit("!")))
    ends = found.select((fold(F.col("digest"), F.col("path")) == F.col("root")).alias("same"), (fold(F.coalesce(changed, F.lit("?")), F.col("path")) == F.col("root")).alias("other"))
    assert ends.distinct().collect() == [(True, False)]


def test_an_empty_table_has_no_rows(spark):
    assert manifest(spark, []).count() == 0
