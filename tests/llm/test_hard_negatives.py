"""Hard-negative mining against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from crease.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, vector string, x int, windows int"


def made_up_vectors(rows: int, dims: int) -> list[tuple]:
    chosen = random.Random(2)
    centres = [[chosen.gauss(0, 0.5) for _ in range(dims)] for _ in range(4)]
    out = []
    for i in range(rows):
        centre = centres[chosen.randrange(3)]
        out.append((i, [c + chosen.gauss(0, 0.3) for c in centre], chosen.randrange(3)))
    out += [(rows + i, out[0][1], i % 2) for i in range(40)]  # ties
    out += [(900, None, 1), (901, [None] * dims, 1), (902, [math.nan] * dims, 1), (903, [math.inf] * dims, 1), (904, out[1][1], None), (905, out[1][1][:3], 1), out[0]]
    return [(*r, 7, "v", 0, 0) for r in out]


def brute_force(rows: list) -> list[tuple]:
    vectors = {
        r.vec_id: (r.label, [math.floor(256 * x) for x in r.embedding])
        for r in rows
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    out = []
    for anchor, (label, own) in vectors.items():
        if anchor % 10:
            continue
        best = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in vectors.items() if i != anchor)
        for positive, i, _ in [b for b in best if b[2] == label][:5]:
            inside = [b for b in best if b[2] != label and 50 * -positive <= 100 * -b[0] <= 95 * -positive][:3]
            out += [(anchor, i, n, b[1], -positive, -b[0]) for n, b in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("components", [{}, {"row_components": 900, "anchor_components": 150}])
def test_equals_a_comparison_of_all_pairs(spark, components):
    table = spark.createDataFrame(made_up_vectors(300, 13), SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **components)
    assert sorted(map(tuple, found.collect())) == brute_force(table.collect())


def test_no_rows_or_no_anchors_give_nothing(spark):
    table = spark.createDataFrame(made_up_vectors(5, 3), SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
