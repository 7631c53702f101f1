"""Hard negatives for contrastive training, by a vertical scan of the vectors.

A hard negative of an anchor and a positive is a row with another label whose
similarity to the anchor comes close to the positive's. Finding them exactly
means comparing every anchor with every row, block by block. In a block, vectors
lie dimension by dimension. An anchor reads the dimensions in which its own
values are largest first; the least and greatest that the remaining ones can
still add bound every row's score, and rows that cannot matter any more are
dropped before their other dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import written

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores at least and at most this many percent of the positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95
# Components (8 bytes each) of the rows and of the anchors that meet in one task.
ROW_COMPONENTS, ANCHOR_COMPONENTS = 1 << 20, 1 << 23
# Dimensions read between two looks at the bounds.
STEP = 8

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _matrix(vectors: pa.ChunkedArray, dims: int, scale: int) -> np.ndarray:
    """One row per dimension with the scaled components, rounded down; short vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (lengths == dims).all():
        return np.ascontiguousarray(values.reshape(-1, dims).T)
    matrix = np.zeros((dims, len(lengths)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix[np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = values
    return matrix


class Block:
    """Rows of one block, sorted by label, with their components by dimension."""

    def __init__(self, table: pa.Table, dims: int, scale: int):
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)  # repeated rows count once
        labels = table["label"].to_numpy()[first]
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = _matrix(table["vector"].take(pa.array(first[order])), dims, scale)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def same_label(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, side="right"))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """The rows still needed after all dimensions, and their exact scores.

        ``keep`` gets the lower and upper bounds of the scores and says which rows are still needed.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least, anchor * self.greatest
        low, high = np.minimum(*ends)[order], np.maximum(*ends)[order]
        score = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            now = order[at : at + STEP]
            part = self.columns[now] if len(rows) == len(self.ids) else self.columns[now[:, None], rows]
            score = score + anchor[now] @ part
            needed = keep(score + low[at + STEP :].sum(), score + high[at + STEP :].sum())
            if not needed.all():
                rows, score = rows[needed], score[needed]
            if not len(rows):
                break
        return rows, score


def _top(scores: np.ndarray, count: int) -> float:
    """The ``count``-th greatest score, or minus infinity if there are fewer."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else -np.inf


def nearest_rows(block: Block, label: int, anchor_id: int, anchor: np.ndarray, count: int) -> list[tuple[int, int]]:
    """``(id, score)`` of the best ``count`` other rows with the anchor's label."""
    rows = np.arange(*block.same_label(label))
    rows, scores = block.scan(anchor, rows[block.ids[rows] != anchor_id], lambda low, high: high >= _top(low, count))
    best = np.lexsort((block.ids[rows], -scores))[:count]
    return [(int(block.ids[rows[i]]), int(scores[i])) for i in best]


def rows_in_windows(block: Block, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, ``(id, score)`` of the best ``count`` rows in it with another label."""
    lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        possible = (high >= lowest) & (low <= highest)
        at = np.flatnonzero(possible)
        low, high = low[at], high[at]
        needed = np.zeros(len(at), dtype=bool)
        for bottom, top in set(windows):
            # Rows certain to lie in the window set a bar for the others.
            bar = max(bottom, _top(low[(low >= bottom) & (high <= top)], count))
            needed |= (high >= bar) & (low <= top)
        possible[at] = needed
        return possible

    start, end = block.same_label(label)
    rows, scores = block.scan(anchor, np.r_[0:start, end : len(block.ids)], keep)
    order = np.lexsort((block.ids[rows], -scores))
    ids, scores = block.ids[rows[order]], scores[order]
    inside = [np.flatnonzero((scores >= bottom) & (scores <= top))[:count] for bottom, top in windows]
    return [[(int(ids[i]), int(scores[i])) for i in found] for found in inside]


def _meet(rows: DataFrame, anchors: DataFrame, dims: int, blocks: tuple[int, int], function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to every block of rows with every block of anchors."""

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    left = dealt(rows, "x", blocks[0], "y", blocks[1]).groupBy("x", "y")
    right = dealt(anchors, "y", blocks[1], "x", blocks[0]).groupBy("x", "y")
    return left.cogroup(right).applyInArrow(function, schema)


def _ranked(found: DataFrame, by: list[str], candidate: str, score: str, count: int) -> DataFrame:
    """The best ``count`` of each group with their ``rank``; blocks have left a few each."""
    best = Window.partitionBy(*by).orderBy(F.desc(score), candidate)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    row_components: int = ROW_COMPONENTS,
    anchor_components: int = ANCHOR_COMPONENTS,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows where ``is_anchor`` is true. Components are multiplied
    by ``scale`` and rounded down; a score is the inner product of two such
    vectors, exact up to 2**53, and ties go to the smaller id. An anchor's positives are its best ``positives``
    other rows with the same label. For each, the best ``negatives`` rows with
    another label whose score lies between the two percentages of the positive's are
    returned; a positive with a negative score has none, nor has one whose window is empty.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part. Repeated rows count once. Missing components at the end
    of a shorter vector count as 0. Every row is compared with every anchor, so
    the work grows with the product of both.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    anchors = rows.filter(is_anchor).select(*columns).dropDuplicates(["id"])
    rows = rows.select(*columns)
    n_rows, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    dims = max(dims, 1)
    blocks = max(1, -(-n_rows * dims // row_components)), max(1, -(-anchors.count() * dims // anchor_components))

    def find_positives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            block, anchor = Block(left, dims, scale), _matrix(right["vector"], dims, scale).T
            for i, (own, kind) in enumerate(zip(right["id"].to_pylist(), right["label"].to_pylist())):
                out += [(own, *found) for found in nearest_rows(block, kind, own, anchor[i], positives)]
        ids, found, scores = zip(*out) if out else ([], [], [])
        return pa.table({"anchor_id": pa.array(ids, pa.int64()), "positive_id": pa.array(found, pa.int64()), "positive_score": pa.array(scores, pa.int64())})

    found = _meet(rows, anchors, dims, blocks, find_positives, "anchor_id long, positive_id long, positive_score long")
    found = written(_ranked(found, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")
    # The least and greatest whole scores within the two percentages.
    bottom, top = F.expr(f"(positive_score * {low_percent} + 99) div 100"), F.expr(f"positive_score * {high_percent} div 100")
    windows = found.filter((F.col("positive_score") >= 0) & (bottom <= top)).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score", bottom.alias("bottom"), top.alias("top"))).alias("windows")
    )

    def find_negatives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            block, anchor = Block(left, dims, scale), _matrix(right["vector"], dims, scale).T
            for i, (own, kind, wanted) in enumerate(zip(*(right[c].to_pylist() for c in ("id", "label", "windows")))):
                inside = rows_in_windows(block, kind, anchor[i], [(w["bottom"], w["top"]) for w in wanted], negatives)
                for w, rows_found in zip(wanted, inside):
                    out += [(own, w["positive_id"], other, w["positive_score"], score) for other, score in rows_found]
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*out) if out else [[]] * 5)})

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _meet(rows, anchors.join(windows, "id"), dims, blocks, find_negatives, schema)
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
