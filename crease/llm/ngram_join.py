"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes. Cutting the order
into fragments cuts every document's n-gram set into small pieces that are
compared on their own:

* Candidates. Sets that overlap enough differ in few n-grams. With more
  fragments than possible differences, at least one fragment of such a pair is
  the same on both sides, so equal fragments find every pair. A passage
  shared by many documents does not make them candidates, since its n-grams lie
  scattered over the order between others.
* Counts. A pair's overlap is counted fragment by fragment and summed.

Equal sets are one node throughout, and groups of near copies never expand into
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.set_groups import in_portions, key_holders, similar_groups, sketches, words_for
from crease.llm.storage import MAX_BROADCAST_ROWS, ROW, broadcast_within, row_place, stored, temporary_tables, unused_name, written
from crease.llm.text_hash import mix, windows, word_hashes

NGRAM = 4
MIN_PERCENT = 85
# Sizes within one class share a fragment count; classes grow by this factor.
CLASS_GROWTH = 1.5
# Fragments in which overlaps are counted.
COUNT_FRAGMENTS = 4


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams."""
    return np.unique(windows(word_hashes(text or ""), n))


def node_of(grams: np.ndarray) -> int | None:
    """One signed 64-bit identity for equal sets; None for the empty set."""
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None


def _class_start(k: int) -> int:
    return int(np.ceil(CLASS_GROWTH**k))


def fragment_keys(grams: np.ndarray, min_percent: int) -> np.ndarray:
    """Keys of which two different sets share at least one if their Jaccard index reaches ``min_percent``.

    A set of size b and a smaller one differ in at most
    (100 - p) / (100 + p) * 2b n-grams at Jaccard index p %. All sets of one
    class are cut alike; one that may be the smaller partner of a set in the
    next class is also cut that way.
    """
    n = len(grams)
    k = int(np.log(n) / np.log(CLASS_GROWTH))
    while _class_start(k + 1) <= n:
        k += 1
    while _class_start(k) > n:
        k -= 1
    classes = [k]
    while 100 * n >= min_percent * _class_start(classes[-1] + 1):
        classes.append(classes[-1] + 1)
    keys = []
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    for k in classes:
        differences = 2 * (100 - min_percent) * (_class_start(k + 1) - 1) // (100 + min_percent)
        if differences < 1:
            continue  # only equal sets, which are one node already
        # Some spare fragments, as a few come out empty.
        count = differences + differences // 10 + 4
        fragment = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        cuts = np.searchsorted(fragment, np.arange(count + 1, dtype=np.uint64))
        digests = sums[cuts[1:]] - sums[cuts[:-1]]
        filled = cuts[1:] > cuts[:-1]
        places = np.arange(k << 40, (k << 40) + count, dtype=np.uint64)
        salted = mix(digests + mix(places))
        # Shared empty fragments say nothing, unless a set has too few others to rely on.
        keys.append(salted[filled] if filled.sum() > differences else salted)
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def _documents(docs: DataFrame, n: int, min_percent: int) -> DataFrame:
    """``row``, ``doc_id`` and n-gram set of every document row: ``node``, ``size``, ``sketch`` and fragment ``keys``.

    Each task gives equal sets their keys once; the others have null there.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            found = []
            for text in batch.column(2):
                grams = ngram_set(text.as_py(), n)  # one at a time in memory
                node = node_of(grams)
                if node in seen:
                    found.append((node, len(grams), None, None))
                else:
                    seen.add(node)
                    sketch = sketches(np.zeros(len(grams), dtype=np.int64), grams, 1, words_for(len(grams)))[0]
                    found.append((node, len(grams), sketch, fragment_keys(grams, min_percent).view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)]
            given = np.array([x[3] is not None for x in found], dtype=bool)
            keys = [np.empty(0, dtype=np.int64) if x[3] is None else x[3] for x in found]
            columns.append(in_portions(np.concatenate([np.empty(0, dtype=np.int64), *keys]), np.array([len(x) for x in keys], dtype=np.int64), given))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["row", "doc_id", "node", "size", "sketch", "keys"])

    rows = docs.select(row_place(), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, f"{ROW}, doc_id long, node long, size long, sketch array<long>, keys array<array<long>>")


def _fragments(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``node``, ``fragment``, its ``grams`` and the set's ``size`` for the document rows in ``wanted`` (``row``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                grams = ngram_set(text.as_py(), n)
                # The fragment is the top of an n-gram's hash.
                cuts = np.searchsorted(grams, np.arange(1, COUNT_FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // COUNT_FRAGMENTS))
                parts = [p.view(np.int64) for p in np.split(grams, cuts)]
                columns = [pa.array([node_of(grams)] * COUNT_FRAGMENTS, pa.int64()), pa.array(range(COUNT_FRAGMENTS), pa.int32()), pa.array(parts, pa.list_(pa.int64())), pa.array([len(grams)] * COUNT_FRAGMENTS, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "fragment", "grams", "size"])

    texts = docs.select(row_place(), "text").join(wanted, "row", "left_semi").select("text")
    return texts.mapInArrow(scan, "node long, fragment int, grams array<long>, size int")


def jaccard_groups(docs: DataFrame, n: int = NGRAM, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document row: ``row``, ``doc_id``, ``n_ngrams``, ``component`` and ``component_id``.

    Two documents are linked when the Jaccard index of their sets of distinct
    word ``n``-grams is at least ``min_percent`` percent; a text of fewer words
    is one shorter n-gram. ``component_id`` is the smallest doc_id that links
    reach; ``component`` identifies the group even where doc_ids repeat. Null and
    wordless texts have an empty set, stand alone and have no ``component``. Repeated
    rows share a component; other columns are ignored. ``row`` is the row's
    place in the files of ``docs``; a table that does not come straight from files is stored first.
    """
    docs = stored(docs)
    with temporary_tables(docs.sparkSession):
        with temporary_tables(docs.sparkSession):
            sets = written(_documents(docs, n, min_percent), "document_sets")
            rows = written(sets.select("row", "doc_id", "node", F.col("size").alias("n_ngrams")), "document_nodes", result=True)
            members, known = key_holders(sets)
        nodes = written(rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row")), "nodes")

        def load(wanted: DataFrame) -> DataFrame:
            places = written(nodes.join(wanted, "node").select("row"), "wanted_documents")
            return _fragments(docs, broadcast_within(places, MAX_BROADCAST_ROWS), n)

        groups = similar_groups(members, known, load, min_percent, sketch_words=None)
        labelled = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        placed = labelled.join(smallest, "component").select("node", "component", "component_id")
        found = rows.join(placed, "node", "left").select(
            "row", "doc_id", "n_ngrams", "component", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        return written(found, "document_groups", result=True)


def keep_one_of_each_group(docs: DataFrame, n: int = NGRAM, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with only the row of the smallest doc_id of each group that ``jaccard_groups`` finds.

    Null and wordless texts stay. All columns are kept as they are.
    """
    docs = stored(docs)
    with temporary_tables(docs.sparkSession):
        groups = jaccard_groups(docs, n, min_percent).filter("component is not null")
        groups = written(groups.select("row", "doc_id", "component"), "groups")
        first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
        place = unused_name(docs, "row")
        copies = written(groups.join(first, ["component", "row"], "left_anti").select(F.col("row").alias(place)), "copies", result=True)
    return docs.withColumn(place, row_place()).join(copies, place, "left_anti").select(*docs.columns)
