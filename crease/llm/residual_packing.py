"""Packing whole documents into as few sequences as possible, by best fit in rounds.

Each task tokenises its share of the documents and packs it by best fit,
longest first. Sequences that are nearly full are done. The underfull ones
become items themselves: they are dealt into groups, packed by best fit again,
and what is still underfull moves on to the next round, until all that is left
meets in one group. Only the sizes of underfull sequences take part in the
rounds; tokens stay where they were written.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import written
from crease.llm.word_tokens import word_encoder

END_ID = 1
CAPACITY = 4096
# Free tokens that a finished sequence may have.
SLACK = 4
# Tokens that a task packs at one time (4 bytes each).
BUFFER_TOKENS = 8_000_000
# Underfull sequences that one group packs in a round.
GROUP_ITEMS = 50_000
# Rounds end when one saves a smaller share of the underfull sequences than this.
LEAST_SAVING = 0.002

PIECES = "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, open boolean"
ITEMS = "used int, members array<struct<bin:long,base:int>>"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin (from 0) and the offset in it of each item, and the number of bins.

    Items are taken in descending size, each into the fullest bin it fits.
    """
    place, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = bins = 0  # bit r of rooms: some bin has r free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, bins
            bins += 1
        place[i], offset[i] = chosen, capacity - room
        room -= size
        by_room[room].append(chosen)
        rooms |= 1 << room
    return place, offset, bins


def _merge_rounds(items: DataFrame, capacity: int, slack: int, group_items: int) -> DataFrame:
    """``bin``, ``sequence_id`` and ``base`` (its offset there) for every bin in ``items`` (``ITEMS``)."""

    def pack(table: pa.Table) -> pa.Table:
        used, members = table["used"].to_numpy(), table["members"].to_pylist()
        place, offset, bins = best_fit(used, capacity)
        merged: list[list[dict]] = [[] for _ in range(bins)]
        for i, (b, o) in enumerate(zip(place.tolist(), offset.tolist())):
            merged[b].extend({"bin": m["bin"], "base": m["base"] + o} for m in members[i])
        total = np.bincount(place, weights=used, minlength=bins).astype(np.int32)
        kind = pa.list_(pa.struct([("bin", pa.int64()), ("base", pa.int32())]))
        return pa.table({"used": pa.array(total), "members": pa.array(merged, kind)})

    done = None
    left = items.count()
    while left:
        groups = -(-left // group_items)
        # Members differ between items, so equal sizes spread over all groups.
        dealt = items.withColumn("share", F.pmod(F.xxhash64(F.col("members")[0]["bin"], F.lit(left)), F.lit(groups)))
        items = written(dealt.groupBy("share").applyInArrow(pack, ITEMS), "merged_sequences")
        full = F.col("used") >= capacity - slack
        merged = items.count()
        if groups == 1 or merged > left * (1 - LEAST_SAVING):
            full = F.lit(True)
        finished = items.filter(full)
        done = finished if done is None else done.unionByName(finished)
        items = items.filter(~full)
        left = items.count()
    done = items if done is None else done
    return done.select(F.col("members")[0]["bin"].alias("sequence_id"), F.explode("members").alias("m")).select("m.bin", "sequence_id", "m.base")


def pack_best_fit(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    slack: int = SLACK,
    buffer_tokens: int = BUFFER_TOKENS,
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """One row per placed piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    ``tokenizer`` is a tokenizer file that every executor can read, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. Each
    document's ids (little-endian unsigned 32-bit) end with ``END_ID``; a null
    or empty text is that id alone. A document of up to ``capacity`` tokens stays
    whole; a longer one is cut into pieces of ``capacity``, numbered from 0, and
    a last one with the rest. Pieces lie in their sequence without gaps.
    Repeated rows are packed each; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path).ids, END_ID.to_bytes(4, "little")
        next_bin = TaskContext.get().partitionId() << 33
        doc_ids, numbers, ids = [], [], []
        waiting = 0

        def take() -> Iterator[pa.RecordBatch]:
            nonlocal next_bin
            length = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            place, offset, bins = best_fit(length, capacity)
            used = np.bincount(place, weights=length, minlength=bins)
            number = np.array(numbers, dtype=np.int64)
            step = 2_000  # rows whose ids are copied at one time
            for i in range(0, len(ids), step):
                j = slice(i, i + step)
                columns = [
                    pa.array(doc_ids[j], pa.int64()), pa.array(number[j], pa.int32()), pa.array(number[j] * capacity), pa.array(length[j]),
                    pa.array(ids[j], pa.binary()), pa.array(place[j] + next_bin), pa.array(offset[j]), pa.array(used[place[j]] < capacity - slack),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "bin", "offset", "open"])
            next_bin += bins
            doc_ids.clear(), numbers.clear(), ids.clear()

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    doc_ids.append(doc), numbers.append(number), ids.append(tokens[at : at + 4 * capacity])
                waiting += len(tokens) // 4
                if waiting >= buffer_tokens:
                    yield from take()
                    waiting = 0
        if ids:
            yield from take()

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
    pieces = written(pieces, "pieces", partition_by=["open"])
    underfull = pieces.filter("open")
    bins = underfull.groupBy("bin").agg(F.sum("length").cast("int").alias("used"))
    items = bins.select("used", F.array(F.struct("bin", F.lit(0).alias("base"))).alias("members"))
    places = written(_merge_rounds(written(items, "underfull"), capacity, slack, group_items), "places")
    columns = ["doc_id", "piece", "start", "length", "ids"]
    full = pieces.filter("not open").select(*columns, F.col("bin").alias("sequence_id"), "offset")
    moved = underfull.join(places, "bin").select(*columns, "sequence_id", (F.col("offset") + F.col("base")).alias("offset"))
    return full.unionByName(moved)
