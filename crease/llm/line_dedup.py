"""Removal of repeated lines across documents, near copies included.

Equal lines are found by their hash, whatever their length. For near copies,
lines are sets of character sequences. MinHash signatures cut into bands find
lines that are probably similar, exact Jaccard indexes confirm them, and
distributed union-find groups them. The first line of each group stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.set_groups import SKETCH_WORDS, in_portions, key_holders, similar_groups, sketches
from crease.llm.storage import MAX_BROADCAST_ROWS, ROW, broadcast_within, row_place, stored, temporary_tables, unused_name, written
from crease.llm.text_hash import mix
from crease.operators.skew import salted_left_join, split_counts

# Short enough that a changed character inside a line of 39 or more keeps the index above 0.8.
SHINGLE_CHARS = 4
MIN_PERCENT = 80
# In shorter lines one other character can be another meaning, so only equal ones repeat each other.
MIN_NEAR_CHARS = 24
# Signatures are taken over longer sequences, which unrelated lines hardly share. Lines with an
# index of 0.8 have one of about 0.71 there, and 14 bands of 4 hashes find 98 % of such pairs.
SIGNED_CHARS = 6
BANDS, BAND_HASHES = 14, 4

# Where an empty place of a signature looks for a value, attempt by attempt.
_ELSEWHERE = np.random.Generator(np.random.PCG64(7)).integers(0, BANDS * BAND_HASHES, (200, BANDS * BAND_HASHES))
_PLACES = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_hashes(lines: list[str], *lengths: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A hash of the character sequence that starts at each character of the lines, for each of the rising ``lengths``.

    The first array returned has the line's place in the list. Where a sequence would run into the
    next line, the hash of the line's first one stands again, so that each line's set is complete.
    """
    longest = lengths[-1]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    text = "".join(line.ljust(longest, "\0") for line in lines) + "\0" * (longest - 1)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    padded = np.maximum(sizes, longest)
    ends = np.cumsum(padded)
    starts, count = ends - padded, len(chars) - longest + 1
    found, sums, done = [], np.zeros(count, dtype=np.uint64), 0
    for length in lengths:
        for i in range(done, length):
            sums *= np.uint64(0x100000001B3)
            sums += chars[i : i + count]
        done = length
        hashes = sums.copy()
        last = starts + np.maximum(sizes, length) - length
        for back in range(1, longest):
            over = ends - back > last
            hashes[ends[over] - back] = hashes[starts[over]]
        found.append(mix(hashes))
    return np.repeat(np.arange(len(lines)), padded), found


def band_keys(line: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """One row for each of ``count`` lines with a key per band of its MinHash signature.

    One hash function serves all places: each hash competes for the place its
    top half names, and empty places borrow from others in a fixed random order.
    """
    size = BANDS * BAND_HASHES
    none = np.uint64(2**64 - 1)
    signature = np.full(count * size, none)
    place = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(signature, line * size + place, hashes & np.uint64(2**32 - 1))
    filled = signature.copy()
    empty = np.flatnonzero(filled == none)
    for elsewhere in _ELSEWHERE:
        if not len(empty):
            break
        column = empty % size
        filled[empty] = signature[empty - column + elsewhere[column]]
        empty = empty[filled[empty] == none]
    filled = filled.reshape(count, size)
    keys = np.tile(_PLACES, (count, 1))
    for i in range(BAND_HASHES):
        keys = mix(keys ^ filled[:, i::BAND_HASHES])
    return keys


def _portions(lines: list[str], most_chars: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of the list with about ``most_chars`` characters each."""
    start = chars = 0
    for i, line in enumerate(lines):
        chars += len(line)
        if chars >= most_chars:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(lines):
        yield start, len(lines)


def _distinct(place: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Sorted with its line's place in front, a sequence stands next to its repeats.
    entries = (place.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    entries.sort()
    new = np.ones(len(entries), dtype=bool)
    np.not_equal(entries[1:], entries[:-1], out=new[1:])
    entries = entries[new]
    return (entries >> np.uint64(40)).astype(np.int64), entries


def distinct_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct character sequences of each line as sorted entries: its place in the list and 40 bits of hash."""
    place, (hashes,) = shingle_hashes(lines, SHINGLE_CHARS)
    return _distinct(place, hashes)


def described(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and sketch of each line's set, and its band keys."""
    line, (hashes, signed) = shingle_hashes(lines, SHINGLE_CHARS, SIGNED_CHARS)
    place, entries = _distinct(line, hashes)
    sizes = np.bincount(place, minlength=len(lines))
    return sizes, sketches(place, entries, len(lines)), band_keys(line, signed, len(lines))


def line_links(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of lines (``node``, ``line``) whose exact Jaccard index reaches ``min_percent``.

    Lines travel as text, which is far smaller than their sets.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [batch.column(i).to_pylist() for i in (2, 3)]
            for start, end in _portions(lines[0]):
                (place_a, a), (place_b, b) = (distinct_shingles(side[start:end]) for side in lines)
                both = np.bincount((np.intersect1d(a, b, assume_unique=True) >> np.uint64(40)).astype(np.int64), minlength=end - start)
                either = np.bincount(place_a, minlength=end - start) + np.bincount(place_b, minlength=end - start) - both
                linked = pa.array(start + np.flatnonzero(100 * both >= min_percent * either))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(linked), batch.column(1).take(linked)], names=["a", "b"])

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("line").alias(f"{end}_line")), end)
    return pairs.select("a", "b", "a_line", "b_line").mapInArrow(compare, "a long, b long")


def line_fragments(texts: DataFrame) -> DataFrame:
    """The set of each line (``node``, ``line``), in one fragment."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [distinct_shingles([line.as_py()])[1].view(np.int64) for line in batch.column(1)]
            columns = [batch.column(0), pa.array([0] * len(grams), pa.int32()), pa.array(grams, pa.list_(pa.int64())), pa.array(map(len, grams), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "fragment", "grams", "size"])

    return texts.select("node", "line").mapInArrow(sets, "node long, fragment int, grams array<long>, size int")


def _all_lines(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``line_no``, ``node`` (equal lines are one) and ``line`` of all lines."""
    rows = docs.select(row_place(), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("row", "doc_id", "line_no", F.xxhash64("line").alias("node"), "line")


def repeated_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``row`` and ``line_no`` of every line that repeats an earlier one.

    Blank lines repeat nothing. Lines under ``min_chars`` characters are
    compared with equal ones only. Of each group, the first line in the order of doc_id,
    row and line is none of these. ``row`` is the row's place in the files of ``docs``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, lines = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            new = [i for i, node in enumerate(nodes) if len(lines[i]) >= min_chars and not (node in seen or seen.add(node))]
            given = np.zeros(len(nodes), dtype=bool)
            given[new] = True
            texts = [lines[i] for i in new]
            parts = [described(texts[start:end]) for start, end in _portions(texts)] or [described([])]
            sizes, sketch, keys = (np.concatenate(part) for part in zip(*parts))
            size = np.zeros(len(nodes), dtype=np.int64)
            size[new] = sizes
            ends = np.r_[0, np.cumsum(given)] * SKETCH_WORDS
            columns = [
                pa.array(size, mask=~given),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.r_[~given, False]), pa.array(sketch.ravel())),
                in_portions(keys.ravel(), given * BANDS, given),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], names=["row", "doc_id", "line_no", "node", "size", "sketch", "keys"])

    def load(wanted: DataFrame) -> DataFrame:
        """The text of each line wanted, once."""
        wanted = broadcast_within(written(wanted, "wanted_lines"), MAX_BROADCAST_ROWS)
        return _all_lines(docs).join(wanted, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line"))

    with temporary_tables(docs.sparkSession):
        with temporary_tables(docs.sparkSession):
            signed = _all_lines(docs).filter(F.col("line").rlike(r"[^\s\p{Z}]")).mapInArrow(sign, f"{ROW}, doc_id long, line_no int, node long, size long, sketch array<long>, keys array<array<long>>")
            signed = written(signed, "signed_lines")
            members, known = key_holders(signed)
            # Keys and sketches are most of the table; the rest is kept without them.
            signed = written(signed.select("row", "doc_id", "line_no", "node"), "lines", result=True)
        groups = similar_groups(members, known, load, min_percent, line_links, line_fragments)
        # Equal lines are counted per node before anything is joined; a line that stands alone ends here.
        place = F.struct("doc_id", "row", "line_no")
        nodes = signed.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("lines"))
        nodes = written(nodes.join(groups, "node", "left").filter("lines > 1 or component is not null"), "repeated_nodes")
        component = F.coalesce("component", "node")
        firsts = nodes.groupBy(component.alias("component")).agg(F.min("first").alias("kept"))
        nodes = nodes.withColumn("component", component).join(firsts, "component").select("node", "kept", "lines")
        nodes = written(nodes, "kept_lines")
        # A line that stands in very many documents is dealt over several tasks.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        splits = written(split_counts(nodes, ["node"], "lines", tasks), "frequent_lines")
        lines = salted_left_join(signed.select("node", "doc_id", "row", "line_no"), nodes.drop("lines"), ["node"], splits)
        return written(lines.filter(place != F.col("kept")).select("row", "line_no"), "repeated_lines", result=True)


def drop_repeated_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``docs`` with every repeated line removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    Equal lines repeat each other, and so do two lines of at least
    ``min_chars`` characters when the Jaccard index of their sets of
    ``SHINGLE_CHARS``-character sequences is at least ``min_percent`` percent;
    of all lines so connected the first stays. Blank lines separate paragraphs
    and stay, as do null and empty texts. A document may lose all its lines,
    which leaves an empty text. All other columns are kept, but for those named
    ``n_lines`` and ``n_dropped``, which are replaced. A table that does not
    come straight from files is stored first, as rows are told apart by their place there.
    """
    docs = stored(docs)
    place, drop = unused_name(docs, "row"), unused_name(docs, "drop")
    with temporary_tables(docs.sparkSession):
        dropped = repeated_lines(docs, min_percent, min_chars)
        few = dropped.count() <= MAX_BROADCAST_ROWS
        dropped = dropped.groupBy(F.col("row").alias(place)).agg(F.collect_list("line_no").alias(drop))
        dropped = written(dropped, "dropped_lines", result=True)
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(drop, i)), "\n")
    # Texts are far larger than the numbers of their repeated lines, so these travel where possible.
    marked = docs.withColumn(place, row_place()).join(F.broadcast(dropped) if few else dropped, place, "left")
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(kept).alias("text")
    return marked.select(
        *[text if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(drop), F.lit(0)).cast("long").alias("n_dropped"),
    )
