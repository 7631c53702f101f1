"""Groups of similar sets, given keys that similar sets share.

Sets are compared exactly, by Jaccard index. Each is first compared with its
leader, the best connected set among those it shares a key with. What is still
apart afterwards is compared across components: pair by pair where few pairs are
possible, and else in blocks, where matrix products count all overlaps and only
a spanning set of links leaves the task. A group of near copies thus never
expands into all its pairs, and every pair that shares a key is settled.

Most pairs are ruled out before any set is fetched, by their sizes and by
sketches: each member turns over one of a few hundred bits, and two sets differ in at least as
many members as their sketches differ in bits. Where sets differ much in size, larger ones
have longer sketches, which are folded to the length of a shorter one.

Sets come as fragments: each row holds the members of one set (``node``) that
fall into one part (``fragment``, from 0) of the global order, and the whole
set's ``size``. Overlaps are counted fragment by fragment and summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.storage import MAX_BROADCAST_ROWS, broadcast_within, temporary_tables, written
from crease.llm.text_hash import mix

# In groups of more nodes than this, possible pairs are found in blocks.
SMALL_GROUP = 32
# Set members and sets that one block holds; two blocks meet in a task, whose
# matrices have a row and a column for each of their sets.
BLOCK_MEMBERS = 400_000
BLOCK_SETS = 1_000
# Words of 64 bits in a sketch. With more members than bits, it says little.
SKETCH_WORDS = 4
# The longest sketch of a large set. Larger ones still are told apart when their members are compared.
MOST_SKETCH_WORDS = 1024
# Keys are searched for common ones in so many portions, as their shuffle is the largest of all.
KEY_PORTIONS = 4
# Keys that a task sorts and packs at one time: 16 MB of them.
PACKED_KEYS = 1 << 20
# Nodes in a block that is compared by sketches, and possible partners a node may have there.
SKETCH_BLOCK = 2_000
DENSE = 16


def sketches(place: np.ndarray, hashes: np.ndarray, count: int, words: int = SKETCH_WORDS) -> np.ndarray:
    """A row of ``words`` integers, a power of two, for each of ``count`` sets, given as (set, distinct member hash) entries."""
    bits = 64 * words
    turned = np.bincount(place * bits + (hashes & np.uint64(bits - 1)).astype(np.int64), minlength=count * bits)
    return np.packbits((turned & 1).astype(bool).reshape(count, bits), axis=1).view(np.int64)


def words_for(size: int) -> int:
    """The length of a sketch with at least two bits per member, a power of two."""
    return min(MOST_SKETCH_WORDS, max(SKETCH_WORDS, 1 << (max(size, 1) * 2 - 1 >> 6).bit_length()))


def in_portions(keys: np.ndarray, counts: np.ndarray, given: np.ndarray) -> pa.ListArray:
    """A row of ``KEY_PORTIONS`` lists for each set: its keys, dealt by their value.

    ``keys`` holds those of all sets in turn, ``counts`` how many each has. Rows where ``given`` is false are null.
    """
    starts = np.r_[0, np.cumsum(given)] * KEY_PORTIONS  # a null row takes no room
    place = np.repeat(starts[:-1], counts) + (keys.view(np.uint64) % np.uint64(KEY_PORTIONS)).astype(np.int64)
    ends = np.cumsum(np.bincount(place, minlength=starts[-1]))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(keys.view(np.int64)[np.argsort(place, kind="stable")]))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32(), mask=np.r_[~given, False]), lists)


def _distinct_pairs(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Key and node of the distinct rows in arrays of (key, node), sorted."""
    key, node = np.concatenate([np.empty((0, 2), dtype=np.int64), *pairs]).T
    order = np.argsort(key)
    key, node = key[order], node[order]
    # Most keys stand alone; only where one repeats are its nodes sorted, too.
    same = key[1:] == key[:-1]
    tied = np.flatnonzero(np.r_[False, same] | np.r_[same, False]) if len(key) else np.empty(0, dtype=np.int64)
    node[tied] = node[tied][np.lexsort((node[tied], key[tied]))]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    return key[new], node[new]


def shared_keys(keys: DataFrame) -> DataFrame:
    """The pairs ``key`` and ``node`` in ``keys`` whose key has several nodes.

    A row of ``keys`` holds a ``node`` and, as ``key``, one key or a list of them.
    Rows cross the network packed by slices of the keys, and each slice is sorted
    on its own. Where a task finds more than two nodes with a key, two of them
    tell the key's slice that it is shared; the others are dealt over all slices. However
    many nodes a key has, they thus spread over tasks. A few of them may be returned twice.
    """
    slices = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(pairs: list[np.ndarray]) -> pa.RecordBatch:
        key, node = _distinct_pairs(pairs)
        known = np.zeros(len(key), dtype=bool)
        known[2:] = key[2:] == key[:-2]
        place = (mix(np.where(known, node, key).view(np.uint64)) % np.uint64(slices)).astype(np.int64) * 2 + known
        order = np.argsort(place.astype(np.min_scalar_type(2 * slices)), kind="stable")
        found, start = np.unique(place[order], return_index=True)
        parts = np.split(np.stack([key[order], node[order]], axis=1), start[1:]) if len(found) else []
        columns = [pa.array(found // 2, pa.int32()), pa.array(found % 2 == 1), pa.array([part.tobytes() for part in parts], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["slice", "known", "pairs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0
        for batch in batches:
            key, node = batch.column(0), batch.column(1).to_numpy()
            if pa.types.is_list(key.type):
                node, key = np.repeat(node, key.value_lengths().fill_null(0).to_numpy()), key.flatten()
            held.append(np.stack([key.to_numpy(), node], axis=1))
            rows += len(node)
            if rows >= PACKED_KEYS:
                yield packed(held)
                held, rows = [], 0
        yield packed(held)

    def keep(table: pa.Table) -> pa.Table:
        pairs: tuple[list[np.ndarray], list[np.ndarray]] = [], []
        for known, part in zip(table["known"].to_pylist(), table["pairs"]):
            pairs[known].append(np.frombuffer(part.as_buffer(), dtype=np.int64).reshape(-1, 2))
        key, node = _distinct_pairs(pairs[0])
        same = key[1:] == key[:-1]
        shared = np.r_[False, same] | np.r_[same, False] if len(key) else np.empty(0, dtype=bool)
        more = _distinct_pairs(pairs[1])
        return pa.table({"key": np.r_[key[shared], more[0]], "node": np.r_[node[shared], more[1]]})

    packs = keys.select("key", "node").mapInArrow(pack, "slice int, known boolean, pairs binary")
    return packs.groupBy("slice").applyInArrow(keep, "key long, node long")


def _described(nodes: DataFrame, sets: DataFrame, node: str) -> DataFrame:
    """``nodes`` with the ``size`` and ``sketch`` of the set named in the column ``node``."""
    return nodes.join(sets.select(F.col("node").alias(node), F.struct("size", "sketch").alias(f"{node}_set")), node)


def _differing(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded once. Where that does not make them equally long: 0."""

    def folded(sketch: Column, other: Column) -> Column:
        half = F.size(other)
        ends = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) == 2 * half, ends).otherwise(sketch)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))


def possible(a: Column, b: Column, min_percent: int, words: int | None = SKETCH_WORDS) -> Column:
    """Whether the ``size`` and ``sketch`` of two sets leave a Jaccard index of ``min_percent`` possible.

    ``words`` is the length of all sketches, or None if larger sets have longer ones.
    """
    if words is None:
        differing = _differing(a["sketch"], b["sketch"])
    else:
        differing = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(words)), F.lit(0))
    fits = 100 * F.least(a["size"], b["size"]) >= min_percent * F.greatest(a["size"], b["size"])
    return fits & ((100 + min_percent) * differing <= (100 - min_percent) * (a["size"] + b["size"]))


def _common(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``a``, ``b``, ``both`` (members in common), ``sizes`` (of both sets) and ``left`` (most that other fragments can add)."""
    a = fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("a_grams"), F.col("size").alias("a_size"))
    b = fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("b_grams"), F.col("size").alias("b_size"))
    return pairs.select("a", "b").join(a, "a").join(b, ["b", "fragment"]).select(
        "a",
        "b",
        F.size(F.array_intersect("a_grams", "b_grams")).alias("both"),
        (F.col("a_size") + F.col("b_size")).alias("sizes"),
        F.least(F.col("a_size") - F.size("a_grams"), F.col("b_size") - F.size("b_grams")).alias("left"),
    )


def pair_links(pairs: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose exact Jaccard index reaches ``min_percent``.

    The first fragment settles most of the others: they miss the threshold even
    if the sets agree in all that is left. Only the rest is counted to the end.
    """

    def reached(both: Column) -> Column:
        return 100 * both >= min_percent * (F.col("sizes") - both)

    first = _common(pairs, fragments.filter("fragment = 0")).filter(reached(F.col("both") + F.col("left")))
    first = written(first.drop("left"), "open_pairs")
    others = _common(first, fragments.filter("fragment > 0")).drop("left")
    counted = first.unionByName(others).groupBy("a", "b", "sizes").agg(F.sum("both").alias("both"))
    return counted.filter(reached(F.col("both"))).select("a", "b")


def _overlaps(place: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
    """Common members of each two of ``count`` sets, given as (set, member) entries."""
    _, gram = np.unique(grams, return_inverse=True)
    total = np.zeros((count, count), dtype=np.float32)
    width = 4096
    order = np.argsort(gram, kind="stable")
    place, gram = place[order], gram[order]
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        i, j = np.searchsorted(gram, [low, low + width])
        part = np.zeros((count, width), dtype=np.float32)
        part[place[i:j], gram[i:j] - low] = 1
        total += part @ part.T
    return total


def block_meetings(groups: DataFrame, fragments: DataFrame) -> DataFrame:
    """``leader``, ``x``, ``y`` and ``node``: the blocks in which each group's nodes meet.

    Nodes in a group's largest component are together already, so their blocks
    meet only those of the other nodes. A block holds about ``BLOCK_MEMBERS`` set
    members or ``BLOCK_SETS`` sets, whichever are fewer.
    """
    largest = groups.groupBy("leader", "component").agg(F.count("*").alias("n"))
    largest = largest.groupBy("leader").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    sizes = fragments.filter("fragment = 0").select("node", "size")
    sided = groups.join(largest, "leader").join(sizes, "node").select("leader", "node", "size", (F.col("component") == F.col("largest")).alias("main"))

    def needed(side: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(side, F.col("size"))) / BLOCK_MEMBERS), F.ceil(F.count_if(side) / BLOCK_SETS)).cast("int")

    blocks = sided.groupBy("leader").agg(needed(F.col("main")).alias("mains"), needed(~F.col("main")).alias("others"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    # Blocks of other nodes come first in the numbering and meet all blocks.
    own = F.when(F.col("main"), own + F.col("others")).otherwise(own)
    last = F.col("others") - 1 + F.when(F.col("main"), 0).otherwise(F.col("mains"))
    met = sided.join(blocks, "leader").select("leader", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return met.select("leader", "node", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))


def block_links(groups: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """Links that connect what belongs together within each group (``leader``, ``node``, ``component``), a stored table."""

    def link(table: pa.Table) -> pa.Table:
        nodes, place = np.unique(table["node"].to_numpy(), return_inverse=True)
        fragment, grams = table["fragment"].to_numpy(), table["grams"].combine_chunks()
        both = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
        size = np.zeros(len(nodes), dtype=np.float32)
        for f in np.unique(fragment):
            rows = np.flatnonzero(fragment == f)
            lists = grams.take(pa.array(rows))
            entries = np.repeat(place[rows], np.diff(lists.offsets.to_numpy()))
            both += _overlaps(entries, lists.flatten().to_numpy(), len(nodes))
            size += np.bincount(entries, minlength=len(nodes))
        linked = 100 * both >= min_percent * (size[:, None] + size[None, :] - both)
        # Every node takes the smallest label it is linked with until none changes.
        label = np.arange(len(nodes))
        while True:
            least = np.where(linked, label[None, :], len(nodes)).min(axis=1)
            least = np.minimum(least, label)
            least = least[least]
            if (least == label).all():
                break
            label = least
        apart = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"a": pa.array(nodes[label[apart]], pa.int64()), "b": pa.array(nodes[apart], pa.int64())})

    return block_meetings(groups, fragments).join(fragments.drop("size"), "node").groupBy("leader", "x", "y").applyInArrow(link, "a long, b long")


def sketch_pairs(groups: DataFrame, min_percent: int) -> DataFrame:
    """``leader``, ``a`` and ``b``: pairs in each group that sketches leave possible, across components.

    ``groups`` holds ``leader``, ``node``, ``component`` and ``node_set``. Every two
    blocks of a group meet in a task, with sketches only. Where a node has
    more than ``DENSE`` possible partners on average, the nodes are returned without
    partners (``b`` is null), as their sets are better compared block by block.
    """
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / SKETCH_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = groups.join(blocks, "leader").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("leader", "node", "component", "node_set.size", "node_set.sketch", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["size"].to_numpy(), kind="stable")))
        node, component, size = (table[c].to_numpy() for c in ("node", "component", "size"))
        sketch = table["sketch"].combine_chunks()
        start = sketch.offsets.to_numpy()
        # Without a sign, as numpy counts the bits of a negative number's absolute value.
        words, values = np.diff(start), sketch.flatten().to_numpy().view(np.uint64)
        found_a, found_b = [], []
        for length in np.unique(words):  # larger sets never have shorter sketches
            low, high = np.searchsorted(words, [length, length + 1])
            own = values[start[low] : start[high]].reshape(-1, length)
            for longer in np.unique(words[low:]):
                first, last = np.searchsorted(words, [longer, longer + 1])
                last = min(last, np.searchsorted(size, 100 * size[high - 1] // min_percent, side="right"))
                if first >= last:
                    break
                # Bits that fall together when a sketch is folded turn each other over.
                others = np.bitwise_xor.reduce(values[start[first] : start[last]].reshape(last - first, -1, length), axis=1)
                step = max(1, (1 << 22) // others.size)  # 32 MB of compared words at one time
                for i in range(low, high, step):
                    end = min(i + step, high)
                    j, k = max(first, i), min(last, np.searchsorted(size, 100 * size[end - 1] // min_percent, side="right"))
                    if j >= k:
                        continue
                    differing = np.bitwise_count(own[i - low : end - low, None, :] ^ others[None, j - first : k - first, :]).sum(axis=2, dtype=np.int64)
                    near = (100 + min_percent) * differing <= (100 - min_percent) * (size[i:end, None] + size[None, j:k])
                    near &= 100 * size[i:end, None] >= min_percent * size[None, j:k]
                    near &= (component[i:end, None] != component[None, j:k]) & (np.arange(i, end)[:, None] < np.arange(j, k)[None, :])
                    at = np.nonzero(near)
                    pair = node[i + at[0]], node[j + at[1]]
                    found_a.append(np.minimum(*pair)), found_b.append(np.maximum(*pair))
                    if sum(map(len, found_a)) > DENSE * len(node):
                        return pa.table({"leader": table["leader"], "a": table["node"], "b": pa.nulls(len(node), pa.int64())})
        a, b = (np.concatenate([np.empty(0, dtype=np.int64), *found]) for found in (found_a, found_b))
        return pa.table({"leader": pa.array(np.full(len(a), table["leader"][0].as_py())), "a": pa.array(a), "b": pa.array(b)})

    return met.groupBy("leader", "x", "y").applyInArrow(compare, "leader long, a long, b long")


def _pair(first: str, second: str) -> list[Column]:
    return [F.least(first, second).alias("a"), F.greatest(first, second).alias("b")]


def key_holders(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``similar_groups`` needs of ``sets``, in two tables that outlive the ``temporary_tables`` this is called in.

    ``sets`` is a stored table with ``node``, ``size``, ``sketch`` and ``keys`` (from ``in_portions``) of every
    set, in which sets may repeat. The first table returned has ``key``, ``node`` and ``leader`` for the keys that
    several nodes share, the second ``node``, ``size`` and ``sketch`` of these nodes.
    """
    # Keys reach the tasks as lists: a row for each would cost far more than the keys themselves.
    keyed = sets.filter("keys is not null")
    portions = [written(shared_keys(keyed.select(F.col("keys")[i].alias("key"), "node")), "members") for i in range(KEY_PORTIONS)]
    members = reduce(DataFrame.unionAll, portions)

    # The node that shares most keys with others leads each key it has.
    holders = members.groupBy("key").agg(F.count("*").alias("holders"))
    standing = members.join(holders, "key").groupBy("node").agg(F.sum("holders").alias("standing"))
    leaders = members.join(standing, "node").groupBy("key").agg(F.max(F.struct("standing", "node"))["node"].alias("leader"))
    members = written(members.join(leaders, "key").select("key", "node", "leader"), "led_members", result=True)
    holders = broadcast_within(written(members.select("node").distinct(), "holders"), MAX_BROADCAST_ROWS)
    known = sets.filter("keys is not null").select("node", "size", "sketch").join(holders, "node", "left_semi")
    return members, written(known.dropDuplicates(["node"]), "known_sets", result=True)


def similar_groups(
    members: DataFrame,
    known: DataFrame,
    load: Callable[[DataFrame], DataFrame],
    min_percent: int,
    link: Callable[[DataFrame, DataFrame, int], DataFrame] = pair_links,
    split: Callable[[DataFrame], DataFrame] = lambda loaded: loaded,
    sketch_words: int | None = SKETCH_WORDS,
) -> DataFrame:
    """``node`` and ``component`` for every node linked to another.

    ``members`` and ``known`` come from ``key_holders``. Two nodes that share a key are
    linked if their sets' Jaccard index is at least ``min_percent`` percent.
    ``load`` gets a table of nodes and returns what ``link`` needs to compare
    pairs of them; ``split`` turns that into fragments (``node``, ``fragment``, ``grams``, ``size``).
    """
    with temporary_tables(members.sparkSession):
        led = written(members.select("leader", "node").distinct(), "led")
        tested = _described(_described(led.filter("node <> leader"), known, "node"), known, "leader")
        tested = tested.filter(possible(F.col("node_set"), F.col("leader_set"), min_percent, sketch_words))
        tested = written(tested.select(*_pair("node", "leader")).distinct(), "leader_pairs")
        with temporary_tables(members.sparkSession):
            loaded = written(load(tested.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "leader_sets")
            links = written(link(tested, loaded, min_percent), "leader_links", result=True)
        groups = connected_components(links)

        # Keys whose holders are still in several components: compare these holders, whichever key they come by.
        placed = members.join(groups, "node", "left").select("key", "leader", "node", F.coalesce("component", "node").alias("component"))
        unsettled = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
        unsettled = unsettled.filter("x <> y and n > 2").select("key")  # two holders are a tested pair
        apart = written(placed.join(unsettled, "key").select("leader", "node", "component").distinct(), "apart")
        sizes = written(apart.groupBy("leader").agg(F.count("*").alias("nodes")), "group_sizes")
        small = _described(apart.join(sizes.filter(F.col("nodes") <= SMALL_GROUP), "leader"), known, "node")
        other = small.select("leader", F.col("node").alias("node2"), F.col("component").alias("component2"), F.col("node_set").alias("node2_set"))
        rest = small.join(other, "leader").filter(F.col("component") < F.col("component2"))
        rest = rest.filter(possible(F.col("node_set"), F.col("node2_set"), min_percent, sketch_words)).select(*_pair("node", "node2")).distinct()
        large = _described(apart.join(sizes.filter(F.col("nodes") > SMALL_GROUP), "leader"), known, "node")
        across = written(sketch_pairs(large, min_percent), "sketch_pairs")
        rest = rest.unionByName(across.filter("b is not null").select("a", "b")).distinct()
        rest = written(rest.join(tested, ["a", "b"], "left_anti"), "other_pairs")
        dense = across.filter("b is null").select("leader", F.col("a").alias("node")).distinct()
        large = written(dense.join(apart, ["leader", "node"]).select("leader", "node", "component"), "dense_groups")
        wanted = rest.select(F.explode(F.array("a", "b")).alias("node")).unionByName(large.select("node")).distinct()
        if wanted.isEmpty():
            return written(groups, "groups", result=True)
        loaded = written(load(wanted), "other_sets")
        more = link(rest, loaded, min_percent)
        if not large.isEmpty():
            fragments = written(split(loaded.join(large.select("node").distinct(), "node", "left_semi")), "fragments")
            more = more.unionByName(block_links(large, fragments, min_percent))
        return written(connected_components(links.unionByName(more)), "groups", result=True)
