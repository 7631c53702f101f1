"""Benchmark decontamination: find test items quoted in training documents.

Benchmark items are cut into windows of 13 words. The distinct windows form a
small hash table keyed by their first words; every word position of every
document probes it, and a probe counts only if the whole window follows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import drop_texts, row_place, stored, written

# Words are runs of a-z, 0-9 and everything beyond ASCII, once A-Z is folded.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
WINDOW_WORDS = 13
LEAD_WORDS = 3
# The window table holds about 200 bytes a row, so 500,000 rows stay near 100 MB.
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    folded = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(folded, " "), "")


def _lead(words: Column, at: Column | int, k: int) -> Column:
    """Hash of the ``k`` words from ``at``; never null, and only a first filter."""
    return F.xxhash64(*[F.get(words, F.lit(at) + i) for i in range(k)])


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``lead``, ``lead_words``, ``window``, ``length``, ``item_ids``.

    An item with fewer words than a window is one shorter window. Items
    without words give none.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("w"))
    lead_words = F.least(F.size("w"), F.lit(LEAD_WORDS))
    return (
        windows.groupBy("w")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            F.coalesce(*[F.when(lead_words == k, _lead(F.col("w"), 0, k)) for k in range(1, LEAD_WORDS + 1)]).alias("lead"),
            lead_words.alias("lead_words"),
            F.array_join("w", " ").alias("window"),
            F.size("w").alias("length"),
            "item_ids",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """One row per document row: how much of it lies inside benchmark windows.

    Returns ``doc_id``, ``text_hash`` (with ``doc_id`` it identifies the text),
    ``n_words``, ``n_hit`` (words covered by an occurring window), ``item_ids``
    (sorted), ``hit_spans`` (first word from 0, number of words) and
    ``contaminated`` (some word hit, and at least ``min_percent`` percent of
    them). Null and wordless texts have no words and are clean. Repeated rows
    each get their own row. Other columns of either table are ignored. A table
    that does not come straight from files is stored first, as rows are told
    apart by their place there.

    Up to ``max_broadcast_windows`` windows are broadcast. More are joined in two
    steps: first the hashes of all places where a window may begin, then the
    words of the few places that have one.
    """
    docs = stored(docs)
    windows = written(benchmark_windows(benchmark, window_words), "benchmark_windows")
    leads = [r[0] for r in windows.select("lead_words").distinct().collect()]  # at most LEAD_WORDS values
    few = windows.count() <= max_broadcast_windows
    table = windows.drop("lead_words")
    if few:
        # Every document also probes for this row once, so that it keeps a row without hits.
        itself = windows.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("lead"), F.lit("").alias("window"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("item_ids")
        )
        table = F.broadcast(written(table.unionByName(itself), "window_table"))

    words = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        row_place(),
        F.concat(F.array(F.lit("")), words_of(F.col("text"))).alias("words"),
    ).withColumn("n_words", F.size("words") - 1)  # counted here, so that no text has to reach the aggregation
    words_col, pos = F.col("words"), F.col("pos")
    probes = [_lead(words_col, pos, k) for k in sorted(leads)] or [F.lit(0).cast("long")]

    def with_leads(at: DataFrame) -> DataFrame:
        if len(probes) == 1:
            return at.withColumn("lead", F.when(pos == 0, F.lit(0).cast("long")).otherwise(probes[0]))
        return at.withColumn("lead", F.explode(F.when(pos == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array(*probes))))

    at = with_leads(words.select("*", F.posexplode("words").alias("pos", "word")).drop("word"))
    if not few:
        begun = at.filter("pos > 0").select("row", "pos", "lead").join(table.select("lead").distinct(), "lead", "left_semi")
        begun = written(begun.groupBy("row").agg(F.collect_set("pos").alias("places")), "begun_windows")
        at = with_leads(words.join(begun, "row").select(*words.columns, F.explode("places").alias("pos")))
    # "words" starts with the empty entry at place 0, and slices count from 1.
    follows = F.array_join(F.slice("words", pos + 1, F.greatest("length", F.lit(1))), " ") == F.col("window")
    same = F.when(F.col("length") == 0, pos == 0).otherwise((pos > 0) & follows)
    hits = at.join(table, "lead").filter(same)
    if not few:
        itself = words.select("*", F.lit(0).alias("pos"), F.lit(0).cast("long").alias("lead"), F.lit("").alias("window"), F.lit(0).alias("length"))
        hits = hits.unionByName(itself.withColumn("item_ids", F.array().cast("array<string>")))

    span = F.when(F.col("length") > 0, F.struct((F.col("pos") - 1).alias("start"), F.col("length").alias("length")))
    found = hits.groupBy("row", "doc_id", "text_hash").agg(
        F.max(F.when(F.col("length") == 0, F.col("n_words"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_set(span)).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )
    covered = F.aggregate(
        "hit_spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return found.select(
        "doc_id",
        "text_hash",
        "n_words",
        covered.alias("n_hit"),
        "item_ids",
        "hit_spans",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, found: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """``docs`` without the rows that ``find_contamination`` judged contaminated."""
    return drop_texts(docs, found.filter("contaminated"), max_broadcast_rows)
