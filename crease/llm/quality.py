"""Document quality: simple text rules and n-gram perplexity within language-specific bands.

A modified Kneser-Ney model over sequences of five characters is counted by
Spark from all documents, one for every language. It holds each sequence that
occurs, so it grows with the corpus. Sorted arrays of keys and log-probabilities,
cut into slices of bounded size, carry it to the tasks that score the texts.
Documents whose perplexity lies far below (boilerplate, repetition) or above
(noise) the usual range of their language are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import ROW, broadcast_within, drop_texts, row_place, stored, temporary_tables, written

ORDER = 5
# Bits of a character in a key. Letters up to U+07FF are told apart; later ones share 2,048 symbols.
BITS = 12
# Characters hashed at once; longer texts are scored in parts, which bounds memory.
PART = 1 << 20
# Sequences whose keys are held before they are counted.
HELD_KEYS = 1 << 22
# Sequences in a slice of the model: 12 bytes each, in every task that scores.
SLICE_ROWS = 4_000_000
# A band reaches this many interquartile ranges beyond the quartiles of log-perplexity.
BAND_RANGES = 1.5
# The mean over n characters strays by about this over the root of n, so short texts get wider bands.
CHAR_SPREAD = 1.0

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MARKS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@cache
def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its symbol (small letters, one digit, one blank) and whether it is a letter."""
    codes = np.arange(0x110000, dtype=np.uint64)
    letter = np.ones(len(codes), dtype=bool)
    for c in range(0x10000):
        char = chr(c)
        letter[c] = char.isalpha()
        codes[c] = 32 if char.isspace() else 48 if char.isdigit() else ord(char.lower()[0])
    half = np.uint64(1 << (BITS - 1))
    return np.where(codes < half, codes, half + codes % half), letter


def ngrams(text: str) -> np.ndarray:
    """The key of each sequence of ``ORDER`` characters, the first ones reaching back over blanks.

    A run of the same mark or blank counts as one: the second star in "word***"
    is no surprise, and would dilute that of the first.
    """
    table, letters = _symbols()
    parts = []
    for at in range(0, len(text), PART):
        codes = np.frombuffer(text[at : at + PART].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = table[codes]
        symbols = symbols[np.r_[True, symbols[1:] != symbols[:-1]] | letters[codes]]
        padded = np.concatenate([np.full(ORDER - 1, 32, dtype=np.uint64), symbols])
        keys = np.zeros(len(symbols), dtype=np.uint64)
        for i in range(ORDER):
            keys = (keys << np.uint64(BITS)) | padded[i : i + len(keys)]
        parts.append(keys.view(np.int64))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, marks, repeated lines, and words in repeated three-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()  # splits at exactly the six BLANKS
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        end = 0
        for i, w in enumerate(windows):
            if found[w] > 1:
                repeated += i + 3 - max(end, i)
                end = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, MARKS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``n`` of the character sequences of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], names=["lang", "key", "n"])
            held.clear()

        size = 0
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                keys = ngrams(text.as_py() or "")
                held.setdefault(lang.as_py(), []).append(keys)
                size += len(keys)
                if size >= HELD_KEYS:
                    yield from rows()
                    size = 0
        yield from rows()

    return docs.select("text", _language()).mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _cuts(count: Column, weight: Column) -> Column:
    """Aggregate: what modified Kneser-Ney takes off counts of one, two, and three or more."""
    n = [F.sum(F.when(count == i, weight).otherwise(0.0)) for i in (1, 2, 3, 4)]
    y = F.coalesce(F.try_divide(n[0], n[0] + 2 * n[1]), F.lit(0.5))
    cut = [F.coalesce(i - (i + 1) * y * F.try_divide(n[i], n[i - 1]), F.lit(0.5 * i)) for i in (1, 2, 3)]
    return F.array(*[F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), c)) for i, c in zip((1, 2, 3), cut)])


def _smoothed(count: Column, weight: Column, cuts: Column, context: list[str], lower: Column) -> Column:
    """Probability of a sequence within its ``context``, mixed with that of the sequence without its first character.

    A sequence spread over several rows has a ``weight`` below one in each.
    """
    seen = Window.partitionBy(*context)
    cut = F.element_at(cuts, F.least(count, F.lit(3)).cast("int"))
    return (count - cut + F.sum(cut * weight).over(seen) * lower) / F.sum(count * weight).over(seen)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``value`` (log-probability) of each sequence in ``counts``.

    Shorter sequences count by how many characters precede them. All that
    the probabilities of three to five characters need shares the third and the fourth
    character, so one shuffle by these serves every window.
    """
    key = F.col("key")

    def last(n: int) -> Column:
        return key.bitwiseAND((1 << BITS * n) - 1)

    parts = {"last4": last(4), "last3": last(3), "last2": last(2), "before": F.shiftright("key", BITS)}
    parts["before3"] = parts["before"].bitwiseAND((1 << BITS * 3) - 1)
    parts["before2"] = parts["before"].bitwiseAND((1 << BITS * 2) - 1)
    base = ["lang", "before2"]
    kinds = counts.withColumns(parts).withColumn("n4", F.count("*").over(Window.partitionBy(*base, "last4")).cast("double"))
    kinds = kinds.withColumn("n3", F.round(F.sum(1 / F.col("n4")).over(Window.partitionBy(*base, "last3"))))
    kinds = written(kinds.select("lang", "key", "n", "n4", "n3"), "ngram_kinds")
    n, n4, n3 = F.col("n").cast("double"), F.col("n4"), F.col("n3")
    levels = {"cuts5": (n, F.lit(1.0)), "cuts4": (n4, 1 / n4), "cuts3": (n3, 1 / (n3 * n4))}
    cuts = written(kinds.groupBy("lang").agg(*[_cuts(*level).alias(name) for name, level in levels.items()]), "cuts")

    pairs = kinds.groupBy("lang", last(2).alias("last2")).agg(F.round(F.sum(1 / (n3 * n4))).alias("n2"))
    pairs = written(pairs.withColumns({"last1": F.col("last2").bitwiseAND((1 << BITS) - 1), "first": F.shiftright("last2", BITS)}), "pairs")
    singles = pairs.groupBy("lang", "last1").agg(F.count("*").cast("double").alias("n1"))
    both = pairs.groupBy("lang").agg(_cuts(F.col("n2"), F.lit(1.0)).alias("cuts2")).join(singles.groupBy("lang").agg(_cuts(F.col("n1"), F.lit(1.0)).alias("cuts1")), "lang")
    single = _smoothed(F.col("n1"), F.lit(1.0), F.col("cuts1"), ["lang"], F.lit(1 / (1 << BITS)))
    singles = singles.join(both, "lang").select("lang", "last1", "cuts2", single.alias("p1"))
    pair = _smoothed(F.col("n2"), F.lit(1.0), F.col("cuts2"), ["lang", "first"], F.col("p1"))
    pairs = written(pairs.join(singles, ["lang", "last1"]).select("lang", "last2", pair.alias("p2")), "pair_values")

    rows = kinds.withColumns(parts).join(broadcast_within(cuts, 100_000), "lang").join(broadcast_within(pairs, 1_000_000), ["lang", "last2"])
    rows = rows.withColumn("p3", _smoothed(n3, 1 / (n3 * n4), F.col("cuts3"), base, F.col("p2")))
    rows = rows.withColumn("p4", _smoothed(n4, 1 / n4, F.col("cuts4"), [*base, "before3"], F.col("p3")))
    return rows.select("lang", "key", F.log(_smoothed(n, F.lit(1.0), F.col("cuts5"), [*base, "before"], F.col("p4"))).cast("float").alias("value"))


def model_slices(model: DataFrame, slice_rows: int = SLICE_ROWS) -> tuple[DataFrame, int]:
    """The model as sorted arrays, a row per language and slice, and the number of slices of about ``slice_rows`` sequences."""
    slices = max(1, ceil(model.count() / slice_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "slice": group["slice"].iloc[:1], "keys": [group["key"].to_numpy().tobytes()], "values": [group["value"].to_numpy().tobytes()]})

    cut = model.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int"))
    return written(cut.groupBy("lang", "slice").applyInPandas(pack, "lang string, slice int, keys binary, values binary"), "model"), slices


def _add_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> float:
    """Sum of the values of those ``keys`` that the sorted array ``known`` holds."""
    keys = np.sort(keys)  # neighbours are then found near each other
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return float(values[at][known[at] == keys].sum(dtype=np.float64))


def measure_texts(docs: DataFrame, model: DataFrame, slices: int) -> DataFrame:
    """A row per document row with its text measures and ``log_perplexity``; each slice of the model scores all texts in turn."""
    texts = docs.select("text", _language(), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), row_place())
    names = ["doc_id", "text_hash", "lang", *MEASURES, "n_scored"]

    def scored(place: int) -> DataFrame:
        arrays = {r.lang: (np.frombuffer(r["keys"], np.int64), np.frombuffer(r["values"], np.float32)) for r in model.filter(F.col("slice") == place).collect()}
        shared = docs.sparkSession.sparkContext.broadcast(arrays)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                measures, scores = [], []
                for text, lang in zip(batch.column(0), batch.column(1)):
                    value = text.as_py() or ""
                    keys = ngrams(value)
                    measures.append((*text_measures(value), len(keys)) if place == 0 else (None,) * (len(MEASURES) + 1))
                    scores.append(_add_up(keys, *shared.value[lang.as_py()]) if lang.as_py() in shared.value else 0.0)
                columns = [pa.array(c, pa.int64()) for c in zip(*measures)] if measures else [pa.array([], pa.int64())] * (len(MEASURES) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(4), batch.column(2), batch.column(3), batch.column(1), *columns, pa.array(scores, pa.float64())], names=["row", *names, "score"]
                )

        return texts.mapInArrow(score, f"{ROW}, doc_id long, text_hash long, lang string, " + "".join(f"{n} long, " for n in names[3:]) + "score double")

    parts = reduce(DataFrame.unionAll, [written(scored(i), f"scores_{i}") for i in range(slices)])
    whole = parts.groupBy("row").agg(*[F.max(n).alias(n) for n in names], F.sum("score").alias("score"))
    return whole.select(*names[:-1], F.try_divide(-F.col("score"), F.col("n_scored")).alias("log_perplexity"))


def judge_quality(docs: DataFrame, band_ranges: float = BAND_RANGES, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per document row with its measures and whether to keep it.

    Returns ``doc_id``, ``text_hash`` (with ``doc_id`` it identifies the
    text), ``lang``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``log_perplexity``, ``base_failed`` (fewer than
    ``MIN_WORDS`` words, or over half of them in repeated windows) and ``kept``.
    Null texts have no words and fail. A null language is one of its own.
    Repeated rows are judged alike. Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession):
        docs = stored(docs)
        model = written(kneser_ney(written(count_ngrams(docs), "ngram_counts")), "ngram_values")
        failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        measured = written(measure_texts(docs, *model_slices(model, slice_rows)).withColumn("base_failed", failed), "measures", result=True)

        quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
        bands = measured.filter(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
        reach = band_ranges * (F.col("q")[1] - F.col("q")[0])
        bands = written(bands.select("lang", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high")), "bands", result=True)
    stray = CHAR_SPREAD / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.col("log_perplexity").between(F.col("low") - stray, F.col("high") + stray)
    judged = measured.join(broadcast_within(bands, 100_000), "lang", "left")  # a row per language; most documents share one
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("low", "high")


def drop_rejected(docs: DataFrame, judged: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` does not keep."""
    return drop_texts(docs, judged.filter("not kept"), max_broadcast_rows)
