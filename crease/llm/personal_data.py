"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. They also serve as seeds: the words
around them ("phone: +1 ...", "call me at +1 ... or") become lexical patterns,
and a pattern that mostly surrounds known data marks the other values in its
place as data of the same kind, such as phone numbers written without a country
code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.spans import match_spans
from crease.llm.storage import written

KINDS = ("email", "ip", "card", "phone")

# The look-behinds let a match begin only where a run of its characters begins (or at the end of the
# match before it, \G), so long runs are scanned once. Repetition is over single characters
# or bounded, since Java recurses on repeated groups.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?"
    r"(?=[^A-Za-z0-9.-]|\.(?:[^A-Za-z0-9-]|\z)|\z)"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 14 to 19 digits with single blanks or hyphens between, not part of a longer such number.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What may be personal data: numbers with blanks, brackets, dots and hyphens in them, and other
# words with a digit or @. A label written right before a value is not part of it.
NUMBER = r"\+?\(?[0-9](?:[0-9().-]| (?=[0-9(])){4,60}(?<=[0-9])(?![A-Za-z0-9@])"
WORD = r"(?![A-Za-z][A-Za-z_-]{0,30}[:=#])(?=[^\s,;0-9@]*+[0-9@])[^\s,;:=#][^\s,;]{5,}+"
VALUE = rf"(?<![^\s:=#(\"'<])(?:{NUMBER}|{WORD})"
# Characters around a value in which its context is looked for.
NEARBY = 64
LABEL = r"([A-Za-z][A-Za-z_-]*) ?[:=#] ?$"
WORDS_BEFORE = r"(\p{L}+[^\p{L}\p{N}\n]{1,3}\p{L}+[^\p{L}\p{N}\n]{0,3})$"
WORD_BEFORE = r"(\p{L}+[^\p{L}\p{N}\n]{0,3})$"
WORD_AFTER = r"^([^\p{L}\p{N}\n]{0,3}\p{L}+)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The card-number checksum: every second digit from the right is doubled."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda acc, d: acc + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Long digit strings overflow no number: at most three digits remain without leading zeros.
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _with_matches(df: DataFrame, name: str, pattern: str, needs: Column) -> DataFrame:
    """Add ``name``, the spans of ``pattern`` in ``text``; texts failing ``needs`` are not scanned."""
    none = F.array().cast("array<string>")
    df = df.withColumn(f"{name}_found", F.when(needs, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    return df.withColumn(name, match_spans(F.col("text"), pattern, F.col(f"{name}_found"))).drop(f"{name}_found")


def contexts(before: Column, after: Column) -> Column:
    """The lexical patterns that a value between two texts stands in, "_" being its place.

    These are its label, the two words before it, and the words on both sides.
    """
    label, two = F.regexp_extract(before, LABEL, 1), F.regexp_extract(before, WORDS_BEFORE, 1)
    one, following = F.regexp_extract(before, WORD_BEFORE, 1), F.regexp_extract(after, WORD_AFTER, 1)
    found = F.array(
        F.when(label != "", F.concat(label, F.lit(": _"))),
        F.when(two != "", F.concat(two, F.lit("_"))),
        F.when((one != "") & (following != ""), F.concat(one, F.lit("_"), following)),
    )
    return F.transform(F.array_compact(found), F.lower)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``spans`` (kind, start, end, value) and ``values`` (labels, value, start, end)."""
    df = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    digit = F.col("text").rlike("[0-9]")
    needs = {"email": F.contains("text", F.lit("@")), "ip": digit, "card": digit, "phone": F.contains("text", F.lit("+")) & digit}
    for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE)):
        df = _with_matches(df, kind, pattern, needs[kind])
    df = _with_matches(df, "candidates", VALUE, digit | F.contains("text", F.lit("@")))
    between = F.when(F.size("candidates") > 0, F.split("text", VALUE, -1))

    def tagged(order: int, kind: str) -> Column:
        return F.transform(
            F.filter(kind, lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")),
        )

    values = F.transform(
        F.arrays_zip(F.col("candidates").alias("s"), F.slice(between, F.lit(1), F.size("candidates")).alias("before"), F.slice(between, F.lit(2), F.size("candidates")).alias("after")),
        lambda x: F.struct(
            contexts(F.right(x["before"], F.lit(NEARBY)), F.left(x["after"], F.lit(NEARBY))).alias("labels"),
            x["s"]["value"].alias("value"),
            x["s"]["start"].alias("start"),
            x["s"]["end"].alias("end"),
        ),
    )
    return df.select(
        "doc_id",
        "row",
        F.sort_array(F.concat(*[tagged(i, k) for i, k in enumerate(KINDS)])).alias("spans"),
        F.filter(values, lambda v: F.size(v["labels"]) > 0).alias("values"),
    )


def shape_of(value: Column) -> Column:
    """Digits become 9 and letters a, so that equal formats compare equal."""
    return F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]", "a")


def learn_labels(
    instances: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 5
) -> DataFrame:
    """Labels that reliably introduce one kind of personal data: ``label``, ``kind``, ``score``.

    ``instances`` holds one row per labelled value: ``label``, ``shape``,
    ``value`` and ``seed_kind`` (null unless the fixed patterns know it).
    In each of ``rounds`` rounds, labels are scored by the values they introduce, and
    all values behind good labels become seeds, wherever else they stand. They
    may then vouch for labels that introduce none of the first seeds.
    """
    known = instances.groupBy("label", "shape", "value").agg(F.max("seed_kind").alias("seed_kind"))
    known = written(known, "labelled_values")
    labels = score_labels(known, min_score, min_values)
    for _ in range(rounds - 1):
        best = F.max_by("kind", F.struct("score", "kind")).alias("new_kind")
        new = known.filter("seed_kind is null").join(labels, "label").groupBy("value").agg(best)
        new = written(new, "new_seeds")
        if new.isEmpty():
            break
        known = known.join(new, "value", "left").select("label", "shape", "value", F.coalesce("seed_kind", "new_kind").alias("seed_kind"))
        known = written(known, "labelled_values")
        labels = score_labels(known, min_score, min_values)
    return labels


def score_labels(known: DataFrame, min_score: float, min_values: int, rounds: int = 3) -> DataFrame:
    """The good labels among ``known`` (distinct ``label``, ``shape``, ``value`` and its ``seed_kind``).

    Labels and value shapes form a graph weighted by distinct values. A shape
    scores the share of its values that are seeds or stand behind good labels,
    a label the share of its values that are seeds or have good shapes; the two
    are computed in turn.
    """
    edges = written(
        known.groupBy("label", "shape")
        .agg(
            F.count("*").alias("n"),
            *[F.count(F.when(F.col("seed_kind") == k, 1)).alias(k) for k in KINDS],
        )
        .select("label", "shape", "n", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("seeds")) for k in KINDS])).alias("k"))
        .select("label", "shape", "n", "k.kind", "k.seeds"),
        "label_edges",
    )
    seeded = edges.groupBy("label", "kind").agg(F.sum("seeds").alias("s")).filter("s > 0").select("label", "kind")
    edges = written(edges.join(seeded, ["label", "kind"]), "seeded_label_edges")
    weight = F.col("seeds") + (F.col("n") - F.col("seeds")) * F.coalesce("shape_score", F.lit(0.0))
    labels = edges.groupBy("label", "kind").agg((F.sum("seeds") / F.sum("n")).alias("score"), F.sum("seeds").alias("values"))
    for _ in range(rounds):
        shapes = (
            edges.join(labels.select("label", "kind", "score"), ["label", "kind"])
            .groupBy("shape", "kind")
            .agg((F.sum(F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("score")) / F.sum("n")).alias("shape_score"))
        )
        labels = written(
            edges.join(shapes, ["shape", "kind"], "left")
            .groupBy("label", "kind")
            .agg((F.sum(weight) / F.sum("n")).alias("score"), F.sum("seeds").alias("values")),
            "label_scores",
        )
    best = Window.partitionBy("label").orderBy(F.desc("score"), "kind")
    good = labels.filter((F.col("score") >= min_score) & (F.col("values") >= min_values))
    return written(good.withColumn("place", F.row_number().over(best)).filter("place = 1").drop("place", "values"), "good_labels")


def find_personal_data(docs: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 5) -> DataFrame:
    """One row per document row: ``doc_id``, ``base`` and ``spans``.

    ``base`` holds the spans of the fixed patterns, ``spans`` those and the
    ones that learned labels add; both are arrays of (start, order, end, kind,
    value) sorted by start, then kind. Offsets count code points. Null texts
    are read as empty and have none. ``docs`` should be a stored table: rows
    are told apart by their place in it. Other columns are ignored.
    """
    found = written(pattern_spans(docs), "pattern_spans")
    one = found.filter(F.size("values") > 0).select("row", "spans", F.explode("values").alias("x")).select("row", "spans", "x.*")
    inside = F.filter("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    one = one.select("row", F.explode("labels").alias("label"), "value", "start", "end", F.get(inside, F.lit(0))["kind"].alias("seed_kind"), shape_of(F.col("value")).alias("shape"))
    labels = learn_labels(one, rounds, min_score, min_values)
    more = (
        one.filter(F.col("seed_kind").isNull() & F.col("value").rlike("[0-9@]"))
        .join(labels, "label")
        # Several patterns may mark one value; the surest names its kind.
        .groupBy("row", "start", "end", "value")
        .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct("start", (F.array_position(F.lit(list(KINDS)), F.col("kind")) - 1).cast("int").alias("order"), "end", "kind", "value")
            ).alias("more")
        )
    )
    return found.join(more, "row", "left").select(
        "doc_id",
        F.col("spans").alias("base"),
        F.sort_array(F.concat("spans", F.coalesce("more", F.array().cast(found.schema["spans"].dataType)))).alias("spans"),
    )
