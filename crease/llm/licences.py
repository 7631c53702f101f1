"""Licence detection by canonical digest.

Copies of a licence differ in case, punctuation, layout, spelling and the
copyright line. With these removed, equal texts have equal digests, and one
hash join finds them all.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import broadcast_within, written

# Spellings that licence matching treats as the same, applied to lower-case text.
EQUIVALENT = [("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"), ("https:", "http:"), ("&", " and ")]
# Lines that begin with a notice: a sign, year, placeholder or holder follows. Licence texts
# themselves wrap into lines such as "copyright notice and this permission notice".
COPYRIGHT_LINE = (
    r"^[^\p{L}©(]*(?:©|(?i:all rights reserved|\(c\)\s*(?:copyright|[0-9]{4})|copyright[\s:,]*(?:©|\(c\)|[0-9]{2}|[\[<{]|by\s))"
    r"|[Cc]opyright\s+(?!Holder|Owner|Notice|Licen|Law|Act\b)\p{Lu})"
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# SPDX identifier and text: short licences, and the notices that stand for longer ones.
KNOWN = [
    ("MIT", "MIT License\n" + MIT),
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of the licences in ``licence_texts``.

    A file's name is the identifier, with "+" and a word for a further wording.
    Where instructions follow the terms, the terms alone count too.
    """
    texts = []
    for file in files("crease.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").split("+")[0], file.read_text("utf-8")
        texts.append((licence, text))
        terms, end, _ = text.partition(END_OF_TERMS)
        if end:
            texts += [(licence, terms), (licence, terms + end)]
    return texts


def canonical_lines(text: Column) -> Column:
    """The text's lines without copyright lines, case, punctuation and spelling variants."""

    def canonical(line: Column) -> Column:
        line = F.lower(line)
        for found, same in EQUIVALENT:
            line = F.replace(line, F.lit(found), F.lit(same))
        return F.regexp_replace(line, r"[^\p{L}\p{N}]+", "")

    return F.transform(F.filter(F.split(text, "\n"), lambda x: ~x.rlike(COPYRIGHT_LINE)), canonical)


def _digest(canonical: Column) -> Column:
    return F.when(F.length(canonical) > 0, F.sha2(canonical, 256))


def known_digests(spark, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``licence`` of (identifier, text) pairs, by default all that the library has; one identifier per digest."""
    texts = spark.createDataFrame(KNOWN + full_texts() if known is None else known, "licence string, text string")
    digests = texts.select("licence", _digest(F.array_join(canonical_lines(F.col("text")), "")).alias("digest"))
    return digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, max_broadcast_rows: int = 500_000) -> DataFrame:
    """One row per document row: ``doc_id``, ``digest``, ``licence`` and ``notices``.

    ``known`` is a table of digests as from ``known_digests``. ``licence`` is
    the licence whose text the whole document is, else null; ``notices`` lists
    the licences that single lines of the document name, sorted. Null texts
    and those without letters or digits have no digest and match nothing.
    Repeated rows are looked up each; ``docs`` should be a stored table, as
    rows are told apart by their place in it. Other columns are ignored.
    """
    known = broadcast_within(written(known.filter("digest is not null"), "known_licences"), max_broadcast_rows)
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce(canonical_lines(F.col("text")), F.array().cast("array<string>")).alias("lines"))
    # Entry 0 is the whole text, the others are its lines.
    parts = lines.select("doc_id", "row", F.posexplode(F.concat(F.array(F.array_join("lines", "")), "lines")).alias("pos", "part"))
    found = parts.select("doc_id", "row", "pos", _digest(F.col("part")).alias("digest")).join(known, "digest", "left")
    whole = F.col("pos") == 0
    return (
        found.filter(whole | F.col("licence").isNotNull())
        .groupBy("row", "doc_id")
        .agg(
            F.max(F.when(whole, F.col("digest"))).alias("digest"),
            F.max(F.when(whole, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"),
        )
        .drop("row")
    )
