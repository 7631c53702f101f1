"""Credentials in text: fixed patterns, and formats learned from what they find.

The patterns' finds are labelled examples. Their character formats (which
class of character follows which) train one probabilistic automaton per kind by
merging statistically compatible states of a prefix tree. Tokens that the
patterns miss are scored by the automata and added when their format is as
likely as that of known credentials.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import written

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Tokens worth scoring: as long as a labelled credential or longer, with letters and digits in them.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{8,}")

# Character classes of a format: a-f, other lower case, upper case, digit; the rest stand for themselves.
CLASSES = str.maketrans({c: "h" for c in "abcdef"} | {c: "l" for c in "ghijklmnopqrstuvwxyz"} | {chr(c): "U" for c in range(65, 91)} | {c: "d" for c in "0123456789"})

# Labelled examples per kind that train an automaton.
MAX_EXAMPLES = 1000


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place in KINDS, end, credential) of the fixed patterns, by start, then kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


class FormatAutomaton:
    """A probabilistic automaton over format strings, inferred from examples.

    The examples' prefix tree is folded by state merging: two states merge when
    their ending and transition frequencies, and those of their successors, do
    not differ by more than the Hoeffding bound at level ``alpha``.
    """

    def __init__(self, examples: Sequence[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for c in example:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.uses.append({})
                    self.ends.append(0)
                self.uses[state][c] = self.uses[state].get(c, 0) + 1
                state = self.next[state][c]
            self.ends[state] += 1
        self._width = math.sqrt(0.5 * math.log(2 / alpha))
        self._infer()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(self.uses[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = self._width * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(c, 0) / n - self.uses[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree at ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.uses[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _infer(self) -> None:
        kept = [0]
        frontier = [(0, c) for c in sorted(self.next[0])]
        while frontier:
            state, c = frontier.pop(0)
            target = self.next[state][c]
            if target in kept:
                continue
            match = next((k for k in kept if self._compatible(k, target)), None)
            if match is None:
                kept.append(target)
                frontier += [(target, x) for x in sorted(self.next[target])]
            else:
                self.next[state][c] = match
                self._fold(match, target)
                # Folding can hang new successors onto kept states.
                frontier += [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in kept and (k, x) not in frontier]

    def score(self, text: str) -> float:
        """Mean log-likelihood per character, the end included; unseen steps count as rare."""
        state: int | None = 0
        total = 0.0
        for c in text:
            n = self._total(state) if state is not None else 0
            total += math.log((self.uses[state].get(c, 0) + 0.01) / (n + 1)) if n else math.log(0.01)
            state = self.next[state].get(c) if state is not None else None
        n = self._total(state) if state is not None else 0
        total += math.log((self.ends[state] + 0.01) / (n + 1)) if n else math.log(0.01)
        return total / (len(text) + 1)


def train(examples: dict[str, Sequence[str]]) -> dict[str, tuple[FormatAutomaton, float]]:
    """An automaton and its acceptance score for each kind with at least 20 examples.

    Half the examples train; the 5th percentile of the other half's scores is
    the score from which a token passes.
    """
    models = {}
    for kind, formats in examples.items():
        if len(formats) >= 20:
            automaton = FormatAutomaton(formats[::2])
            held_out = sorted(automaton.score(f) for f in formats[1::2])
            models[kind] = (automaton, held_out[len(held_out) // 20])
    return models


def find_secrets(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """One row per document row: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of (start, kind_order, end, kind), by start, then kind.
    ``base`` holds the fixed patterns' finds, ``spans`` also tokens with a
    learned format. Offsets count code points. A null text is read as empty.
    At most ``max_examples`` distinct labelled formats per kind, chosen by
    hash, train the automata; with fewer than 20 the kind adds nothing.
    Only formats are stored between the steps, never a credential. Repeated
    rows are searched each; other columns are ignored.
    """
    span = "array<struct<start:int,kind_order:int,end:int,format:string>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind_order", pa.int32()), ("end", pa.int32()), ("format", pa.string())]))
        names = ("start", "kind_order", "end", "format")
        for batch in batches:
            base, others = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = pattern_spans(text)
                base.append([dict(zip(names, (s, k, e, v.translate(CLASSES)))) for s, k, e, v in found])
                tokens = []
                for m in TOKEN.finditer(text):
                    if not any(s < m.end() and e > m.start() for s, _, e, _ in found):
                        tokens.append(dict(zip(names, (m.start(), -1, m.end(), m[0].translate(CLASSES)))))
                others.append(tokens)
            columns = [batch.column(0), batch.column(2), pa.array(base, kind), pa.array(others, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "base", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = written(texts.mapInArrow(scan, f"doc_id {id_type}, row long, base {span}, tokens {span}"), "secret_spans")

    labelled = found.select(F.explode("base").alias("s")).select("s.kind_order", "s.format").distinct()
    examples = {}
    for order, kind in enumerate(KINDS):
        chosen = labelled.filter(F.col("kind_order") == order).orderBy(F.xxhash64("format"), "format").limit(max_examples)
        examples[kind] = [r.format for r in chosen.collect()]
    models = [(KINDS.index(kind), *model) for kind, model in train(examples).items()]

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = []
            for value in batch.column(0):
                scores = [(automaton.score(value.as_py()) - least, -order) for order, automaton, least in models]
                best = max(scores, default=(-1.0, 0))
                kinds.append(-best[1] if best[0] >= 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.int32())], names=["format", "kind_order"])

    # Formats repeat, so each is scored once and the few accepted ones are joined back.
    formats = found.select(F.explode("tokens.format").alias("format")).distinct().mapInArrow(accepted, "format string, kind_order int")
    good = formats.filter("kind_order is not null")
    learned = (
        found.select("row", F.explode("tokens").alias("t"))
        .select("row", "t.start", "t.end", "t.format")
        .join(good, "format")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind_order", "end", "format")).alias("more"))
    )
    rows = found.drop("tokens").join(learned, "row", "left")
    names = F.array(*[F.lit(k) for k in KINDS])

    def named(spans):
        return F.transform(spans, lambda s: F.struct(s["start"], s["kind_order"], s["end"], F.get(names, s["kind_order"]).alias("kind")))

    return rows.select(
        "doc_id",
        named(F.col("base")).alias("base"),
        F.sort_array(named(F.concat("base", F.coalesce("more", F.array().cast(span))))).alias("spans"),
    )
