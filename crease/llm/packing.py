"""Packing tokenised examples into fixed-length training sequences.

Each task tokenises the documents it scans and packs them itself, so text and
tokens never cross a shuffle. An example has three demands: tokens, one
segment, and the tokens that bear loss. A sequence is filled by repeatedly
taking the waiting example whose demands have the largest dot product with the
room left (vector bin packing), which pairs examples that use up different
limits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
CAPACITY = 2048
MAX_SEGMENTS = 1024
# Examples that wait for a place at one time; only a trade of padding against time.
WAITING = 1024

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE ids (little-endian 32-bit) of texts.

    The vocabulary comes from a tokenizer file; the same merges run in
    tiktoken, which is several times faster than the file's own library.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        to_byte = {c: b for b, c in byte_characters().items()}
        ranks = {
            bytes(to_byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special
        }
        self._bpe = tiktoken.Encoding("packing", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Packer:
    """Fills sequences from waiting examples and hands out placed pieces."""

    def __init__(self, capacity: int, max_segments: int, max_loss: int, max_padding: int, first_sequence: int):
        self.limits = np.array([capacity, max_segments, max_loss], dtype=np.float64)
        self.max_padding = max_padding
        self.sequence = first_sequence
        self.waiting: list[tuple] = []  # (doc, ids, start, end, loss_from)
        self.placed: list[tuple] = []

    @staticmethod
    def _loss(start: int, end: int, loss_from: int) -> int:
        return max(0, end - max(start, loss_from))

    def _longest(self, start: int, end: int, loss_from: int, room: np.ndarray) -> int:
        """Tokens from ``start`` that fit into ``room``."""
        return int(min(end - start, room[0], max(0, loss_from - start) + room[2]))

    def add(self, doc, ids: bytes, loss_from: int) -> None:
        """Queue an example, after cutting off pieces that fill whole sequences."""
        start, end = 0, len(ids) // 4
        while self._longest(start, end, loss_from, self.limits) < end - start:
            cut = start + self._longest(start, end, loss_from, self.limits)
            self._place(doc, ids, start, cut, loss_from, 0)
            self.sequence += 1
            start = cut
        self.waiting.append((doc, ids, start, end, loss_from))

    def _place(self, doc, ids: bytes, start: int, end: int, loss_from: int, offset: int) -> None:
        self.placed.append(
            (doc, start, end - start, ids[4 * start : 4 * end], len(ids) // 4, self._loss(start, end, loss_from), self.sequence, offset)
        )

    def fill(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` examples wait."""
        if len(self.waiting) <= keep:
            return
        demand = np.array([(e - s, 1, self._loss(s, e, f)) for _, _, s, e, f in self.waiting], dtype=np.float64)
        left = np.ones(len(demand), dtype=bool)
        n_left = len(demand)
        while n_left > keep:
            room, offset = self.limits.copy(), 0
            while n_left:
                fits = left & (demand <= room).all(axis=1)
                if fits.any():
                    scores = np.where(fits, (demand / self.limits) @ (room / self.limits), -1.0)
                    i = int(scores.argmax())
                    doc, ids, start, end, loss_from = self.waiting[i]
                    self._place(doc, ids, start, end, loss_from, offset)
                    room -= demand[i]
                    offset += end - start
                    left[i] = False
                    n_left -= 1
                    continue
                # Nothing fits whole: cut the next example if much room would stay empty.
                if room[0] <= self.max_padding or room[1] < 1:
                    break
                i = int(left.argmax())
                doc, ids, start, end, loss_from = self.waiting[i]
                cut = start + self._longest(start, end, loss_from, room)
                if cut > start:
                    self._place(doc, ids, start, cut, loss_from, offset)
                    self.waiting[i] = (doc, ids, cut, end, loss_from)
                    demand[i] = (end - cut, 1, self._loss(cut, end, loss_from))
                break
            self.sequence += 1
        self.waiting = [w for w, l in zip(self.waiting, left) if l]

    def take(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.placed)) or [()] * 8
        self.placed = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    max_segments: int = MAX_SEGMENTS,
    max_loss: int = CAPACITY,
    max_padding: int = 16,
    loss_from: str | None = None,
) -> DataFrame:
    """One row per placed piece of a document's tokens.

    ``tokenizer`` is a tokenizer file that every executor can read, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``. Each
    document's ids end with ``END_ID``; a null or empty text is that id alone.
    No sequence exceeds ``capacity`` tokens, ``max_segments`` pieces or
    ``max_loss`` loss-bearing tokens. ``loss_from`` names a column with the
    first token that bears loss (null or no column: all do), as in
    instruction data with masked prompts. Examples longer than a sequence are
    cut, others only to fill more than ``max_padding`` free tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``loss_tokens``, ``sequence_id`` and ``offset``.
    Repeated rows are packed each. Sequence ids name the task's share of the
    input; ``docs`` should be a stored table, so that a repeated task packs
    the same rows again. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        end = END_ID.to_bytes(4, "little")
        packer = Packer(capacity, max_segments, max_loss, max_padding, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text, start in zip(*(batch.column(i) for i in range(3))):
                packer.add(doc.as_py(), encode.ids(text.as_py() or "") + end, start.as_py() or 0)
                if len(packer.waiting) >= WAITING:
                    packer.fill(WAITING // 2)
                    yield packer.take()
        packer.fill(0)
        yield packer.take()

    first = F.col(loss_from).cast("long") if loss_from else F.lit(0).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", first.alias("loss_from")).mapInArrow(pack, PIECES)
