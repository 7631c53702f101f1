"""Best-fit packing: exact token ids, whole documents, no gaps, and few sequences."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm.residual_packing import best_fit, pack_best_fit
from crease.llm.word_tokens import word_encoder

SCHEMA = "doc_id long, text string, bin long, open boolean"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_encoder_gives_the_ids_of_the_tokenizer_file(tokenizer):
    encode = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).ids
    chosen = random.Random(3)
    letters = "abcdeABC  'stredmll'.,!?-0123 éÉßΣσςİıàﬁ½²٣中文字ё́​ \t\n\x1c\x1f\x85\xa0_$%ǅ\0😀𝐀"
    texts = ["".join(chosen.choice(letters) for _ in range(chosen.randrange(40))) for _ in range(3000)]
    texts += ["x<|endoftext|>y", "", " ", "I'LL we'd O'Sullivan", "long" * 5000]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, dtype="<u4").tobytes(), repr(text)


def test_best_fit_takes_the_fullest_bin_that_has_room():
    place, offset, bins = best_fit(np.array([3, 6, 5, 4, 2]), 10)
    assert bins == 2
    assert list(zip(place.tolist(), offset.tolist())) == [(1, 5), (0, 0), (1, 0), (0, 6), (1, 8)]


# Small buffers and groups make every size of table go through several rounds.
@pytest.mark.parametrize(("buffer_tokens", "group_items"), [(8_000_000, 50_000), (200, 5)])
def test_every_document_is_packed_once_and_tightly(spark, tokenizer, buffer_tokens, group_items):
    chosen = random.Random(5)
    rows = [(i, " ".join(["word"] * chosen.randrange(60)), 1, True) for i in range(400)]
    rows += [(900, None, 1, True), (901, "", 1, True), (902, "many words " * 3000, 1, True), (903, "same", 1, True), (903, "same", 1, True)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = pack_best_fit(table, capacity=64, slack=0, buffer_tokens=buffer_tokens, group_items=group_items).collect()

    pieces: dict = {}
    sequences: dict = {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        cut = [(i // 64, i, struct.pack(f"<{len(ids[i : i + 64])}I", *ids[i : i + 64])) for i in range(0, len(ids), 64)]
        assert sorted(set(pieces[doc_id])) == cut
    assert len(pieces[903]) == 2
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-total // 64) * (1.03 if group_items > 5 else 1.15)


def test_an_empty_table_has_no_sequences(spark):
    assert pack_best_fit(spark.createDataFrame([], SCHEMA)).count() == 0
