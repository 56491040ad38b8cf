from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costscope.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
with open(PATH, encoding="utf-8") as file:
    words = packing.WordTokenizer(file.read())


@given(st.lists(st.integers(1, 20), max_size=40))
def test_every_piece_goes_to_the_tightest_open_sequence(lengths):
    sequences, offsets = packing.best_fit(np.array(lengths, np.int64), 20)
    room = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [r for r in room if r >= lengths[piece]]
        if sequences[piece] == len(room):
            assert not fitting
            room.append(20)
        assert room[sequences[piece]] == min(fitting, default=20)
        assert offsets[piece] == 20 - room[sequences[piece]]
        room[sequences[piece]] -= lengths[piece]


def test_pieces_join_to_the_tokens_of_the_whole_text(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    texts = [*ODD_TEXTS, "It's <|endoftext|> here, <|ENDOFTEXT|>... don't!", "İstanbul ΑΣ é 1234 ", prose(1, 900), *(prose(i, i) for i in range(2, 60))]
    tokenizer = Tokenizer.from_file(PATH)
    rows = packing.pack_documents(documents(spark, texts), PATH, end_token=2, size=64).collect()
    joined = {i: b"" for i in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert (row.start, row.length) == (len(joined[row.doc_id]) // 4, len(row.ids) // 4)
        joined[row.doc_id] += row.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(joined[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(joined[i]) // 4}
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.9 * 64 * len(filled)


@settings(deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aBz's.,<|>!7 \n\x0b\x85\xa0é\u0301İΣ²が"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=6))
def test_words_give_the_tokens_of_whole_texts(texts):
    words.known, words.ids = words.known[:0], words.ids[:0]
    tokens, begins = words.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, begins, begins[1:]):
        assert tokens[a:b].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), PATH, 2).count() == 0
