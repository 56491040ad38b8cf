from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from costscope.llm import ppm
from costscope.llm.text import split_words
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_every_context_gives_a_distribution_and_frequent_runs_are_found():
    texts = pa.array([prose(i, 80) for i in range(5)])
    values, counts = np.unique(ppm.runs(split_words(texts))[0], return_counts=True)
    trie = ppm.Trie(values, counts)
    held = values[::2]
    scores, missing = ppm.RunScores(held, counts[::2], trie.scores(held)).find(values)
    assert np.allclose(scores[::2], trie.scores(held)) and missing.tolist() == list(range(1, len(values), 2))
    following = np.arange(256, dtype=np.uint64)
    for context in [*values[::97].tolist(), 0, 2**48 - 1]:
        runs = np.uint64(context) >> np.uint64(8) << np.uint64(8) | following
        assert math.isclose((10 ** trie.scores(runs)).sum(), 1, rel_tol=1e-9)


def test_texts_are_words_joined_by_spaces_and_an_end():
    text, first = ppm.symbols(split_words(pa.array(["a  b\n", None, "c"])))
    parts = [text[a + ppm.ORDER : b].tobytes() for a, b in zip(first, first[1:])]
    assert parts == [b"a b\n", b"\n", b"c\n"]


def test_word_scores_agree_with_plain_counting_and_known_text_scores_better(spark, monkeypatch):
    monkeypatch.setattr(ppm, "FREQUENT_WORDS", 40)
    train = [*ODD_TEXTS, *(prose(i, 200) for i in range(10))]
    texts = [*train, prose(50, 100), " ".join("qzxj"[i % 4 :] for i in range(100))]
    docs = documents(spark, texts)
    model = ppm.fit(docs.where(f"doc_id < {len(train)}"))
    counts = Counter(w for t in train for w in [*words_of(lower(t)), None])
    total = sum(counts.values())
    got = ppm.score(docs, model).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        tokens = [*words_of(lower(text)), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in counts for w in tokens))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert got[-2].score / len(texts[-2]) > 3 * got[-1].score / len(texts[-1])


@pytest.mark.parametrize("limit", [0, 100, 1 << 20])
def test_scores_follow_from_every_run_however_few_are_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(ppm, "FREQUENT_RUNS", limit)
    train = [*(prose(i, 200) for i in range(10)), "жук жил у лужи", None]
    texts = [*train, "у лужи жил уж", prose(50, 100), "qzxj zxq"]
    trie = ppm.Trie(*np.unique(ppm.runs(split_words(pa.array(train), lower=True))[0], return_counts=True))
    docs = documents(spark, texts)
    got = ppm.score(docs, ppm.fit(docs.where(f"doc_id < {len(train)}"))).orderBy("doc_id").collect()
    expected = [trie.scores(ppm.runs(split_words(pa.array([t], pa.string()), lower=True))[0]).sum() for t in texts]
    assert np.allclose([r.score for r in got], expected, rtol=1e-9)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["ab", None])
    model = ppm.fit(docs.limit(0))
    rows = ppm.score(docs, model).orderBy("doc_id").collect()
    assert [round(r.score, 6) for r in rows] == [round(-n * math.log10(256), 6) for n in (3, 1)]
    assert [r.n_known for r in rows] == [0, 0]
    assert ppm.score(docs.limit(0), model).count() == 0
