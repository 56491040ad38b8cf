from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from costscope.llm import languages
from costscope.llm.text import split_words
from tests.llm.rows import ODD_TEXTS, documents

# Syllables of three made-up languages.
SYLLABLES = {"aa": "ka lo mi tu ra", "bb": "scht erg pf ung ein", "cc": "éau ou ç ette ré"}


def speech(lang: str, seed: int, n: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def fitted(spark):
    rows = [(i, speech(lang, i, 80), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    rows += [(1000, None, "aa"), (1001, "ka lo", None)]
    return languages.fit_field(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_held_out_text_and_switches_are_recognised(spark):
    field = fitted(spark)
    texts = [speech(lang, 500 + i, 40) for i in range(10) for lang in sorted(SYLLABLES)]
    mixed = speech("aa", 900, 50) + " " + speech("cc", 901, 30)
    rows = languages.detect_languages(documents(spark, [*texts, mixed]), field).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:-1]] == sorted(SYLLABLES) * 10
    assert all(0.8 < r.score <= 1 for r in rows[:-1])
    assert rows[-1].lang_pred == "aa" and [x.lang for x in rows[-1].runs] == ["aa", "cc"]
    assert sum(x.n_words for x in rows[-1].runs) == 80 and abs(rows[-1].runs[0].n_words - 50) <= 2


def test_texts_without_letters_are_undetermined(spark):
    texts = [*ODD_TEXTS, "12 34 !?", "Ж", "٣"]
    rows = languages.detect_languages(documents(spark, texts), fitted(spark)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [not any(map(str.isalpha, t or "")) for t in texts]
    assert all((r.score == 0 and not r.runs) == (r.lang_pred == "und") for r in rows)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    field = languages.fit_field(docs)
    assert {r.lang_pred for r in languages.detect_languages(docs, field).collect()} == {"und"}
    assert languages.detect_languages(docs.limit(0), field).count() == 0
    empty = docs.withColumn("lang", F.lit("aa")).withColumn("text", F.lit(" "))
    assert languages.fit_field(empty).languages == []


def test_probabilities_equal_those_of_listing_all_labellings():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(5, 2, 3)), rng.normal(size=(3, 3))
    filled = np.array([[True, True]] * 3 + [[True, False]] * 2)
    single, pairs = languages._marginals(scores, filled, moves)
    expected_pairs = np.zeros((3, 3))
    for chain, size in enumerate((5, 3)):
        weights = {x: np.exp(sum(scores[t, chain, k] for t, k in enumerate(x)) + sum(moves[a, b] for a, b in zip(x, x[1:]))) for x in itertools.product(range(3), repeat=size)}
        whole = sum(weights.values())
        for t in range(size):
            expected = [sum(w for x, w in weights.items() if x[t] == k) / whole for k in range(3)]
            assert np.allclose(single[t, chain], expected)
        for x, w in weights.items():
            for a, b in zip(x, x[1:]):
                expected_pairs[a, b] += w / whole
    assert np.allclose(pairs, expected_pairs)


def test_a_long_text_is_labelled_as_in_one_chain(spark, monkeypatch):
    field = fitted(spark)
    text = " ".join(speech("aabbcc"[2 * (i % 3) :][:2], i, 23) for i in range(9))
    words = split_words(pa.array(["ka lo", text, None, "mi"]))
    cut = field.probabilities(words)
    monkeypatch.setattr(languages, "READ_WORDS", 1000)
    whole = field.probabilities(words)
    assert len(whole) == 9 * 23 + 3 and np.allclose(cut.sum(1), 1)
    assert (cut.argmax(1) == whole.argmax(1)).all() and np.abs(cut - whole).max() < 0.01
