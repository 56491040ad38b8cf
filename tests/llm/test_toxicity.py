from __future__ import annotations

import random

import pyarrow as pa

from costscope.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents

# Invented insults, so that the test holds no real ones.
INSULTS = ["blorkhead", "snivelwart", "grubnuzzle", "moldbrain", "dripsock"]
SYLLABLES = ["an", "er", "tion", "the", "re", "sta", "in", "ou", "ble", "ment", "cor", "di"]


def made_up(seed: int, insults: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(120)]
    for _ in range(insults):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def labelled(spark, n: int):
    texts = [made_up(i, 4 if i % 3 == 0 else 0) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)], "doc_id bigint, toxic int")
    return documents(spark, texts), labels


def test_held_out_texts_are_told_apart(spark):
    model = toxicity.fit_toxicity(*labelled(spark, 400))
    texts = [made_up(10_000 + i, 4 if i % 2 else 0) for i in range(200)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, texts), model).collect()}
    assert sum(found[i].predicted == i % 2 for i in range(200)) >= 190
    assert all((r.score >= 0.7) == (r.predicted == 1) and 0 <= r.score <= 1 for r in found.values())


def test_odd_rows_and_further_columns(spark):
    docs, labels = labelled(spark, 120)
    odd = spark.createDataFrame([(None, 1), (3, None), (5, 7), (0, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs.selectExpr("*", "1 as toxic", "2 as score"), labels.union(odd).selectExpr("*", "'x' as text"))
    texts = [*ODD_TEXTS, made_up(1, 0) * 200]
    rows = toxicity.score_toxicity(documents(spark, texts).selectExpr("*", "2 as score", "3 as predicted"), model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert sorted(scores) == list(range(len(texts)))
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[5]
    assert toxicity.score_toxicity(documents(spark, ["x"]).limit(0), model).count() == 0


def test_nothing_is_toxic_without_labels_of_both_kinds(spark):
    docs, labels = labelled(spark, 30)
    for some in (labels.limit(0), labels.where("toxic = 0")):
        model = toxicity.fit_toxicity(docs, some)
        assert not any(r.predicted for r in toxicity.score_toxicity(docs, model).collect())


def test_gains_do_not_depend_on_neighbouring_texts():
    model = toxicity.train([made_up(i, 0) for i in range(60)], [made_up(i, 4) for i in range(60, 120)])
    texts = [made_up(i, i % 5) for i in range(20)] + [None, ""]
    together = toxicity.GainMeter(model).gains(pa.array(texts))
    assert together.tolist() == [toxicity.GainMeter(model).gains(pa.array([x], pa.string()))[0] for x in texts]
