from __future__ import annotations

from collections import Counter

import numpy as np

from costscope.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def counted(text):
    words = words_of(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = Counter(x for x in (text or "").split("\n") if words_of(x))
    return (
        len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), sum(n - 1 for n in lines.values()),
        len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_statistics_agree_with_plain_counting(spark):
    texts = [*ODD_TEXTS, prose(1, 60), "x\nx\nx \n y|<b> & z\nx", "a b c " * 40, prose(2, 500, 20), " ".join(f"{i}" for i in range(50))]
    docs = documents(spark, texts)
    got = quality.rate_documents(docs, np.zeros(quality.BUCKETS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in got] == [counted(t) for t in texts]
    assert [r.kept for r in got] == [not r.base_failed for r in got]


def test_ratio_rejects_what_trusted_text_never_looks_like(spark, monkeypatch):
    monkeypatch.setattr(quality, "PRIOR_GRAMS", 1000)
    good = [prose(i, 120) for i in range(60)]
    junk = [" ".join(f"{w.upper()}%%{i}|" for w in prose(i, 120).split()) for i in range(100, 120)]
    docs = documents(spark, good + junk)
    ratio = quality.fit_ratio(docs, docs.where("doc_id < 30"))
    kept = [r.doc_id for r in quality.keep_good(docs, ratio).orderBy("doc_id").collect()]
    assert kept == list(range(60))
    assert quality.keep_good(docs, ratio).columns == docs.columns


def test_without_trusted_documents_nothing_is_rejected_by_the_ratio(spark):
    docs = documents(spark, [prose(1, 90), "%% " * 3])
    assert abs(quality.fit_ratio(docs, docs.limit(0))).max() < 1e-9
    assert quality.rate_documents(docs.limit(0), quality.fit_ratio(docs.limit(0), docs)).count() == 0
