from __future__ import annotations

import random
import re

from costscope.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = {label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p, label in licenses.PHRASES.items()}
    every = sorted(i for x in places.values() for i in x)
    return len(words), len(every), every[0] if every else None, every[-1] if every else None, ",".join(sorted(k for k, x in places.items() if x))


def test_phrases_agree_with_plain_search(spark):
    texts = [
        *ODD_TEXTS, "CC-BY cc by, by cc by", "GNU General\nPublic  License: all rights reserved. All RIGHTS reserved!", "success by accccc by",
        "general public license", "all rights", f"{prose(1, 300)} cc/by", "Kelvin İ cc\x7fby", "xcc by cc byx",
    ]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [plain(t) for t in texts]
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)


def test_templates_are_found_by_the_places_of_their_words(spark):
    texts = {
        "Released under the MIT License.": "mit", "x Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Permission is hereby granted, free of charge, to any human obtaining a copy of that program": "mit",
        "permission to use the MIT campus needs a license": "", "released the license under MIT": "", "mozilla and a public license": "",
    }
    rows = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in rows)


def test_other_wordings_are_judged_by_the_share_of_words_in_place(spark):
    texts = {
        "Licensed under the MIT License": ("mit", 4 / 5), "x is distributed under the MIT license.": ("mit", 4 / 5), "under the MIT License": ("mit", 4 / 5),
        "Licensed under the Mozilla Public License 2.0": ("mpl-2.0", 1), "Mozilla Public License, version 2.0": ("mpl-2.0", 6 / 9),
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ("mpl-2.0", 1), "Licensed under the Mozilla Public License 1.1": ("", 0),
        "Available under the Apache License 2.0": ("apache-2.0", 6 / 7), "Apache License\nVersion 2.0, January 2004": ("apache-2.0", 5 / 8),
        "Some MIT license texts differ": ("", 0),
    }
    rows = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [(r.labels, round(r.score, 6)) for r in rows] == [(label, round(share, 6)) for label, share in texts.values()]


def test_the_index_finds_what_trying_every_template_finds(spark):
    rng = random.Random(4)
    words = " ".join(text for _, text, _ in licenses.TEMPLATES).split()
    texts = []
    for _, text, _ in licenses.TEMPLATES * 4:
        parts = [w if rng.random() < 0.9 else rng.choice(words) for w in text.split()]
        texts.append(" ".join([*rng.choices(words, k=rng.randrange(4)), *parts[rng.randrange(3) :], *rng.choices(words, k=3)]))
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        found, best = set(filter(None, row.base_labels.split(","))), 0
        split = texts[row.doc_id].split()
        for label, text, key in licenses.TEMPLATES:
            parts, phrase = text.split(), key.split()
            at = text[: text.index(key)].count(" ")
            for i in range(len(split)):
                if split[i : i + len(phrase)] == phrase:
                    share = sum(0 <= i - at + k < len(split) and split[i - at + k] == w for k, w in enumerate(parts)) / len(parts)
                    if share >= licenses.MIN_SHARE:
                        found.add(label)
                        best = max(best, share)
        assert row.labels == ",".join(sorted(found))
        assert row.score == (1 if row.n_base else best)


def test_no_documents(spark):
    assert licenses.scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
