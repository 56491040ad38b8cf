"""Search for licence notices by a positional index of rare words.

A template can only stand where its key phrase does.  So the index lists, for each
word that is among the two rarest of some key phrase, the templates that have it and
its place in the phrase.  Each such word of a file yields its templates with the place
where their phrase would begin; what both rare words agree on is verified by the whole
phrase and scored by the share of the template's words that are in place.  The
work follows the rare words that a file has, not the number of templates.  Short
phrases that decide by themselves are counted too.

Everything happens within a row, in built-in functions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand, with its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of licences and usual notices: label, words, key phrase that must be complete.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("apache-2.0", "licensed under the apache license 2 0", "apache license 2"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("boost-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights", "waived all copyright"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla public license version 2"),
    ("mpl-2.0", "licensed under the mozilla public license 2 0", "mozilla public license 2"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "in no event will the authors"),
]

#: Share of a template's words that must be in place.
MIN_SHARE = 0.6

#: ASCII characters other than letters and digits separate words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[0-9a-z\x80-\x{10FFFF}]++"


def _rare_places(key: str) -> list[int]:
    """Places of the two words of a key phrase that the fewest templates have, rarest and then longest first."""
    texts = [set(words.split()) for _, words, _ in TEMPLATES]
    words = key.split()
    idf = [math.log(len(texts) / sum(w in t for t in texts)) for w in words]
    return sorted(range(len(words)), key=lambda i: (-idf[i], -len(words[i]), i))[:2]


def _postings(rank: int) -> dict[str, list[tuple[int, int]]]:
    """For each word that is the rarest (0) or second rarest (1) of a key phrase: those templates, and its places in the phrases."""
    found = defaultdict(list)
    for number, (*_, key) in enumerate(TEMPLATES):
        place = _rare_places(key)[rank]
        found[key.split()[place]].append((number, place))
    return found


def _telling_words() -> list[str]:
    """Long words of which every phrase and key phrase has one, but for those with "cc by"; other files needn't be split."""
    left = [{w for w in p.split() if len(w) >= 6} for p in (*PHRASES, *(key for *_, key in TEMPLATES)) if not p.startswith("cc by")]
    words = []
    while left:
        counts = Counter(w for p in left for w in p)
        words.append(min(counts, key=lambda w: (-counts[w], w)))
        left = [p for p in left if words[-1] not in p]
    return words


def _begins(words: Column, rank: int) -> Column:
    """Templates of the file's rarest or second rarest words, and where their key phrases would begin."""
    postings = _postings(rank)
    entries = [(F.lit(w), F.array(*(F.struct(F.lit(t).alias("template"), F.lit(p).alias("place")) for t, p in x))) for w, x in postings.items()]
    index = F.create_map(*(x for entry in entries for x in entry))
    listed = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda x: x["word"].isin(*postings))
    return F.flatten(F.transform(listed, lambda x: F.transform(
        F.element_at(index, x["word"]), lambda p: F.struct(p["template"].alias("template"), (x["place"] - p["place"]).alias("begin")))))


def _notices(words: Column) -> Column:
    """Label of each template whose key phrase is complete, and the share of the template's words that are in place."""
    strings = lambda text: F.array(*map(F.lit, text.split()))
    templates = F.array(*(
        F.struct(F.lit(label).alias("label"), strings(text).alias("words"), strings(key).alias("key"), F.lit(text[: text.index(key)].count(" ")).alias("at"))
        for label, text, key in TEMPLATES
    ))
    agreed = F.filter(F.array_intersect(_begins(words, 0), _begins(words, 1)), lambda x: x["begin"] >= 0)
    tried = F.transform(agreed, lambda x: F.struct(x["begin"].alias("begin"), F.get(templates, x["template"]).alias("template")))
    complete = F.filter(tried, lambda x: F.slice(words, x["begin"] + 1, F.size(x["template"]["key"])) == x["template"]["key"])

    def share(x: Column) -> Column:
        first = x["begin"] - x["template"]["at"]
        in_place = F.filter(x["template"]["words"], lambda w, i: F.coalesce(F.get(words, first + i) == w, F.lit(False)))
        return F.size(in_place) / F.size(x["template"]["words"])

    return F.transform(complete, lambda x: F.struct(x["template"]["label"].alias("label"), share(x).alias("share")))


def _places(words: Column, phrase: str) -> Column:
    """Where a phrase begins in the file."""
    parts = phrase.split()
    first = F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
    return F.filter(first, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and labels of every row of ``docs`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and last_word
    (the first and last of them, counted in words from 0; null without any),
    base_labels and labels (sorted, joined by commas; the latter with those of
    ``TEMPLATES``) and score, 1 if a phrase was found and else the best share of a
    template.  A null or empty text has no words, no labels and score 0; repeated
    rows get equal results and other columns are ignored.
    """
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("_text"))
    split = F.split(F.trim(F.regexp_replace("_text", _BETWEEN, " ")), " ")
    possible = F.col("_text").contains("cc") & F.col("_text").rlike("cc[^a-z0-9]+by")
    for word in _telling_words():
        possible = possible | F.col("_text").contains(word)
    rows = texts.select("doc_id", F.regexp_count("_text", F.lit(_WORD)).cast("bigint").alias("n_words"), F.when(possible, split).otherwise(F.array().cast("array<string>")).alias("_words"))
    words = F.col("_words")
    rows = rows.select(
        "doc_id", "n_words", F.struct(*(_places(words, p).alias(label) for p, label in PHRASES.items())).alias("_places"), _notices(words).alias("_notices")
    )
    all_places = F.concat(*(F.col("_places")[label] for label in PHRASES.values()))
    base = F.filter(F.array(*(F.when(F.size(F.col("_places")[label]) > 0, label) for label in PHRASES.values())), lambda x: x.isNotNull())
    found = F.filter("_notices", lambda x: x["share"] >= MIN_SHARE)
    return rows.select(
        "doc_id", "n_words", F.size(all_places).cast("bigint").alias("n_base"),
        F.array_min(all_places).cast("bigint").alias("first_word"), F.array_max(all_places).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform(found, lambda x: x["label"]))), ",").alias("labels"),
        F.when(F.size(all_places) > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(found, lambda x: x["share"])), F.lit(0.0))).alias("score"),
    )
