from __future__ import annotations

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from costscope.llm import spelling
from costscope.llm.storage import stored
from tests.llm.rows import documents


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences: list[str | None]) -> set[tuple]:
    """The result by comparing all words."""
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if is_near(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: x if x and n[x] >= 5 * n[w] else None for w, x in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_groups_equal_those_of_comparing_all_words(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(60)]
    words: list[str | None] = [None, None, "", "aaaaaaaa", "aaaaaaa"]
    for stem in stems:
        word = stem
        for times in (150, 30, 6, 5):  # chains of variants, each rarer than the one before
            words += [word] * times
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abéz") + word[at + 1 :], word[:at] + "ß" + word[at:]])
    found = spelling.group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(words)
    assert sum(r[1] is not None and r[2] != r[1] for r in rows) > 5


@given(st.text("abc", min_size=5, max_size=12), st.integers(0, 11), st.sampled_from("abcd"), st.integers(0, 2), st.sets(st.sampled_from("abcd^$"), max_size=4))
def test_near_words_meet_in_a_list(word, at, letter, kind, frequent):
    at %= len(word)
    other = [word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :], word[:at] + letter + word[at:]][kind]
    if len(other) < spelling.LEAST_CHARACTERS or other == word:
        return
    dictionary: Counter[str] = Counter()
    for x in (f"^{word}$", f"^{other}$"):
        dictionary.update(x[i : i + 2] for i in range(len(x) - 1))
        dictionary.update(x[i : i + 3] for i in range(len(x) - 2) if x[i] in frequent)
    assert spelling.merged_lists(word, dictionary) & spelling.merged_lists(other, dictionary)


def test_words_of_texts(spark):
    texts = [None, "", "Ärger, ÄRGER! x7y", "naïve×÷"]
    found = sorted(tuple(r) for r in spelling.words_of(documents(spark, texts)).collect())
    assert found == [(2, "x"), (2, "y"), (2, "Ärger"), (2, "Ärger"), (3, "naïve×÷")]


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_not_broadcast(spark):
    words = stored(spark.createDataFrame([("letter", 9), ("letters", 50), ("lettres", 7)], "word string, n bigint"))
    occurrences = spark.createDataFrame([(w,) for w in ["letter"] * 5 + ["letters"] * 25], "word string")
    for found in (spelling.near_words(words), spelling.group_spellings(occurrences)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
