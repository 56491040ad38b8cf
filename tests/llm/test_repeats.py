from __future__ import annotations

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from costscope.llm import repeats
from costscope.llm.automaton import SuffixAutomaton
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


@given(st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 2)), max_size=5), st.integers(1, 4))
def test_automaton_finds_the_runs_that_occur_twice(sequences, size):
    counts = Counter()
    for text, copies in sequences:
        for i in range(len(text) - size + 1):
            counts[text[i : i + size]] += copies
    automaton = SuffixAutomaton((list(text), copies) for text, copies in sequences)
    for text, _ in sequences:
        expected = [i + 1 >= size and counts[text[i + 1 - size : i + 1]] > 1 for i in range(len(text))]
        assert list(automaton.repeated_ends(list(text), size)) == expected


def expected_rows(texts, size):
    counts = Counter(tuple(w[i : i + size]) for w in map(words_of, texts) for i in range(len(w) - size + 1))
    for text in texts:
        words = words_of(text)
        gone = {j for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        yield len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]


def corpus():
    shared = prose(1, 60)
    texts = [f"{prose(i, 30)}\n{shared} {prose(i + 50, 20)}" for i in range(2, 9)]
    return [*texts, texts[0], shared.upper(), prose(70, 34) + " x", "y " + prose(70, 34), "z " * 90, prose(71, 3000), *ODD_TEXTS]


def check(spark, texts):
    got = repeats.remove_repeats(documents(spark, texts).withColumnRenamed("n_chars", "n_words"), 35).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, words_of(r.text)) for r in got] == list(expected_rows(texts, 35))
    assert [r.text is None for r in got] == [t is None for t in texts]
    return got


def test_removes_what_a_count_of_all_windows_finds(spark):
    got = check(spark, corpus())
    assert got[0].text.startswith("") and got[1].text.split("\n")[0] == corpus()[1].split("\n")[0]


def test_passages_that_many_documents_quote_are_dealt_out_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 2)
    check(spark, corpus())


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    a, b, c = (prose(i, 40) for i in (1, 2, 3))
    rows = [(3, f"{a} {b}"), (3, c), (4, f"x {a}"), (None, prose(5, 40)), (None, prose(6, 40))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 35).collect()
    assert sorted(" ".join(words_of(r.text)) for r in got) == sorted([b, c, "x", rows[3][1], rows[4][1]])


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0
