from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from costscope.llm.text import repeated, slices, split_words
from tests.llm.rows import words_of

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\n\t |", max_size=12), max_size=8)


@given(TEXTS)
def test_words_lines_and_windows_agree_with_a_regular_expression(texts):
    words = split_words(pa.array(texts, pa.string()))
    got = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    assert got == [w for t in texts for w in words_of(t)]
    assert words.counts.tolist() == [len(words_of(t)) for t in texts]
    same = {}
    for word, number in zip(got, words.hashes.tolist()):
        assert same.setdefault(word, number) == number
    assert len(set(same.values())) == len(same)

    at, hashes = words.windows(2)
    expected = [(a, b) for t in texts for a, b in zip(words_of(t), words_of(t)[1:])]
    assert [(got[i], got[i + 1]) for i in at] == expected
    assert len(set(hashes.tolist())) == len(set(expected))

    docs, lines = words.line_hashes()
    expected = [(i, line) for i, t in enumerate(texts) for line in (t or "").split("\n") if words_of(line)]
    assert docs.tolist() == [i for i, _ in expected]
    assert len(set(lines.tolist())) == len({line for _, line in expected})


@given(st.lists(st.integers(0, 5)))
def test_repeated_marks_every_copy(values):
    assert repeated(np.array(values, np.uint64)).tolist() == [values.count(x) > 1 for x in values]


def test_slices_keep_every_row_in_order():
    batch = pa.record_batch({"text": ["x" * n for n in (1, 50, 2, 2, 300, 1)] + [None], "n": range(7)})
    parts = list(slices(iter([batch, batch.slice(0, 0)]), size=40))
    assert [x for p in parts for x in p["n"].to_pylist()] == list(range(7))
    assert len(parts) > 2
