"""Groups of words that are spelling variants of each other, found through a gram index.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Comparing all words would take time that grows with their square, so
near words are found by what an edit must leave alike:

1. A dictionary of grams is drawn from the words: all pairs of characters, and
   the triples that begin with a frequent pair.
2. Each place of a word begins one gram, the longest that the dictionary allows.
   Which one depends on its own characters only, so an edit changes just the
   grams that cover its place.  Their largest number is the word's bound.
3. Near words therefore share all grams but that many.  The rarest ``MERGED`` that
   they share stand among the first of either word's grams, rarest first; each
   such choice of grams is a list that the word enters, and words that meet in a
   list are compared.

A list for a single gram would hold a share of all words, however many there
are; one for three rare grams holds few.

Joins with list entries or stored forms carry the hint ``merge``: Spark judges a table by its compressed files, and
not by the rows made from it, of which each word has 20 or more.  It would take
large tables for small ones and collect them in the driver's memory to broadcast them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.storage import stored

#: A pair of characters is frequent if it occurs so often per word.
FREQUENT_SHARE = 0.001

#: Grams whose lists are merged.
MERGED = 3

#: Fewest characters of a word: an edit then leaves at least ``MERGED`` grams alike.
LEAST_CHARACTERS = 5


def words_of(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in ``docs`` (doc_id, text), with A-Z turned to a-z; none for null texts."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(letters), 0)).alias("word"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """How often each gram of the dictionary occurs in ``words``; ``^`` and ``$`` mark a word's ends.

    There are at most as many pairs as the alphabet has, and few frequent ones, so
    the dictionary's size doesn't grow with the words.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def counts(size: int) -> DataFrame:
        places = F.sequence(F.lit(1), F.length(marked) - (size - 1))
        return words.select(F.explode(F.transform(places, lambda i: F.substring(marked, i, size))).alias("gram")).groupBy("gram").count()

    pairs = {x["gram"]: x["count"] for x in counts(2).collect()}
    limit = FREQUENT_SHARE * words.count()
    frequent = [x for x, n in pairs.items() if n > limit]
    triples = counts(3).where(F.substring("gram", 1, 2).isin(frequent)).collect()
    return pairs | {x["gram"]: x["count"] for x in triples}


def grams(word: str, dictionary: dict[str, int]) -> tuple[list[str], int]:
    """The gram that begins at each place of a word, and how many of them an edit can change at most."""
    marked = f"^{word}$"
    found = [marked[i : i + 3] if marked[i : i + 3] in dictionary else marked[i : i + 2] for i in range(len(marked) - 1)]
    covering = np.zeros(len(marked) + 3, int)
    for i, gram in enumerate(found):
        covering[i : i + len(gram)] += 1
    return found, int(covering.max())


def merged_lists(word: str, dictionary: dict[str, int]) -> set[int]:
    """Numbers of the lists that a word enters; near words have one in common."""
    found, bound = grams(word, dictionary)
    seen: Counter[str] = Counter()
    ranked = []
    for gram in found:
        ranked.append((dictionary[gram], gram, seen[gram]))
        seen[gram] += 1
    ranked.sort()
    names = [f"{gram}{n}" for _, gram, n in ranked[: bound + MERGED]]
    return {xxhash.xxh64_intdigest(" ".join(x)) - 2**63 for x in combinations(names, MERGED)}


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct words of ``LEAST_CHARACTERS`` or more, and their number ``n``.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [merged_lists(word, dictionary.value) for word in batch["word"].to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
            numbers = pa.array([x for y in lists for x in y], pa.int64())
            yield pa.RecordBatch.from_arrays([numbers, batch["word"].take(rows), batch["n"].take(rows)], ["list", "word", "n"])

    entries = words.select("word", "n").mapInArrow(enter, "list bigint, word string, n bigint")
    others = entries.select("list", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # One direction is compared and then turned round.
    close = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
    pairs = entries.join(others.hint("merge"), "list").where(close).where(F.levenshtein("word", "near", 1) == 1)
    pairs = pairs.groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n"))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every row of ``forms`` (word, form)."""
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        # Each round doubles the steps taken.
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(words: DataFrame, least_characters: int = 6, least_count: int = 5, times_as_frequent: int = 5) -> DataFrame:
    """One row per frequent word with the spelling that it is most likely a variant of.

    ``words`` has a row per occurrence, with a column ``word``; null words are left out.
    Words of ``least_characters`` and more that occur ``least_count`` times take part.
    ``form`` is the near word that occurs most, ties to the smallest by code points,
    if it is ``times_as_frequent`` times as frequent as the word, else null; ``root``
    is where following forms ends, the word itself without one.  Also returns the
    number of occurrences ``n``, of near words ``n_near`` and of the form's, ``form_n``.
    """
    if least_characters < LEAST_CHARACTERS:
        raise ValueError(f"words need {LEAST_CHARACTERS} characters or more")
    counted = stored(
        words.where(F.length("word") >= least_characters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )
    best = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = counted.join(best, "word", "left").select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    known = F.coalesce(F.col("form_n") >= times_as_frequent * F.col("n"), F.lit(False))
    found = stored(found.select(
        "word", F.when(known, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
