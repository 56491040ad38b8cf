"""Prediction by partial matching: a byte-context model of text.

The model is a trie of byte contexts up to ``ORDER`` bytes long with the counts
of the byte that follows.  A byte that was seen after the longest known context
is predicted from its count there; otherwise the model escapes to the next
shorter context, with the probability given by the number of different bytes
seen (method D), and leaves out of it the bytes that the longer context had
already ruled out.  A shorter context counts a byte once for each longer context
it follows, as only escapes lead there.  After the empty context, all bytes left are equally likely.

A text is scored as its lower-cased words joined by one space, and an end
symbol.  The counts are those of every run of ``ORDER + 1`` bytes in the training
documents.  They lie in a table that grows with the corpus.  The contexts of a
run all end alike, so the table is dealt out by the last ``SHARED`` bytes before
the predicted one: each part holds all that its longer contexts need, and the
shorter ones are few enough to broadcast.  The scores of the most frequent runs
are broadcast too; other runs get theirs by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.groups import whole_groups
from costscope.llm.storage import stored
from costscope.llm.text import Words, slices, split_words, sums_by_text

ORDER = 5
END = 10

#: Bytes before the predicted one by which runs are dealt out.
SHARED = 3

#: Runs whose scores are broadcast; the others' are joined.
FREQUENT_RUNS = 600_000

#: Words whose counts are broadcast; the others' are joined.
FREQUENT_WORDS = 1 << 17

_FAST_BITS = 20


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes to predict of all texts in a row, each text after ``ORDER`` end symbols, and where each text's part begins."""
    counts = np.maximum(words.counts, 1) + ORDER
    first = np.concatenate([[0], np.cumsum(counts)])
    lengths, starts = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
    at = np.arange(len(words.starts)) - words.first[words.doc] + first[words.doc] + ORDER
    lengths[at], starts[at] = words.ends - words.starts, words.starts
    ends = np.cumsum(lengths + 1)
    source = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - 1 - starts, lengths + 1)
    text = np.append(words.data, np.uint8(0))[np.minimum(source, len(words.data))]
    text[ends - 1] = 32
    last = np.ones(len(lengths), bool)
    last[at[:-1][words.doc[1:] == words.doc[:-1]]] = False
    text[ends[last] - 1] = END
    return text, np.append(0, ends)[first]


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict together with the ``ORDER`` bytes before it, as one number, and where each text's begin."""
    text, first = symbols(words)
    packed = np.zeros(max(0, len(text) - ORDER), np.uint64)
    for k in range(ORDER + 1):
        packed = packed << np.uint64(8) | text[k : k + len(packed)]
    inside = np.ones(len(packed), bool)
    for k in range(ORDER):
        inside[first[1:-1] - ORDER + k] = False
    return packed[inside], first - ORDER * np.arange(len(first))


class Trie:
    """Counts of runs of bytes, arranged by the length of the context before the last byte.

    ``leaves`` are runs with a context of ``order`` bytes.  With ``shorter``, a trie
    of the whole corpus, its contexts are taken from there, and ``leaves`` may be a
    part of the corpus that has all runs of each of its contexts longer than those.
    """

    def __init__(self, leaves: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: Trie | None = None):
        by_run = np.argsort(leaves)
        leaves, counts = leaves[by_run].astype(np.uint64), counts[by_run].astype(np.float64)
        self.levels: list[dict[str, np.ndarray]] = list(shorter.levels) if shorter else []
        lowest = len(self.levels)
        self.levels += [{} for _ in range(lowest, order + 1)]
        for level in range(order, lowest - 1, -1):
            contexts, begins, distinct = np.unique(leaves >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, begins) if len(begins) else np.zeros(0)
            self.levels[level] = {"runs": leaves, "counts": counts, "contexts": contexts, "total": total, "distinct": distinct.astype(np.float64)}
            if level:
                endings, inverse = np.unique(leaves & np.uint64(2 ** (8 * level) - 1), return_inverse=True)
                if level == lowest:
                    ending_counts = shorter.levels[level - 1]["counts"][np.searchsorted(shorter.levels[level - 1]["runs"], endings)]
                else:
                    ending_counts = np.bincount(inverse, minlength=len(endings)).astype(np.float64)
                # Of the next shorter context's counts, those of bytes that this context knows too.
                self.levels[level]["known"] = np.add.reduceat(ending_counts[inverse], begins) if len(begins) else np.zeros(0)
                leaves, counts = endings, ending_counts

    def scores(self, values: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run after the bytes before it."""
        scores = np.zeros(len(values))
        left = np.arange(len(values))
        known, ruled_out = np.zeros(len(values)), np.zeros(len(values))
        for level in range(len(self.levels) - 1, -1, -1):
            trie = self.levels[level]
            if not len(left) or not len(trie["runs"]):
                continue
            run = values[left] & np.uint64(2 ** (8 * (level + 1)) - 1)
            context = np.minimum(np.searchsorted(trie["contexts"], run >> np.uint64(8)), len(trie["contexts"]) - 1)
            there = trie["contexts"][context] == run >> np.uint64(8)
            new = np.where(there, trie["distinct"][context] - ruled_out[left], 0)
            whole = np.where(there, 2 * (trie["total"][context] - known[left]), 0)
            at = np.minimum(np.searchsorted(trie["runs"], run), len(trie["runs"]) - 1)
            found = there & (trie["runs"][at] == run)
            escaped = there & ~found & (new > 0)
            scores[left[found]] += np.log10((2 * trie["counts"][at[found]] - 1) / whole[found])
            scores[left[escaped]] += np.log10(new[escaped] / whole[escaped])
            ruled_out[left] = np.where(there, trie["distinct"][context], ruled_out[left])
            known[left] = np.where(there, trie["known"][context], 0) if level else 0
            left = left[~found]
        scores[left] -= np.log10(256 - ruled_out[left])
        return scores


class RunScores:
    """Scores of some runs, by a hash table for most of them and by their order for the others."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, scores: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.scores = runs[order], scores[order]
        by_count = np.argsort(counts, kind="stable")
        slots = self._slots(runs[by_count])
        self.fast_runs, self.fast_scores = np.full(1 << _FAST_BITS, 2**64 - 1, np.uint64), np.zeros(1 << _FAST_BITS)
        self.fast_runs[slots], self.fast_scores[slots] = runs[by_count], scores[by_count]

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FAST_BITS)).astype(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each run, 0 where it isn't held, and the positions of those that aren't."""
        slots = self._slots(values)
        scores = self.fast_scores[slots]
        rest = np.flatnonzero(self.fast_runs[slots] != values)
        scores[rest] = 0
        if not len(rest) or not len(self.runs):
            return scores, rest
        at = np.minimum(np.searchsorted(self.runs, values[rest]), len(self.runs) - 1)
        held = self.runs[at] == values[rest]
        scores[rest[held]] = self.scores[at[held]]
        return scores, rest[~held]


@dataclass
class Model:
    """Runs of bytes and words of the training texts with their counts.

    ``runs`` (value, n) and ``words`` (word, n), which has hashes, are complete and lie
    in shared storage.  ``short`` has the contexts of less than ``SHARED`` bytes.  The
    most frequent runs' scores and words' counts are broadcast as well, the latter
    in order of their hash.  The end symbol counts as a word; ``tokens`` and
    ``distinct`` include it.
    """

    runs: DataFrame
    short: Trie
    frequent_runs: RunScores
    words: DataFrame
    frequent: np.ndarray
    frequent_counts: np.ndarray
    ends: int
    tokens: int
    distinct: int

    def word_score(self, count: np.ndarray) -> np.ndarray:
        """log10 of the smoothed frequency of words that were seen ``count`` times."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` from the smallest count ``n`` on that leaves ``limit`` rows at most."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    fitting = sizes["n"][sizes["count"].cumsum() <= limit]
    return counts.where(F.col("n") >= int(fitting.min())) if len(fitting) else counts.limit(0)


def _ending(run: Column, length: int) -> Column:
    """The last ``length`` bytes of runs."""
    return run.bitwiseAND(F.lit(2 ** (8 * length) - 1))


def _collected(df: DataFrame) -> list[np.ndarray]:
    """Columns of 64-bit integers, without an object for each row."""
    return [column.to_numpy() for column in df.toArrow().columns]


def fit(docs: DataFrame) -> Model:
    """Count every text in ``docs``; null reads as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"run": [], "word": []}
        for batch in slices(batches):
            words = split_words(batch["text"], lower=True)
            for kind, values in (("run", runs(words)[0]), ("word", words.hashes)):
                sums[kind].append(np.unique(values, return_counts=True))
                if sum(len(x[0]) for x in sums[kind][1:]) > 1_000_000:
                    sums[kind] = [_added(sums[kind])]
        for kind, parts in sums.items():
            values, counts = _added(parts) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            for at in range(0, len(values), 1 << 18):
                part = slice(at, at + (1 << 18))
                found = pa.array(values[part].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([kind == "run"] * len(found)), found, pa.array(counts[part])], ["is_run", "value", "n"])

    counts = docs.select("text").mapInArrow(count, "is_run boolean, value bigint, n bigint")
    counts = stored(counts.groupBy("is_run", "value").agg(F.sum("n").alias("n")))
    every_run = counts.where("is_run").select("value", "n")
    # A shorter context counts a byte once for each longer context.
    longer = every_run.select(_ending(F.col("value"), SHARED + 1).alias("value")).distinct()
    short = longer.groupBy(_ending(F.col("value"), SHARED).alias("value")).agg(F.count("*").alias("n"))
    short_runs, short_counts = _collected(short)
    total = F.sum("n").over(Window.partitionBy(F.shiftright("value", 8)))
    top_runs, top_counts, totals = _collected(_most_frequent(every_run.withColumn("total", total), FREQUENT_RUNS))
    words = counts.where("not is_run").select(F.col("value").alias("word"), "n")
    frequent, frequent_counts = _collected(_most_frequent(words, FREQUENT_WORDS))
    order = np.argsort(frequent.view(np.uint64))
    ends = docs.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return Model(
        every_run, Trie(short_runs.view(np.uint64), short_counts, SHARED - 1),
        RunScores(top_runs.view(np.uint64), top_counts, np.log10((2 * top_counts - 1) / (2 * totals))),
        words, frequent.view(np.uint64)[order], frequent_counts[order],
        ends, tokens + ends, distinct + (ends > 0),
    )


def _joined_scores(asked: DataFrame, runs: DataFrame, shared: Broadcast[Model]) -> DataFrame:
    """``value`` and ``score`` of the distinct runs ``asked`` (value), from the counts of all ``runs`` that share their contexts."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "ending"):
            values, counts = table["value"].to_numpy().view(np.uint64), table["n"].to_numpy()
            wanted = values[counts == 0]
            if len(wanted):
                scores = Trie(values[counts > 0], counts[counts > 0], shorter=shared.value.short).scores(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(scores)], ["value", "score"])

    rows = runs.unionByName(asked.withColumn("n", F.lit(0).cast("bigint")))
    rows = rows.withColumn("ending", _ending(F.shiftright("value", 8), SHARED))
    return rows.repartition("ending").sortWithinPartitions("ending").mapInArrow(rate, "value bigint, score double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The model's and a word-frequency model's log10 probability of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (those seen in
    training), base_score (sum of ``Model.word_score``) and score (``Trie.scores``' sum).  A
    null text reads as empty and has only its end; repeated rows are scored
    one by one.
    """
    runs_seen, words, model = model.runs, model.words, replace(model, runs=None, words=None)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            words = split_words(batch["text"], lower=True)
            values, first = runs(words)
            at = np.minimum(np.searchsorted(model.frequent, words.hashes), max(0, len(model.frequent) - 1))
            frequent = model.frequent[at] == words.hashes if len(model.frequent) else np.zeros(len(at), bool)
            base = np.zeros(len(at))
            base[frequent] = model.word_score(model.frequent_counts[at[frequent]])
            rare = words.hashes[~frequent].view(np.int64)
            offsets = np.append(0, np.cumsum(~frequent))[words.first].astype(np.int32)
            scores, missing = model.frequent_runs.find(values)
            run_offsets = np.searchsorted(missing, first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(row + np.arange(batch.num_rows)), pa.array(words.counts + 1),
                    pa.array(sums_by_text(frequent, words.first) + (model.ends > 0)),
                    pa.array(sums_by_text(base, words.first) + model.word_score(model.ends)),
                    pa.array(sums_by_text(scores, first)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare)),
                    pa.ListArray.from_arrays(pa.array(run_offsets), pa.array(values[missing].view(np.int64))),
                ],
                ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare", "rare_runs"],
            )
            row += batch.num_rows

    schema = "doc_id bigint, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, rare_runs array<bigint>"
    rated = stored(docs.select("doc_id", "text").mapInArrow(rate, schema))
    count = F.coalesce("n", F.lit(0))
    rare = (
        rated.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
        .agg(F.sum((count > 0).cast("bigint")).alias("known"), F.sum(F.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))).alias("base"))
    )
    missing = rated.select("row", F.explode("rare_runs").alias("value"))
    rare_runs = missing.join(_joined_scores(missing.select("value").distinct(), runs_seen, shared), "value").groupBy("row").agg(F.sum("score").alias("rest"))
    return rated.drop("rare", "rare_runs").join(rare, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values over all parts with the sums of their counts."""
    values, inverse = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
    return values, np.bincount(inverse, np.concatenate([x[1] for x in parts]), len(values)).astype(np.int64)
