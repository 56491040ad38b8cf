"""Removal of passages that occur more than once in a corpus.

A word is removed if some window of ``min_words`` consecutive words of one
document covers it whose words also occur in that order anywhere else, in the
same document included.  All copies go.

A corpus is too large for one suffix automaton, and streaming every document
through the automata of all its parts would take time that grows with its
square.  So passages that could match are brought together first:

1. Each window is owned by its anchor, the run of ``ANCHOR_WORDS`` words in it
   with the smallest hash.  Equal windows have equal anchors, so only windows
   whose anchor occurs elsewhere can match.
2. Windows in a row that share an anchor form a passage of fewer than
   ``2 * min_words`` words.  Passages with equal anchors are shuffled to one
   task, equal passages as one row with their number of copies.
3. These passages are the task's shard of reference text.  It builds a suffix
   automaton per anchor and streams the passages through it; the lengths matched
   tell which windows occur twice or more.
4. An anchor with more than ``SHARD_PASSAGES`` distinct passages, as at the edges
   of text that very many documents quote, is dealt out by single windows instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.automaton import SuffixAutomaton
from costscope.llm.bitmap import collect_bitmap, marked, slot
from costscope.llm.groups import whole_groups
from costscope.llm.storage import stored
from costscope.llm.text import Words, mix, range_hashes, slices, split_words
from costscope.operators.budgets import broadcast_if_small

ANCHOR_WORDS = 8
SHARD_PASSAGES = 1000

_ID = "_row_id"


def _passages(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first word and end of every passage."""
    at = np.arange(max(0, len(words.starts) - min_words + 1))
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    runs = np.arange(len(words.starts) - ANCHOR_WORDS + 1)
    hashes = range_hashes(words.hashes, runs, runs + ANCHOR_WORDS)
    anchors = at + np.lib.stride_tricks.sliding_window_view(hashes, min_words - ANCHOR_WORDS + 1).argmin(1)
    inside = at + min_words <= words.first[words.doc[at] + 1]
    at, anchors = at[inside], anchors[inside]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(at)) - 1 if len(at) else begins
    return hashes[anchors[begins]], at[begins], at[last] + min_words


def _anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """Every anchor of every document as often as it owns a passage there."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            anchors, first, _ = _passages(words, min_words)
            rows = batch[_ID].take(pa.array(words.doc[first]))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), rows], ["anchor", _ID])

    return docs.select(_ID, "text").mapInArrow(find, f"anchor bigint, {_ID} bigint")


def _chooser(ids: DataFrame, wanted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the rows whose id may be among ``ids``, or all others; rows bring the column ``_slot``, which goes."""
    bitmap = ids.sparkSession.sparkContext.broadcast(collect_bitmap(ids, _ID))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = marked(bitmap.value, batch["_slot"].to_numpy()) == wanted
            yield batch.filter(pa.array(rows)).drop_columns("_slot")

    return choose


def _candidates(docs: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """Passages at repeated anchors: one row per document and distinct passage, with all places where it begins."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            hashes, first, end = _passages(words, min_words)
            wanted = batch["anchors"].flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(batch.num_rows), batch["anchors"].value_lengths().to_numpy())
            keys = mix(hashes ^ mix(words.doc[first].astype(np.uint64)))
            chosen = np.flatnonzero(np.isin(keys, mix(wanted ^ mix(owner.astype(np.uint64)))))
            if not len(chosen):
                continue
            same = mix(keys[chosen] ^ range_hashes(words.hashes, first[chosen], end[chosen]))
            order = np.argsort(same, kind="stable")
            heads = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
            kept = chosen[order[heads]]
            places = first[chosen[order]] - words.first[words.doc[first[chosen[order]]]]
            data = words.data.tobytes()
            texts = [b" ".join(data[a:b].split()) for a, b in zip(words.starts[first[kept]].tolist(), words.ends[end[kept] - 1].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), pa.array(places.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[kept].view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string()), batch[_ID].take(pa.array(words.doc[first[kept]])), lists],
                ["anchor", "passage", _ID, "places"],
            )

    repeated = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    by_doc = stored(anchors.join(repeated, "anchor", "left_semi").groupBy(_ID).agg(F.collect_set("anchor").alias("anchors")))
    texts = docs.select(_ID, "text")
    joined = texts.withColumn("_slot", slot(_ID)).mapInArrow(_chooser(by_doc, True), texts.schema).join(by_doc, _ID)
    return joined.mapInArrow(cut, f"anchor bigint, passage string, {_ID} bigint, places array<int>").withColumn("passage_id", F.xxhash64("anchor", "passage"))


def _match(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Windows of each passage that its anchor's suffix automaton finds twice or more, as bits from the first window on."""
    for table, at in whole_groups(batches, "anchor"):
        copies = table["copies"].to_numpy()
        sizes = np.diff(at)
        texts, bits = table["passage"], np.zeros(table.num_rows, np.int64)
        single = at[:-1][(sizes == 1) & (copies[at[:-1]] > 1)]
        for row in single.tolist():
            bits[row] = 2 ** (texts[row].as_py().count(" ") + 2 - min_words) - 1
        for begin, size in zip(at[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            passages = [x.split(" ") for x in texts.slice(begin, size).to_pylist()]
            automaton = SuffixAutomaton(zip(passages, copies[begin : begin + size].tolist()))
            for row, passage in enumerate(passages, begin):
                ends = list(automaton.repeated_ends(passage, min_words))[min_words - 1 :]
                bits[row] = sum(1 << i for i, found in enumerate(ends) if found)
        found = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([table["passage_id"].combine_chunks().take(pa.array(found)), pa.array(bits[found])], ["passage_id", "windows"])


def _repeated_windows(candidates: DataFrame, min_words: int) -> DataFrame:
    """``passage_id`` and ``windows``, the repeated windows of a passage as bits, where it has any."""
    passages = candidates.groupBy("anchor", "passage_id", "passage").agg(F.sum(F.size("places")).alias("copies"))
    passages = stored(passages)
    # They are at most one in ``SHARD_PASSAGES`` passages.
    large = broadcast_if_small(passages.groupBy("anchor").count().where(F.col("count") > SHARD_PASSAGES).select("anchor"))
    small = passages.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    matched = small.mapInArrow(lambda x: _match(x, min_words), "passage_id bigint, windows bigint")
    words = F.split("passage", " ")
    single = (
        passages.join(large, "anchor", "left_semi").withColumn("words", words)
        .select("passage_id", "copies", "words", F.explode(F.sequence(F.lit(0), F.size("words") - min_words)).alias("at"))
        .select("passage_id", "copies", "at", F.array_join(F.slice("words", F.col("at") + 1, min_words), " ").alias("window"))
        .select("passage_id", "copies", "at", F.sha2("window", 256).alias("window"))
    )
    again = single.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    dealt = single.join(again, "window", "left_semi").groupBy("passage_id").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("windows"))
    return matched.union(dealt)


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """``docs`` without the words in repeated windows, and with the counts ``n_words`` and ``n_removed``.

    ``docs`` needs the columns ``doc_id`` and ``text``; words are separated by ASCII
    white space, which stays after each word that is kept.  A null text has no words
    and stays null; a text that is all repeats becomes empty.  Columns named like the
    two counts are replaced.  Rows may share a ``doc_id`` or have none: ``doc_id`` and
    text together tell them apart, and equal rows are repeats of each other.
    """
    rows = docs.withColumn(_ID, F.xxhash64("doc_id", "text"))
    candidates = stored(_candidates(rows, _anchors(rows, min_words), min_words))
    places = stored(
        candidates.select("passage_id", _ID, "places").join(_repeated_windows(candidates, min_words), "passage_id")
        .groupBy(_ID).agg(F.collect_list(F.struct("places", "windows")).alias("_found"))
    )
    columns = [x for x in docs.columns if x not in ("n_words", "n_removed")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            gone = np.zeros(len(words.starts) + 1, np.int32)
            for doc, found in enumerate(batch["_found"].to_pylist() if "_found" in batch.schema.names else ()):
                for passage in found or ():
                    at = np.flatnonzero([passage["windows"] >> i & 1 for i in range(passage["windows"].bit_length())])
                    begins = (np.add.outer(passage["places"], at) + words.first[doc]).ravel()
                    begins = begins[begins + min_words <= words.first[doc + 1]]
                    np.add.at(gone, begins, 1)
                    np.add.at(gone, begins + min_words, -1)
            gone = np.cumsum(gone[:-1]) > 0
            n_removed = np.bincount(words.doc[gone], minlength=batch.num_rows)
            texts = batch["text"]
            if gone.any():
                following = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[words.doc + 1])
                edges = np.zeros(len(words.data) + 1, np.int32)
                np.add.at(edges, words.starts[gone], 1)
                np.add.at(edges, following[gone], -1)
                stay = np.cumsum(edges[:-1]) == 0
                offsets = np.concatenate([[0], np.cumsum(stay)])[words.offsets]
                valid = texts.is_valid()
                texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[stay]))
                texts = pa.compute.if_else(valid, texts, None)
            arrays = [texts if x == "text" else batch[x] for x in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(words.counts), pa.array(n_removed)], [*columns, "n_words", "n_removed"])

    schema = docs.select(columns).withColumns({"n_words": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint")}).schema
    marked_rows = rows.select(*columns, _ID).withColumn("_slot", slot(_ID))
    touched = marked_rows.mapInArrow(_chooser(places, True), marked_rows.drop("_slot").schema).join(places, _ID, "left").mapInArrow(cut, schema)
    keep = _chooser(places, False)
    return touched.union(marked_rows.mapInArrow(lambda batches: cut(keep(batches)), schema))
