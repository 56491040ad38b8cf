"""Packing of tokenized documents into training sequences of a fixed length.

Overlong documents are first cut into full sequences; what is left of each
document is packed by best fit, longest first: into the open sequence with the
least room that still holds it.  Each task packs the documents it reads, in
blocks of ``BLOCK_TOKENS`` tokens, so nothing is shuffled and memory stays
bounded, at the price of a few unfilled sequences per block.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from costscope.llm.text import LOWER, SPACE, slices, split_words

BLOCK_TOKENS = 1 << 22

#: Words whose tokens a worker remembers; about 30 bytes each.
CACHED_WORDS = 300_000

#: Bytes of text tokenized at once; longer documents form a slice of their own.
SLICE_BYTES = 1 << 22

#: Words that normalization may split or join, or that may hold a special token: marks that combine with a letter,
#: the one letter whose lower case is two characters, white space beyond ASCII, and the start of a special token.
UNSETTLED = r"[\pM\x{130}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|<\|"


#: ASCII letters, and ASCII characters other than letters and white space.
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARKS = ~LETTERS & ~SPACE & (np.arange(256) < 128)


class WordTokenizer:
    """Encodes texts word by word, each distinct word once, and remembers the words.

    A word ends before white space, and where a mark or digit follows a letter.

    Exact for tokenizers that drop white space, map A-Z to a-z, split words by a pattern
    into parts of letters and parts of others, and end the last token of each part with ``</w>``: a text's tokens are
    then those of its words in a row.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.last = np.array([x.endswith("</w>") for x, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])])
        splits = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self.parts = next(x["pattern"]["Regex"] for x in splits if x["type"] == "Split")
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_apart(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokens of each word. Most words are encoded in one text: the tokens that end a part tell them apart."""
        settled = pc.invert(pc.match_substring_regex(words, UNSETTLED)).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(settled), np.flatnonzero(~settled)])
        parts = pc.count_substring_regex(words, self.parts).to_numpy()[order]
        texts, found, lengths = words.take(pa.array(order)).to_pylist(), [], []
        for at in range(0, len(texts), 1000):
            some = texts[at : at + 1000]
            if at + len(some) <= settled.sum():
                ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self.last[ids]) + 1
                if len(ends) == parts[at : at + 1000].sum():
                    found.append(ids)
                    lengths.append(np.diff(ends[np.cumsum(parts[at : at + 1000]) - 1], prepend=0))
                    continue
            apart = self._encode_apart(some)
            found += apart
            lengths.append(np.array([len(x) for x in apart]))
        ends = np.cumsum(np.concatenate([[0], *lengths]))
        encoded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *found])))
        return encoded.take(pa.array(np.argsort(order)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where those of each text begin; null reads as empty."""
        words = split_words(texts)
        data, letters = LOWER[words.data], LETTERS[words.data]
        marks = MARKS[words.data]
        for text in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False)):
            # The tokenizer's own markers stay whole, and are recognised in lower case only.
            place = slice(words.offsets[text], words.offsets[text + 1])
            data[place], marks[place] = words.data[place], False
        begins = np.zeros(len(data), bool)
        begins[words.starts] = True
        begins[1:] |= letters[:-1] & marks[1:]
        starts, stay = np.flatnonzero(begins), ~SPACE[data]
        offsets = np.append(np.cumsum(stay)[starts] - 1, stay.sum()).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[stay])]
        coded = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.known)
        new = coded.dictionary.filter(places.is_null())
        if len(self.known) + len(new) > CACHED_WORDS:  # go on with the words of these texts
            kept = places.drop_null()
            self.known, self.ids = self.known.take(kept), self.ids.take(kept)
            places = pc.index_in(coded.dictionary, value_set=self.known)
        self.ids = pa.concat_arrays([self.ids, self._encode_words(new)])
        places = places.to_numpy(zero_copy_only=False)
        places = np.where(np.isnan(places), len(self.known) - 1 + np.cumsum(np.isnan(places)), places).astype(np.int64)
        self.known = pa.concat_arrays([self.known, new])
        tokens = self.ids.take(pa.array(places[coded.indices.to_numpy()]))
        return tokens.flatten().to_numpy(), tokens.offsets.to_numpy()[np.searchsorted(starts, words.offsets)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """A worker keeps its tokenizer, and the words that it knows, for later tasks."""
    return WordTokenizer(definition)


class RoomTree:
    """Open sequences by the room left in them, as a segment tree over room 0 to ``size``."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the open sequence with the least room of ``length`` or more; returns it and its room."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.sequences[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given their lengths of 1 to ``size``; longest first, ties in order."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, n = RoomTree(size), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take_tightest(length)
        if found is None:
            found = n, size
            n += 1
        sequences[piece], offsets[piece] = found[0], size - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int, size: int = 4096) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text), with their place in a sequence of up to ``size`` tokens.

    A row's tokens are those of its text, none if that is null, and ``end_token``.
    Returns for each piece doc_id, ``start`` (the row's tokens before it), ``length``,
    ``ids`` (its tokens as little-endian 32-bit numbers), ``doc_tokens`` (all of the
    row's), ``sequence_id`` and ``offset`` there.  Repeated rows are packed one by
    one.  ``tokenizer_path`` is read on the driver; see ``WordTokenizer`` for the kind.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u4").tobytes()

    def placed(pieces: list[tuple], first_sequence: int) -> Iterator[pa.RecordBatch]:
        doc_ids, starts, ids, totals = zip(*pieces)
        lengths = np.array([len(x) // 4 for x in ids])
        sequences, offsets = best_fit(lengths, size)
        for at in range(0, len(pieces), 2000):
            part = slice(at, at + 2000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[part], pa.int64()), pa.array(starts[part], pa.int64()), pa.array(lengths[part]), pa.array(ids[part], pa.binary()),
                 pa.array(totals[part], pa.int64()), pa.array(sequences[part] + first_sequence), pa.array(offsets[part])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        pieces, held = [], 0
        sequence = TaskContext.get().partitionId() << 36
        for batch in slices(batches, size=SLICE_BYTES):
            tokens, begins = tokenizer.encode(batch["text"])
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), begins.tolist(), begins[1:].tolist()):
                ids = tokens[a:b].astype("<u4").tobytes() + end
                pieces += [(doc_id, at // 4, ids[at : at + 4 * size], len(ids) // 4) for at in range(0, len(ids), 4 * size)]
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield from placed(pieces, sequence)
                    sequence += len(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from placed(pieces, sequence)

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
