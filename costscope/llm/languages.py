"""Language identification with a linear-chain conditional random field.

Every word gets a score per language from hashed features (its prefixes,
suffixes, byte trigrams and the word itself), and every pair of neighbouring
words one for staying in a language or changing to another.  Forward-backward
turns these into the probability of each language at each word, so text that
switches language is labelled piece by piece; a document's language is the one
its words are most likely to be in.

The field is fitted on a bounded sample of labelled documents, cut into runs of
a few words that are strung together across languages, so that it learns what
a switch looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.text import Words, mix, range_hashes, slices, split_words

#: Labelled documents per language that the field is fitted on, at most; chosen by a hash of their ids.
DOCUMENTS_PER_LANGUAGE = 300

#: Words of the fitted sample per language, at most.
WORDS_PER_LANGUAGE = 60_000

#: Neighbouring words that the sample takes from each document, at most.
WORDS_PER_DOCUMENT = 400

FEATURES = 1 << 16

#: Words of a chain that the field is fitted on.
CHAIN_WORDS = 64

#: Words read in one chain, and how many of them at either end are there for their evidence only.
READ_WORDS, MARGIN = 128, 16
RUN_WORDS = 16
STEPS = 40
UNKNOWN = "und"


def _features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, and for each the position in ``chosen`` of its word."""
    codes = mix(words.data.astype(np.uint64) + np.uint64(1))
    starts, ends = words.starts[chosen], words.ends[chosen]
    found, owner = [words.hashes[chosen]], [np.arange(len(chosen))]
    for k in (1, 2, 3):
        found += [range_hashes(codes, starts, np.minimum(starts + k, ends)) + np.uint64(k), range_hashes(codes, np.maximum(ends - k, starts), ends) + np.uint64(k + 3)]
        owner += [owner[0]] * 2
    counts = np.maximum(ends - starts - 2, 0)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)
    found.append(range_hashes(codes, at, at + 3) + np.uint64(7))
    owner.append(np.repeat(owner[0], counts))
    return (mix(np.concatenate(found)) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(owner)


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in rows of ``READ_WORDS`` neighbours from one text, filled up with -1, and the places to take results from.

    Chains overlap, so that a word is judged with at least ``MARGIN`` words on either side, where its text has them.
    """
    step = READ_WORDS - 2 * MARGIN
    within = np.arange(len(words.starts)) - words.first[words.doc]
    own = np.flatnonzero(within % step == 0)
    begins = own - np.minimum(within[own], MARGIN)
    chains = begins[:, None] + np.arange(READ_WORDS)
    chains[chains >= words.first[words.doc[own] + 1][:, None]] = -1
    return chains, (chains >= own[:, None]) & (chains < own[:, None] + step)


def _marginals(emissions: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place of each chain, and of each pair of neighbouring labels, summed.

    ``emissions`` is (places, chains, labels); a chain's places beyond its end are not ``filled``.
    """
    weights = np.exp(emissions - emissions.max(2, keepdims=True))
    weights[~filled] = 1
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(weights), np.empty_like(weights)
    forward[0] = weights[0]
    backward[-1] = 1
    for t in range(1, len(weights)):
        forward[t] = (forward[t - 1] @ move) * weights[t]
        forward[t] /= forward[t].sum(1, keepdims=True)
    for t in range(len(weights) - 2, -1, -1):
        after = np.where(filled[t + 1][:, None], (weights[t + 1] * backward[t + 1]) @ move.T, 1)
        backward[t] = after / after.sum(1, keepdims=True)
    single = forward * backward
    single /= single.sum(2, keepdims=True)
    after = (weights[1:] * backward[1:])[filled[1:]]
    before = forward[:-1][filled[1:]]
    whole = ((before @ move) * after).sum(1, keepdims=True)
    return single, (before / whole).T @ after * move


@dataclass
class Field:
    """Fitted weights: one row of ``features`` per feature, and of ``transitions`` per language before."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of each language at each word."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)))
        _, chosen, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        features, owner = _features(words, chosen)
        scores = np.stack([np.bincount(owner, self.features[features, k], len(chosen)) for k in range(len(self.languages))], 1)
        chains, taken = (x.T for x in _chains(words))
        single, _ = _marginals(scores[inverse][chains], chains >= 0, self.transitions)
        result = np.empty((len(words.starts), len(self.languages)))
        result[chains[taken]] = single[taken]
        return result


def fit_field(docs: DataFrame) -> Field:
    """Fit the field on a sample of ``docs`` (doc_id, text, lang); rows without text or lang teach nothing."""
    known = docs.where("text is not null and lang is not null")
    # A bound on the hash leaves little more than the sample to be ranked, however frequent a language is.
    counts = known.groupBy("lang").count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = known.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(place <= 2 * DOCUMENTS_PER_LANGUAGE / F.col("count") * (1 << 40))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = [x.doc_id for x in few.withColumn("_rank", rank).where(F.col("_rank") <= DOCUMENTS_PER_LANGUAGE).select("doc_id").collect()]
    split = F.split("text", r"[\x20\x09-\x0D]+")
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.size(split) - WORDS_PER_DOCUMENT + 1, F.lit(1))).cast("int") + 1
    part = F.array_join(F.slice(split, begin, WORDS_PER_DOCUMENT), " ").alias("text")
    sample = known.where(F.col("doc_id").isin(ids)).select("doc_id", part, "lang").toPandas().sort_values(["lang", "doc_id"])
    languages = sorted(sample["lang"].unique())
    if not sample["text"].str.strip().any():
        return Field([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    words = split_words(pa.array(sample["text"], pa.string()))
    labels = np.searchsorted(languages, sample["lang"].to_numpy())[words.doc]

    random = np.random.default_rng(0)
    runs = []
    for k in range(len(languages)):
        own = np.flatnonzero(labels == k)
        own = own[: len(own) // RUN_WORDS * RUN_WORDS].reshape(-1, RUN_WORDS)
        runs.append(own[random.permutation(len(own))[: WORDS_PER_LANGUAGE // RUN_WORDS]])
    runs = np.concatenate(runs)
    runs = runs[random.permutation(len(runs))]
    size = CHAIN_WORDS // RUN_WORDS
    if len(runs) < size:
        runs = np.resize(np.arange(len(labels)), (size, RUN_WORDS))
    order = runs[: len(runs) // size * size].reshape(-1, CHAIN_WORDS).T
    truth = np.eye(len(languages))[labels[order]]

    _, distinct, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    features, owner = _features(words, distinct)
    n = len(languages)
    field = Field(languages, np.zeros((FEATURES, n)), np.zeros((n, n)))
    pairs = np.einsum("tci,tcj->ij", truth[:-1], truth[1:])
    squares, pair_squares = np.full((FEATURES, n), 1e-6), np.full((n, n), 1e-6)
    filled = np.ones(order.shape, bool)
    for _ in range(STEPS):
        scores = np.stack([np.bincount(owner, field.features[features, k], len(distinct)) for k in range(n)], 1)
        single, double = _marginals(scores[inverse[order]], filled, field.transitions)
        error = truth - single
        by_word = np.stack([np.bincount(inverse[order].ravel(), error[:, :, k].ravel(), len(distinct)) for k in range(n)], 1)
        slope = np.stack([np.bincount(features, by_word[owner, k], FEATURES) for k in range(n)], 1) / order.size - 1e-7 * field.features
        pair_slope = (pairs - double) / order.size
        squares += slope**2
        pair_squares += pair_slope**2
        field.features += 0.3 * slope / np.sqrt(squares)
        field.transitions += 0.3 * pair_slope / np.sqrt(pair_squares)
    return field


def _has_letter(words: Words) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letters = np.append(0, np.cumsum(((words.data | 32) >= 97) & ((words.data | 32) <= 122)))[words.offsets]
    found = np.diff(ascii_letters) > 0
    for doc in np.flatnonzero(~found):
        found[doc] = any(map(str.isalpha, words.data[words.offsets[doc] : words.offsets[doc + 1]].tobytes().decode()))
    return found


def detect_languages(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``runs`` of every row of ``docs`` (doc_id, text).

    The score is the mean probability of that language over the text's words.
    ``runs`` has the language and number of words of each stretch whose words are
    most likely in one language.  A null text, one without any letter, and every
    text if the field knows no language get ``und``, score 0 and no runs; ties go to
    the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = pa.array([*field.languages, UNKNOWN], pa.string())
        for batch in slices(batches):
            words = split_words(batch["text"])
            shares = np.zeros((batch.num_rows, len(field.languages) + 1))
            labelled = _has_letter(words) & bool(field.languages)
            best = np.zeros(len(words.starts), np.int64)
            if field.languages:
                probable = field.probabilities(words)
                best = probable.argmax(1)
                for k in range(len(field.languages)):
                    shares[:, k] = np.bincount(words.doc, probable[:, k], batch.num_rows) / np.maximum(words.counts, 1)
            chosen = np.where(labelled, shares[:, : max(1, len(field.languages))].argmax(1), len(field.languages))
            new = np.ones(len(best), bool)
            new[1:] = (best[1:] != best[:-1]) | (words.doc[1:] != words.doc[:-1])
            begins = np.flatnonzero(new & labelled[words.doc])
            ends = np.append(np.flatnonzero(new), len(best))
            lengths = ends[np.searchsorted(ends, begins) + 1] - begins if len(begins) else begins
            runs = pa.StructArray.from_arrays([names.take(pa.array(best[begins])), pa.array(lengths)], ["lang", "n_words"])
            offsets = np.searchsorted(begins, words.first).astype(np.int32)
            scores = np.clip(shares[np.arange(batch.num_rows), chosen], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(chosen)), pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                ["doc_id", "lang_pred", "score", "runs"],
            )

    return docs.select("doc_id", "text").mapInArrow(detect, "doc_id bigint, lang_pred string, score double, runs array<struct<lang: string, n_words: bigint>>")
