"""Quality rules: plain text statistics and an n-gram likelihood ratio.

Every document gets a few countable faults (too few words, too much
repetition) and a score: the mean, over its hashed byte 4-grams, of the log
ratio between two multinomials, one fitted on trusted documents and one on the
whole corpus.  Text made of symbols, capitals or word lists scores far below
zero, ordinary prose close to it, so one fixed threshold decides for every
document, whatever else the corpus holds.

Both multinomials are arrays of ``BUCKETS`` numbers, counted over every
document in one pass; only they are collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.text import SPACE, Words, mix, repeated, slices, split_words, sums_by_text

BUCKETS = 1 << 16

#: Trusted documents that the target multinomial is fitted on, at most; chosen by a hash of their ids.
TRUSTED_DOCUMENTS = 20_000

#: Grams drawn from the raw corpus that the target multinomial starts with: what is rarely seen gets a ratio near 1.
PRIOR_GRAMS = 100_000

#: Documents with a lower score are rejected.
MIN_SCORE = -0.3

#: Grams of neutral score added to every document, so that a few odd ones don't condemn a short text.
NEUTRAL_GRAMS = 50

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

RATING_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, score double"
)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte 4-gram that lies within one text, and where each text's grams begin."""
    data = words.data.astype(np.uint32)
    n = max(0, len(data) - 3)
    values = data[:n] | data[1 : n + 1] << 8 | data[2 : n + 2] << 16 | data[3 : n + 3] << 24
    inside = np.ones(n, bool)
    for k in (1, 2, 3):
        edges = words.offsets[1:] - k
        inside[edges[(edges >= 0) & (edges < n)]] = False
    at = np.flatnonzero(inside)
    return (mix(values[at].astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, words.offsets)


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency of each bucket, over all ``docs``.

    ``trusted`` has the ``doc_id`` of documents known to be good.  Without any
    among ``docs`` the ratio is 0 everywhere and rejects nothing.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).toPandas()["doc_id"].to_numpy(np.int64)
    )
    chosen.sort()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            grams, first = _grams(split_words(batch["text"]))
            raw += np.bincount(grams, minlength=BUCKETS)
            known = np.isin(batch["doc_id"].fill_null(-1).to_numpy(), chosen)
            good += np.bincount(grams[np.repeat(known, np.diff(first))], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(good[seen])], ["bucket", "raw", "good"])

    counts = (
        docs.select("doc_id", "text").mapInArrow(count, "bucket bigint, raw bigint, good bigint")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    )
    raw, good = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    good[counts["bucket"]] += counts["good"]
    raw /= raw.sum()
    return np.log((good + PRIOR_GRAMS * raw) / (good.sum() + PRIOR_GRAMS)) - np.log(raw)


def _rate(batch: pa.RecordBatch, ratio: np.ndarray) -> dict[str, np.ndarray]:
    words = split_words(batch["text"])
    n = len(words.counts)
    at, windows = words.windows(3)
    salted = mix(windows ^ mix(words.doc[at].astype(np.uint64)))
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[at[repeated(salted)] + k] = True
    line_doc, lines = words.line_hashes()
    distinct = np.unique(np.stack([line_doc.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
    grams, first = _grams(words)
    n_repeat_words = sums_by_text(covered, words.first)
    base_failed = (words.counts < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * words.counts)
    score = sums_by_text(ratio[grams], first) / (np.diff(first) + NEUTRAL_GRAMS)
    return {
        "n_words": words.counts,
        "word_chars": sums_by_text(~SPACE[words.data] & (words.data & 0xC0 != 0x80), words.offsets),
        "n_symbols": sums_by_text(SYMBOLS[words.data], words.offsets),
        "n_dup_lines": np.bincount(line_doc, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= MIN_SCORE),
        "score": score,
    }


def rate_documents(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Statistics, score and verdict of every row of ``docs`` (doc_id, text); see ``RATING_SCHEMA``.

    Words are separated by ASCII white space.  A null or empty text has no
    words and is rejected.  Repeated rows are rated alike; other columns are
    ignored.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _rate(batch, ratio)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(rate, RATING_SCHEMA)


def keep_good(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_rate(batch, ratio)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
