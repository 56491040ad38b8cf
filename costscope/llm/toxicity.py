"""Toxic texts, told by how well they compress with a dictionary of toxic text.

Two zstandard dictionaries are trained: one on ordinary text, one on what toxic
text has beside it, namely the words that are far more frequent there.  Both
then hold the ordinary text, and one the toxic text too.  Each text is cut into
windows of a few words.  A window that gets clearly shorter with the toxic
dictionary holds toxic wording; the share of such gains in a text, calibrated on
labelled texts that took no part in the training, gives its score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.text import SPACE, slices, split_words, sums_by_text

#: Labelled texts of each kind that the classifier is fitted on, about.
SAMPLE_DOCUMENTS = 3000

#: Longer texts take no part in the fit, so that the sample's size is bounded in bytes too.
SAMPLE_CHARACTERS = 50_000

WINDOW_WORDS = 4

#: Bytes of the ordinary and of the toxic dictionary.
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096

#: Bytes of ordinary words that share five letters with toxic ones; both dictionaries have them, so only whole toxic words gain.
ALIKE_BYTES = 4096

#: A word belongs to toxic text if so many times as many texts use it there, at least this share of them.
TIMES_AS_FREQUENT, LEAST_SHARE = 10, 0.02

#: Bytes that a window must gain to count; matches of common syllables gain one.
LEAST_GAIN = 2

#: Begins every window and ends both dictionaries, so that windows are compressed and never stored as they are.
OPENING = b" these words open every window, and both dictionaries know them. "


@dataclass
class ToxicityModel:
    """Dictionaries, and the slope and offset that turn a text's gain into log odds; no slope if nothing could be learnt."""

    ordinary: bytes
    toxic: bytes
    slope: float = 0.0
    offset: float = -20.0


class GainMeter:
    """Measures how many bytes the windows of texts gain with the toxic dictionary."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=1024, dict_size=len(model.toxic), hash_log=17, strategy=zstandard.STRATEGY_BTLAZY2, min_match=4, search_log=5,
            target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))

    def gains(self, texts: pa.Array) -> np.ndarray:
        """For each text, the bytes gained in windows that count, over the number of windows and four."""
        words = split_words(texts, lower=True)
        begins = np.flatnonzero((np.arange(len(words.starts)) - words.first[words.doc]) % WINDOW_WORDS == 0)
        first = np.searchsorted(begins, words.first)
        if not len(begins):
            return np.zeros(len(texts))
        ends = words.ends[np.append(begins[1:], len(words.starts)) - 1]
        data = np.where(SPACE[words.data], 32, words.data).astype(np.uint8).tobytes()
        windows = [OPENING + data[a:b] + b" " for a, b in zip(words.starts[begins].tolist(), ends.tolist())]
        lengths = np.array([len(x) for x in windows], np.uint64)
        places = np.column_stack([np.cumsum(lengths) - lengths, lengths])
        source = zstandard.BufferWithSegments(b"".join(windows), places.tobytes())
        ordinary, toxic = (np.array([len(x) for x in y.multi_compress_to_buffer(source)]) for y in self.compressors)
        gained = ordinary - toxic
        return sums_by_text(np.where(gained >= LEAST_GAIN, gained, 0), first) / (np.diff(first) + 4)


def _distinct(texts: list[list[str]]) -> list[list[str]]:
    """Texts without near copies: those whose smallest hash of three words in a row was seen before go, four times over."""
    for salt in range(4):
        by_hash = {}
        for words in texts:
            runs = (f"{salt} {' '.join(words[i : i + 3])}".encode() for i in range(max(1, len(words) - 2)))
            by_hash.setdefault(min(map(zlib.crc32, runs)), words)
        texts = list(by_hash.values())
    return texts


def _dictionary(size: int, samples: list[bytes], **settings: int) -> bytes:
    """A trained dictionary, or the end of the samples where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, **settings).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def train(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """The two dictionaries, not calibrated yet."""
    split = [_distinct([text.lower().split() for text in texts]) for texts in (ordinary, toxic)]
    used = [Counter(word for words in texts for word in set(words)) for texts in split]
    n_ordinary, n_toxic = map(len, split)
    typical = {
        word for word, n in used[1].items()
        if n >= max(3, LEAST_SHARE * n_toxic) and n * n_ordinary >= TIMES_AS_FREQUENT * (used[0][word] + 0.5) * n_toxic
    }
    passages = [" ".join(["", *words[i : i + 16], ""]).encode() for words in split[0] for i in range(0, len(words), 16)]
    beside = [" ".join(["", *found, ""]).encode() for words in split[1] if (found := [x for x in words if x in typical])]
    parts = {word[i : i + 5] for word in typical for i in range(len(word) - 4)}
    alike = [word for word, _ in used[0].most_common() if word not in typical and any(word[i : i + 5] in parts for i in range(len(word) - 4))]
    alike = " ".join(["", *alike, ""]).encode()[:ALIKE_BYTES]
    common = _dictionary(ORDINARY_BYTES, passages, k=64, d=8) + alike + OPENING
    return ToxicityModel(common, _dictionary(TOXIC_BYTES, beside, k=16, d=6) + common)


def calibrate(model: ToxicityModel, ordinary: list[str], toxic: list[str]) -> None:
    """Fit the odds of a toxic text to its gain, by logistic regression with a slight pull to zero."""
    gains = GainMeter(model).gains(pa.array([*ordinary, *toxic], pa.string()))
    labels = np.repeat([0.0, 1.0], [len(ordinary), len(toxic)])
    x = np.column_stack([gains, np.ones(len(gains))])
    weights = np.zeros(2)
    pull = np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (labels - p) - pull @ weights)
        weights += np.clip(step, -20, 20)
    model.slope, model.offset = max(0.0, float(weights[0])), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    Takes about ``SAMPLE_DOCUMENTS`` texts of each kind, chosen by a hash of
    doc_id; two thirds train the dictionaries, the others calibrate.  Rows without
    doc_id, text or label are left out.  Without texts of both kinds the model
    finds nothing toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {x["toxic"]: x["count"] for x in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_DOCUMENTS / counts.get(1, 1)).otherwise(SAMPLE_DOCUMENTS / counts.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") <= SAMPLE_CHARACTERS)
        .select("toxic", "text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("apart")).collect()
    )
    texts = {(toxic, apart): sorted(x.text for x in rows if (x.toxic, x.apart) == (toxic, apart)) for toxic in (0, 1) for apart in (False, True)}
    if not all(texts[toxic, False] for toxic in (0, 1)):
        return ToxicityModel(OPENING, OPENING)
    model = train(texts[0, False], texts[1, False])
    held_back = all(texts[toxic, True] for toxic in (0, 1))
    calibrate(model, texts[0, held_back], texts[1, held_back])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (the probability of being toxic) and ``predicted`` (1 from ``threshold`` on) of every row of ``docs``.

    A null or empty text has no windows, and so the score of a text without any
    toxic wording.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = GainMeter(shared.value)
        for batch in slices(batches):
            odds = shared.value.slope * meter.gains(batch["text"]) + shared.value.offset
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
