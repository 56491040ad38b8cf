"""The queries over a data directory, column by column on a small made-up corpus."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costscope.llm import queries
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, words_of

TEXTS = [*ODD_TEXTS, *(f"{prose(i, 79)} own{i} {prose(1, 40)}" for i in range(2, 30))]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(len(TEXTS))], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(6).normal(size=(90, 6)).tolist()
    spark.createDataFrame([(i, v, i % 10) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def remainder(doc_id: int, by: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % by


def test_digest_of_the_words_that_stay(spark, corpus):
    found = {r.doc_id: r for r in queries.repeated_passages(spark, corpus).collect()}
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        kept = words[:80] if i >= len(ODD_TEXTS) else words
        digest = hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(words), len(words) - len(kept), digest)


def test_checksums_of_tokens(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_sequences(spark, corpus).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == len(TEXTS)
    for row in rows:
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.length, row.doc_tokens) == (0, len(ids), len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("query, by", [(queries.document_languages, 3), (queries.toxicity_scores, 3), (queries.language_model_scores, 5)])
def test_one_fold_is_held_out(spark, corpus, query, by):
    rows = query(spark, corpus).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, by) == 1 for i in range(len(TEXTS))}


def test_counts_of_the_language_model_come_from_the_other_folds(spark, corpus):
    lower = lambda text: [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words_of(text)), None]
    trained = [w for i, t in enumerate(TEXTS) if remainder(i, 5) != 1 for w in lower(t)]
    for row in queries.language_model_scores(spark, corpus).collect():
        tokens = lower(TEXTS[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in set(trained) for w in tokens), len(trained))


def test_every_twentieth_vector_asks_for_its_neighbours(spark, corpus):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{corpus}/embeddings.parquet").collect()}
    rows = queries.nearest_embeddings(spark, corpus).orderBy("query_id", "rank").collect()
    for query in range(0, 90, 20):
        exact = sorted(((-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query))[:20]
        assert [(r.rank, r.vec_id, round(r.score, 9)) for r in rows if r.query_id == query] == [(k, i, round(-s, 9)) for k, (s, i) in enumerate(exact, 1)]
    assert {r.query_id for r in rows} == set(range(0, 90, 20))
