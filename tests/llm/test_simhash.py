from __future__ import annotations

import random

import numpy as np
import xxhash

from costscope.llm import simhash
from costscope.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def plain_fingerprint(text):
    words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_components_agree_with_comparing_all_pairs(spark):
    long = prose(5, 2000)
    texts = [*ODD_TEXTS, long, long.replace("w7é", "W8é", 1), long + " end", long, *(prose(i, 5) for i in range(20))]
    got = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_components(prints, 4)
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(prints, 4)))


def test_a_row_without_id_links_its_neighbours(spark):
    texts = [prose(5, 60)]
    for i in range(40):
        texts.append(f"{texts[-1]} {prose(100 + i, 2)}")
    prints = [plain_fingerprint(t) for t in texts]
    far = lambda i, j: (prints[i] ^ prints[j]).bit_count()
    a, b, c = next((i, j, k) for i in range(41) for j in range(i, 41) for k in range(j, 41) if 0 < far(i, j) <= 4 and 0 < far(j, k) <= 4 < far(i, k))
    docs = spark.createDataFrame([(8, texts[a]), (None, texts[b]), (9, texts[c])], "doc_id bigint, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [8, 8, 8]


def test_no_close_fingerprint_is_missed_however_groups_are_cut(spark, monkeypatch):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for p in prints[:20]:
        prints += [p ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 4, 5)]
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)], "id bigint, fingerprint bigint")
    for rows, tile, square in ((64, 8192, 1024), (0.0001, 8192, 1024), (64, 3, 2)):
        monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
        monkeypatch.setattr(simhash, "TILE_ROWS", tile)
        monkeypatch.setattr(simhash, "SQUARE", square)
        roots = {r.node: r.root for r in connected_components(simhash.link_fingerprints(nodes, 4)).collect()}
        assert [roots.get(i, i) for i in range(len(prints))] == plain_components(prints, 4)


def test_long_paths_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
