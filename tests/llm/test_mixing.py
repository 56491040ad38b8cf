from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from costscope.llm import mixing
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose, words_of

SIZES = {"large": 600, "middle": 150, None: 60, "small": 30}


def corpus(spark):
    rows = [(source, prose(i, 12)) for source, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame([(i, text, None, source, 0) for i, (source, text) in enumerate(rows)], SCHEMA)


def test_weights_meet_the_entropy_and_passes_follow_them(spark):
    docs = corpus(spark)
    plan = {r.source: r for r in mixing.plan_passes(docs, 0.9, 100).collect()}
    assert math.isclose(sum(r.weight for r in plan.values()), 1)
    entropy = -sum(r.weight * math.log(r.weight) for r in plan.values())
    assert math.isclose(entropy, 0.9 * math.log(4), rel_tol=1e-4)

    used = defaultdict(int)
    for row in mixing.mix_sources(docs, 0.9, 100).collect():
        used[row.source] += len(words_of(row.text))
    for source, row in plan.items():
        assert abs(used[source] / sum(used.values()) - row.weight) < 0.02


def test_no_document_is_lost_or_used_too_often(spark):
    rows = mixing.mix_sources(corpus(spark).withColumn("pass", F.lit("x")), 1.0, 3.0).collect()
    passes = defaultdict(list)
    for row in rows:
        passes[row.doc_id].append(row["pass"])
    assert len(passes) == sum(SIZES.values())
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in passes.values())
    assert {len(x) for x in passes.values()} <= {1, 2, 3}
    assert {r.source for r in rows if r["pass"] > 1} == {"middle", None, "small"}


def test_places_are_a_permutation_in_every_pass(spark):
    blocks = spark.range(mixing.BLOCKS)
    for number in (1, 2, 7):
        assert blocks.select(mixing._place(F.col("id"), F.lit(number)).alias("x")).distinct().count() == mixing.BLOCKS


def test_texts_without_words_and_no_documents(spark):
    docs = documents(spark, [None, "", " "])
    assert mixing.mix_sources(docs).count() == 3
    assert mixing.mix_sources(documents(spark, ODD_TEXTS, None)).count() == len(ODD_TEXTS)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
