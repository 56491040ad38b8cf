from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import prose, words_of


def test_stages_keep_clean_text_and_drop_the_rest(spark, scratch_dir):
    shared = prose(1, 60)
    clean = [prose(i, 200) for i in range(10, 40)]
    junk = [" ".join(f"%{w.upper()}|#" for w in prose(i, 200).split()) for i in range(50, 56)]
    quoting = [f"{prose(i, 150)} {shared}" for i in range(60, 63)]
    texts = [*clean, clean[0], *junk, *quoting, None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert set(range(30)) <= set(seen[0]) and None not in seen[0].values()
    assert set(seen[0]) - set(seen[1]) == {30}
    first_quote = len(texts) - 4
    assert [words_of(seen[2][first_quote + k]) for k in range(3)] == [words_of(prose(60 + k, 150)) for k in range(3)]
    assert set(seen[3]) == set(seen[2])

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(seen[3])


def test_one_row_stays_of_rows_that_share_an_id_or_have_none(spark, scratch_dir):
    texts = [prose(i, 200) for i in range(8)]
    near = f"{prose(4, 200)} end"
    rows = [
        (1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[3]), (3, texts[5]),
        (None, texts[4]), (None, near), (5, texts[6]), (6, texts[6]), (6, texts[6]), (7, texts[7]), (8, None), (8, None),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, scratch_dir).collect()
    found = sorted(((r.doc_id or 0, " ".join(words_of(r.text))) for r in cut))
    either = next(t for i, t in found if t in (texts[4], near))
    assert found == sorted([(1, texts[0]), (2, texts[1]), (0, texts[2]), (3, texts[3]), (3, texts[5]), (0, either), (5, texts[6]), (7, texts[7]), (8, "")])


def test_further_columns_pass_through_every_stage(spark, scratch_dir):
    texts = [prose(i, 200) for i in range(12)]
    names = ["fingerprint", "passes", "places", "score", "kept", "words", "block", "root", "component_id", "anchor", "weight", "count", "id"]
    rows = [(i // 2 if i < 4 else i, t, "en", f"s{i % 3}", len(t), *[f"{name}{i}" for name in names]) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{x}` string" for x in names)
    docs = spark.createDataFrame([*rows, rows[5]], schema)
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        found = {tuple(r) for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names], name
        assert found == set(rows), name
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, scratch_dir).collect()} == {r[0] for r in rows}
