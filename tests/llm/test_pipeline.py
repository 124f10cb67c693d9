"""The document pipeline and its stages on small invented tables."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(draw, words=60):
    return " ".join("".join(draw.choices("ka lo mi ne ru ta so vi".split(), k=3)) for _ in range(words))


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (invented_text(draw) for _ in range(4))
    rows = [(1, a), (2, a), (None, a), (3, b), (3, b), (None, c), (None, c), (4, d), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], COLUMNS)
    kept = pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) \
        == sorted([(1, a), (3, b), (None, c), (4, d), (5, None)], key=str)


def test_whole_run_drops_copies_and_benchmark_passages(spark, tmp_path, odd_docs):
    draw = random.Random(6)
    texts = [invented_text(draw) for _ in range(40)]
    passage = invented_text(draw, 15)
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "books", len(texts[i])) for i in range(10)]
    rows += [(i, f"{invented_text(draw)} {passage} {invented_text(draw)}", "en", "web", 0) for i in (200, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in mixed.collect()} == set(range(40))

    for name, rows in {"odd": odd_docs.withColumnRenamed("n_words", "n_chars"), "none": docs.limit(0)}.items():
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert pipeline.run(spark, f"{tmp_path}/{name}").columns == [*rows.columns, "copies"]
