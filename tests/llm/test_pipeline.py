"""The corpus pipeline on a small folder of made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, quality string, toxicity string, leaks string, label string"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_stage_keeps_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeio", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    rows = [(i, text, "own", None, "mine", "x") for i, text in enumerate(texts)]
    rows += [
        (20, texts[3].upper(), "own", None, "mine", "x"),
        (21, f"before {texts[5]} after", "own", None, "mine", "x"),
        (22, None, "own", None, "mine", "x"),
        (23, "", "own", None, "mine", "x"),
        rows[0],
        (None, "no id", "own", None, "mine", "x"),
    ]
    folder = str(tmp_path)
    write(spark, folder, "documents", rows, COLUMNS)
    write(spark, folder, "labels", [], "doc_id bigint, quality int, toxic int")
    write(spark, folder, "benchmark", [(1, " ".join(texts[7].split()[10:40])), (2, None)], "item_id bigint, text string")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {(r["quality"], r["toxicity"], r["leaks"]) for r in kept.collect()} == {("own", None, "mine")}

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == {*range(12), 22, 23, None} - {7}
    assert sum(r["start"] == 0 for r in pieces) == 14


def test_one_of_each_group_is_kept_with_missing_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(5, a), (None, a.upper()), (3, a), (7, b), (7, a), (7, c), (None, d), (None, d.upper()), (None, d), (7, b)]
    rows += [(8, None), (9, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, row string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], (r["text"] or "").lower()) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, a), (7, b), (7, c), (None, d), (8, ""), (9, "")], key=str)
