"""The corpus pipeline over odd rows. All texts are made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, decodes int, kept_text string, rest int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    passage = " ".join(pick.choices(words, k=80))
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(30)] + [None, "", " \n "]
    texts[5], texts[9] = passage + " " + texts[5], texts[9] + " " + passage
    rows = [(i, t, "en", "made up", len(t or ""), "a", 1, "b", 2) for i, t in enumerate(texts)]
    # Repeated rows, one of them with a repeated passage.
    rows += [rows[9], rows[9], rows[30], rows[12]]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[20][:300]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_keeps_rows_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        lost = {"benchmark decontamination": 1}.get(name, 0)
        assert kept.count() == docs.count() - lost, name
    cut = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, folder).collect()}
    assert len(cut[9]["text"].split()) == 120 and cut[9]["n_chars"] == len(cut[9]["text"]) and cut[9]["kept_text"] == "b"
    assert cut[30]["text"] is None and len(cut[5]["text"].split()) == 200


def test_the_whole_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    made = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "lang", "rest", "kept_text", "ids", "decodes"} <= set(made.columns)
    rows = made.collect()
    assert all(r["decodes"] for r in rows)
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] in (9, 12, 20, 30)) == [9, 9, 9, 12, 12, 30, 30]
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
