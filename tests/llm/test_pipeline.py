"""The corpus pipeline on a few documents, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_keeps_clean_documents(spark, scratch):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    clean = [r["text"] for r in source.where("n_chars BETWEEN 300 AND 900").orderBy("doc_id")
             .limit(12).collect()]
    rng = random.Random(6)
    item = " ".join(rng.choice(clean).split()[0] + str(i) for i in range(30))
    near = clean[0].split(" ")
    near[5] = "changed"
    texts = [*clean, clean[1], " ".join(near), f"{clean[2][:200]}\n{item}", None, "", "1 2 3"]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], source.schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {12, 14, 15, 16, 17} & set(found) == set()
    assert {i for i in range(12) if texts.index(texts[i]) == i} <= set(found) | {13}
    assert all(r["round_trip"] for r in found.values())


def test_short_lines_outlive_a_shared_notice(spark):
    notice = "This notice stands in all of the documents here"
    poem = "\n".join(f"Line {i} rhymes" for i in range(40))
    texts = [notice, f"{poem}\n{notice}", f"漢字仮名交じり文の例です\n{notice}", notice, f"{notice}\nx",
             None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = {r["doc_id"]: r["text"]
             for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert found == {0: notice, 1: poem, 2: "漢字仮名交じり文の例です", 5: None, 6: ""}


def test_stages_take_no_rows(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs, folder).count() == 0
