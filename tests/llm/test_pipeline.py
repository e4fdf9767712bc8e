"""The whole pipeline on small tables of made-up text."""

import tempfile

import corpus_pipeline
from corpora import make_documents, prose

from footfall.llm.quality import score_quality


def run(spark, documents, labels=(), benchmark=()):
    folder = tempfile.mkdtemp(prefix="footfall-pipeline-")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_each_stage_takes_out_its_documents(spark):
    item = " ".join(prose(30, 900))
    good = [" ".join(prose(60, seed)) + f"\nown line {seed}" for seed in range(40)]
    junk = ["$$ 11 !! ## 22 " * 20 + str(i) for i in range(20)]
    texts = ["Menu of the site\n" + t for t in good] + junk + [good[3] + " more", "Before " + item + " after", None, " "]
    labels = [(i, 1, 0) for i in range(0, 40, 2)] + [(i, 0, 0) for i in range(40, 60, 2)]
    mix = {r.doc_id: r for r in run(spark, make_documents(spark, texts, ["en"], ["a"]), labels, [(1, item)]).collect()}
    assert set(mix) == set(range(40))
    assert mix[5].text == good[5] and mix[5].n_chars == len(good[5]) and mix[5].taken > 0


def test_clashing_columns_and_empty_tables(spark):
    texts = [" ".join(prose(30, seed)) for seed in range(6)]
    clashing = {"taken": 7, "dropped_lines": 8, "_kept": 9, "others": 10, "component_id": 11, "score": 12, "keep": 13, "size": 14}
    documents = make_documents(spark, texts, ["en"], ["a"]).selectExpr("*", *[f"{v} as {c}" for c, v in clashing.items()])
    rows = run(spark, documents).collect()
    assert len(rows) == 6 and all(r.taken != 7 for r in rows)
    assert all(r[c] == v for r in rows for c, v in clashing.items() if c != "taken")
    assert run(spark, make_documents(spark, [])).count() == 0


def test_quality_of_an_empty_table(spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert score_quality(make_documents(spark, []), labels).count() == 0
