"""Toxicity, language and quality: held-out accuracy, and odd rows."""

from corpora import make_documents, prose
from pyspark.sql import functions as F

from footfall.llm.language import identify_languages
from footfall.llm.quality import keep_good, score_quality
from footfall.llm.toxicity import score_toxicity

ODD = [None, "", " \n", "###", "42 - 7", "x" * 100_000]


def held_out():
    return F.col("doc_id") % 4 == 0


def test_toxicity_of_held_out_documents(spark):
    # "grumblefuss" stands for an insult.
    texts = [" ".join(prose(40, i) + ["grumblefuss"] * (i % 3 == 0)) for i in range(600)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(601, None)], "doc_id long, toxic int")
    rows = score_toxicity(make_documents(spark, texts), labels, held_out()).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in rows if r.held_out and r.doc_id < 600)


def test_toxicity_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(make_documents(spark, ["a b", None]), labels, held_out()).collect()] == [0.5, 0.5]
    assert score_toxicity(make_documents(spark, []), labels, held_out()).count() == 0


def test_language_of_held_out_documents(spark):
    other = ("qui", "bor", "zat", "lek", "ümo", "fra")
    texts = [" ".join(prose(30, i, other) if i % 2 else prose(30, i)) for i in range(200)] + ODD
    documents = make_documents(spark, texts, langs=["aa", "bb"]).withColumn("word", F.lit(1))
    rows = {r.doc_id: r for r in identify_languages(documents, held_out()).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].lang_pred == ("bb" if i % 2 else "aa") for i in range(200))
    assert [rows[i].lang_pred for i in range(200, 205)] == ["und"] * 5 and rows[200].score == 0
    unseen = make_documents(spark, texts[:8] + ["quiborquibor zatlekzatlek"], langs=["aa", "bb"])
    assert identify_languages(unseen, F.lit(True)).where("lang_pred <> 'und'").count() == 0


def test_quality_of_unlabelled_documents(spark):
    junk = lambda i: " ".join(w + "$$$" for w in prose(30, i)) if i % 2 else " ".join(prose(2, i) * 40)
    texts = [junk(i) if i % 4 < 2 else " ".join(prose(60, i)) for i in range(800)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 >= 2)) for i in range(0, 800) if i % 5], "doc_id long, quality int")
    documents = make_documents(spark, texts, sources=["s", None]).withColumn("score", F.lit("kept as it is"))
    rows = score_quality(documents, labels).collect()
    assert len(rows) == len(texts)
    right = [r.keep == (r.doc_id % 4 >= 2) for r in rows if r.doc_id < 800 and r.doc_id % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    kept = keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.count() == sum(r.keep for r in rows)
    assert score_quality(make_documents(spark, ["a"]), labels.limit(0)).count() == 1
