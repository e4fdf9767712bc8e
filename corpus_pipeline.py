"""From raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before
it kept, and returns a DataFrame that is written and read again for the next one.  All
stages but the last return the columns of the documents table, further ones included
whatever their names.  The last adds ``taken``, in place of a column of that name.

``doc_id`` is unique and never null; every other value may be null, and texts may be empty
or of any length.  What becomes of a null or blank text is up to the stages: none of them
crashes on it, and the last leaves it out, since it has no words to take.  Of equal texts
one stays.  An empty documents table gives an empty mix; without labels every document
counts as good, and without a benchmark none is dropped for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_leaks
from footfall.llm.line_dedup import drop_boilerplate
from footfall.llm.mixing import mix_sources
from footfall.llm.ngram_join import near_duplicates
from footfall.llm.quality import keep_good
from footfall.llm.storage import broadcast_if_small, read_table, store


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's boilerplate lines out of its texts."""
    others = [c for c in docs.columns if c not in ("source", "text", "n_chars")]
    packed = docs.select("source", "text", F.struct(*others).alias("others"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return drop_boilerplate(packed).select("source", "text", n_chars, "others.*").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    surplus = store(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "surplus")
    return docs.join(broadcast_if_small(surplus), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = store(find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with the number of words it takes from each in ``taken``."""
    taken = store(mix_sources(docs, [1, 2, 3]).where("taken > 0").select("doc_id", "taken"), "taken")
    return docs.drop("taken").join(broadcast_if_small(taken), "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, data_dir), f"documents-{number}")
    return docs
