"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A document is the set of its hashed words, word pairs and pairs that skip one word.
FTRL-proximal gives every coordinate its own learning rate and its L1 term keeps
the weight of a feature at zero until the evidence for it is clear, so the finished
model is a short list of ``(feature, weight)`` that is broadcast to score every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.sparse_logistic import Ftrl, SparseWeights, by_document, log_odds, sigmoid, to_features
from footfall.llm.storage import broadcast_if_small, read_table
from footfall.llm.words import combine, hash_words, plain_words, slices

THRESHOLD = 0.3
# Labelled documents that the model is trained on at most: those with the smallest hash of their id.
TRAINING_DOCUMENTS = 20_000


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(features, owner)``: hashed features of all texts, and the text each belongs to."""
    words, bounds = plain_words(texts)
    hashes, owner = hash_words(words), np.repeat(np.arange(len(texts)), np.diff(bounds))
    features, owners = [hashes], [owner]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap] if len(owner) > gap else np.empty(0, bool)
        first, second = hashes[:len(together)][together], hashes[gap:][together]
        features.append(combine(first, second, np.full(len(first), gap, np.uint64)))
        owners.append(owner[:len(together)][together])
    return to_features(np.concatenate(features)), np.concatenate(owners)


def train(labelled: DataFrame) -> SparseWeights:
    """Learn from ``(text, label)`` rows.

    The updates of FTRL follow one another, so one task reads all rows: ``labelled``
    must be bounded.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for part in slices(batches):
            examples += by_document(*document_features(part.column("text")), part.num_rows)
            labels += part.column("label").to_pylist()
        model = Ftrl().fit(examples, labels)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*model.features, -1]), pa.array([*model.weights, model.intercept])], ["feature", "weight"])

    rows = labelled.select("text", F.col("label").cast("int").alias("label")).repartition(1)
    model = rows.sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(
        learn, "feature long, weight double").toPandas()
    weights = model[model["feature"] >= 0]
    return SparseWeights(weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(np.float64),
                         float(model.loc[model["feature"] < 0, "weight"].sum()))


def score(documents: DataFrame, model: SparseWeights) -> DataFrame:
    """``(doc_id, score)``: the probability that a text is toxic; null or wordless texts get the base rate."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table()
        for part in slices(batches):
            scores = sigmoid(log_odds(table, shared.value.intercept, *document_features(part.column("text")), part.num_rows))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                  max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(text, label)`` of at most ``max_documents`` labelled documents that are ``usable``."""
    chosen = (
        labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    return documents.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("text", "label")


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    ``documents`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and ``toxic``
    (0, 1 or null).  ``held_out``, a condition on ``doc_id``, marks documents whose labels
    are not used.  Without any usable label every score is 0.5.
    """
    model = train(training_rows(documents, labels, "toxic", ~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the ids is held out from training to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
