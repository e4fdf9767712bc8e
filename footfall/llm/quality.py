"""Document quality by co-training two views.

One classifier sees only the content of a text, its words and runs of symbols.  The other
sees only metadata and page measurements: source, language, length, and how lines and
characters are made up.  In each round both score all documents without a label, and each
hands those it is surest of to the other as further examples.  At the end each view is
calibrated on labelled documents kept aside, which also decide how much each view counts
in the sum of the calibrated log odds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.sparse_logistic import Ftrl, SparseWeights, by_document, log_odds, sigmoid, to_features
from footfall.llm.storage import broadcast_if_small, read_table, store
from footfall.llm.words import combine, hash_words, plain_words, slices, split_words, symbol_runs

# Labelled documents that the classifiers are trained on at most, and examples of each label
# that each of them gets from the other one in a round.
LABELLED_DOCUMENTS = 10_000
EXAMPLES_HANDED_OVER = 1_000
ROUNDS = 2
SURE = 0.97
KEEP_FROM = 0.5


def content_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(features, owner)`` of the words and symbol runs of each text."""
    features, owners = [], []
    for kind, split in enumerate((plain_words, symbol_runs)):
        tokens, bounds = split(part.column("text"))
        hashes = hash_words(tokens)
        features.append(combine(hashes, np.full(len(hashes), kind, np.uint64)))
        owners.append(np.repeat(np.arange(part.num_rows), np.diff(bounds)))
    return to_features(np.concatenate(features)), np.concatenate(owners)


def page_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(features, owner)`` of source, language and measurements, each measurement as the step it falls in."""
    texts = pc.fill_null(part.column("text"), "")
    words, bounds = split_words(texts)
    hashes = hash_words(words)
    n_words = np.diff(bounds)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    length = np.maximum(pc.binary_length(texts).to_numpy(zero_copy_only=False), 1)
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    lines = count("\n") + 1
    measures = [
        np.log2(length), np.log2(lines), np.log2(length / lines), 10 * distinct / np.maximum(n_words, 1),
        np.minimum(length / np.maximum(n_words, 1), 20), 20 * count("[A-Z]") / length, 20 * count("[0-9]") / length,
        20 * count("[!-/:-@\\[-`{-~]") / length,
    ]
    columns = [hash_words(pc.binary_join_element_wise("=", pc.fill_null(part.column(name), ""), ""))
               for name in ("source", "lang")] + [np.round(m).astype(np.uint64) for m in measures]
    features = [combine(np.full(part.num_rows, i, np.uint64), column) for i, column in enumerate(columns)]
    return to_features(np.concatenate(features)), np.tile(np.arange(part.num_rows), len(features))


VIEWS = (content_features, page_features)


@dataclass
class CoTrained:
    """The classifier of each view, how to calibrate it, and how to add up the calibrated views."""

    models: list[SparseWeights]
    scales: list[np.ndarray]
    sum_weights: np.ndarray

    def score(self, part: pa.RecordBatch, tables: list[np.ndarray]) -> list[np.ndarray]:
        """The log odds of all views together, then of each view."""
        views = [scaled(log_odds(table, model.intercept, *view(part), part.num_rows)[:, None], scale)
                 for view, model, table, scale in zip(VIEWS, self.models, tables, self.scales)]
        return [scaled(np.stack(views, axis=1), self.sum_weights), *views]


def scaled(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return scores @ weights[:-1] + weights[-1]


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A weight for each column of ``scores`` and a constant, whose sum is the log odds of label 1.

    This is Platt scaling, by Newton steps.  Scores without labels keep their value.
    """
    w = np.append(np.full(scores.shape[1], 1 / scores.shape[1]), 0.0)
    if len(labels) == 0:
        return w
    x = np.column_stack([scores, np.ones(len(scores))])
    targets = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    start = w
    for _ in range(30):
        p = sigmoid(x @ w)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(hessian, x.T @ (p - targets) + 0.1 * (w - start))
    return w


def fit_views(examples: list[list[np.ndarray]], labels: np.ndarray, hints: list[np.ndarray]) -> CoTrained:
    """Train each view on the features of each document in it.

    ``labels`` are those given, and ``hints`` for each view those that the other one is sure of; -1 means none.
    """
    order = np.random.default_rng(0).permutation(np.flatnonzero(labels >= 0))
    aside, known = order[:len(order) // 5], order[len(order) // 5:]
    models, scales, views = [], [], []
    for own, hint in zip(examples, hints):
        taught = np.concatenate([known, np.flatnonzero((labels < 0) & (hint >= 0))])
        truth = np.where(labels >= 0, labels, hint)
        models.append(Ftrl(l1=2.0).fit([own[i] for i in taught], truth[taught], epochs=2))
        table = models[-1].table()
        raw = np.array([models[-1].intercept + table[own[i]].sum() for i in aside])[:, None]
        scales.append(calibrate(raw, labels[aside]))
        views.append(scaled(raw, scales[-1]))
    return CoTrained(models, scales, calibrate(np.column_stack(views), labels[aside]))


def surest(documents: DataFrame, model: CoTrained, most: int = EXAMPLES_HANDED_OVER) -> DataFrame:
    """``(doc_id, hint0, hint1)``: what each view learns from the other one, at most ``most`` documents of each label.

    Of documents that a view is equally sure of, to two digits, those with the smallest hashes of their ids come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [m.table() for m in shared.value.models]
        for part in slices(batches):
            for view, odds in enumerate(shared.value.score(part, tables)[1:]):
                p = sigmoid(odds)
                label = (p >= 0.5).astype(np.int32)
                sure = pa.array(np.maximum(p, 1 - p) >= SURE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(p), 1 - view, np.int32)), pa.array(label),
                     pa.array(np.round(np.maximum(p, 1 - p), 2))], ["doc_id", "view", "label", "sure"]).filter(sure)

    judged = documents.select("doc_id", "text", "source", "lang").mapInArrow(
        judge, "doc_id long, view int, label int, sure double")
    order = F.desc("sure"), F.xxhash64("doc_id"), "doc_id"
    # First within many groups, so that no task gets the best of every task.
    in_group = Window.partitionBy("view", "label", F.pmod(F.xxhash64("doc_id"), F.lit(1000))).orderBy(*order)
    in_all = Window.partitionBy("view", "label").orderBy(*order)
    hint = lambda view: F.coalesce(F.max(F.when(F.col("view") == view, F.col("label"))), F.lit(-1)).alias(f"hint{view}")
    for place in (in_group, in_all):
        judged = judged.withColumn("place", F.row_number().over(place)).where(F.col("place") <= most)
    return judged.groupBy("doc_id").agg(hint(0), hint(1))


def train(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS, rounds: int = ROUNDS) -> CoTrained:
    """Co-train on a bounded number of labelled documents, those with the smallest hashes of their ids, and on
    the examples that the views hand each other from all documents without a label.

    One task fits the classifiers, since they learn document by document.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    none = F.lit(-1)
    given = store(known.orderBy(*order).limit(labelled).select("doc_id", "label", none.alias("hint0"), none.alias("hint1")), "labels")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [[] for _ in VIEWS], []
        for part in slices(batches):
            for own, view in zip(examples, VIEWS):
                own += by_document(*view(part), part.num_rows)
            truth.append(np.stack([part.column(c).to_numpy() for c in ("label", "hint0", "hint1")]))
        label, *hints = np.concatenate(truth or [np.empty((3, 0), int)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_views(examples, label, hints))])], ["model"])

    def fit(chosen: DataFrame) -> CoTrained:
        pool = documents.select("doc_id", "text", "source", "lang").join(broadcast_if_small(chosen), "doc_id")
        trained = pool.repartition(1).sortWithinPartitions(*order).mapInArrow(learn, "model binary").head()
        # Spark starts no task for an empty table.
        nothing = np.empty(0, int)
        return pickle.loads(trained[0]) if trained else fit_views([[] for _ in VIEWS], nothing, [nothing] * 2)

    model = fit(given)
    unlabelled = documents.join(broadcast_if_small(known.select("doc_id")), "doc_id", "left_anti")
    for _ in range(rounds if given.count() else 0):
        hints = store(surest(unlabelled, model).select("doc_id", none.alias("label"), "hint0", "hint1"), "hints")
        model = fit(given.unionByName(hints))
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, content_score, page_score, keep)`` for every document.

    ``score`` is the probability that the document is good, and ``keep`` whether it is at
    least one half.  ``labels`` holds ``doc_id`` and ``quality`` (1 is good, 0 bad, or null).
    Null texts, sources and languages count as empty; without any label all documents are
    kept, and an empty table gives an empty result.  Further columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))
    columns = ["doc_id", "score", "content_score", "page_score", "keep"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = [m.table() for m in model.models]
        for part in slices(batches):
            scores = [sigmoid(odds) for odds in model.score(part, tables)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, scores), pa.array(scores[0] >= KEEP_FROM)], columns)

    return documents.select("doc_id", "text", "source", "lang").mapInArrow(
        predict, "doc_id long, score double, content_score double, page_score double, keep boolean")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``score_quality`` keeps, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [m.table() for m in shared.value.models]
        for part in slices(batches):
            yield part.filter(pa.array(sigmoid(shared.value.score(part, tables)[0]) >= KEEP_FROM))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
