"""Language of a text: known words first, then ever shorter character n-grams.

The model holds the frequency of the common words in each language.  A word that it
knows counts by those frequencies; for an unseen word the longest character n-grams
that the model knows decide instead.  Each word's evidence is how likely each language
is, given the word alone, and a text gets the language with the most evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import broadcast_if_small, read_table
from footfall.llm.words import combine, hash_words, plain_words, slices

UNDETERMINED = "und"
# Bounds of the model: documents it is fitted on, and words of each language that it remembers.
TRAINING_DOCUMENTS = 20_000
KNOWN_WORDS = 25_000
LONGEST_NGRAM = 5
_SLICE_BYTES = 4 << 20


@dataclass
class Evidence:
    """For each known key, the log probability of each language."""

    keys: np.ndarray
    log_probability: np.ndarray

    @classmethod
    def from_counts(cls, keys: np.ndarray, languages: np.ndarray, counts: np.ndarray, n_languages: int) -> Evidence:
        known, row = np.unique(keys, return_inverse=True)
        table = np.zeros((len(known), n_languages))
        np.add.at(table, (row, languages), counts)
        share = (table + 0.5) / (table.sum(axis=0) + 0.5 * len(known))
        return cls(known, np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, known)`` for each key."""
        row = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return row, self.keys[row] == keys if len(self.keys) else np.zeros(len(keys), bool)


def character_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ngrams, owner)``: hashed runs of ``n`` characters of each word, a space at either end included."""
    spaced = " " + " ".join(words.to_pylist()) + " "
    characters = np.frombuffer(spaced.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    gaps = np.flatnonzero(characters == 32)
    first = np.arange(max(len(characters) - n + 1, 0))
    owner = np.searchsorted(gaps, first, side="right") - 1
    inside = first + n - 1 <= gaps[np.minimum(owner + 1, len(gaps) - 1)]
    ngrams = combine(*[characters[i:len(first) + i] for i in range(n)])
    inside &= owner < len(words)
    return ngrams[inside], owner[inside]


@dataclass
class LanguageModel:
    languages: list[str]
    words: Evidence
    ngrams: dict[int, Evidence]

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Log probability of each language for each word; equal for all if nothing is known of it."""
        n_languages = len(self.languages)
        result = np.full((len(words), n_languages), -np.log(n_languages), dtype=np.float32)
        row, known = self.words.find(hash_words(words))
        result[known] = self.words.log_probability[row[known]]
        unseen = np.flatnonzero(~known)
        for n in sorted(self.ngrams, reverse=True):
            if len(unseen) == 0:
                break
            ngrams, owner = character_ngrams(words.take(pa.array(unseen)), n)
            row, known = self.ngrams[n].find(ngrams)
            count = np.bincount(owner[known], minlength=len(unseen))
            found = count > 0
            for language in range(n_languages):
                total = np.bincount(owner[known], self.ngrams[n].log_probability[row[known], language],
                                    minlength=len(unseen))
                result[unseen[found], language] = total[found] / count[found]
            unseen = unseen[~found]
        return result

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """``(languages, scores)``; the score is the mean confidence of the words in the language."""
        words, bounds = plain_words(pc.utf8_lower(pc.fill_null(texts, "")))
        encoded = words.dictionary_encode()
        evidence = self.word_evidence(encoded.dictionary)[encoded.indices.to_numpy()]
        counts = np.diff(bounds)
        owner = np.repeat(np.arange(len(texts)), counts)
        total = np.stack([np.bincount(owner, evidence[:, i], minlength=len(texts))
                          for i in range(len(self.languages))], axis=1)
        mean = np.exp(total / np.maximum(counts, 1)[:, None])
        best = total.argmax(axis=1)
        written = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        scores = np.where(written, mean[np.arange(len(texts)), best] / mean.sum(axis=1), 0.0)
        return [self.languages[i] if w else UNDETERMINED for i, w in zip(best, written)], scores


def fit(documents: DataFrame, max_words: int = KNOWN_WORDS) -> LanguageModel | None:
    """Learn from the ``text`` and non-null ``lang`` of a bounded set of documents; None if there are none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=_SLICE_BYTES):
            words, bounds = plain_words(pc.utf8_lower(pc.fill_null(part.column("text"), "")))
            languages = part.column("lang").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(bounds))))
            counted = pa.table({"lang": languages, "word": words}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counted.select(["lang", "word", "count_all"]).rename_columns(["lang", "word", "n"]).to_batches()

    place = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counted = (
        documents.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(place)).where(F.col("place") <= max_words)
        .orderBy("lang", "place").select("lang", "word", "n").toPandas()
    )
    if counted.empty:
        return None
    codes, languages = pd.factorize(counted["lang"], sort=True)
    words = pa.array(counted["word"], pa.string())
    weights = counted["n"].to_numpy(np.float64)
    ngrams = {}
    for n in range(1, LONGEST_NGRAM + 1):
        keys, owner = character_ngrams(words, n)
        # Every distinct word counts, frequent ones a little more, so that n-grams describe unseen words.
        ngrams[n] = Evidence.from_counts(keys, codes[owner], np.log1p(weights)[owner], len(languages))
    return LanguageModel(list(languages), Evidence.from_counts(hash_words(words), codes, weights, len(languages)), ngrams)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)``; ``und`` and 0 for a text that is null or has no letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=_SLICE_BYTES):
            found = shared.value.predict(part.column("text")) if shared.value else (
                [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found[0], pa.string()), pa.array(found[1])],
                ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identify_languages(documents: DataFrame, held_out: Column, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every document.

    The model is fitted on at most ``max_documents`` documents that have a ``lang`` and are
    not ``held_out``, a condition on ``doc_id``.
    """
    chosen = (
        documents.where(F.col("lang").isNotNull() & ~held_out).select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    model = fit(documents.select("doc_id", "text", "lang").join(broadcast_if_small(chosen), "doc_id"))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of all documents; a fifth of the ids is held out from training to measure it."""
    return identify_languages(read_table(spark, data_dir, "documents"),
                              F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
