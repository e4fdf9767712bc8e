"""Scoring texts by a word model: interpolated modified Kneser-Ney over pairs of words.

Spark counts words and pairs of words in the training texts.  Each task counts in arrays of bounded size
and sends each range of hashes, packed, to the task that adds it up and writes it to the model's
folder: sorted hashes in one file and their counts in another.  Scoring tasks map these files into
memory and read only the pages that their words fall on, so neither the driver nor any task ever holds the model.

The folder must be mounted on all machines under one path.  A model takes about 12 bytes for each different pair.

A text is its words with A-Z lower-cased and one end mark, which also stands before the first word.  A
pair seen ``c`` times has ``(c - D(c)) / count(first)`` of the probability, with three discounts ``D`` for counts of
1, 2 and more; what they free goes to single words by the number of different words they follow, and
what is discounted there in the same way goes to all words alike, the unknown word included.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import read_table
from footfall.llm.words import hash_words, scramble, slices, split_words, unscramble
from footfall.session import scratch_path

END = np.uint64(0)
# Different words or pairs that a counting task holds before it hands them on.
BUFFERED = 4_000_000
# Bytes of text that a task works on at once.
_SLICE = 4 << 20
_COUNTED = "shard int, keys binary, counts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)`` of the words of each text, each text followed by the end mark."""
    words, bounds = split_words(pc.ascii_lower(texts))
    return np.insert(hash_words(words), bounds[1:], END), bounds + np.arange(len(bounds))


def _pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, all first bytes before all second ones, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _width(shards: int) -> int:
    return (1 << 64) // shards + 1


def _counted(parts: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the 64-bit keys in ``parts``, as rows of ``_COUNTED`` with a range of keys each."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        shard = keys // np.uint64(_width(shards))
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(keys)])
        for a, b in zip(starts, np.r_[starts[1:], len(keys)]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard[a]], pa.int32()), pa.array([_pack(keys[a:b])]), pa.array([counts[a:b].astype(np.int64).tobytes()])],
                ["shard", "keys", "counts"])

    keys, counts, held = [], [], 0
    for part in parts:
        found = np.unique(part, return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
        held += len(found[0])
        if held >= BUFFERED:
            total = _summed(keys, counts)
            keys, counts, held = [total[0]], [total[1]], len(total[0])
            if held >= BUFFERED // 2:
                yield from rows(*total)
                keys, counts, held = [], [], 0
    if keys:
        yield from rows(*_summed(keys, counts))


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _summed([_unpack(k.as_py()) for k in group.column("keys")],
                   [np.frombuffer(c.as_py(), np.int64) for c in group.column("counts")])


def _write(path: str, values: np.ndarray) -> None:
    """Write an array under its final name at once, so a repeated task leaves a whole file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, path)


@lru_cache(maxsize=1024)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _mounted(path: str) -> str:
    """The folder behind a path of a mounted file system."""
    if "://" in path and not path.startswith("file://") or path.startswith("file:") and not path[5:].startswith("/"):
        raise ValueError(f"the language model needs a folder that all machines have mounted, not {path}")
    return path.removeprefix("file://").removeprefix("file:")


@dataclass
class SortedCounts:
    """Sorted keys and their counts in the files of a folder, one of at least two equal ranges of keys in each."""

    folder: str
    kind: str
    shards: int
    starts: dict[int, int]

    def path(self, shard: int, what: str) -> str:
        return f"{self.folder}/{self.kind}-{shard}-{what}.npy"

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """For each file that may hold some of the sorted ``keys``: its number, their slice, places in it, and which it has."""
        cuts = np.searchsorted(keys // np.uint64(_width(self.shards)), np.arange(self.shards + 1, dtype=np.uint64))
        for shard in self.starts:
            own = slice(cuts[shard], cuts[shard + 1])
            if own.start < own.stop:
                known = _mapped(self.path(shard, "keys"))
                places = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                yield shard, own, places, known[places] == keys[own]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        for shard, own, places, there in self.find(keys):
            found[own] = np.where(there, _mapped(self.path(shard, "counts"))[places], 0)
        return found

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among all, -1 if it has none."""
        found = np.full(len(keys), -1)
        for shard, own, places, there in self.find(keys):
            found[own] = np.where(there, self.starts[shard] + places, -1)
        return found


def _discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4 (Chen and Goodman)."""
    if not n.all():
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], 0, [0, 1, 2, 3])


@dataclass
class LanguageModel:
    """Where the counts are, and the totals that belong to them."""

    words: SortedCounts
    pairs: SortedCounts
    n_words: int
    n_tokens: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    freed: float

    def token_scores(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(count, log10 probability)`` of each token, for texts as ``tokens`` gives them."""
        known, at = np.unique(np.append(found, END), return_inverse=True)
        count = np.zeros(len(known), np.int64)
        contexts = np.zeros((len(known), 6), np.int64)
        for shard, own, places, there in self.words.find(known):
            count[own] = np.where(there, _mapped(self.words.path(shard, "counts"))[places], 0)
            contexts[own] = np.where(there[:, None], _mapped(self.words.path(shard, "contexts"))[places], 0)
        ids = self.words.ids(known)
        alone = np.full(len(known), self.freed)
        if self.n_pairs:
            alone += np.maximum(contexts[:, 5] - self.word_discounts[np.minimum(contexts[:, 5], 3)], 0) / self.n_pairs
        d = self.pair_discounts
        left = (d[1] * contexts[:, 0] + d[2] * contexts[:, 1] + d[3] * contexts[:, 2:5].sum(axis=1)) / np.maximum(count, 1)
        left[count == 0] = 1

        at, last = at[:-1], at[-1]
        before = np.roll(at, 1)
        before[bounds[:-1]] = last
        keys, back = np.unique(pair_keys(np.maximum(ids[before], 0), np.maximum(ids[at], 0)), return_inverse=True)
        seen = np.where((ids[before] >= 0) & (ids[at] >= 0), self.pairs.counts(keys)[back], 0)
        p = np.maximum(seen - d[np.minimum(seen, 3)], 0) / np.maximum(count[before], 1) + left[before] * alone[at]
        return count[at], np.log10(p)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of word ids, evenly spread; different pairs have different keys."""
    return scramble((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64))


def word_ids(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that ``pair_keys`` was given."""
    keys = unscramble(keys)
    return keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)


def train(documents: DataFrame, folder: str | None = None) -> LanguageModel:
    """Count the column ``text`` of all ``documents`` and write the model to ``folder``.

    The default is a new folder below the session's shared one.  Null texts count as empty.  There may be up to four
    billion different words.
    """
    spark = documents.sparkSession
    folder = _mounted(folder or scratch_path(spark, "language-model"))
    os.makedirs(folder, exist_ok=True)
    n_parts = max(documents.rdd.getNumPartitions(), 1)  # files of a size that does not grow with the corpus
    texts = documents.select("text")

    def count(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], shards: int) -> DataFrame:
        return texts.mapInArrow(lambda batches: _counted(
            (keys_of(*tokens(part.column("text"))) for part in slices(batches, max_bytes=_SLICE)), shards), _COUNTED)

    words = SortedCounts(folder, "words", 2 + n_parts // 8, {})

    def write_words(key: tuple, group: pa.Table) -> pa.Table:
        keys, counts = _merged(group)
        _write(words.path(key[0].as_py(), "keys"), keys)
        _write(words.path(key[0].as_py(), "counts"), counts)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    rows = sorted(count(lambda found, bounds: found, words.shards).groupBy("shard").applyInArrow(
        write_words, "shard int, size long, total long").collect())  # one row for each file
    n_words, n_tokens = 0, sum(r.total for r in rows)
    for row in rows:
        words.starts[row.shard] = n_words
        n_words += row.size
    if n_words >= 1 << 32:
        raise ValueError("more than four billion different words")

    pairs = SortedCounts(folder, "pairs", 1 + n_parts, {})

    def keys_of_pairs(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        known, at = np.unique(np.append(found, END), return_inverse=True)
        ids = words.ids(known)[at]
        before = np.roll(ids[:-1], 1)
        before[bounds[:-1]] = ids[-1]
        return pair_keys(before, ids[:-1])

    limits = np.array([*words.starts.values(), n_words], np.uint64)

    def write_pairs(key: tuple, group: pa.Table) -> pa.Table:
        """Write a range of pairs; return what each word's neighbours add to its contexts."""
        keys, counts = _merged(group)
        _write(pairs.path(key[0].as_py(), "keys"), keys)
        _write(pairs.path(key[0].as_py(), "counts"), counts.astype(np.uint32) if counts.max() < 1 << 32 else counts)
        first, second = word_ids(keys)
        # Columns 0 to 4: different words after this one, by how often the pair occurs, 5 times or more last; 5: before it.
        cells, times = np.unique(np.concatenate([first * np.uint64(6) + np.minimum(counts, 5).astype(np.uint64) - np.uint64(1),
                                                 second * np.uint64(6) + np.uint64(5)]), return_counts=True)
        cuts = np.searchsorted(cells, limits * np.uint64(6))
        parts = [(shard, _pack(cells[a:b]), times[a:b].astype(np.int64).tobytes())
                 for shard, a, b in zip(words.starts, cuts[:-1], cuts[1:]) if a < b]
        parts.append((-1 - key[0].as_py(), b"", b""))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))],
                        ["shard", "keys", "counts"])

    def write_contexts(key: tuple, group: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:  # a file of pairs
            return pa.table({"shard": pa.array([shard], pa.int32()), "totals": pa.array([[]], pa.list_(pa.int64()))})
        cells, times = _merged(group)
        table = np.zeros((len(_mapped(words.path(shard, "keys"))), 6), np.int64)
        table.ravel()[(cells - np.uint64(words.starts[shard] * 6)).astype(np.int64)] = times
        _write(words.path(shard, "contexts"), table.astype(np.uint32) if table.max() < 1 << 32 else table)
        alone = np.bincount(np.minimum(table[:, 5], 5), minlength=6)
        return pa.table({"shard": pa.array([shard], pa.int32()), "totals": [[*table.sum(axis=0).tolist(), *alone[1:].tolist()]]})

    contexts = count(keys_of_pairs, pairs.shards).groupBy("shard").applyInArrow(write_pairs, _COUNTED)
    rows = contexts.groupBy("shard").applyInArrow(write_contexts, "shard int, totals array<long>").collect()  # one for each file
    pairs.starts = {shard: 0 for shard in sorted(-1 - r.shard for r in rows if r.shard < 0)}
    totals = np.array([r.totals for r in rows if r.shard >= 0]).sum(axis=0) if n_words else np.zeros(11, int)
    n_pairs, word_discounts = int(totals[5]), _discounts(totals[6:10])
    freed = (word_discounts[1:] @ [totals[6], totals[7], totals[8:].sum()] / n_pairs if n_pairs else 1.0) / (n_words + 1)
    return LanguageModel(words, pairs, n_words, n_tokens, n_pairs, _discounts(totals[:4]), word_discounts, float(freed))


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every document.

    ``score`` is the log10 probability of the whole text; its perplexity is ``10 ** (-score / n_tokens)``.
    ``base_score`` is that of single words by their counts plus one.  ``n_known`` counts the tokens that the training
    texts have.  A null text counts as empty: it has the end mark only.  Other columns are ignored.
    """
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=_SLICE):
            found, bounds = tokens(part.column("text"))
            counts, scores = model.token_scores(found, bounds)
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            sums = [np.add.reduceat(v, bounds[:-1]) for v in ((counts > 0).astype(np.int64), base, scores)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums)], columns)

    return documents.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def scored_documents(spark, data_dir: str) -> DataFrame:
    """The score of every document by a model of six in seven of them; ``held_out`` marks the others."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
