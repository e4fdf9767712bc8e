"""Words of a text column as flat numpy arrays.

Operators that look at every word of every document run inside Spark tasks on
Arrow batches.  These helpers cut a batch into slices of bounded size, so that a
task's memory does not depend on how long the documents are, and turn each slice
into one flat array of word hashes with the position where each document starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each slice.

    A single longer text stays whole, in a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words, bounds)``: document ``i`` owns ``words[bounds[i]:bounds[i + 1]]``.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return words.filter(real), counts[offsets]


def _read_bytes_as(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Texts with each byte replaced by its entry of ``table``."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    offsets, data = texts.buffers()[1:]
    return pa.Array.from_buffers(
        pa.string(), len(texts), [None, offsets, pa.py_buffer(table[np.frombuffer(data or b"", dtype=np.uint8)])],
        offset=texts.offset)


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``split_words`` with A-Z lower-cased and ASCII digits and punctuation read as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[c for c in range(128) if not chr(c).isalpha()]] = 32
    return split_words(_read_bytes_as(texts, table))


def symbol_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, for the runs of ASCII punctuation between letters, digits and spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = 32
    return split_words(_read_bytes_as(texts, table))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word: the sum of a random value for each byte at its place."""
    if len(words) == 0:
        return np.empty(0, dtype=np.uint64)
    words = pa.concat_arrays([words])
    starts = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[starts[0]:starts[-1]]
    places = np.arange(len(data), dtype=np.int32) - np.repeat(starts[:-1] - starts[0], np.diff(starts))
    values = scramble((places.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1))
    return scramble(np.add.reduceat(values, starts[:-1] - starts[0]))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def unscramble(values: np.ndarray) -> np.ndarray:
    """Undo ``scramble``."""
    values = (values ^ (values >> np.uint64(29)) ^ (values >> np.uint64(58))) * np.uint64(pow(int(_MIX), -1, 1 << 64))
    return values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One order-sensitive hash from several aligned arrays of hashes."""
    result = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column in columns:
        result = scramble(result * _MIX + column)
    return result


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each document the hashes of its runs of ``size`` words, in order, with repeats.

    A document with fewer words counts as one run, one without words has no run.
    """
    runs = combine(*[words[i:max(len(words) - size + 1 + i, i)] for i in range(size)])
    return [runs[i:j - size + 1] if j - i >= size else combine(*words[i:j, None]) if j > i else words[i:i]
            for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
