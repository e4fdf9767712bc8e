"""Document fingerprints of closed syncmers.

A run of ``LENGTH`` characters is a closed syncmer if its smallest inner run of
``INNER`` characters, by hash, is its first or its last one.  Whether a run is chosen
depends on nothing around it, so two texts choose the same anchors wherever they agree.
A fingerprint holds the anchors with the smallest hashes and their positions; comparing
two counts the anchors that both have in the same order, so words put in, left out or
changed cost only the anchors that they touch.  An anchor that occurs several times counts
as often.  The likeness of long texts is an estimate with a standard error of at most 0.07.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from footfall.llm.words import combine, scramble

LENGTH = 12
INNER = 4
# Anchors that a fingerprint keeps, each as 4 bytes of hash and 3 of position.
ANCHORS = 64
_SLICE_CHARACTERS = 1 << 17
_FACTORS = scramble(np.arange(1, INNER + 1, dtype=np.uint64)) | np.uint64(1)
_ENTRY = np.dtype([("hash", ">u4"), ("position", "u1", 3)])


def _anchors(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(hashes, positions)`` of the syncmers of each text, with a margin so that short texts have some."""
    margin = "\0" * (LENGTH - 1)
    characters = np.frombuffer((margin + margin.join(texts) + margin).encode("utf-32-le", "surrogatepass"), np.uint32)
    values = characters.astype(np.uint64) + np.uint64(1)
    n_inner, n_runs = len(values) - INNER + 1, len(values) - LENGTH + 1
    inner = scramble(sum(values[i:n_inner + i] * _FACTORS[i] for i in range(INNER)))
    smallest, span, reach = inner, LENGTH - INNER + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        smallest, reach = np.minimum(smallest[:len(smallest) - step], smallest[step:]), reach + step
    chosen = np.flatnonzero((inner[:n_runs] == smallest) | (inner[LENGTH - INNER:] == smallest))
    hashes = combine(*[inner[chosen + i] for i in range(0, LENGTH - INNER + 1, INNER)])
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + LENGTH - 1) - lengths - LENGTH + 1
    first = np.searchsorted(chosen, starts)
    last = np.searchsorted(chosen, starts + lengths + LENGTH - 1)
    return [(hashes[a:b], chosen[a:b] - start) for a, b, start in zip(first, last, starts)]


def _tell_apart(hashes: np.ndarray) -> np.ndarray:
    """The hashes, with those that occur again told apart by their number."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    first = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]][:len(hashes)])
    again = np.arange(len(hashes)) - np.repeat(first, np.diff(np.r_[first, len(hashes)]))
    result = hashes.copy()
    result[order] = np.where(again > 0, combine(in_order, again.astype(np.uint64)), in_order)
    return result


def _encode(hashes: np.ndarray, positions: np.ndarray) -> str:
    hashes, first = np.unique((_tell_apart(hashes) >> np.uint64(32)).astype(np.uint32), return_index=True)
    entries = np.empty(min(len(hashes), ANCHORS), dtype=_ENTRY)
    entries["hash"] = hashes[:ANCHORS]
    place = positions[first[:ANCHORS]] % (1 << 24)
    entries["position"] = np.stack([place >> 16, place >> 8 & 255, place & 255], axis=1)
    return entries.tobytes().hex()


def fingerprint_texts(texts: list[str]) -> list[str]:
    """The fingerprint of each text; an empty text has the empty one."""
    result, start = [], 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= _SLICE_CHARACTERS):
            size += len(texts[stop])
            stop += 1
        result += [_encode(*anchors) if text else "" for text, anchors in zip(texts[start:stop], _anchors(texts[start:stop]))]
        start = stop
    return result


def _in_order(places: list[int]) -> int:
    """The most of ``places`` that rise from first to last when the others are left out."""
    ends = []  # The smallest place that ends a rising row of each length.
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def compare(a: str, b: str) -> float:
    """The share of two texts that is alike, from 0 to 1, as their fingerprints tell.

    Only the smallest hashes of both together are a fair sample of both texts.  The common
    anchors count as far as they keep their order.  Two empty texts are alike.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), _ENTRY) for f in (a, b))
    sample = np.union1d(x["hash"], y["hash"])
    if max(len(x), len(y)) == ANCHORS:
        sample = sample[:ANCHORS]
    common, i, j = np.intersect1d(x["hash"], y["hash"], assume_unique=True, return_indices=True)
    real = np.isin(common, sample)
    if not real.any():
        return 0.0
    place = lambda entries: entries["position"].astype(np.int64) @ np.array([65536, 256, 1])
    order = np.argsort(place(x[i[real]]))
    share = _in_order(place(y[j[real]])[order].tolist()) / len(sample)
    return float(2 * share / (1 + share))


@pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column function: the fingerprint of a text; null counts as empty."""
    return pd.Series(fingerprint_texts(text.fillna("").tolist()))


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: ``compare`` for two columns of fingerprints."""
    return pd.Series([compare(x, y) for x, y in zip(a, b)], dtype=float)
