"""Finding passages of a benchmark in documents, edited ones included.

Edit distance is hard to index, Hamming distance is easy.  The CGK embedding walks
over a sequence of words and, at each step, writes the current word and moves on or
stays, as a random bit for that step and word says.  Two sequences a few edits apart
soon fall into step again, so their walks differ in few places.  Sampling a few places
of the walk gives a key that similar sequences often share; several walks and samples
together reach the target recall.  Document windows as long as an item are looked up by
these keys, and each hit is checked by the exact edit distance in words.

Items with too few words for that, such as sums or questions in a script without spaces, are
looked for as they are, digits and signs included.

Only windows that can hold an item are embedded: ``k`` edits break at most ``2k`` of
an item's word pairs, so a window with fewer known pairs than that leaves cannot match.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import read_table
from footfall.llm.words import combine, hash_words, plain_words, scramble, slices

# An item matches a passage within this share of its words in edits.
MAX_EDITS = 0.25
# Items with fewer words must occur unchanged.  With fewer of words, numbers, signs and characters of scripts
# without spaces together, an item says too little to tell a leak from ordinary prose.
SHORTEST_ITEM = 5
_UNIT = re.compile(r"[\u2e80-\U0003ffff]|[^\s\u2e80-\U0003ffff]+")
# With these, nearly all passages with a quarter of the words edited share a key with their item.
WALKS = 8
SAMPLES = 9
SAMPLED_PLACES = 2
# Items looked for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def walk_keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, room: np.ndarray) -> Iterator[np.ndarray]:
    """For each walk and sample, a key of every window ``words[start:start + length]``.

    ``room`` is the number of words that the text has left from the start.  A walk over
    ``n`` words takes ``2n`` steps, after which it has read most of them.
    """
    steps = 2 * int(lengths.max())
    held = np.minimum(lengths, room)
    for walk in range(WALKS):
        place = np.zeros(len(starts), dtype=np.int64)
        written = np.zeros((steps, len(starts)), dtype=np.uint64)
        for step in range(steps):
            inside = place < held
            written[step] = np.where(inside, words[np.minimum(starts + place, len(words) - 1)], 0)
            place += inside & (scramble(written[step] + np.uint64((walk << 32) + step + 1)) >> np.uint64(63) == 1)
        sampler = np.random.default_rng(walk)
        for _ in range(SAMPLES):
            rows = [(u * 2 * lengths).astype(np.int64) for u in sampler.random(SAMPLED_PLACES)]
            yield combine(lengths.astype(np.uint64), *[written[r, np.arange(len(starts))] for r in rows])


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some beginning of ``text``."""
    columns = np.arange(len(text) + 1)
    row = columns.copy()
    for i, word in enumerate(item, 1):
        best = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - columns) + columns
    return int(row.min())


def as_written(text: str) -> str:
    """A text in lower case with single spaces."""
    return " ".join(text.lower().split())


class ShortItems:
    """Benchmark items with too few words for an edit distance, found only where they occur unchanged."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        counts = np.diff(plain_words(texts)[1])
        by_text = defaultdict(list)
        for item_id, text, count in zip(item_ids, map(as_written, texts.to_pylist()), counts):
            if count < SHORTEST_ITEM <= len(_UNIT.findall(text)):
                by_text[text].append(item_id)
        self.found = ahocorasick.Automaton()
        for text, ids in by_text.items():
            self.found.add_word(text, (len(text), ids))
        if by_text:
            self.found.make_automaton()

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(document, item_id, first_word, edits)`` of the first place of each item in each document."""
        if not len(self.found):
            return
        for document, text in enumerate(texts.to_pylist()):
            text, seen = as_written(text or ""), set()
            for last, (length, ids) in self.found.iter(text):
                start, end = last + 1 - length, last + 1
                # No part of a longer number or Latin word.
                whole = not any(re.fullmatch("[a-z0-9]{2}", text[max(i - 1, 0):i + 1]) for i in (start, end) if i)
                for item_id in ids if whole else ():
                    if item_id not in seen:
                        seen.add(item_id)
                        yield document, item_id, len(plain_words(pa.array([text[:start]]))[0]), 0


class ItemIndex:
    """Benchmark items by the keys of their walks."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        words, bounds = plain_words(texts)
        hashes = hash_words(words)
        self.items = [(i, hashes[a:b]) for i, a, b in zip(item_ids, bounds[:-1], bounds[1:]) if b - a >= SHORTEST_ITEM]
        self.lengths = np.unique([len(w) for _, w in self.items]).astype(np.int64)
        # Pairs of one repeated word are left out: they fill whole documents of one word.
        pairs = [np.unique(combine(w[:-1], w[1:])[w[:-1] != w[1:]]) for _, w in self.items]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.uint64), *pairs]))
        self.needed = np.full(len(self.lengths), np.iinfo(np.int64).max)
        self.pair_bits = np.zeros(1 << 20, dtype=bool)
        self.pair_bits[self.pairs >> np.uint64(44)] = True
        # Bit b of a pair is set if an item with the pair has a length whose place in ``lengths`` is b, modulo 64.
        self.pair_lengths = np.zeros(len(self.pairs), dtype=np.uint64)
        for (_, w), own in zip(self.items, pairs):
            place = int(np.searchsorted(self.lengths, len(w)))
            self.pair_lengths[np.searchsorted(self.pairs, own)] |= np.uint64(1 << place % 64)
            intact = (w[:-1] != w[1:]).sum() - 2 * int(MAX_EDITS * len(w))
            self.needed[place] = min(self.needed[place], max(intact, 1))
        self.by_key = []
        if self.items:
            lengths = np.array([len(w) for _, w in self.items])
            starts = np.cumsum(lengths) - lengths
            for keys in walk_keys(np.concatenate([w for _, w in self.items]), starts, lengths, lengths):
                order = np.argsort(keys, kind="stable")
                self.by_key.append((keys[order], order))

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, lengths, room)`` of the windows that have enough pairs of items of their length."""
        document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs = combine(words[:-1], words[1:])
        likely = np.flatnonzero(self.pair_bits[pairs >> np.uint64(44)] & (document[:-1] == document[1:]))
        at = np.minimum(np.searchsorted(self.pairs, pairs[likely]), len(self.pairs) - 1)
        real = self.pairs[at] == pairs[likely]
        known, fits = likely[real], self.pair_lengths[at[real]]
        starts, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for place, length in enumerate(self.lengths):
            edits = int(MAX_EDITS * length)
            need = self.needed[place]
            pair = known[fits >> np.uint64(place % 64) & np.uint64(1) == 1]
            first, last = pair[:max(len(pair) - need + 1, 0)], pair[need - 1:]
            # The windows that reach from the first to the last of ``need`` pairs begin between low and first.
            low = np.maximum(last + 2 - length - edits, bounds[document[last]])
            near = (low <= first) & (document[first] == document[last])
            low, first = low[near], first[near]
            low = np.maximum(low, np.concatenate([[0], first + 1])[:len(low)])
            count = first - low + 1
            starts.append(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
            lengths.append(np.full(count.sum(), length))
        starts = np.concatenate(starts)
        return starts, np.concatenate(lengths), bounds[document[starts] + 1] - starts

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(document, item_id, first_word, edits)``: the closest passage for each document and item."""
        if not self.items or len(words) < 2:
            return
        starts, lengths, room = self.windows(words, bounds)
        if len(starts) == 0:
            return
        hits = Counter()
        for (keys, order), found in zip(self.by_key, walk_keys(words, starts, lengths, room)):
            at = np.searchsorted(keys, found)
            for window in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == found):
                end = np.searchsorted(keys, found[window], side="right")
                hits.update((int(starts[window]), int(item)) for item in order[at[window]:end])
        tried = defaultdict(list)
        # Windows that agree on most keys come first.
        for start, item in sorted(hits, key=lambda hit: (-hits[hit], hit)):
            document = int(np.searchsorted(bounds, start, side="right")) - 1
            _, wanted = self.items[item]
            most = int(MAX_EDITS * len(wanted))
            before = tried[document, item]
            limit = min([most + 1, *(edits for edits, _ in before)])
            # Moving the start by n words changes the distance by n at most.
            if all(edits - abs(start - other) < limit for edits, other in before):
                text = words[start:min(start + len(wanted) + most, bounds[document + 1])]
                before.append((edit_distance(wanted, text), start))
        for (document, item), found in tried.items():
            edits, start = min(found)
            if edits <= int(MAX_EDITS * len(self.items[item][1])):
                yield document, self.items[item][0], start - int(bounds[document]), edits


def find_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, item_id, first_word, edits)``: benchmark items that occur in documents.

    An item occurs where at most a quarter of its words are edited; case, digits and
    punctuation do not count.  ``first_word`` is where the closest passage begins.  Null
    and blank texts hold nothing.  An item under five words must occur unchanged, digits and signs
    included, and is not looked for if it has fewer than five parts of any kind.  Items
    are searched for in passes of bounded size.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // items_per_pass))
    schema = "doc_id long, item_id long, first_word long, edits long"

    def search(index) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                words, bounds = plain_words(part.column("text"))
                similar, same = index.value
                found = [*similar.search(hash_words(words), bounds), *same.search(part.column("text"))]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())),
                     *[pa.array(c, pa.int64()) for c in columns[1:]]], ["doc_id", "item_id", "first_word", "edits"])
        return documents.select("doc_id", "text").mapInArrow(look, schema)

    result = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        wanted = [r.item_id for r in rows], pa.array([r.text for r in rows], pa.string())
        found = search(spark.sparkContext.broadcast((ItemIndex(*wanted), ShortItems(*wanted))))
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
