"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word n-grams.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``threshold``; linked documents form components.

The join is a prefix filter.  All shingles have one global order, rare ones
first.  Two sets this similar must share one of the first few shingles of each
("the prefix"), so only documents that meet on a prefix shingle are compared.
Length, position and suffix filters drop most of these pairs, and each remaining
pair is verified once on the full texts.

Large groups of copies never turn into all their pairs:

- documents with equal sets count as one, and so do shingles that the same documents share;
- in rounds, each document is compared with one member of a group that it is not yet known
  to be connected with: first with the most central one, then with another one each time.
  The rounds go on while they find links;
- in a large group that one member does not connect, each document then meets a bounded number
  of others, drawn anew each time, as long as that joins many;
- only pairs that are still not connected, and that the filters cannot rule out, are
  compared afterwards, so no link between components is missed.  A sketch of both sets
  rules out nearly all pairs whose difference is clearly too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import broadcast_if_small, read_table, stage_tables, store
from footfall.llm.words import hash_words, scramble, shingles, slices, split_words
from footfall.operators.graph import connected_components
from footfall.operators.skew import hot_key_join

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)
# Slots of the table of approximate shingle frequencies: 8 MB once it is broadcast.
FREQUENCY_SLOTS = 1 << 22
# Share of links among the pairs of a round that makes another round worth its jobs.
WORTHWHILE_LINKS = 0.1
# Documents that meet on a shingle at a time, before all of its pairs are looked at.
MEETING_DOCUMENTS = 32
# The sketch of a set is made of so many 64-bit numbers.
SKETCH_PARTS = [f"sketch{i}" for i in range(8)]
_BLOCK = 1 << 16


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z lower-cased."""
    words, bounds = split_words(pc.ascii_lower(texts))
    return [np.unique(runs) for runs in shingles(hash_words(words), bounds, SHINGLE_WORDS)]


def set_key(shingle_set: np.ndarray) -> int:
    """A 64-bit hash that equal sets share."""
    return int(scramble(shingle_set).sum(dtype=np.uint64).astype(np.int64))


def document_sets(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_key)``; the key is null for a document without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_key"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key long")


def shingle_frequencies(documents: DataFrame, slots: int = FREQUENCY_SLOTS) -> np.ndarray:
    """Approximate document frequencies: shingle ``s`` is counted in slot ``s % slots``.

    Each task counts into one small table of its own; the tables are then summed
    block by block, in two steps so that no task receives very many of them.
    The result only decides the order of shingles, never whether two documents link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(slots, dtype=np.uint32)
        for part in slices(batches):
            found = np.concatenate([np.empty(0, np.uint64), *shingle_sets(part.column("text"))])
            table += np.bincount((found % np.uint64(slots)).astype(np.int64), minlength=slots).astype(np.uint32)
        if table.any():
            blocks = np.minimum(table, 255).astype(np.uint8).reshape(-1, min(_BLOCK, slots))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                ["block", "counts"])

    def add(width: type) -> callable:
        def total(group: pa.Table) -> pa.Table:
            counts = sum(np.frombuffer(c.as_py(), width).astype(np.uint32) for c in group.column("counts"))
            return pa.table({"block": group.column("block").slice(0, 1),
                             "counts": pa.array([np.minimum(counts, 65535).astype(np.uint16).tobytes()], pa.binary())})
        return total

    schema = "block int, counts binary"
    tables = documents.select("text").mapInArrow(count, schema)
    some = tables.groupBy("block", F.spark_partition_id() % 1000).applyInArrow(
        lambda key, group: add(np.uint8)(group), schema)
    summed = some.groupBy("block").applyInArrow(lambda key, group: add(np.uint16)(group), schema)
    result = np.zeros(slots, dtype=np.uint16)
    for block, counts in summed.collect():  # slots / 65536 rows
        result[block * _BLOCK:(block + 1) * _BLOCK] = np.frombuffer(counts, np.uint16)
    return result


def prefix_shingles(documents: DataFrame, frequencies: np.ndarray, threshold: Fraction = THRESHOLD) -> DataFrame:
    """``(shingle, node, size, rest)``: the prefix of every distinct set.

    ``node`` is the set's key, ``size`` its size, and ``rest`` the number of its
    shingles from this one on in the global order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = shared.value, set()
        for part in slices(batches):
            columns = [[], [], [], []]
            for s in shingle_sets(part.column("text")):
                if len(s) == 0 or (node := set_key(s)) in seen:
                    continue
                seen.add(node)
                n = len(s)
                length = n - -(-n * threshold.numerator // threshold.denominator) + 1
                rare_first = np.argsort(counts[(s % np.uint64(len(counts))).astype(np.int64)], kind="stable")[:length]
                for column, values in zip(columns, (s[rare_first].view(np.int64), np.full(length, node),
                                                    np.full(length, n, np.int32),
                                                    np.arange(n, n - length, -1, dtype=np.int32))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 ["shingle", "node", "size", "rest"])

    return documents.select("text").mapInArrow(prefixes, "shingle long, node long, size int, rest int")


def _may_link(a: str, b: str, threshold: Fraction) -> Column:
    """Length and position filters for two rows that meet on a shingle.

    Similar sets share at least ``t / (1 + t) * (size_a + size_b)`` shingles, and from
    their first common shingle on they cannot share more than either has left.
    """
    p, q = threshold.numerator, threshold.denominator
    sizes = [F.col(f"{side}.size").cast("long") for side in (a, b)]
    most = F.least(*[F.col(f"{side}.rest").cast("long") for side in (a, b)])
    return (F.least(*sizes) * q >= F.greatest(*sizes) * p) & (most * (p + q) >= (sizes[0] + sizes[1]) * p)


def verified(pairs: DataFrame, texts: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose texts are similar enough; ``texts`` holds ``(node, text)``."""

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        need = -(-(len(a) + len(b)) * threshold.numerator // (threshold.numerator + threshold.denominator))
        cuts = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
        parts = [np.diff(np.searchsorted(s, cuts), prepend=0, append=len(s)) for s in (a, b)]
        # Suffix filter: in each range of hashes they share no more than the smaller part.
        if np.minimum(*parts).sum() < need:
            return False
        return len(np.intersect1d(a, b, assume_unique=True)) >= need

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch])):
                sets = zip(shingle_sets(part.column("text")), shingle_sets(part.column("other")))
                yield part.select(["a", "b"]).filter(pa.array([similar(x, y) for x, y in sets], pa.bool_()))

    # Narrow tables of pairs go to the texts, not the texts to the pairs, while their size allows it.
    others = texts.join(broadcast_if_small(pairs.select(F.col("b").alias("node")).distinct()), "node")
    return (
        texts.withColumnRenamed("node", "a").join(broadcast_if_small(pairs), "a")
        .join(others.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other").mapInArrow(check, "a long, b long")
    )


def set_sketches(texts: DataFrame) -> DataFrame:
    """``(node, sketch0, ...)``: for each of 512 classes of hashes, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = 64 * len(SKETCH_PARTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            odd = [np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                   for s in shingle_sets(part.column("text"))]
            sketches = np.packbits(np.array(odd, np.uint8).reshape(-1, bits), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("node"), *[pa.array(np.ascontiguousarray(c)) for c in sketches.T]],
                                             ["node", *SKETCH_PARTS])

    return texts.select("node", "text").mapInArrow(describe, ", ".join(["node long", *[f"{c} long" for c in SKETCH_PARTS]]))


def _sketches_allow(a: str, b: str, threshold: Fraction) -> Column:
    """Whether the sketches leave it open that two sets differ in few enough shingles."""
    p, q = threshold.numerator, threshold.denominator
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH_PARTS])
    return differing * (p + q) <= (F.col(f"{a}.size").cast("long") + F.col(f"{b}.size")) * (q - p)


def _early(threshold: Fraction) -> Column:
    """Whether a row can lead to a set of at least its own size: its shingle is among the first of the prefix."""
    p, q = threshold.numerator, threshold.denominator
    return F.col("rest").cast("long") * (p + q) >= F.col("size").cast("long") * 2 * p


def shared_prefixes(prefixes: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The rows of ``prefixes`` with a shingle of several sets, and the number of shingles ``alike``.

    ``useful`` tells whether the shingle can lead to a pair: one set must have it early in its prefix.  Of the shingles with the
    same sets, the first one in the global order rules out no pair that a later one keeps, so it
    stands for all of them.
    """
    groups = prefixes.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("node")).alias("mark"),
        F.sum(F.xxhash64("node", F.lit(1)) % (1 << 31)).alias("second_mark"), F.sum("rest").alias("left"),
        F.bool_or(_early(threshold)).alias("early"))
    chosen = groups.where("sets > 1").groupBy("sets", "mark", "second_mark").agg(
        F.max_by("shingle", F.struct("left", "shingle")).alias("shingle"), F.count(F.lit(1)).alias("alike"),
        F.bool_or("early").alias("useful"))
    return prefixes.join(chosen.select("shingle", "alike", "useful"), "shingle")


def _one_partner_each(members: DataFrame, labels: DataFrame, order: Column, threshold: Fraction) -> DataFrame:
    """``(a, b)``: every document that meets one with another label, and the first such one by ``order``."""
    member = F.struct(order.alias("order"), "node", "size", "rest", "label")
    known = members.join(broadcast_if_small(labels), "node").select("shingle", "label", member.alias("a"))
    # The first and the last of the labels' first members: one of them has another label than any given document.
    ends = (
        known.groupBy("shingle", "label").agg(F.min("a").alias("b"))
        .groupBy("shingle").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low.label <> high.label")
    )
    return (
        known.join(ends, "shingle")
        .withColumn("b", F.when(F.col("a.label") == F.col("low.label"), F.col("high")).otherwise(F.col("low")))
        .where(_may_link("a", "b", threshold))
        .groupBy(F.col("a.node").alias("a")).agg(F.min("b").alias("b")).select("a", F.col("b.node").alias("b"))
    )


def _joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after every label took over the smallest one within two links.

    Links mostly lead from many documents to one, so two steps reach nearly all of a group.
    """
    label = labels.select("node", "label")
    ends = links.join(label.toDF("a", "x"), "a").join(label.toDF("b", "y"), "b").select("x", "y")
    steps = ends.unionByName(ends.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct()
    near = steps.groupBy("x").agg(F.least(F.min("y"), "x").alias("nearest"))
    nearest = steps.join(near.withColumnRenamed("x", "y"), "y").groupBy(F.col("x").alias("label")).agg(
        F.min("nearest").alias("nearest"))
    return labels.join(nearest, "label", "left").select("node", "alone", F.coalesce("nearest", "label").alias("label"))


def _open_rows(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``members`` of shingles whose documents have several labels, with their label and the number of ``rows``."""
    known = members.join(broadcast_if_small(labels.select("node", "label")), "node")
    groups = known.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("rows"))
    return known.join(groups.where("low < high").select("shingle", "rows"), "shingle")


def _with_sketches(open_rows: DataFrame, sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """``(shingle, rows, a, early)``, where ``a`` describes a document."""
    return open_rows.join(broadcast_if_small(sketches), "node").select(
        "shingle", "rows", F.struct("size", "node", "rest", "label", *SKETCH_PARTS).alias("a"), _early(threshold).alias("early"))


def _open_pairs(open_rows: DataFrame, threshold: Fraction) -> DataFrame:
    """``(a, b)``: pairs with different labels that meet on a shingle and that no filter rules out.

    Each pair is made from its larger set and the smaller one, which has the shingle early in its prefix.
    """
    rows = open_rows.select("shingle", "a")
    early = open_rows.where("early").select("shingle", F.col("a").alias("b"))
    return (
        hot_key_join(rows, early, "shingle")
        .where((F.struct("b.size", "b.node") < F.struct("a.size", "a.node")) & (F.col("a.label") != F.col("b.label"))
               & _may_link("a", "b", threshold) & _sketches_allow("a", "b", threshold))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    )


def near_duplicates(documents: DataFrame, threshold: Fraction = THRESHOLD,
                    worthwhile: float = WORTHWHILE_LINKS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``documents`` holds a unique ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own included.  A null or blank text has no shingle and links with nothing.
    ``worthwhile`` is the share of links among the pairs of a round from which on another
    round follows; it decides how much is compared, not the result.
    """
    spark = documents.sparkSession
    with stage_tables(spark) as keep:
        sets = keep(document_sets(documents), "sets")
        # One shuffle of all prefixes leaves out the shingles of a single set, by far the most.
        of_shingle = Window.partitionBy("shingle")
        prefixes = keep(
            prefix_shingles(documents, shingle_frequencies(documents), threshold)
            .withColumns({"first": F.min("node").over(of_shingle), "last": F.max("node").over(of_shingle)})
            .where("first < last").select("shingle", "node", "size", "rest").distinct(), "prefixes")
        shared = keep(shared_prefixes(prefixes, threshold), "members")
        members = shared.where("useful").select("shingle", "node", "size", "rest")
        p, q = threshold.numerator, threshold.denominator
        # The most central documents, whose prefix holds the fewest shingles of their own, are compared first.
        prefix_length = F.col("size") - F.ceil(F.col("size") * p / q) + 1
        labels = keep(
            shared.groupBy("node", "size").agg(F.sum("alike").alias("shared"), F.bool_or("useful").alias("useful"))
            .where("useful").select("node", (prefix_length - F.col("shared")).alias("alone"), F.col("node").alias("label")), "labels")
        first_ids = sets.where("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
            F.min("doc_id").alias("doc_id"))
        wanted = keep(first_ids.join(labels.select("node"), "node", "left_semi"), "wanted")
        texts = keep(documents.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
                     .select("node", "text"), "texts")
        links, step, go_on = [], 0, True
        while go_on:
            order = F.col("alone") if step == 0 else F.xxhash64("node", F.lit(step))
            pairs = keep(_one_partner_each(members, labels, order, threshold), f"pairs{step}")
            links.append(keep(verified(pairs, texts, threshold), f"links{step}"))
            found = links[-1].count()
            go_on = found > 0 and found >= worthwhile * pairs.count()
            if found:
                labels = keep(_joined_labels(labels, links[-1]), f"labels{step}")
            step += 1
        open_nodes = _open_rows(members, labels).select("node").distinct()
        sketches = keep(set_sketches(texts.join(broadcast_if_small(keep(open_nodes, "open_nodes")), "node")), "sketches")
        open_rows, go_on = keep(_with_sketches(_open_rows(members, labels), sketches, threshold), f"open{step}"), True
        while go_on and not (large := open_rows.where(F.col("rows") > MEETING_DOCUMENTS)).isEmpty():
            meeting = F.pmod(F.xxhash64("a.node", "shingle", F.lit(step)), F.ceil(F.col("rows") / MEETING_DOCUMENTS))
            met = large.select(F.struct("shingle", meeting.alias("meeting")).alias("shingle"), "a", "early")
            pairs = keep(_open_pairs(met, threshold), f"pairs{step}")
            links.append(keep(verified(pairs, texts, threshold), f"links{step}"))
            found = links[-1].count()
            go_on = found > 0 and found >= worthwhile * large.select("a.node").distinct().count()
            step += 1
            if found:
                labels = keep(_joined_labels(labels, links[-1]), f"labels{step}")
                open_rows = keep(_with_sketches(_open_rows(members, labels), sketches, threshold), f"open{step}")
        pairs = _open_pairs(open_rows, threshold)
        links.append(keep(verified(keep(pairs, "last_pairs"), texts, threshold), "last_links"))
        edges = reduce(DataFrame.unionByName, links)
        ids = wanted.select("node", "doc_id")
        edges = (
            edges.join(ids.select(F.col("node").alias("a"), F.col("doc_id").alias("u")), "a")
            .join(ids.select(F.col("node").alias("b"), F.col("doc_id").alias("v")), "b").select("u", "v")
        )
        components = connected_components(keep(edges, "edges")).select(F.col("node").alias("doc_id"), "component")
        classes = first_ids.join(components, "doc_id", "left").select(
            F.col("node").alias("set_key"), F.coalesce("component", "doc_id").alias("component_id"))
        return store(sets.join(classes, "set_key", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "components")


def near_duplicate_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
