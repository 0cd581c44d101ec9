"""Link documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

The join is a sparse product of the document by shingle incidence matrix with
its transpose, worked off in blocks of one shingle each and cut down by bounds
that follow from the sizes of the sets:

* Each set is put in one global order, with shingles that many documents share
  last. Two sets that are similar enough share a shingle among the first quarter
  of the larger one, so only these entries of the matrix are multiplied.
* At their first common shingle, neither set may have too few shingles left to
  reach the overlap that both sizes ask for.

Documents with equal sets are one node. In a large group of near copies, nodes
are first compared with a few chosen members of each block and linked; then only
pairs that are not connected yet are multiplied. So groups are found whole
without all their pairs. The overlap of every remaining pair is counted exactly.

Shingles are 64-bit hashes. An equal hash of two different sets, which would join
them by mistake, is expected about once in four billion different documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.llm.bloom import bloom_filter, possible_hits
from kiranalytics.llm.words import Words, mix, slices, words_of
from kiranalytics.operators.components import connected_components
from kiranalytics.sources.storage import cut_lineage

SIZE = 5
PERCENT = 75

#: Slots of the table that tells common shingles, a byte each; slots below COMMON documents count as rare.
SLOTS = 1 << 22
COMMON = 32

#: Shingles that a task holds at once to count those that repeat.
COUNTED_TOGETHER = 1 << 20

#: Members chosen in each block, with which all are compared before pairs are multiplied.
PIVOT_ROUNDS = 2

_TURNS = mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingles of every text; with fewer than five words, all of them as one."""
    n = len(words.hashes)
    runs = np.zeros(max(0, n - SIZE + 1), np.uint64)
    for i, turn in enumerate(_TURNS):
        runs += words.hashes[i : i + len(runs)] * turn
    runs = mix(runs)
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= SIZE:
            yield np.unique(runs[a : b - SIZE + 1])
        elif b > a:
            yield mix(np.sum(words.hashes[a:b] * _TURNS[: b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per slot, set where an odd number of shingles falls; at least two slots per shingle.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    slots = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def common_slots(docs: DataFrame, text: str) -> np.ndarray:
    """How common the shingles of each slot are, as a power of two; 0 for rare ones."""

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.concatenate(sets)
        slots.sort()
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        counts = np.diff(np.append(first, len(slots)))
        often = counts > 1
        slot = (slots[first[often]] % np.uint64(SLOTS)).astype(np.int32)
        return pa.RecordBatch.from_pydict({"slot": slot, "n": counts[often]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for part in (part for batch in batches for part in slices(batch.column(0))):
            sets += shingle_sets(words_of(part))
            held += sum(map(len, sets[-len(part):]))
            if held > COUNTED_TOGETHER:
                yield repeated(sets)
                sets, held = [], 0
        if sets:
            yield repeated(sets)

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    often = counted.where(F.col("n") >= COMMON).select("slot", F.log2("n").cast("int").alias("power")).toArrow()
    table = np.zeros(SLOTS, np.uint8)
    table[often.column("slot").to_numpy()] = often.column("power").to_numpy()
    return table


def document_sets(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row per document, without its whole set.

    ``key``, ``text_hash``, ``node`` (hash of the set; null if empty), ``n``, ``sketch``,
    and ``first``: as many of the shingles, in the global order, as a similar set
    must share one of.
    """
    common = common_slots(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                sets = list(shingle_sets(words_of(part)))
                sizes = np.array([len(s) for s in sets])
                sketches = [parity_sketch(s) for s in sets]
                first = [
                    s[np.argsort(common[(s % np.uint64(SLOTS)).astype(np.int64)], kind="stable")[: len(s) + 1 + -len(s) * PERCENT // 100]]
                    for s in sets
                ]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                    pa.array(set_hashes(sets), mask=sizes == 0), pa.array(sizes), _lists(sketches), _lists(first),
                ], names=[key, "text_hash", "node", "n", "sketch", "first"])
                at += len(part)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.xxhash64(text), F.col(text).cast("string"))
    schema = f"`{key}` {kind}, text_hash long, node long, n long, sketch array<long>, first array<long>"
    return rows.mapInArrow(run, schema)


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One number for every set."""
    return np.array([mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s)))[0] for s in sets], np.uint64).view(np.int64)


def whole_sets(docs: DataFrame, text: str, text_hashes: DataFrame) -> DataFrame:
    """``node``, ``n`` and ``shingles`` of the texts with the given hashes, and of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                sets = list(shingle_sets(words_of(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_hashes(sets)), pa.array([len(s) for s in sets]), _lists(sets)], names=["node", "n", "shingles"]
                )

    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))
    texts = possible_hits(texts, "text_hash", bloom_filter(text_hashes, "text_hash")).select("text")
    return texts.mapInArrow(run, "node long, n long, shingles array<long>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(a) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _bits_apart(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ; one of twice the length is folded first."""
    length = F.least(F.size(a), F.size(b))

    def folded(x: Column) -> Column:
        halves = F.zip_with(F.slice(x, 1, length), F.slice(x, length + 1, length), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > length, halves).otherwise(x)

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, x: n + x)


def _needed(n, m):
    """The least overlap of sets of sizes n and m that is similar enough."""
    return F.ceil((n + m) * PERCENT / (100 + PERCENT))


def _may_link(a: str, b: str):
    """Whether two entries of one shingle can be the first that similar sets have in common."""
    needed = _needed(F.col(f"{a}.n"), F.col(f"{b}.n"))
    return (F.col(f"{a}.n") - F.col(f"{a}.at") >= needed) & (F.col(f"{b}.n") - F.col(f"{b}.at") >= needed)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``a``, ``b`` with the size and one more column of each node."""
    for side in "ab":
        of = sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col(column).alias(f"{column}_{side}"))
        pairs = pairs.join(of, side)
    return pairs


def _verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` whose overlap is large enough, counted over the whole sets.

    Sketches rule out most of the others before the sets are made again from the texts.
    """
    needed = _needed(F.col("n_a"), F.col("n_b"))
    sketches = members.select("node", "n", "sketch").dropDuplicates(["node"])
    near = _bits_apart(F.col("sketch_a"), F.col("sketch_b")) <= F.col("n_a") + F.col("n_b") - 2 * needed
    pairs = cut_lineage(_with_both(pairs, sketches, "sketch").where(near).select("a", "b"), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    of_text = members.join(nodes, "node").groupBy("node").agg(F.min("text_hash").alias("text_hash"))
    sets = whole_sets(docs, text, of_text).join(nodes, "node", "left_semi").dropDuplicates(["node"])
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return _with_both(pairs, sets, "shingles").where(overlap >= needed).select("a", "b")


def _ordered_pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs of nodes ``a`` < ``b`` that met in a block."""
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, n_shingles and component_id, the smallest ``key`` among all linked to it.

    An empty or null text has no shingles and is linked with nothing. Repeated rows
    are linked to each other. Null keys get their component's smallest other key.
    """
    members = cut_lineage(document_sets(docs, text, key), "shingle-sets")
    entries = members.where("node is not null").select("node", "n", F.posexplode("first").alias("at", "shingle"))
    block = Window.partitionBy("shingle")
    chosen = [
        F.min_by(F.struct("node", "n", "at"), F.xxhash64("node", *(["shingle", F.lit(turn)] if turn else []))).over(block).alias(f"c{turn}")
        for turn in range(PIVOT_ROUNDS)
    ]
    several = F.min("node").over(block) != F.max("node").over(block)
    entries = cut_lineage(entries.select("*", several.alias("several"), *chosen).where("several").drop("several"), "shared-shingles")

    links = None
    for turn in range(PIVOT_ROUNDS):
        met = entries.select(F.struct("node", "n", "at").alias("x"), F.col(f"c{turn}").alias("y")).where(_may_link("x", "y"))
        pairs = _ordered_pairs(met.where("x.node <> y.node"))
        if links is not None:
            known = connected_components(links)
            for side in "ab":
                of = known.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
                pairs = pairs.join(of, side, "left")
            apart = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
            pairs = pairs.where(apart).select("a", "b")
        found = cut_lineage(_verified(pairs, members, docs, text), "links")
        links = found if links is None else links.union(found)

    for every_pair in (False, True):
        blocks = entries.select("shingle", "node", "n", "at").join(connected_components(links), "node", "left")
        blocks = blocks.withColumn("component", F.coalesce("component", "node"))
        if not every_pair:  # one member of each component is enough to find most links between large ones
            one = F.min_by(F.struct("node", "n", "at"), F.xxhash64("node", "shingle")).alias("one")
            blocks = blocks.groupBy("shingle", "component").agg(one).select("shingle", "component", "one.*")
        other = F.col("x.component") < F.col("y.component")
        met = blocks.alias("x").join(blocks.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & other & _may_link("x", "y"))
        links = links.union(cut_lineage(_verified(_ordered_pairs(met), members, docs, text), "links"))

    groups = connected_components(links)
    labelled = members.select(key, "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min(key).alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        key, F.col("n").alias("n_shingles"), F.coalesce("smallest", key).alias("component_id")
    )
