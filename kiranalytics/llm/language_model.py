"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

1. All training words are counted. Frequent words are numbers of the network's
   vocabulary, and every other word belongs to a class by its last character.
2. The gated network learns in rounds. In each, every partition goes through a
   share of its training documents from the same weights, and the results are
   averaged, weighted by the words seen.
3. Each document is scored in one pass from start to end. A word outside the
   vocabulary counts as its class times the word's share of the class.

The plain unigram score with one added to every count comes along for
comparison. Counts of common words travel to the tasks in a table of fixed size,
and those of rarer ones are joined.

A null or empty text is scored as its end alone. Repeated rows are scored one by
one. Without training rows nothing is known and every word has the same chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.gated_network import (
    CLASS_WORDS, Trainer, initial_weights, pack_weights, score_texts, unpack_weights,
)
from kiranalytics.llm.tree_sum import tree_sum
from kiranalytics.llm.words import Words, slices, words_of
from kiranalytics.sources.storage import cut_lineage

END = np.uint64(0)
HEADS = 32
ENDINGS = 32
#: Words whose counts are sent to every task.
TABLE_ROWS = 1 << 19
ROUNDS = 4

#: Letters have an ending class each; then digits, full stop, comma, other marks, other scripts, and the end.
_ENDING = np.full(256, 29)
_ENDING[97:123] = _ENDING[65:91] = np.arange(26)
_ENDING[48:58], _ENDING[46], _ENDING[44], _ENDING[128:] = 26, 27, 28, 30


@dataclass
class Vocabulary:
    """Common words by hash: count and word number; ``endings`` has count and distinct words of every ending class."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    endings: np.ndarray
    total: int
    distinct: int


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, ending classes and bounds of the texts' words, with an end after each text."""
    at = words.bounds[1:]
    endings = _ENDING[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0, np.int64)
    return np.insert(words.hashes, at, END), np.insert(endings, at, 31), words.bounds + np.arange(len(words.bounds))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``hash``, ``ending`` and ``count`` of every word, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_with_ends(words_of(p))[:2] for p in slices(batch.column(0))]
            if parts:
                hashes, endings = (np.concatenate(x) for x in zip(*parts))
                found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"hash": found.view(np.int64), "ending": endings[first].astype(np.int32), "count": counts}
                )

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "hash long, ending int, count long")
    return counted.groupBy("hash").agg(F.max("ending").alias("ending"), F.sum("count").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Common words and the totals of all."""
    top = counts.orderBy(F.desc("count"), "hash").limit(TABLE_ROWS).toArrow()
    hashes = top.column("hash").to_numpy().view(np.uint64)
    frequency, ending = top.column("count").to_numpy(), top.column("ending").to_numpy()
    learned = HEADS * CLASS_WORDS
    numbers = np.where(np.arange(len(hashes)) < learned, np.arange(len(hashes)), learned + ending)
    endings = np.zeros((ENDINGS, 2))
    for row in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct")).collect():
        endings[row["ending"]] = row["n"], row["distinct"]
    total, distinct = (int(x) for x in endings.sum(axis=0))
    for e, n in zip(ending[:learned], frequency[:learned]):
        endings[e] -= n, 1
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], frequency[order], numbers[order], endings, total, distinct)


def _look_up(v: Vocabulary, hashes: np.ndarray, endings: np.ndarray):
    """Count (-1: not in the table) and word number of every word."""
    found, back = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(v.hashes, found), max(0, len(v.hashes) - 1))
    known = v.hashes[at] == found if len(v.hashes) else np.zeros(len(found), bool)
    counts = np.where(known, v.counts[at], -1)[back] if len(v.hashes) else np.full(len(back), -1)
    numbers = np.where(known, v.numbers[at], -1)[back] if len(v.hashes) else np.full(len(back), -1)
    return counts, np.where(numbers < 0, HEADS * CLASS_WORDS + endings, numbers).astype(np.int32)


def train(docs: DataFrame, text: str, v: Vocabulary, key: Column) -> dict[str, np.ndarray]:
    """Weights of the network after ``ROUNDS`` rounds; ``key`` deals the documents to the rounds."""
    frequency = np.zeros(HEADS * CLASS_WORDS + ENDINGS)
    learned = v.numbers < HEADS * CLASS_WORDS
    frequency[v.numbers[learned]] = v.counts[learned]
    frequency[HEADS * CLASS_WORDS :] = v.endings[:, 0]
    weights = initial_weights(frequency, HEADS)
    size = len(pack_weights(weights)) + 1

    for turn in range(ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            trainer, seen, rest = Trainer(weights), 0, np.zeros(0, np.int32)
            for batch in batches:
                parts = [_look_up(v, *_with_ends(words_of(p))[:2])[1] for p in slices(batch.column(0))]
                seen += sum(map(len, parts))
                rest = trainer.learn(np.concatenate([rest, *parts]))
            if seen:
                trainer.learn(rest, streams=1)
                yield pa.RecordBatch.from_pydict({"sum": [(np.append(pack_weights(trainer.weights), 1.0) * seen).tobytes()]})

        share = docs.where(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == turn).select(F.col(text).cast("string"))
        total = tree_sum(share.mapInArrow(run, "sum binary"), size)
        if total[-1]:
            weights = unpack_weights(total[:-1] / total[-1], weights)
    return weights


def score_documents(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with the scores of its whole text.

    ``training`` tells which rows to learn from. Returns ``key``, held_out, n_tokens,
    n_known, train_tokens, base_score and score (base-10 logarithms).
    """
    learn = docs.where(F.coalesce(training, F.lit(False)))
    counts = cut_lineage(count_words(learn, text), "word-counts")
    v = vocabulary(counts)
    weights = train(learn, text, v, F.col(key))
    opening = int(_look_up(v, np.array([END]), np.array([31]))[1][0])
    learned = HEADS * CLASS_WORDS
    share = np.log10(v.endings.sum(axis=1) + 1)
    kind = docs.schema[key].dataType.simpleString()

    def looked_up(part: pa.Array) -> tuple[np.ndarray, ...]:
        """Word numbers of the texts and, per text, its words, known ones, plain score, share of rare words and unlisted words."""
        hashes, endings, bounds = _with_ends(words_of(part))
        count, number = _look_up(v, hashes, endings)
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        plain = np.log10(np.maximum(count, 0) + 1)
        rare = np.where(number >= learned, plain - share[np.maximum(number - learned, 0)], 0.0)
        missing = count < 0
        known, plain, rare, unlisted = (np.bincount(owner, x, len(part)) for x in (count > 0, plain, rare, missing))
        return number, np.diff(bounds), known.astype(np.int64), plain, rare, unlisted.astype(np.int64), hashes[missing].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            parts = [looked_up(p) for p in slices(batch.column(2))]
            if not parts:
                continue
            number, lengths, known, plain, rare, unlisted, missing = (np.concatenate(x) for x in zip(*parts))
            del parts
            model = score_texts(weights, number, np.append(0, np.cumsum(lengths)), opening) / np.log(10) + rare
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(row + np.arange(len(lengths))), pa.array(lengths),
                pa.array(known), pa.array(plain), pa.array(model),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(unlisted)), pa.int32()), pa.array(missing)),
            ], names=[key, "held_out", "row", "n_tokens", "n_known", "plain", "model", "missing"])
            row += len(lengths)

    schema = f"`{key}` {kind}, held_out boolean, row long, n_tokens long, n_known long, plain double, model double, missing array<long>"
    rows = docs.select(key, (~F.coalesce(training, F.lit(False))).alias("held_out"), F.col(text).cast("string"))
    rows = cut_lineage(rows.mapInArrow(run, schema), "text-scores")
    rarer = (
        rows.select("row", F.explode("missing").alias("hash")).groupBy("row", "hash").agg(F.count(F.lit(1)).alias("n"))
        .join(counts, "hash").groupBy("row")
        .agg(F.sum("n").alias("known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rarer, "row", "left").select(
        key, "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("plain") + more - F.col("n_tokens") * float(np.log10(v.total + v.distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
