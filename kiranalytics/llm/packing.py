"""Pack tokenized documents into sequences, each filled with texts about the same things.

Documents are grouped by their rarest word that others have too, and whole groups
are dealt to shards. How rare a word is comes from all documents; a group that
would fill much of a shard is spread over several.

Each shard gets an inverted index with BM25 weights. A seed document opens a
sequence; the index returns its nearest neighbours that are still unused, and
these fill the window, best first. The one that no longer fits is cut, and its
rest goes on in the next sequence. So all sequences are full but the last tokens of
a partition, which are dealt into sequences whose lengths are powers of two. A
partition is sorted first, so a task that runs again packs it in the same way.

A null or empty text is a document of the end token alone. Repeated rows are
packed one by one, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiranalytics.llm.words import Words, hand_back_memory, mix, slices, words_of

WINDOW = 2048
END_TOKEN = 1

#: Words whose tokens a worker remembers; beyond that it forgets the half that it met least often.
REMEMBERED = 1_000_000

#: Words encoded in one call.
JOINED = 64

#: Text that is split into words and encoded at a time, beside the shard in memory.
INDEXED_BYTES = 1 << 19

#: Pieces that are handed on together.
HANDED_ON = 1000

K1, B = 1.2, 0.75

#: Text of a shard on average; a partition that got more than twice that is indexed in parts.
SHARD_BYTES = 1 << 24
#: Documents are counted by slot; words that share one count together.
SLOTS = 1 << 19
#: A word names a group if so many documents have it; larger groups than GROUP_DOCS are spread.
SHARED, GROUP_DOCS = 48, 512


class WordTokens:
    """Token ids of texts, put together from the ids of their words.

    The vocabulary drops white space and case and never merges across white space, so a text's ids
    are those of its lower-cased words in a row, and each word is encoded once. The ids of all
    words known so far lie in one array.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark = min(added) if added else None
        self.mark_text = added[self.mark].content if added else ""
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.met = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _ids(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the remembered words at ``place`` in a row, and where each word's begin, with the end of all."""
        sizes = self.sizes[place].astype(np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        return self.ids[np.repeat(self.starts[place] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds

    def _forget(self) -> None:
        kept = np.sort(np.argpartition(self.met, -(REMEMBERED // 2))[-(REMEMBERED // 2) :])
        self.ids, bounds = self._ids(kept)
        self.hashes, self.sizes, self.met = self.hashes[kept], self.sizes[kept], self.met[kept] // 2
        self.starts = bounds[:-1].astype(np.uint32)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ascending ``hashes`` are or belong among those remembered, and which are there."""
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        return place, known

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.

        Many texts are encoded in one call, each followed by a special token, which is never merged with them.
        """
        if self.mark is not None:
            joined = [self.mark_text.join([*texts[i : i + JOINED], ""]) for i in range(0, len(texts), JOINED)]
            ids = self._flat(joined)[0]
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(texts):  # else a text has the special token itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._flat(texts)

    def _flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())), sizes

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encode the words numbered ``first``, which have the ascending ``hashes``."""
        raw = words.data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        ids, sizes = self._encode(texts)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.met = np.insert(self.met, at, 0)
        self.ids = np.append(self.ids, ids.astype(self.ids.dtype))

    def of(self, words: Words, hashes: np.ndarray, first: np.ndarray, inverse: np.ndarray) -> list[bytes]:
        """Little-endian 32-bit ids of each text, whose words have the distinct ``hashes``, as ``np.unique`` gives them."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        place, known = self._place(hashes)
        if not known.all():
            self._learn(words, hashes[~known], first[~known])
            place = np.searchsorted(self.hashes, hashes)
        self.met[place] += 1
        ids, ends = self._ids(place[inverse])
        ids, bounds = ids.astype("<u4"), ends[words.bounds]
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One vocabulary per worker process, kept from task to task."""
    return WordTokens(path)


def word_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """How many documents have a word of each slot, and the bytes of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), INDEXED_BYTES):
                words = words_of(part)
                seen[-1] += len(words.data)
                owner = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                met = np.sort(owner * SLOTS + (words.hashes % SLOTS).astype(np.int64))
                once = met[np.diff(met, prepend=-1) > 0] % SLOTS
                np.add.at(seen, once, 1)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int32), "n": seen[slot]})

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "slot int, n long")
    sums = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS + 1, np.int64)
    total[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return total[:-1].astype(np.uint32), int(total[-1])


def groups_of(column: pa.Array, frequency: np.ndarray, first_row: int) -> np.ndarray:
    """Group of every text: its rarest shared word, else any of its words, and a part of the group if that is large."""
    words, rows = words_of(column), first_row + np.arange(len(column))
    met = frequency[(words.hashes % SLOTS).astype(np.int64)].astype(np.uint64)
    rank = np.where(met >= SHARED, np.minimum(met, (1 << 23) - 1), 1 << 23).astype(np.uint64)
    out, some = rows.astype(np.uint64), np.diff(words.bounds) > 0
    if some.any():
        best = np.minimum.reduceat(rank << np.uint64(40) | words.hashes >> np.uint64(24), words.bounds[:-1][some])
        size = (best >> np.uint64(40)).astype(np.int64) % (1 << 23)
        out[some] = mix(best + (rows[some] % (1 + size // GROUP_DOCS)).astype(np.uint64))
    return out.view(np.int64)


def grouped(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key`` and ``text`` of all documents, with whole groups in each partition."""
    frequency, size = word_frequencies(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            found = []
            for part in slices(batch.column(1), INDEXED_BYTES):
                found.append(groups_of(part, frequency, row))
                row += len(part)
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], names=["key", "text", "group"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, text string, group long"
    found = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)
    dealt = found.repartition(1 + size // SHARD_BYTES, "group")
    return dealt.sortWithinPartitions("group", F.xxhash64("text", "key")).select(F.col("key").alias(key), F.col("text").alias(text))


class Neighbours:
    """Inverted index over the documents of one shard."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        """``counts[i]`` times document ``doc[i]`` has ``term[i]``; documents have ``lengths`` words."""
        n, vocabulary = len(lengths), int(term.max(initial=-1)) + 1
        frequency = np.bincount(term, minlength=vocabulary)
        rarity = np.log(np.maximum((n - frequency + 0.5) / (frequency + 0.5), 1.0)).astype(np.float32)
        useful = np.flatnonzero(((frequency > 1) & (rarity > 0))[term]).astype(np.int32)
        useful = useful[np.argsort(term[useful], kind="stable")]
        term, self.doc, counts = term[useful], doc[useful], counts[useful]
        del useful
        length = (lengths / max(1.0, lengths.mean())).astype(np.float32)
        counts = counts.astype(np.float32)
        self.weight = rarity[term] * counts * (K1 + 1) / (counts + (K1 * (1 - B + B * length))[self.doc])
        self.starts = np.searchsorted(term, np.arange(vocabulary + 1))
        order = np.argsort(self.doc, kind="stable")
        self.terms, self.term_bounds = term[order], np.searchsorted(self.doc[order], np.arange(n + 1))
        del counts, order
        common = np.flatnonzero(np.diff(self.starts) > n / 8)
        self.row = np.full(vocabulary, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        held = self.row[term] >= 0
        self.rows[self.row[term[held]], self.doc[held]] = self.weight[held]
        self.n = n

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the distinct terms of ``seed``; common terms have a row of weights each."""
        terms = self.terms[self.term_bounds[seed] : self.term_bounds[seed + 1]]
        rows = self.row[terms]
        terms = terms[rows < 0]
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.bincount(self.doc[at], self.weight[at], self.n).astype(float)
        for row in rows[rows >= 0]:
            total += self.rows[row]
        return total


class Shard:
    """Documents that are indexed and packed together."""

    def __init__(self):
        self.keys, self.ids, self.parts, self.lengths, self.size = [], [], [], [], 0

    def add(self, keys: list, ids: list[bytes], hashes: np.ndarray, inverse: np.ndarray, words: Words) -> None:
        """Take the documents of one slice, whose words have the distinct ``hashes``."""
        n, lengths = len(keys), np.diff(words.bounds)
        pairs, counts = np.unique(inverse * n + np.repeat(np.arange(n), lengths), return_counts=True)
        doc = (pairs % n + len(self.keys)).astype(np.int32)
        self.parts.append((hashes, (pairs // n).astype(np.int32), doc, counts.astype(np.int32)))
        self.lengths.append(lengths)
        self.keys += keys
        self.ids += ids
        self.size += len(words.data)

    def neighbours(self) -> Neighbours:
        """Index of all documents taken. A word of one document alone leads to no other and is left out."""
        parts, self.parts = self.parts, []
        known = np.unique(np.concatenate([hashes for hashes, *_ in parts]))
        frequency = np.zeros(len(known), np.int32)
        for i, (hashes, terms, doc, counts) in enumerate(parts):
            numbers = np.searchsorted(known, hashes).astype(np.int32)
            frequency[numbers] += np.bincount(terms, minlength=len(numbers))
            parts[i] = numbers[terms], doc, counts
        for i, columns in enumerate(parts):
            shared = frequency[columns[0]] > 1
            parts[i] = [c[shared] for c in columns]
        term, doc, counts = (np.concatenate(c) for c in zip(*parts))
        del parts, known, frequency, columns, shared, hashes, terms, numbers
        hand_back_memory()
        found = Neighbours(term, doc, counts, np.concatenate(self.lengths))
        del term, doc, counts
        hand_back_memory()  # packing takes much longer than indexing, which needs the most
        return found


class Packer:
    """Deals the documents of one partition into sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        """Append a document, cutting it wherever a sequence is full."""
        total, start = len(ids) // 4, 0
        while start < total:
            length = min(total - start, self.window - self.filled)
            self.open.append((key, start, length, ids[4 * start : 4 * (start + length)], total))
            self.filled += length
            start += length
            if self.filled == self.window:
                self._close(self.open)
                self.open, self.filled = [], 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def finish(self) -> None:
        """Deal the rest into sequences of falling powers of two."""
        rest, self.open = self.open, []
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            part = []
            while room:
                key, start, length, ids, total = rest.pop(0)
                taken = min(length, room)
                part.append((key, start, taken, ids[: 4 * taken], total))
                if taken < length:
                    rest.insert(0, (key, start + taken, length - taken, ids[4 * taken :], total))
                room -= taken
            self._close(part)

    def pack(self, keys: list, ids: list[bytes | None], neighbours: Neighbours) -> Iterator[None]:
        """Add all documents of a shard: seeds in their order, each followed by its neighbours.

        Stops whenever enough sequences are done to be handed on. Used ids are removed from ``ids``.
        """
        unused = np.ones(len(keys), bool)
        seed = 0
        while True:
            if not unused[seed]:
                left = np.flatnonzero(unused[seed:])
                if not len(left):
                    return
                seed += int(left[0])
            unused[seed] = False
            self.add(keys[seed], ids[seed])
            ids[seed] = None
            near, scores, sequence = seed, None, self.sequence
            while self.filled and self.sequence == sequence and near >= 0:
                scores = neighbours.scores(seed) if scores is None else scores
                near = int(np.argmax(np.where(unused, scores, -1.0)))
                if not unused[near] or scores[near] <= 0:
                    break
                unused[near] = False
                self.add(keys[near], ids[near])
                ids[near] = None
            if len(self.done) >= HANDED_ON:
                yield


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Pieces of all documents: ``key``, start, length, ids, doc_tokens, sequence_id and offset.

    ``tokenizer`` is a tokenizer file that every executor can open, ``ids`` holds
    little-endian 32-bit integers, and ``doc_tokens`` counts the end token.
    """
    fields = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    kind = docs.schema[key].dataType
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 32)

        def pieces() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            columns = list(zip(*rows)) or [()] * 7
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def add(keys: pa.Array, part: pa.Array) -> None:
            words = words_of(part)
            hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            ids = [own + end for own in tokens.of(words, hashes, first, inverse)]
            shard.add(keys.to_pylist(), ids, hashes, inverse, words)

        key_type, shard = None, Shard()
        for batch in batches:
            at, key_type = 0, batch.column(0).type
            for part in slices(batch.column(1), INDEXED_BYTES):
                add(batch.column(0).slice(at, len(part)), part)
                at += len(part)
                if shard.size >= 2 * SHARD_BYTES:
                    for _ in packer.pack(shard.keys, shard.ids, shard.neighbours()):
                        yield pieces()
                    shard = Shard()
                    yield pieces()
        batch = part = None  # a part keeps its whole batch in memory
        if shard.keys:
            for _ in packer.pack(shard.keys, shard.ids, shard.neighbours()):
                yield pieces()
        if key_type is not None:
            packer.finish()
            yield pieces()

    schema = f"`{key}` {kind.simpleString()}, {fields}"
    return grouped(docs, text, key).mapInArrow(run, schema)
