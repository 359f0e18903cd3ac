"""Byte-level BPE: texts to token ids and back, with the ranks of a public tokenizer.

A text is split by ``SPLIT`` and every piece merged on its own. Pieces that a
task has not seen yet are laid out as padded matrices, one per length; in each
round every row merges its leftmost pair of the lowest rank, looked up in a hash
table of pairs, and closes the gap. Pieces of over ``LONGEST`` bytes keep their
pairs in a heap instead, which takes the same pairs in the same order without
work that grows with the square of their length.

Ids are packed as little-endian unsigned 32-bit integers in a binary column.
Defined cases: a null or empty text has no tokens; special tokens' strings are
ordinary text; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import beside, columns_of

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST = 128
CELLS = 1 << 21  # most cells of a matrix
PIECES = 1 << 20  # most pieces of a text at a time
BATCH_BYTES = 8 << 20
REMEMBERED = 150_000
NONE = np.int64(1 << 40)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Tokens by rank, and a hash table from pairs of ids to the id they merge to."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens) if t}
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.lengths = np.diff(self.ends, prepend=0)
        pairs = {(rank[t[:i]] << 32) | rank[t[i:]]: r for t, r in rank.items() for i in range(1, len(t))
                 if t[:i] in rank and t[i:] in rank}
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + 64, -1, np.int64)
        self.merged = np.full(len(self.keys), NONE, np.int64)
        for key, slot in zip(pairs, self._slots(np.fromiter(pairs, np.int64, len(pairs)))):
            while self.keys[slot] != -1:
                slot += 1
            self.keys[slot], self.merged[slot] = key, pairs[key]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of base64 tokens and their ranks, one to a line."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks.get(i, b"") for i in range(max(ranks) + 1)])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * SPREAD
        return ((mixed ^ (mixed >> np.uint64(29))) * SPREAD >> self.shift).astype(np.int64)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges to, or ``NONE``."""
        keys = ((left << 32) | right).reshape(-1)
        slots = self._slots(keys)
        found, open_ = self.merged[slots], np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        found[self.keys[slots] != keys] = NONE
        while len(open_):
            slots[open_] += 1
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return found.reshape(left.shape)


def merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Merge each row of ``ids`` (pieces of one length) until no pair is left."""
    done: list[np.ndarray] = [ids[:0, 0]] * len(ids)
    rows = np.arange(len(ids))
    while len(rows):
        if ids.shape[1] > 1:
            ranks = vocabulary.merges(ids[:, :-1], ids[:, 1:])
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(ids)), at]
        else:
            at, lowest = np.zeros(len(ids), np.int64), np.full(len(ids), NONE)
        for i in np.flatnonzero(lowest == NONE):
            done[rows[i]] = ids[i].copy()
        left = np.flatnonzero(lowest != NONE)
        ids, at, rows = ids[left], at[left], rows[left]
        columns = np.arange(ids.shape[1] - 1)[None, :]
        ids[np.arange(len(ids)), at] = lowest[left]
        ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
    return done


def merge_long(ids: list[int], vocabulary: Vocabulary) -> np.ndarray:
    """Merge one long piece, taking pairs by rank and then from the left."""
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    array = np.array(ids, np.int64)
    first = vocabulary.merges(array[:-1], array[1:])
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NONE]
    heapq.heapify(heap)

    def push(i: int) -> None:
        if i >= 0 and after[i] < len(ids):
            pair = ids[i], ids[after[i]]
            rank = int(vocabulary.merges(np.array(pair[:1]), np.array(pair[1:]))[0])
            if rank != NONE:
                heapq.heappush(heap, (rank, i, *pair))

    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= len(ids) or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = rank, -1, after[j]
        if after[j] < len(ids):
            before[after[j]] = i
        push(before[i])
        push(i)
    return np.array([t for t in ids if t >= 0], np.int64)


class Pieces(dict):
    """Numbers pieces in the order they are first seen; the new ones wait in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.ends = Pieces(), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self) -> None:
        """Merge the pieces that are new."""
        if not self.pieces.new:
            return
        raw = [p.encode("utf-8", "surrogatepass") for p in self.pieces.new]
        lengths = np.array([len(r) for r in raw])
        merged: list[np.ndarray] = [np.empty(0, np.int64)] * len(raw)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            if length > LONGEST:
                for i in same:
                    merged[i] = merge_long(self.vocabulary.of_byte[np.frombuffer(raw[i], np.uint8)].tolist(), self.vocabulary)
                continue
            for start in range(0, len(same), CELLS // length):
                some = same[start:start + CELLS // length]
                matrix = np.frombuffer(b"".join(raw[i] for i in some), np.uint8).reshape(len(some), length)
                for i, ids in zip(some, merge_rows(self.vocabulary.of_byte[matrix], self.vocabulary)):
                    merged[i] = ids
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(m) for m in merged])])
        self.ids = np.concatenate([self.ids, *merged]).astype(np.uint32)
        self.pieces.new = []

    def number(self, text: str) -> np.ndarray:
        """The numbers of the text's pieces."""
        if len(text) <= PIECES:
            found = self.split.findall(text)
            return np.fromiter(map(self.pieces.__getitem__, found), np.int32, len(found))
        found = (m[0] for m in self.split.finditer(text))
        parts = iter(lambda: np.fromiter(map(self.pieces.__getitem__, islice(found, PIECES)), np.int32), None)
        return np.concatenate(list(takewhile(len, parts)))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text; the new pieces of all texts are merged together."""
        if len(self.pieces) > REMEMBERED:
            self.forget()
        numbers = [self.number(t or "") for t in texts]
        self.learn()
        return [gather(self.ids, self.ends[n], self.ends[n + 1]).tobytes() for n in numbers]


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Join the slices of ``values`` from each start to its end."""
    lengths = ends - starts
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return values[shift + np.arange(len(shift))]


def converted(batches: Iterator[pa.RecordBatch], convert: Callable[[pa.Array], list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Batches with one more column, made from their last one; some rows at a time, fewer if they are large."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            rows = max(1, int(1024 * min(1, BATCH_BYTES / max(1, batch.slice(at, 1024).nbytes))))
            part = batch.slice(at, rows)
            out = pa.array(convert(part.column(part.num_columns - 1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, out], [*part.schema.names, "made"])
            at += rows


@beside("text")
def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids``, the packed token ids of the text; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        return converted(batches, lambda column: encoder.encode(column.to_pylist()))

    ordered = docs.select(*[c for c in docs.columns if c != "text"], "text")
    return ordered.mapInArrow(run, columns_of(ordered, "ids binary"))


@beside("ids")
def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids stand for; a column of that name is replaced."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value

        def text(packed: pa.Scalar) -> bytes:
            found = np.frombuffer(packed.as_py() or b"", "<u4")
            parts = (found[i:i + PIECES] for i in range(0, len(found), PIECES))
            return b"".join(gather(v.bytes, v.ends[i] - v.lengths[i], v.ends[i]).tobytes() for i in parts)

        return converted(batches, lambda column: [text(x) for x in column])

    ordered = tokens.select(*[c for c in tokens.columns if c != "ids"], "ids")
    return ordered.mapInArrow(run, columns_of(ordered, "decoded binary"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_tokens and the digests of each text's ids and of the bytes they decode to."""
    tokens = encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return decode(tokens, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(__name__)
