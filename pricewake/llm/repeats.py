"""Remove passages that occur more than once in a corpus, with run-length indexes.

A byte goes if a string of ``MATCH`` bytes that covers it also starts anywhere
else, in the same text or another. Matches are judged on the input.

1. Equal strings hold the same least gram (by hash), so each text is cut into
   stretches of string starts that share it, and stretches meet by that gram.
   Stretches that are equal as a whole, as in copies, are settled by their hash.
2. What is left under a gram, stretches that differ somewhere, is indexed: the
   suffixes of their distinct texts are sorted, which gives the Burrows-Wheeler
   transform. Only where one of its runs begins or ends is the length of the match with
   the neighbouring suffix worked out. Streaming through the text from its end,
   every other position's match is one byte longer than that of the position
   after it. Starts with a match of at least ``MATCH`` bytes are marked.
3. A gram with more text than an index may hold is settled by hashing each of
   its strings instead, so no group is too large for a task.

Texts are read by tasks that look for stretches, cut some of them out, or remove
bytes. They meet their spans by a shuffle on their own key, at any size of corpus; they are never grouped. Defined cases: a null text is empty; texts
of under ``MATCH`` bytes are kept whole; of repeated rows nothing is kept if they
are long enough to match; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import beside, columns_of, text_key, written

MATCH, GRAM = 200, 32
GRAMS = MATCH - GRAM + 1  # grams in a string of MATCH bytes
MOST_STARTS = 512
INDEX_BYTES = 3 << 20  # most text under a gram that is indexed
TOGETHER_BYTES = 1 << 19  # grams with less text share an index up to this size
BLOCK = 1 << 16  # matches worked out at a time
SYMBOLS = 7  # nine-bit symbols in a sort key
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
OF_BYTE = np.random.Generator(np.random.PCG64(9)).integers(0, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_sums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which ``(sums[j] - sums[i]) * factors[i]`` is the hash of bytes i to j."""
    b = np.frombuffer(data, np.uint8)
    return (np.concatenate([np.zeros(1, np.uint64), np.cumsum(OF_BYTE[b] * powers(UNBASE, len(b)))]),
            powers(BASE, len(b)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of starts of MATCH-byte strings that share their least gram hash.

    Returns the gram hash, a hash of all the bytes of the run's strings, the
    first start, the number of starts, and whether the gram occurs again nearby.
    """
    sums, up = hash_sums(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * up[:len(data) - GRAM + 1])
    least = sliding_min(grams, GRAMS)
    new = np.concatenate([[True], least[1:] != least[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(least))
    if size.max() > MOST_STARTS:
        pieces = -(-size // MOST_STARTS)
        at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(first, pieces) + at * MOST_STARTS
        size = np.minimum(np.repeat(size, pieces) - at * MOST_STARTS, MOST_STARTS)
    names = np.unique(least[first])
    place = np.minimum(np.searchsorted(names, grams), len(names) - 1)
    times = np.bincount(place[names[place] == grams], minlength=len(names))
    whole = mix((sums[first + size - 1 + MATCH] - sums[first]) * up[first] + size.astype(np.uint64))
    return least[first], whole, first, size, times[np.searchsorted(names, least[first])] > 1


class RunIndex:
    """Run-length Burrows-Wheeler index of some texts."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([len(t) for t in texts])
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.size = int(self.starts[-1])
        self.ends = np.repeat((self.starts[1:] - 1).astype(np.int32), lengths + 1)  # where the text of each position ends
        self.symbols = np.zeros(self.size + SYMBOLS, np.int16)
        self.symbols[:self.size] = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
        self.symbols[self.ends] = 0
        self._sort(int(lengths.max()))

    def _sort(self, longest: int) -> None:
        """Sort the suffixes, each up to the end of its text, by doubling prefixes; equal ones stay in place."""
        key, ended = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        for i in range(SYMBOLS):
            symbol = self.symbols[i:self.size + i]
            ended |= symbol == 0
            key = key * 512 + np.where(ended, 0, symbol)
        self.order = np.argsort(key, kind="stable").astype(np.int32)
        key = key[self.order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        width, self.levels = SYMBOLS, []
        while True:
            ranks = np.empty(self.size, np.int32)
            ranks[self.order] = np.maximum.accumulate(np.where(new, np.arange(self.size, dtype=np.int32), np.int32(0)))
            self.levels.append((width, ranks))
            tied = np.flatnonzero(~new | np.concatenate([~new[1:], [False]]))
            if width >= longest or not len(tied):
                break
            some = self.order[tied]
            key = ranks[some].astype(np.int64) * self.size + ranks[np.minimum(some + width, self.ends[some])]
            by_key = np.argsort(key, kind="stable")
            self.order[tied], key = some[by_key], key[by_key]
            new[tied] = np.concatenate([[True], key[1:] != key[:-1]])
            width *= 2
        self.place = np.empty(self.size, np.int32)
        self.place[self.order] = np.arange(self.size, dtype=np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the texts from positions a and b have in common."""
        longest = np.minimum(self.ends[a] - a, self.ends[b] - b)
        done = np.zeros(len(a), np.int64)
        for width, ranks in [*self.levels[::-1], *[(1, self.symbols)] * (SYMBOLS - 1)]:
            one, other = np.minimum(a + done, self.ends[a]), np.minimum(b + done, self.ends[b])
            done += np.where(ranks[one] == ranks[other], width, 0)
        return np.minimum(done, longest)

    def matches(self, step: int) -> np.ndarray:
        """For each position, the match with the suffix ``step`` (-1 or 1) places away in the order.

        Matches are worked out where a run of the transform begins (or ends, for
        1); elsewhere the match is that of the next position and one byte more.
        """
        before = np.where(self.order > 0, self.symbols[self.order - 1], 0).astype(np.int32)
        before[before == 0] = -1 - self.order[before == 0]  # a text's first byte follows nothing
        border = np.concatenate([[True], before[1:] != before[:-1]])
        if step == 1:
            border = np.concatenate([border[1:], [True]])
        sampled = np.zeros(self.size, bool)
        sampled[self.order[border] - 1] = True  # for the first position this is the last one
        at = np.flatnonzero(sampled).astype(np.int32)
        ends = at.copy()  # where the match of each sampled position ends
        for start in range(0, len(at), BLOCK):
            some = at[start:start + BLOCK]
            there = self.place[some] + step
            inside = (there >= 0) & (there < self.size)
            ends[start:start + BLOCK][inside] += self.common(some[inside], self.order[there[inside]]).astype(np.int32)
        following = np.cumsum(sampled, dtype=np.int32)
        following -= sampled
        return ends[following] - np.arange(self.size, dtype=np.int32)

    def repeated(self) -> np.ndarray:
        """Positions from which at least MATCH bytes also start elsewhere."""
        return np.flatnonzero(np.maximum(self.matches(-1), self.matches(1)) >= MATCH)


def runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive positions."""
    cut = np.flatnonzero(np.diff(positions) != 1)
    return positions[np.concatenate([[0], cut + 1])], positions[np.concatenate([cut, [len(positions) - 1]])]


def batch(columns: dict[str, tuple[object, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, 512):
            keys, found = [], []
            for key, text in zip(*(c.to_pylist() for c in rows.slice(at, 512).columns)):
                data = (text or "").encode("utf-8", "surrogatepass")
                if len(data) >= MATCH:
                    found.append(stretches(data))
                    keys.append(np.full(len(found[-1][0]), key))
            if found:
                gram, whole, start, size, again = (np.concatenate(c) for c in zip(*found))
                yield batch({"key": (np.concatenate(keys), pa.int64()), "gram": (gram.view(np.int64), pa.int64()),
                             "whole": (whole.view(np.int64), pa.int64()), "start": (start, pa.int64()),
                             "size": (size.astype(np.int32), pa.int32()), "again": (again, pa.bool_())})


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, 512):
            out = []
            for key, text, wanted in zip(*(c.to_pylist() for c in rows.slice(at, 512).columns)):
                data = text.encode("utf-8", "surrogatepass")
                out += [(w["gram"], key, w["start"], w["alone"], w["large"], data[w["start"]:w["start"] + w["size"] + MATCH - 1])
                        for w in wanted]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
            names = ("gram", "key", "start", "alone", "large", "body")
            yield batch(dict(zip(names, zip(zip(*out) if out else [[]] * 6, kinds))))


def search_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the rows of whole grams, small ones together, and mark repeated starts."""
    def search(waiting: list[tuple[int, int, bool, bytes]]) -> pa.RecordBatch:
        index = RunIndex([w[3] for w in waiting])
        found = index.repeated()
        of = np.searchsorted(index.starts, found, side="right") - 1
        found, of = (x[np.array([w[2] for w in waiting])[of]] for x in (found, of))
        if not len(found):
            return batch({c: ([], pa.int64()) for c in ("key", "start", "stop")})
        first, final = runs(found)
        of = np.searchsorted(index.starts, first, side="right") - 1
        base = np.array([w[1] for w in waiting])[of] - index.starts[of]
        return batch({"key": (np.array([w[0] for w in waiting])[of], pa.int64()), "start": (first + base, pa.int64()),
                      "stop": (final + base + MATCH, pa.int64())})

    waiting, size = [], 0
    for _, rows in groupby(gram_rows(batches), key=itemgetter(0)):
        texts = [row[1:] for row in rows]
        more = sum(len(text[3]) for text in texts)
        if waiting and size + more > TOGETHER_BYTES:
            yield search(waiting)
            waiting, size = [], 0
        waiting, size = waiting + texts, size + more
    if waiting:
        yield search(waiting)


def gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bool, bytes]]:
    """(gram, key, start, alone, body) of every row, read some rows at a time."""
    for batch_ in batches:
        for at in range(0, batch_.num_rows, 512):
            yield from zip(*(c.to_pylist() for c in batch_.slice(at, 512).columns))


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for key, start, alone, body in zip(*(c.to_pylist() for c in rows.columns)):
            sums, up = hash_sums(body)
            found = mix((sums[MATCH:] - sums[:-MATCH]) * up[:len(body) - MATCH + 1])
            yield batch({"string": (found.view(np.int64), pa.int64()), "key": (np.full(len(found), key), pa.int64()),
                         "start": (start + np.arange(len(found)), pa.int64()), "alone": ([alone] * len(found), pa.bool_())})


def repeated_bytes(docs: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """(key, spans): what to remove from rows with text key ``key``, as unsorted (start, stop) in bytes."""
    stretch = written(docs.mapInArrow(
        find_stretches, "key long, gram long, whole long, start long, size int, again boolean"), "stretches")
    grams = stretch.groupBy("gram").agg(F.count("*").alias("n"), F.max("again").alias("any")).filter("n > 1 or any")
    shared = written(stretch.join(grams.select("gram"), "gram"), "shared")
    classes = written(shared.groupBy("gram", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "start", "size")).alias("first")), "classes")
    copied = shared.join(classes.filter("times > 1").select("gram", "whole"), ["gram", "whole"]).select(
        "key", "start", (F.col("start") + F.col("size") + MATCH - 1).alias("stop"))
    unsettled = classes.groupBy("gram").agg(
        F.sum(F.col("first.size") + MATCH).alias("bytes"), F.min("times").alias("least")).filter("least = 1")
    wanted = (classes.join(unsettled, "gram").select(
        F.col("first.key").alias("_key"), F.struct(
            "gram", "first.start", "first.size", (F.col("times") == 1).alias("alone"),
            (F.col("bytes") > index_bytes).alias("large")).alias("part"))
        .groupBy("_key").agg(F.collect_list("part").alias("wanted")))
    wanted = written(wanted, "wanted")
    texts = written(
        docs.join(wanted.hint("shuffle_hash"), F.col("key") == F.col("_key"))
        .select("key", "text", "wanted")
        .mapInArrow(cut_stretches, "gram long, key long, start long, alone boolean, large boolean, body binary"), "texts")
    indexed = (texts.filter("not large").select("gram", "key", "start", "alone", "body")
               .repartition("gram").sortWithinPartitions("gram")
               .mapInArrow(search_indexes, "key long, start long, stop long"))
    strings = written(texts.filter("large").select("key", "start", "alone", "body").mapInArrow(
        hash_strings, "string long, key long, start long, alone boolean"), "strings")
    often = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    hashed = strings.filter("alone").join(often, "string").select("key", "start", (F.col("start") + MATCH).alias("stop"))
    return written(copied.union(indexed).union(hashed).groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")), "removed")


def remover(at: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept, counts = [], []
            for text, spans in zip(rows.column(at), rows.column(at + 1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                parts, end, count = [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > end or not count:
                        parts.append(data[end:start])
                        count += 1
                    end = max(end, stop)
                kept.append(b"".join([*parts, data[end:]]))
                counts.append(count)
            yield pa.RecordBatch.from_arrays([*rows.columns[:at + 1], pa.array(kept, pa.binary()), pa.array(counts, pa.int64())],
                                             [*rows.schema.names[:at + 1], "kept", "n_spans"])
    return remove


@beside("doc_id", "text")
def without_repeats(docs: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with ``kept``, the bytes that stay of each text, and the number of spans removed."""
    key = F.xxhash64("doc_id", text_key())
    removed = repeated_bytes(docs.select(key.alias("key"), "text"), index_bytes).withColumnRenamed("key", "_key")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.join(removed.hint("shuffle_hash"), key == F.col("_key"), "left").select(
        *others, "text", "spans")
    return rows.mapInArrow(remover(len(others)), columns_of(docs.select(*others, "text"), "kept binary", "n_spans long"))


def removal_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the digest of the bytes kept."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
