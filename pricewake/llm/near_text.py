"""Near-duplicate texts: b-bit minwise signatures joined by a multi-index Hamming search.

A text is the set of its distinct shingles of ``words`` words; two texts are
linked when their sets' Jaccard similarity is at least ``percent`` %.

1. A task turns each text into its set's size and digest and a signature of 40
   minwise hashes. Texts with equal sets are one class from here on.
2. The signature is split into 8 chunks of 5 positions. Two signatures that
   differ in at most 15 positions have a chunk with at most one difference
   (pigeonhole), so classes are looked up by each chunk with each position left
   out in turn. (At a similarity of 0.8 a pair misses all chunks once in 40,000.)
3. Within a bucket all classes are compared with one hub, the member that
   shares most buckets with others, on their full shingle sets. Jaccard distance
   is a metric, so a member unlike the hub has no link with members close to it:
   these leave the bucket, and the rest choose a hub again. So a large group of
   near copies costs a row per member, though strangers share its buckets.
4. Links are joined into connected components. Members that a hub leaves in
   another component are compared with its other members by how their sets
   differ from the hub's, so no link between different components is lost.

Defined cases: a null text, or one without words, is linked with nothing; a
text with fewer words than a shingle is one shingle; rows that repeat a doc_id
are judged by their own text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.components import connected
from pricewake.llm.tables import beside, broadcast_within, written

CHUNKS, CHUNK = 8, 5
POSITIONS = CHUNKS * CHUNK
FARTHEST = 20
HUB_ROUNDS = 5  # what is left of a bucket after them is compared in pairs
LANES, LANE_BITS = 7, 8  # eight-bit symbols packed into longs, seven to a long
PACKED = -(-POSITIONS // LANES)
_rng = np.random.Generator(np.random.PCG64(20))
FACTORS = _rng.integers(0, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 16


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` lower-cased words.

    Lower-casing and white space are those of ASCII.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    total = np.full(len(tokens) - width + 1, width, np.uint64)
    for at in range(width):
        total = total * STEP + values[at:len(tokens) - width + 1 + at]
    return np.unique(mix(total))


def signature(found: np.ndarray) -> np.ndarray:
    """The least of the set's values under each of 40 hash functions."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), BLOCK):
        part = found[None, start:start + BLOCK] * FACTORS[:, None]
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1))
    return mix(least + np.arange(POSITIONS, dtype=np.uint64))


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of signatures, one key per chunk and position left out of it."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(CHUNK) + np.uint64(left_out)
        for at in range(CHUNK):
            if at != left_out:
                key = mix(key * STEP + chunks[:, :, at])
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def packed(signatures: np.ndarray) -> np.ndarray:
    """The low eight bits of each position, seven to a long."""
    symbols = np.zeros((len(signatures), PACKED * LANES), np.int64)
    symbols[:, :POSITIONS] = (signatures & np.uint64(255)).astype(np.int64)
    shifts = np.arange(LANES, dtype=np.int64) * LANE_BITS
    return (symbols.reshape(len(signatures), PACKED, LANES) << shifts).sum(axis=2)


def distance(a: str, b: str) -> Column:
    """Positions in which two packed signatures (arrays of longs) differ."""
    low = sum(0x7F << (LANE_BITS * i) for i in range(LANES))
    top = sum(0x80 << (LANE_BITS * i) for i in range(LANES))

    def differing(i: int) -> Column:
        v = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        return F.bit_count((v.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(v).bitwiseAND(F.lit(top)))

    return reduce(lambda x, y: x + y, (differing(i) for i in range(PACKED)))


def sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, digests, rows = [], [], []
                for text in part.column(1):
                    found = shingles(text.as_py(), words, hashes)
                    sizes.append(len(found))
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    rows.append(signature(found))
                signatures = np.array(rows, np.uint64).reshape(-1, POSITIONS)
                lists = lambda m: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.reshape(-1), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     lists(packed(signatures)), lists(lookup_keys(signatures))],
                    ["doc_id", "n_shingles", "digest", "signature", "keys"])
    return sketch


def set_reader(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                nodes, sets = [], []
                for node, text, digest in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    data = shingles(text, words, hashes).tobytes()
                    if xxhash.xxh3_128_digest(data) == digest:
                        nodes.append(node)
                        sets.append(data)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                                                 ["node", "shingles"])
    return read


def set_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members in common for each pair, and for similar ones what b has over a and a over b."""
    for batch in batches:
        common, sizes, missing, extra = [], [], [], []
        for one, other in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
            there = x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y
            both = int(np.count_nonzero(there))
            close = 2 * both >= len(x) + len(y) - both
            common.append(both)
            sizes.append(len(x) + len(y))
            missing.append(y[~there].view(np.int64) if close else None)
            extra.append(np.setdiff1d(x, y, assume_unique=True).view(np.int64) if close else None)
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(missing, lists), pa.array(extra, lists)], ["a", "b", "common", "sizes", "missing", "extra"])


def confirm(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b), whether they are linked, whether a may have links that are unlike b, and how their sets differ."""
    pairs = written(pairs, "pairs")
    used = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .join(classes.select("node", "digest"), "node"), "nodes")
    sets = written(
        docs.select("doc_id", "text").join(broadcast_within(used, 48), F.col("doc_id") == F.col("node"))
        .select("node", "text", "digest").mapInArrow(set_reader(words), "node long, shingles binary")
        .dropDuplicates(["node"]), "sets")
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "of_a", "of_b")
    counted = both.mapInArrow(
        set_differences, "a long, b long, common long, sizes long, missing array<long>, extra array<long>")
    least = lambda share: F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * share
    # What is linked with a is at most 100 - percent farther from b than a is; sets under 50 % alike are unlike.
    return written(counted.select("a", "b", least(percent).alias("linked"), (~least(150 - percent)).alias("far"),
                                  "missing", "extra"), "confirmed")


def shared_keys(entries: DataFrame) -> DataFrame:
    """``entries`` (key, node, ...) of the lookup keys that several classes share, with their number n."""
    counts = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return written(entries.join(counts, "key"), "shared")


def with_hubs(shared: DataFrame) -> DataFrame:
    """(key, node, known, hub): the hub of a key is the class that shares most keys with others."""
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = (shared.select("key", "node").join(company, "node").groupBy("key")
            .agg(F.max(F.struct("company", (-F.col("node")).alias("minus"))).alias("most")))
    return written(shared.select("key", "node", "known").join(
        hubs.select("key", (-F.col("most.minus")).alias("hub")), "key").filter("node <> hub"), "buckets")


def unsettled(buckets: DataFrame, checked: DataFrame, at: int) -> DataFrame:
    """(key, node, known) of members that may have links which comparing with the hubs does not show.

    Members close to their hub go. Two members that are both at least half like a hub are compared
    by their differences from it; ``known`` has the bit ``at`` for that, and a key with only such members goes.
    """
    seen = checked.select(F.col("a").alias("node"), F.col("b").alias("hub"), "far", F.col("missing").isNotNull().alias("like"))
    members = buckets.join(seen, ["node", "hub"], "left").filter(F.coalesce("far", F.lit(True))).withColumn(
        "like", F.coalesce("like", F.lit(False)))
    strange = members.filter("not like").select("key").distinct()
    bit = F.when(F.col("like"), 1 << at).otherwise(0)
    return members.join(strange, "key").select("key", "node", F.col("known").bitwiseOR(bit).alias("known"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept."""
    sketches = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketcher(words), "doc_id long, n_shingles long, digest binary, signature array<long>, keys array<long>"), "sketches")
    classes = written(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "keys")]), "classes")
    marks = classes.select("node", "n_shingles", "signature").dropDuplicates(["node"])
    shared = shared_keys(classes.select("node", F.explode("keys").alias("key"), F.lit(0).alias("known")))
    checked = []
    for at in range(HUB_ROUNDS):
        buckets = with_hubs(shared)
        checked.append(confirm(docs, classes, buckets.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(),
                               words, percent))
        shared = shared_keys(unsettled(buckets, checked[-1], at))
        if shared.isEmpty():
            break
    compared = reduce(DataFrame.union, checked)
    groups = written(connected(compared.filter("linked")), "groups")
    others = written(across(compared, marks, groups, percent), "others")
    rest = confirm(docs, classes, left_over(shared, marks, groups, percent), words, percent)
    links = reduce(DataFrame.union, (t.select("a", "b") for t in (compared.filter("linked"), others, rest.filter("linked"))))
    groups = written(connected(links), "groups")
    found = (classes.select("digest", "node").join(groups, "node", "left")
             .select(F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return sketches.join(found, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


@beside("doc_id", "text")
def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group: of the document with the smallest id, and once if its id repeats."""
    judged = written(near_duplicates(docs, words, percent).select("doc_id", "kept"), "judged")
    judged = written(judged.filter("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("times"), F.max("kept").alias("any")).filter("times > 1 or not any"), "marked")
    marked = broadcast_within(judged.withColumnRenamed("doc_id", "_id"), 24)
    rows = docs.join(marked, F.col("doc_id") == F.col("_id"), "left")
    once = rows.filter("times is null").select(*docs.columns)
    return once.union(rows.filter("times > 1 and any").select(*docs.columns).dropDuplicates(["doc_id"]))


def in_groups(members: DataFrame, groups: DataFrame, *names: str) -> DataFrame:
    """Add ``{name}_group``, the component of each named column; a class without links is its own."""
    for name in names:
        of = groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
        members = members.join(of, name, "left").withColumn(f"{name}_group", F.coalesce(f"{name}_group", name))
    return members


def sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` twice, with columns of different names, to be paired."""
    return tuple(members.select(*[F.col(c).alias(f"{c}_{x}") for c in members.columns]) for x in "ab")


def across(compared: DataFrame, marks: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of one hub that the hubs' links leave in different components.

    Members are compared by how they differ from their hub h:
    |a & b| = |h| - |h - a| - |h - b| + |(h - a) & (h - b)| + |(a - h) & (b - h)|.
    """
    members = in_groups(compared.filter("missing is not null").select(F.col("a").alias("node"), F.col("b").alias("hub"),
                                                                      "missing", "extra"), groups, "node", "hub")
    members = members.withColumn("apart", F.col("node_group") != F.col("hub_group"))
    open_hubs = members.filter("apart").select("hub").distinct()
    members = written(members.join(open_hubs, "hub").join(marks, "node").select(
        "hub", "node", F.col("node_group").alias("group"), "apart", F.col("n_shingles").alias("n"),
        F.size("missing").alias("less"), F.size("extra").alias("more"), "missing", "extra", "signature"), "members")
    return linked_members(members, percent)


def linked_members(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of different groups among ``members`` of the same hub.

    What one member alone has over the hub is in no intersection. Without it, the counts of what
    two members may have in common rule out nearly all pairs before their sets are looked at.
    """
    extras = members.select("hub", "node", F.explode("extra").alias("value"))
    several = extras.groupBy("hub", "value").agg(F.count("*").alias("times")).filter("times > 1").drop("times")
    extras = extras.join(several, ["hub", "value"]).groupBy("hub", "node").agg(F.collect_list("value").alias("extra"))
    members = members.drop("extra").join(extras, ["hub", "node"], "left").withColumn(
        "extra", F.coalesce("extra", F.array().cast("array<long>")))
    members = written(members.withColumn("again", F.size("extra")), "counted")
    a, b = sides(members)
    both = lambda c: F.size(F.array_intersect(f"{c}_a", f"{c}_b"))
    # |h| - |h - a| is also n_a - |a - h|.
    exact = F.col("n_a") - F.col("more_a") - F.col("less_b") + both("missing") + both("extra")
    enough = lambda common: common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent
    most = F.least(F.col("n_a") - F.col("more_a"), F.col("n_b") - F.col("more_b")) + F.least("again_a", "again_b")
    pair = (F.col("group_a") != F.col("group_b")) & (~F.col("apart_b") | (F.col("node_a") < F.col("node_b")))
    return (a.filter("apart_a").join(b, (F.col("hub_a") == F.col("hub_b")) & pair & enough(most)
                                     & (distance("signature_a", "signature_b") <= FARTHEST) & enough(exact))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def left_over(shared: DataFrame, marks: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components under one key whose signatures and sizes allow a link."""
    a, b = sides(in_groups(shared.select("key", "node", "known"), groups, "node").join(marks, "node"))
    small, large = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    return (a.join(b, (F.col("key_a") == F.col("key_b")) & (F.col("node_a") < F.col("node_b"))
                   & (F.col("known_a").bitwiseAND(F.col("known_b")) == 0)
                   & (F.col("node_group_a") != F.col("node_group_b")) & (small * 100 >= large * percent)
                   & (distance("signature_a", "signature_b") <= FARTHEST))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


ship_by_value(__name__)
