"""The tree of shared beginnings of conversations, and what sharing them saves.

A node of depth d stands for all conversations that start with the same d turns.
Trained as a tree, a node's last turn is read once instead of once per conversation.

1. Each turn is reduced to two 64-bit marks, so texts are never shuffled. The
   exclusive or of the marks of the first d turns, which include their places,
   names a node. It is built from sums over slices of a conversation, so a
   very long conversation is spread over tasks.
2. Sums over subtrees come from parallel tree contraction. Each round rakes the
   leaves, adding them to their parents, and compresses unary chains: a node
   whose mark is less than those of its parent and its only child is taken out
   and its child hung on its parent. A tree of n nodes is gone after about log n
   rounds, whether bushy or a single chain. Going back through the rounds, each
   node taken out gets the total of its former child and what it had itself.

Defined cases: null roles and texts are empty; turns are ordered by number, null
first, and turns with equal numbers by their marks; rows without conv_id belong to no
conversation and are left out; repeated rows are turns of their own; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import lookup, written
from pricewake.operators.prefix import time_rank

SLICE = 1024  # turns of a conversation that one window handles
ID_BITS = 12  # ids that differ in their last 12 bits only are joined to one string
MARKS = ("a", "b")


def turn_marks(conversations: DataFrame) -> DataFrame:
    """One narrow row per turn: conv_id, place (from 0), two marks a and b, chars, and the conversation's length."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.char_length(empty("text")).cast("long").alias("chars"),
        *[F.xxhash64(F.lit(i), empty("role"), empty("text")).alias(m) for i, m in enumerate(MARKS)])
    turns = written(turns, "turns")
    placed = written(time_rank(turns, "turn", list(MARKS), SLICE, ["conv_id"])
                     .select("conv_id", F.col("rank").alias("place"), *MARKS, "chars"), "placed")
    lengths = written(placed.groupBy("conv_id").agg(F.count("*").alias("length")), "lengths")
    return lookup(placed, lengths, "conv_id")


def with_shared_openings(turns: DataFrame, block: int = 100, most: int = 5) -> DataFrame:
    """Conversations rebuilt to start like the first one of their block of ids.

    A checksum of its id tells how many turns, ``most`` at most, a conversation
    takes from there in place of its own first ones. Conversations left without turns have a null ``place``.
    """
    turns = written(turns, "turns")
    taken = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("long")
    first = F.col("conv_id") - F.col("conv_id") % block
    known = turns.filter("place = 0").select("conv_id", F.col("length").alias("own"))
    openers = known.select(F.col("conv_id").alias("first"), F.col("own").alias("there"))
    plan = (known.withColumns({"taken": taken, "first": first}).join(openers, "first", "left")
            .withColumn("opening", F.least("taken", F.coalesce("there", F.lit(0))))
            .withColumn("length", F.col("opening") + F.greatest(F.col("own") - F.col("taken"), F.lit(0))))
    plan = written(plan.select("conv_id", "first", "taken", "opening", "length"), "plan")
    head = turns.filter(F.col("place") < most).select(F.col("conv_id").alias("first"), "place", *MARKS, "chars")
    opening = plan.join(head, "first").filter(F.col("place") < F.col("taken")).select(
        "conv_id", "place", *MARKS, "chars", "length")
    own = written(turns.drop("length").filter(F.col("place") >= taken), "own")
    own = lookup(own, plan, "conv_id").select(
        "conv_id", (F.col("place") - F.col("taken") + F.col("opening")).alias("place"), *MARKS, "chars", "length")
    without = plan.filter("length = 0").select(
        "conv_id", *[F.lit(None).cast("long").alias(c) for c in ("place", *MARKS, "chars")], "length")
    return opening.unionByName(own).unionByName(without)


def node_name(depth: Column, *marks: Column) -> Column:
    return F.concat_ws(":", depth, *marks)


def starts(turns: DataFrame) -> DataFrame:
    """(node, up, depth, conv_id, chars, ends) for each conversation and each of its turns."""
    of = turns.filter("place is not null").withColumns(
        {m: F.xxhash64(F.lit(i), "place", m) for i, m in enumerate(MARKS)}).withColumn("slice", F.expr(f"place div {SLICE}"))
    of = written(of, "marked")
    # Only conversations longer than a slice have anything before one.
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (of.filter(F.col("length") > SLICE).groupBy("conv_id", "slice").agg(*[F.bit_xor(m).alias(m) for m in MARKS])
               .select("conv_id", "slice", *[F.bit_xor(m).over(before).alias(f"before_{m}") for m in MARKS]))
    inside = Window.partitionBy("conv_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = of.select("*", *[F.bit_xor(m).over(inside).alias(f"to_{m}") for m in MARKS]).join(
        earlier, ["conv_id", "slice"], "left")
    to = [F.col(f"to_{m}").bitwiseXOR(F.coalesce(f"before_{m}", F.lit(0))) for m in MARKS]
    up = [t.bitwiseXOR(F.col(m)) for t, m in zip(to, MARKS)]
    depth = F.col("place") + 1
    return rows.select(node_name(depth, *to).alias("node"), node_name(F.col("place"), *up).alias("up"),
                       depth.alias("depth"), "conv_id", "chars", (depth == F.col("length")).alias("ends"))


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """(node, *values): for each row of ``nodes`` (node, up, *values) the sums over its subtree.

    ``up`` is the parent's node, null for roots.
    """
    passed = [f"passed_{v}" for v in values]  # goes to the parent besides the node's own total
    state = nodes.select("node", "up", *values, *[F.lit(0).cast("long").alias(p) for p in passed])
    raked, compressed = [], []
    while True:
        kids = state.filter("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("kids"))
        state = written(state.join(kids, "node", "left"), "state")
        leaves = state.filter("kids is null")
        raked.append(leaves.select("node", *values))
        given = leaves.groupBy(F.col("up").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(p)).alias(f"more_{v}") for v, p in zip(values, passed)])
        rest = written(state.filter("kids is not null").join(given, "node", "left").select(
            "node", "up", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values], *passed,
            (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids")), "rest")
        if rest.isEmpty():
            break
        only = rest.groupBy(F.col("up").alias("node")).agg(
            F.min("node").alias("kid"), *[F.sum(p).alias(f"kid_{p}") for p in passed])
        draw = lambda c: F.xxhash64(F.lit(len(raked)), c)
        taken_out = written(
            rest.filter("kids = 1 and up is not null").join(only, "node")
            .filter((draw("node") < draw("kid")) & (draw("node") < draw("up")))
            .select("node", "up", "kid", *passed, *[(F.col(v) + F.col(f"kid_{p}")).alias(v) for v, p in zip(values, passed)]),
            "taken-out")
        compressed.append(taken_out.select("node", "kid", *values))
        moved = taken_out.select(F.col("kid").alias("node"), F.col("up").alias("new_up"),
                                 *[(F.col(v) + F.col(p)).alias(f"new_{p}") for v, p in zip(values, passed)])
        state = rest.join(taken_out, "node", "left_anti").join(moved, "node", "left").select(
            "node", F.coalesce("new_up", "up").alias("up"), *values, *[F.coalesce(f"new_{p}", p).alias(p) for p in passed])
    totals = raked.pop()
    done = [totals]
    for leaves, chain in zip(reversed(raked), reversed(compressed)):
        # A node's child went in a later round than the node.
        later = reduce(DataFrame.union, done).select(F.col("node").alias("kid"), *[F.col(v).alias(f"kid_{v}") for v in values])
        done += [written(chain.join(later, "kid").select(
            "node", *[(F.col(v) + F.col(f"kid_{v}")).alias(v) for v in values]), "expanded"), leaves]
    return reduce(DataFrame.union, done)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined strings, which arrive in order."""
    node, running = None, None
    for batch in batches:
        names, digests = [], []
        for name, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if name != node:
                if node is not None:
                    names.append(node)
                    digests.append(running.hexdigest())
                node, running = name, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) for ``ends`` (node, conv_id): a digest of the ids in ascending order.

    Ids are joined in blocks first, so a node at which very many conversations end is a few strings.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(joined_digests, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node of the tree of ``turns``, which come from :func:`turn_marks`.

    conv_id is the smallest of the ``n_convs`` conversations that start with the node's turns, and
    parent_conv_id its parent's. n_leaves and saved_tokens (characters not read again) cover
    the whole subtree; ends_sha256 is a digest of the conversations that end at the node.
    """
    turns = written(turns, "turns")
    every = written(starts(turns), "starts")
    root = node_name(F.lit(0), F.lit(0), F.lit(0))
    convs = turns.filter("place = 0 or place is null")
    top = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("depth"), "conv_id",
        "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = written(every.groupBy("node").agg(
        F.first("up").alias("up"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars")).unionByName(top), "nodes")
    kids = nodes.filter("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(kids, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted")
    totals = subtree_totals(nodes.select(
        "node", "up", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = end_digests(every.filter("ends").select("node", "conv_id").union(
        turns.filter("place is null").select(root, "conv_id")))
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return lookup(nodes, parents, "up").join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


ship_by_value(__name__)
