"""Mix sources to target weights: capped water-filling and seeded repetitions.

Each source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own words. What a clamped source cannot take is
dealt to the others by weight, until no source is above its cap. A source
whose target is r times its size has every document repeated floor(r) times,
and documents in the order of a seeded hash once more until the rest of the
target is filled. That order makes a rerun take the same documents.

Rows of the mix are decided by their source and hash alone, so texts are never
shuffled; only word counts are summed. Defined cases: a null text has no words
and is taken like any other document; a null source is a source of its own,
last in order; an empty table gives an empty mix; equal rows are taken alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewake.llm.tables import beside, text_key, written

WORD = r"[^\x20\x09-\x0D]+"
# Slices of the hash order: only the slice in which a source's target ends is sorted.
SLICE_BITS = 12
HASH_BITS = 63


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document's place in the seeded order, from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), text_key(text)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """One narrow row per document: doc_id, source, size in words, place in the seeded order."""
    return docs.select("doc_id", "source", word_count().alias("size"), draw(seed).alias("draw"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight) by capped water-filling.

    The level is the number of words given for a weight of 1. Raising it after
    each clamping leaves a fixed point: targets are least(weight * level, cap).
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    wanted, level, clamped = float(total) * min(share, max_epochs), 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > cap
        row = sources.agg(F.count(F.when(above, 1)), F.sum(F.when(above, cap)),
                          F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == clamped or not row[2]:
            break
        clamped, level = row[0], (wanted - (row[1] or 0.0)) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
             max_epochs: float = 2.0) -> DataFrame:
    """One row per source: source_size, weight, target, whole repetitions and ``cut``.

    ``sizes`` comes from :func:`measured`. Sources in code point order take the
    ``weights`` in turn. Documents whose draw is at most ``cut`` are taken once
    more than ``whole`` times.
    """
    slice_of = F.shiftright("draw", HASH_BITS - SLICE_BITS)
    slices = written(sizes.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words")), "slices")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = written(
        slices.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))),
        "sources")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (fill_targets(sources, share, max_epochs).withColumn("whole", F.floor(rate + 1e-9).cast("int"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (slices.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .withColumnRenamed("source", "of")
            .join(sources, F.col("of").eqNullSafe(F.col("source")))
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select("of", "slice", "before", "rest"))
    # Within the last slice a document is in if more than half of it lies below the target.
    up_to = Window.partitionBy("source", "slice").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (sizes.withColumn("slice", slice_of).join(
                last.withColumnRenamed("slice", "at"),
                F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .withColumn("sum", F.col("before") + F.sum("size").over(up_to))
            .groupBy("of", "slice").agg(F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("rest"), F.col("draw")))
                                        .alias("last_draw"))
            .select("of", F.coalesce("last_draw", F.shiftleft("slice", HASH_BITS - SLICE_BITS) - 1).alias("cut")))
    return written(
        sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "weight", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")), "mix")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies`` to rows that have ``source`` and ``draw``."""
    of = plan.withColumnRenamed("source", "_of").drop("weight")
    return (rows.join(of, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", F.col("whole") + (F.col("draw") <= F.col("cut")).cast("int"))
            .drop("_of", "whole", "cut"))


def mix_sizes(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken, copies."""
    sizes = written(measured(docs, seed), "sizes")
    return take(sizes, plan_mix(sizes, **options)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


@beside("doc_id", "source", "text")
def mixed(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    sizes = written(measured(docs, seed), "sizes")
    taken = take(docs.withColumn("draw", draw(seed)), plan_mix(sizes, **options))
    return (taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*docs.columns))
