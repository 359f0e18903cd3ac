"""Compare versions of texts by sketches that subtract: invertible Bloom lookup tables.

A text is the set of its paragraphs' digests; a paragraph ends at a line break
or a sentence's end, so that an edit changes what is near to it only. Longer ones,
as in tables, code and scripts without blanks, are cut further where a hash of the
last three words says so, or of the last three characters in a very long word. A
sketch
has three rows of ``width`` cells. Each digest is in one cell of each row, and a
cell holds the number of its digests and their exclusive or. Sketches of two
texts subtract cell by cell, whereupon common paragraphs cancel. Cells with one
digest left give it away; taking it out of its other cells frees more. If cells
remain in the end, the pair is tried again with wider sketches.

The printed fingerprint is the sketch of a fixed small width. All steps are
joins, aggregates and array functions of Spark; the cells of a pair stay in the
partition of the pair while they are peeled.

Defined cases: a null or empty text has no paragraphs, and is like another such
text only; repeated paragraphs count once; equal rows get equal results; a
single document is its own neighbour; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewake.llm.tables import broadcast_within, text_key, written

PARAGRAPH_END = r"\n+|(?<=[.!?]) +"
LONG_PARAGRAPH, LONG_WORD, LONGEST_PART = 120, 40, 400
WORDS_A_PART, CHARS_A_PART = 8, 48
ROWS, PRINTED_WIDTH = 3, 4
SWEEPS = 1
ROOM = 4  # cells in a row for each paragraph of a pair; empty ones take no space
MOST_TRIES = 12
TASK_DIGESTS = 100_000  # a task's cells should stay in memory


def cut_by_content(paragraph: Column) -> Column:
    """Parts of a paragraph; where they end depends on the three words or characters before only."""
    words = F.split(paragraph, r"(?<=\s)(?=\S)")
    units = F.flatten(F.transform(words, lambda w: F.when(F.char_length(w) > LONG_WORD, F.split(w, "")).otherwise(F.array(w))))

    def marked(units: Column) -> Column:
        def mark(unit: Column, at: Column) -> Column:
            every = F.when(F.char_length(unit) == 1, CHARS_A_PART).otherwise(WORDS_A_PART)
            ends = F.pmod(F.xxhash64(F.get(units, at - 2), F.get(units, at - 1), unit), every) == 0
            return F.when(ends, F.concat(unit, F.lit("\n"))).otherwise(unit)  # paragraphs have no line breaks

        return F.array_join(F.transform(units, mark), "")

    # Within an array, the units are worked out once and not for each of them.
    parts = F.split(F.transform(F.array(units), marked)[0], "\n")
    # Text that repeats itself may have no such place.
    return F.flatten(F.transform(parts, lambda p: F.regexp_extract_all(p, F.lit(f"(?s).{{1,{LONGEST_PART}}}"), F.lit(0))))


def paragraphs(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, long ones in parts."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    parts = F.flatten(F.transform(parts, lambda p: F.when(F.char_length(p) > LONG_PARAGRAPH, cut_by_content(p)).otherwise(F.array(p))))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def cell(digest: Column, row: int | Column, width: int | Column) -> Column:
    """The cell of ``row`` that a digest is in; cells are numbered through all rows."""
    row, width = (F.lit(c) if isinstance(c, int) else c for c in (row, width))
    return row * width + F.pmod(F.xxhash64(digest, row), width.cast("long"))


def check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(ROWS))


def fingerprint(digests: str) -> Column:
    """The cells of the small sketch as text: number of digests and their exclusive or."""
    def printed(at: Column) -> Column:
        row = F.floor(at / PRINTED_WIDTH).cast("int")
        inside = F.filter(digests, lambda d: cell(d, row, PRINTED_WIDTH) == at)
        return F.concat(F.size(inside).cast("string"), F.lit(":"), F.lower(F.hex(
            F.aggregate(inside, F.lit(0).cast("long"), lambda total, d: total.bitwiseXOR(d)))))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(ROWS * PRINTED_WIDTH - 1)), printed), " ")


def peeled(cells: DataFrame, row: int) -> DataFrame:
    """Take digests that are alone in a cell of ``row`` out of all rows, and note them in cells below 0."""
    made = lambda at, count, digest, test: F.struct(
        at.cast("long").alias("cell"), count.alias("count"), digest.alias("digest"), test.alias("test"))
    count, digest, test, width = (F.col(c) for c in ("count", "digest", "test", "width"))
    alone = ((F.col("cell") >= row * width) & (F.col("cell") < (row + 1) * width) & (F.abs(count) == 1)
             & (test == check(digest)))
    noted = made(-1 - digest.bitwiseAND(F.lit((1 << 62) - 1)), count, digest, F.lit(0).cast("long"))
    others = [made(cell(digest, r, width), -count, digest, test) for r in range(ROWS) if r != row]
    kept = F.array(made(F.col("cell"), count, digest, test))
    return merged(cells.select("pair", "width", F.explode(F.when(alone, F.array(noted, *others)).otherwise(kept)).alias("c"))
                  .select("pair", "width", "c.*"))


def merged(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("pair", "width", "cell").agg(
        F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("test").alias("test"))
        .filter("count <> 0 or digest <> 0 or test <> 0"))


def subtract(pairs: DataFrame) -> DataFrame:
    """Subtract sketches of ``width`` for rows (pair, width, a, b), dealt by pair, and peel the rest.

    One row per pair that differs: how many digests only a and only b has, and
    whether cells were left.
    """
    def counted(digests: str, count: int) -> Column:
        return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(count).cast("long").alias("count")))

    signed = F.concat(counted("a", 1), counted("b", -1))
    items = pairs.select("pair", "width", F.explode(signed).alias("i")).select("pair", "width", "i.*")
    digest = F.col("digest")
    cells = merged(items.withColumn("test", check(digest)).withColumn(
        "cell", F.explode(F.array(*[cell(digest, r, F.col("width")) for r in range(ROWS)]))))
    done = reduce(lambda c, row: peeled(c, row), [*range(ROWS)] * SWEEPS, cells)
    noted = F.col("cell") < 0
    return done.groupBy("pair").agg(F.count(F.when(noted & (F.col("count") > 0), 1)).alias("only_a"),
                                    F.count(F.when(noted & (F.col("count") < 0), 1)).alias("only_b"),
                                    F.max(~noted).alias("left"))


def likeness(pairs: DataFrame, first_width: Column | None = None, digests: int = 0) -> DataFrame:
    """(pair, likeness) for rows (pair, a, b) of digest arrays: common paragraphs to all paragraphs.

    ``digests`` says about how many there are, for the number of tasks.
    """
    tasks = max(digests // TASK_DIGESTS, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    width = first_width if first_width is not None else (F.size("a") + F.size("b")) * ROOM
    open_, found = pairs.withColumn("width", width.cast("long") + 8), []
    for _ in range(MOST_TRIES):
        # With the join's own filter set here, one shuffle serves both of its sides.
        open_ = open_.filter("pair is not null").repartition(tasks, "pair")
        left = F.coalesce("left", F.lit(False))
        # Only pairs that are tried again need their digests.
        result = written(open_.join(subtract(open_), "pair", "left").select(
            "pair", "width", F.size("a").alias("n"), "only_a", "only_b", left.alias("left"),
            *[F.when(left, F.col(c)).alias(c) for c in ("a", "b")]), "subtracted")
        union = F.col("n") + F.coalesce("only_b", F.lit(0))
        found.append(result.filter("not left").select("pair", F.when(union == 0, 1.0).otherwise(
            (F.col("n") - F.coalesce("only_a", F.lit(0))) / union).alias("likeness")))
        open_ = result.filter("left").select(*pairs.columns, (F.col("width") * 4).alias("width"))
        tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if open_.isEmpty():
            return reduce(DataFrame.union, found)
    raise RuntimeError("some pairs of texts could not be told apart")


def neighbours(docs: DataFrame) -> DataFrame:
    """(key, next_key) for distinct rows (key, doc_id), by falling doc_id; the first follows the last."""
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    # The partition a row was dealt to is written with it, so that it stays the same.
    dealt = written(docs.select("key", "doc_id").distinct().repartitionByRange(*order)
                    .withColumn("part", F.spark_partition_id()), "order")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    rows = dealt.withColumns({"next": F.lead("key").over(Window.partitionBy("part").orderBy(*order)), "place": place})
    firsts = written(rows.filter("place = 1").select("part", "key"), "firsts")  # one row per partition
    after = firsts.select(F.col("part").alias("_part"), F.coalesce(
        F.lead("key").over(Window.orderBy("part")), F.first("key").over(Window.orderBy("part"))).alias("first_after"))
    return rows.join(F.broadcast(after), F.col("part") == F.col("_part")).select(
        "key", F.coalesce("next", "first_after").alias("next_key"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version whose last third comes from the next document.

    One row per row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumns(
        {"key": F.xxhash64("doc_id", text_key()), "n_chars": F.char_length("text").cast("long")})
    sizes = written(rows.select("doc_id", "key", "n_chars"), "sizes")
    order = neighbours(sizes)
    lent = written(order.join(sizes.select("key", F.floor(F.col("n_chars") / 3).cast("int").alias("lent")).distinct(), "key")
                   .withColumnRenamed("key", "to"), "lent")
    heads = (rows.join(broadcast_within(lent, 32), F.col("key") == F.col("next_key"))
             .select("to", "next_key", F.substring("text", F.lit(1), F.col("lent")).alias("head"))
             .groupBy("to").agg(F.first("next_key").alias("next_key"), F.first("head").alias("head")))
    stays = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int"))
    versions = written(
        rows.join(heads, F.col("key") == F.col("to")).withColumn("edited", F.concat(stays, "head"))
        .select("doc_id", "key", "next_key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("edited"))
        # The join has brought equal keys together, so that this needs no shuffle.
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("key"))), "versions")
    once = versions.filter("place = 1")
    following = once.select(F.col("key").alias("_key"), F.col("own").alias("b"))
    pairs = once.select(F.concat(F.lit("e"), "key").alias("pair"), F.col("own").alias("a"), F.col("edited").alias("b")).union(
        once.join(following, F.col("next_key") == F.col("_key")).select(F.concat(F.lit("n"), "key"), "own", "b"))
    digests = once.agg(F.sum(3 * F.size("own") + F.size("edited"))).first()[0] or 0
    near = likeness(pairs, digests=digests)
    of = lambda mark: near.filter(F.col("pair").startswith(mark)).select(
        F.substring("pair", 2, 30).cast("long").alias(f"_{mark}"), F.col("likeness").alias(f"near_{mark}"))
    return (versions.join(of("e"), F.col("key") == F.col("_e")).join(of("n"), F.col("key") == F.col("_n"))
            .select("doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"),
                    fingerprint("edited").alias("edited_fingerprint"),
                    F.col("near_e").alias("near_edited"), F.col("near_n").alias("near_next")))
