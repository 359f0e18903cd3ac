"""Score texts for toxicity by how well two zstandard dictionaries compress their words.

One dictionary is trained on toxic text, the other on ordinary text. A window is
a word with the blanks around it (a longer one is cut into several), and its
two compressed lengths tell which kind of text it comes from.

1. Most of a toxic text is ordinary, so the toxic dictionary is trained on the
   words that set toxic texts apart: those with a run of five bytes that comes
   in clearly more different contexts (previous and next word) there than in
   ordinary ones. Copies of a text bring no new contexts.
2. A third of the rated texts is kept out of the dictionaries. How often each
   pair of lengths comes in their toxic and ordinary texts gives a likelihood
   ratio: that of a text in which one word in a hundred is toxic against one without.
3. A text's score is a logistic function of the sum of its distinct windows' ratios,
   calibrated on the same third.

At most ``sample_rows`` rated texts are learned from, chosen by a hash of their ids.
Scoring reads whole texts and needs the two dictionaries and a table of ratios only.

Defined cases: a null or empty text has no windows; null ratings and ratings
without a text are not used; if several ratings of a doc_id differ, it is toxic; where
nothing sets toxic texts apart, or one kind is missing, every score is the toxic
share of the ratings (0 with none); columns of ``docs`` named ``score`` or
``predicted`` are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import columns_of, slices, written

SAMPLE_ROWS = 20_000
WORD = re.compile(rb"[^\x00-\x20]{1,24}")
RUN = 5  # bytes in a run that may set toxic texts apart
TOXIC_BYTES, ORDINARY_BYTES = 16_384, 65_536  # dictionary sizes
PASSAGES = 50_000  # most words to train a dictionary on
LONGEST = 64  # compressed lengths are counted up to this
TOXIC_SHARE = 0.01
# Zstandard stores what it cannot shorten as it is. A run of zeros lets it shorten any window.
FILLER = b" " + bytes(40)
REMEMBERED = 200_000


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that writes as little around a window as it can."""
    options = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, window_log=17, hash_log=16,
        chain_log=16, min_match=4, strategy=zstandard.STRATEGY_DFAST)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=options)


def trained(found: list[bytes], size: int) -> bytes:
    """A dictionary for words, or the words themselves where they are too few to train on."""
    passages = [b" " + b"  ".join(found[i:i + 16]) + b" " for i in range(0, len(found), 16)]
    try:
        return zstandard.train_dictionary(size, passages, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[-size:].rjust(8)


class Windows(dict):
    """The pair of compressed lengths of words as one number, remembered for the words of a task."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.toxic, self.ordinary = compressor(toxic).compress, compressor(ordinary).compress

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        window = b" " + word + FILLER
        pair = (min(len(f(window)), LONGEST - 1) for f in (self.toxic, self.ordinary))
        value = self[word] = next(pair) * LONGEST + next(pair)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The pairs of a text's distinct windows; repeating one adds no evidence."""
        return np.fromiter(map(self.__getitem__, set(words(text))), np.int64)


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").lower().encode("utf-8", "surrogatepass"))


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    ratios: np.ndarray  # for each pair of lengths
    slope: float
    offset: float


def read_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (toxic, word, context) of each text; a context is a hash of the words before and after."""
    for part in slices(batches, rows=64):
        kinds, found, contexts = [], [], []
        for toxic, text in zip(*(c.to_pylist() for c in part.columns)):
            row = words(text)
            for before, word, after in set(zip([b"", *row], row, [*row[1:], b""])):
                kinds.append(toxic)
                found.append(word)
                contexts.append(xxhash.xxh3_64_intdigest(before + b" " + after) - (1 << 63))
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(found, pa.binary()), pa.array(contexts, pa.int64())],
                                         ["toxic", "word", "context"])


def telling_words(seen: DataFrame, least_excess: float = 4, least_chi2: float = 25) -> DataFrame:
    """(word, times): words of toxic texts with a run of bytes that is rare in ordinary ones.

    ``seen`` has a row (word, toxic, ordinary) per word: the contexts it has in either kind of text.
    """
    runs = F.transform(F.sequence(F.lit(1), F.octet_length("window") - RUN + 1), lambda i: F.substring("window", i, RUN))
    blank = F.lit(b" ")
    of = (seen.withColumn("window", F.concat(blank, "word", blank)).filter(F.octet_length("window") >= RUN)
          .select("word", "toxic", "ordinary", F.explode(F.array_distinct(runs)).alias("run")))
    total = seen.agg(F.sum("toxic"), F.sum("ordinary")).first()
    expected = F.col("o") * F.lit((total[0] or 0) / max(total[1] or 0, 1))
    telling = (of.groupBy("run").agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o"))
               .filter((F.col("t") > least_excess * expected) & ((F.col("t") - expected) ** 2 > least_chi2 * (expected + 1))))
    return (of.filter("toxic > 0").join(telling.select("run"), "run", "left_semi")
            .groupBy("word").agg(F.first("toxic").alias("times")))


def calibrate(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic function that fits the ratings best (Newton's method).

    The aims lie a little inside 0 and 1, so that kinds that never overlap don't make it a step.
    """
    aims = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, spread = np.stack([sums, np.ones(len(sums))], axis=1), max(float(sums.std()), 1e-9)
    x[:, 0] /= spread
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        b = b + np.clip(np.linalg.solve(hessian, x.T @ (aims - p) - 1e-4 * b), -2, 2)
    return b[0] / spread, b[1]


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | float:
    """Learn from ``ratings`` (doc_id, toxic 0 or 1), or return the toxic share if they teach nothing."""
    sample = (ratings.filter("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").alias("_rated")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_rated"), "_rated").limit(sample_rows))
    # The sample is bounded by sample_rows: a long and an int a row.
    rated = written(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_rated")).select(
        "toxic", "text", (F.pmod(F.xxhash64(F.lit(3), "_rated"), F.lit(3)) == 0).alias("calibrates")), "rated")
    share = float(rated.agg(F.avg("toxic")).first()[0] or 0)
    contexts = written(rated.filter("not calibrates").select("toxic", "text").mapInArrow(
        read_contexts, "toxic int, word binary, context long").distinct(), "contexts")
    seen = written(contexts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")), "words")
    # Both lists are bounded by PASSAGES words of at most 24 bytes.
    toxic = telling_words(seen).orderBy(F.desc("times"), "word").limit(PASSAGES // 10).collect()
    ordinary = (contexts.filter("toxic = 0").orderBy(F.xxhash64("word", "context"), "word", "context")
                .limit(PASSAGES).select("word").collect())
    if not toxic or not ordinary:
        return share
    most = sum(r["times"] for r in toxic)
    found = [bytes(r["word"]) for r in toxic for _ in range(-(-r["times"] * PASSAGES // most))]
    np.random.default_rng(0).shuffle(found)
    model = Model(trained(found, TOXIC_BYTES), trained([bytes(r["word"]) for r in ordinary], ORDINARY_BYTES),
                  np.zeros(LONGEST**2), 0, 0)
    counts = np.zeros((2, LONGEST**2))
    pairs = written(windows_of(rated.filter("calibrates"), model), "windows")
    for kind, pair, n in pairs.groupBy("toxic", "pair").agg(F.sum("n")).collect():  # at most 2 * LONGEST^2 rows
        counts[kind, pair] = n
    if not counts.sum(axis=1).all():
        return share
    usual = (counts[0] + 1) / counts[0].sum()
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    excess = np.where(counts[1] - expected > 3 * np.sqrt(expected + 1), counts[1] - expected, 0)  # beyond chance
    model.ratios = np.log(1 - TOXIC_SHARE + TOXIC_SHARE * excess / max(excess.sum(), 1e-9) / usual)
    held = summed(rated.filter("calibrates"), model).select("toxic", "ratio").toPandas()  # two numbers a sampled row
    model.slope, model.offset = calibrate(held["ratio"].to_numpy(), held["toxic"].to_numpy() == 1)
    return model


def windows_of(rated: DataFrame, model: Model) -> DataFrame:
    """(toxic, pair, n): how often each pair of lengths comes in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.toxic, model.ordinary)
        for part in slices(batches):
            found = [(toxic, *np.unique(windows.of(text), return_counts=True))
                     for toxic, text in zip(*(c.to_pylist() for c in part.columns))]
            columns = ([np.full(len(p), t) for t, p, _ in found], [p for _, p, _ in found], [n for _, _, n in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))],
                ["toxic", "pair", "n"])

    return rated.select("toxic", "text").mapInArrow(run, "toxic int, pair int, n long")


def summed(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``ratio``, the sum of the likelihood ratios of the text's windows."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.toxic, model.ordinary)
        for part in slices(batches):
            sums = [float(model.ratios[windows.of(text.as_py())].sum()) for text in part.column(place)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sums, pa.float64())], [*part.schema.names, "ratio"])

    return docs.mapInArrow(run, columns_of(docs, "ratio double"))


def scores(docs: DataFrame, model: Model | float) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and ``predicted``, 1 from a score of 0.5 on."""
    docs = docs.drop("score", "predicted", "ratio")
    if isinstance(model, float):
        scored = docs.withColumn("score", F.lit(model))
    else:
        score = 1 / (1 + F.exp(-(F.col("ratio") * F.lit(float(model.slope)) + F.lit(float(model.offset)))))
        scored = summed(docs, model).withColumn("score", score).drop("ratio")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out_scores(docs: DataFrame, ratings: DataFrame, parts: int = 5) -> DataFrame:
    """doc_id, held_out, score, predicted; one in ``parts`` documents is held out from learning, by a checksum of its id."""
    held_out = lambda: F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == 0
    model = train(docs.select("doc_id", "text"), ratings.filter(~held_out()))
    return scores(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


ship_by_value(__name__)
