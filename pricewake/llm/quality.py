"""Grade texts by ordinal regression and select the good ones.

Ratings are ordered grades 0, 1, ... A text's features are hashes of its words
and of the share that each word shape, repeats and distinct words have in it.
One weight per feature gives a score s, shared by all grades, and ordered
thresholds t split it: P(grade > k) = sigmoid(s - t[k]). From these come the
expected grade and the tail probability used for selection.

The model is fitted on at most ``sample_rows`` rated texts, chosen by a hash of
their ids. Features seen in few of them, or in texts graded as any others, are
left out, so that the weights do not learn single texts by heart.
Hashes have 64 bits, so features do not share weights by chance.

Defined cases: a null or empty text has no words and scores 0 plus its shares;
ratings that are null or whose text is missing are not used; with no ratings, or
none that a feature goes with, every text gets the middle of the scale and is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import beside, columns_of

SAMPLE_ROWS = 20_000
RUNS = [(re.compile(p), r) for p, r in
        ((rb"[a-z\x80-\xff]+", b"a"), (rb"[A-Z]+", b"A"), (rb"[0-9]+", b"0"), (rb"([^a-zA-Z0-9])\1+", rb"\1"))]
EDGES = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""
SHARES = np.array([0.02, 0.1, 0.25, 0.5, 0.8])


class TokenHashes(dict):
    """(hash of the bare word, hash of the token's shape) of tokens, remembered for a task."""

    def __missing__(self, token: bytes) -> tuple[int, int]:
        if len(self) > 100_000:
            self.clear()
        shape = token
        for pattern, by in RUNS:
            shape = pattern.sub(by, shape)
        found = self[token] = (xxhash.xxh3_64_intdigest(token.lower().strip(EDGES)),
                               xxhash.xxh3_64_intdigest(shape, seed=1))
        return found


def features(text: str | None, hashes: TokenHashes) -> np.ndarray:
    """Distinct 64-bit feature hashes of a text."""
    tokens = (text or "").encode("utf-8", "surrogatepass").split()
    if not tokens:
        return np.empty(0, np.uint64)
    counts = Counter(tokens)
    pairs = np.array([hashes[t] for t in counts], np.uint64)
    times = np.fromiter(counts.values(), np.float64, len(counts)) / len(tokens)
    shapes, of = np.unique(pairs[:, 1], return_inverse=True)
    names = np.concatenate([shapes, np.array([1, 2], np.uint64)])
    shares = np.concatenate([np.bincount(of, times), [sum(map(eq, tokens, tokens[1:])) / len(tokens), len(counts) / len(tokens)]])
    steps = np.searchsorted(SHARES, shares, side="right").astype(np.uint64)
    shares_as_features = (names * np.uint64(8) + steps)[steps > 0]
    return np.unique(np.concatenate([pairs[:, 0], shares_as_features]))


def read_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = TokenHashes()
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([features(t.as_py(), hashes).tobytes() for t in batch.column(1)], pa.binary())],
            ["grade", "features"])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def located(names: np.ndarray, flat: np.ndarray, size: int = 1 << 18) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each slice of ``flat``: which of its features are among the sorted ``names``, and where these stand there."""
    for i in range(0, len(flat) if len(names) else 0, size):
        part = flat[i:i + size]
        at = np.minimum(np.searchsorted(names, part), len(names) - 1)
        known = names[at] == part
        yield slice(i, i + size), known, at[known]


def telling(grades: np.ndarray, rows: np.ndarray, flat: np.ndarray, least_texts: int, least_chi2: float) -> np.ndarray:
    """Features whose texts' grades are spread unlike those of all texts (a chi-square test).

    A feature's chi-square cannot exceed a multiple of its texts, so small samples are asked for less.
    """
    least_chi2 = min(least_chi2, len(grades) / 6)
    # In order, a feature of enough texts equals the one so many places on.
    ordered = np.sort(flat)
    often = ordered[:max(0, len(flat) - least_texts + 1)] == ordered[least_texts - 1:]
    often[1:] &= ordered[1:len(often)] != ordered[:max(0, len(often) - 1)]
    names = ordered[:len(often)][often]
    del ordered, often
    shares = np.bincount(grades) / len(grades)
    texts = np.zeros((len(shares), len(names)))
    for part, known, at in located(names, flat):
        of = grades[rows[part][known]]
        for grade in np.flatnonzero(shares):
            texts[grade] += np.bincount(at[of == grade], minlength=len(names))
    counts = texts.sum(axis=0)
    chi2 = -counts
    for grade in np.flatnonzero(shares):
        chi2 += texts[grade] ** 2 / (counts * shares[grade])
    return names[chi2 >= least_chi2]


def fit(grades: np.ndarray, sizes: np.ndarray, flat: np.ndarray, least_texts: int = 5, least_chi2: float = 50,
        rounds: int = 300, decay: float = 1e-5, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, their weights and the thresholds that fit the grades best (Adam, whole sample).

    ``flat`` holds the features of all texts, one text after the other, and ``sizes`` how many each has.
    Nearly all of them teach nothing, so they are looked through in slices and only the telling ones are copied.
    """
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    names = telling(grades, rows, flat, least_texts, least_chi2)
    found = [(rows[part][known], at.astype(np.int32)) for part, known, at in located(names, flat)]
    rows, at = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int32)]).astype(np.int64) for i in (0, 1))
    # Words of nearly all texts count little, rare ones much, as in tf-idf.
    scale = np.log(len(sizes) / np.maximum(np.bincount(at, minlength=len(names)), 1))
    levels = int(grades.max())
    share = np.array([(grades > k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    # Parameters: a weight per feature, the first threshold, the logarithms of the gaps to the next ones.
    first = np.log(1 / share - 1)
    x = np.concatenate([np.zeros(len(names)), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):
        weights, gaps = x[:len(names)], np.exp(x[len(names) + 1:])
        limits = np.concatenate([[-np.inf], x[len(names)] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, (weights * scale)[at], len(sizes))
        upper, lower = sigmoid(limits[grades + 1] - score), sigmoid(limits[grades] - score)
        inside = np.maximum(upper - lower, 1e-9)
        by_score = (1 - upper - lower) / len(sizes)
        by_limit = (np.bincount(grades, -upper * (1 - upper) / inside, levels + 1)[:levels]
                    + np.bincount(grades, lower * (1 - lower) / inside, levels + 1)[1:]) / len(sizes)
        tails = np.cumsum(by_limit[::-1])[::-1]
        slope = np.concatenate([np.bincount(at, by_score[rows], len(names)) * scale + decay * weights, tails[:1], tails[1:] * gaps])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        x = x - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return names, x[:len(names)] * scale, x[len(names)] + np.concatenate([[0], np.cumsum(np.exp(x[len(names) + 1:]))])


def fit_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grades, found = [], []
    for batch in batches:
        grades.extend(batch["grade"])
        found.extend(np.frombuffer(f, np.uint64) for f in batch["features"])
    if grades and max(grades) > 0:
        sizes, flat = np.array([len(f) for f in found]), np.concatenate(found)
        found.clear()
        names, weights, limits = fit(np.array(grades, np.int64), sizes, flat)
        if not len(names):
            return
        yield pd.DataFrame({"names": [names.tobytes()], "weights": [weights.tobytes()], "limits": [limits.tobytes()]})


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, ...] | None:
    """Fit on at most ``sample_rows`` of ``ratings`` (doc_id, grade); None if they teach nothing."""
    sample = (ratings.filter("doc_id is not null and grade is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select(F.col("doc_id").alias("_rated"), F.col("grade").cast("long").alias("grade")))
    # The sample is bounded by sample_rows: two longs a row.
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_rated")).select("grade", "text")
    found = rated.mapInArrow(read_features, "grade long, features binary")
    row = found.repartition(1).mapInPandas(fit_task, "names binary, weights binary, limits binary").first()
    return row and tuple(np.frombuffer(row[c], t) for c, t in
                         (("names", np.uint64), ("weights", np.float64), ("limits", np.float64)))


@beside("text")
def scores(docs: DataFrame, model: tuple[np.ndarray, ...] | None) -> DataFrame:
    """``docs`` with expected_grade and p_best, the probability of the highest grade."""
    model = model or (np.empty(0, np.uint64), np.empty(0), np.zeros(1))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, limits = shared.value
        hashes = TokenHashes()
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(place)):
                found = features(text.as_py(), hashes)
                if len(found) and len(names):
                    at = np.minimum(np.searchsorted(names, found), len(names) - 1)
                    sums[i] = weights[at[names[at] == found]].sum()
            tails = sigmoid(sums[:, None] - limits[None, :])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                [*batch.schema.names, "expected_grade", "p_best"])

    return docs.mapInArrow(run, columns_of(docs, "expected_grade double", "p_best double"))


@beside("doc_id", "text")
def select_good(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with their grades and ``kept``: the highest grade is at least this likely."""
    return scores(docs, train(docs, ratings)).withColumn("kept", F.col("p_best") >= least)


@beside("doc_id", "text")
def only_good(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`select_good` keeps, with their own columns only."""
    return select_good(docs, ratings, least).filter("kept").select(*docs.columns)


ship_by_value(__name__)
