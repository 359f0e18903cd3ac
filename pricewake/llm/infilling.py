"""Turn texts into fill-in-the-middle examples.

A text is cut at two places between tokens, a token being a word with the
blanks before it, or the blanks at the text's end. The three parts are written
with a marker before each, so that a model learns to write the middle last:
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

The tokens of a text are never listed. Each character gets one of four classes:
blank or not, with a blank (or the end) after it or not. A wavelet matrix over
these classes tells how many characters of a class come before a place, hence
how many tokens end there, and bisection on that count finds the end of any token.

All choices come from a hash of seed and doc_id, so a rerun makes the same
examples. Defined cases: a null text is empty; an empty text, or one that holds
a marker, stays ``plain``; rows that repeat a doc_id are cut by the same draw;
a null doc_id draws as an empty one; columns of ``docs`` named like a new one are
replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import columns_of, slices

MARKERS = ("<P>", "<S>", "<M>")
ADDED = ("n_tokens", "form", "prefix_chars", "middle_chars", "example")
WORD_END = 3  # class of a character that is no blank and has a blank or the end after it


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.zeros(len(ones) // 64 + 1, "<u8")
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, stop: int) -> int:
        """How many of the first ``stop`` symbols are ``symbol``."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ones = [int(before[i >> 6]) + (int(words[i >> 6]) & ((1 << (i & 63)) - 1)).bit_count() for i in (start, stop)]
            start, stop = [zeros + n for n in ones] if symbol >> bit & 1 else (start - ones[0], stop - ones[1])
        return stop - start

    def after(self, symbol: int, count: int) -> int:
        """The least place with ``count`` of ``symbol`` before it."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(symbol, middle) >= count else (middle + 1, high)
        return low


class Tokens:
    """Number and ends of a text's tokens."""

    def __init__(self, text: str):
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        blank = (code == 32) | (code - np.uint32(9) < 5)
        self.classes = WaveletMatrix(2 * ~blank + np.append(blank[1:], True), 2)
        self.words = self.classes.rank(WORD_END, len(text))
        self.count = self.words + int(len(text) > 0 and bool(blank[-1]))

    def end(self, count: int) -> int:
        """Where the first ``count`` tokens end."""
        return self.classes.size if count > self.words else self.classes.after(WORD_END, count)


def example(text: str, doc_id: object, seed: int, rate: int, suffix_first: int,
            markers: Sequence[str]) -> tuple[int, str, int | None, int | None, str]:
    """The values of ``ADDED`` for one text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    tokens = Tokens(text)
    if not text or any(m in text for m in markers) or chance % 100 >= rate:
        return tokens.count, "plain", None, None, text
    first, second = sorted(tokens.end(x % (tokens.count + 1)) for x in (one, other))
    parts = [m + part for m, part in zip(markers, (text[:first], text[second:], text[first:second]))]
    form = "spm" if order % 100 < suffix_first else "psm"
    if form == "spm":
        parts[:2] = parts[1::-1]
    return tokens.count, form, first, second - first, "".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   markers: Sequence[str] = MARKERS) -> DataFrame:
    """``docs`` with n_tokens, form, prefix_chars, middle_chars and ``example``, the text to train on.

    ``rate`` % of the texts are cut, and of these ``suffix_first`` % start with their suffix.
    ``markers`` stand before prefix, suffix and middle.
    """
    docs = docs.drop(*ADDED)
    place, key = docs.columns.index("text"), docs.columns.index("doc_id")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = [example(text or "", doc_id, seed, rate, suffix_first, markers)
                    for text, doc_id in zip(part.column(place).to_pylist(), part.column(key).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(v, t) for v, t in zip(zip(*made), kinds))], [*part.schema.names, *ADDED])

    return docs.mapInArrow(run, columns_of(
        docs, "n_tokens long", "form string", "prefix_chars long", "middle_chars long", "example string"))


def restored(markers: Sequence[str] = MARKERS) -> Column:
    """The original text of rows with ``form`` and ``example``."""
    part = F.split("example", "|".join(map(re.escape, markers)), -1)
    return (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col("example")))


def example_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n, form, lengths of prefix and middle, and digests of the example and of the text restored from it."""
    return fill_in_middle(docs.select("doc_id", "text")).select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


ship_by_value(__name__)
