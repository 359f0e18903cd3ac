"""Fundamentals from fetched HTML pages: the first table of each page as typed ratio rows.

Pages are read by an HTML parser inside tasks, since cells hold links, tips and
character references; each page gives its table's rows as strings. Choosing the
listed companies, typing the numbers and keeping one row per company and day
are Spark's work. The caller says which header label becomes which column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions import parse_locale_number
from pricewake.functions.shipping import ship_by_value
from pricewake.operators.dedup import keep_one
from pricewake.operators.joins import broadcast_if_small

SYMBOL = "symbol"


class FirstTable(HTMLParser):
    """The rows of a page's first table as lists of cell texts; tables inside its cells count as their text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.depth, self.done, self.cell = 0, False, None
        self.feed(html)
        self.close()
        self._end_cell()

    def _end_cell(self) -> None:
        if self.cell is not None:
            width, parts = self.cell
            self.rows[-1] += ["".join(parts).strip()] + [""] * (width - 1)
            self.cell = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._end_cell()
            self.rows.append([])
        elif self.depth == 1 and tag in ("td", "th"):
            self._end_cell()
            if not self.rows:
                self.rows.append([])
            span = dict(attrs).get("colspan") or "1"
            self.cell = (min(int(span), 1000) if span.isdecimal() and int(span) else 1, [])

    def handle_endtag(self, tag: str) -> None:
        if self.depth == 1 and tag in ("td", "th", "tr", "table"):
            self._end_cell()
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.done or not self.depth

    def handle_data(self, data: str) -> None:
        if self.cell is not None and not self.done:
            self.cell[1].append(data)


def table_rows(html: str | None, labels: list[str]) -> list[list[str | None]] | None:
    """Cells under ``labels``, for each row below the header; None without a header that has the first label."""
    rows = FirstTable(html or "").rows
    at = next((i for i, row in enumerate(rows) if labels[0] in row), None)
    if at is None:
        return None
    places = [rows[at].index(label) if label in rows[at] else None for label in labels]
    return [[None if p is None or p >= len(row) else row[p] for p in places] for row in rows[at + 1:]]


def read_ratio_pages(pages: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """(page_id, fetched_at, row, cells) of ``pages`` (page_id, fetched_at, html); ``cells`` follow ``columns``.

    A page without a ratio table gives one row with null ``cells``.
    """
    labels = sorted(columns, key=lambda label: columns[label] != SYMBOL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 16):
                part = batch.slice(at, 16)
                of, numbers, cells = [], [], []
                for i, html in enumerate(part.column(2).to_pylist()):
                    for n, row in enumerate(table_rows(html, labels) or [None]):
                        of.append(i)
                        numbers.append(n)
                        cells.append(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of, pa.int64())), part.column(1).take(pa.array(of, pa.int64())),
                     pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))],
                    ["page_id", "fetched_at", "row", "cells"])

    source = pages.select("page_id", "fetched_at", "html")
    kind = source.schema["fetched_at"].dataType.simpleString()
    found = source.mapInArrow(run, f"page_id long, fetched_at {kind}, row int, cells array<string>")
    return found.select("page_id", "fetched_at", "row", F.col("cells").isNotNull().alias("has_table"),
                        *[F.col("cells")[i].alias(columns[label]) for i, label in enumerate(labels)])


def daily_ratios(read: DataFrame, symbols: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One typed row per symbol of ``symbols`` and day: that of the latest page, and of it the last row."""
    listed = read.filter("has_table").join(broadcast_if_small(symbols.select(SYMBOL).distinct()), SYMBOL, "left_semi")
    rows = listed.withColumn("collected_on", F.to_date("fetched_at"))
    last = keep_one(rows, (SYMBOL, "collected_on"), [F.col(c).desc() for c in ("fetched_at", "page_id", "row")])
    return last.select(SYMBOL, "collected_on", *[parse_locale_number(F.col(c)).alias(c) for c in columns.values() if c != SYMBOL])


ship_by_value(__name__)
