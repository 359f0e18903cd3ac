"""A Spark data source over a paged disclosure API, with a caller-supplied page fetcher.

``spark.read.format(NAME).option("start", "2025-10-01").option("end", "2026-03-31").load()``
returns one row per fetched page in the layout of the stored responses
(page_id, window_start, window_end, page_no, fetched_at, body), ready for
:func:`pricewake.sources.pages.flatten_filing_pages`. Each monthly collection
window is one input partition, so windows are read in parallel and a failed
task re-reads only its window. Pages are read until the page total reported
by the first page, or an empty page. A page that still fails after ``tries``
attempts becomes a row with a null body and the error in ``status``, so a
partial window is visible instead of silently short.

The fetcher is ``fetch(window_start: date, window_end: date, page_no: int) -> str``
(the response body). It is given when the source class is made, and it is
shipped to the executors with it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PageFetcher = Callable[[dt.date, dt.date, int], str]
NAME = "filing_pages"
SCHEMA = ("page_id bigint, window_start date, window_end date, page_no int, fetched_at timestamp, "
          "body string, status string")
# Page ids are window number * this + page number, unique per read.
PAGES_PER_WINDOW = 1_000_000


def monthly_windows(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months overlapping [start, end], as (first day, last day)."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        first = dt.date(y, m, 1)
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append((first, nxt - dt.timedelta(days=1)))
        y, m = nxt.year, nxt.month
    return out


class _Window(InputPartition):
    def __init__(self, index: int, start: dt.date, end: dt.date):
        super().__init__(index)
        self.start = start
        self.end = end


def _total_pages(body: str) -> int | None:
    try:
        return int(json.loads(body)["page"]["totalPages"])
    except (ValueError, KeyError, TypeError):
        return None


def _has_results(body: str) -> bool:
    try:
        return bool(json.loads(body).get("results"))
    except (ValueError, AttributeError):
        return True


def paged_source(fetch: PageFetcher, name: str = NAME, tries: int = 3, backoff_seconds: float = 0.0,
                 most_failures: int = 5) -> type[DataSource]:
    """A data source class bound to ``fetch``; register it with ``spark.dataSource.register``.

    A window is read up to the total its pages state, or else up to a page
    without results. A page that fails ``tries`` times is reported and passed
    over; where no total is known, ``most_failures`` of them in a row end the window.
    """

    class _Reader(DataSourceReader):
        def __init__(self, options):
            self.start = dt.date.fromisoformat(options["start"])
            self.end = dt.date.fromisoformat(options["end"])

        def partitions(self):
            return [_Window(i, a, b) for i, (a, b) in enumerate(monthly_windows(self.start, self.end))]

        def read(self, partition: _Window) -> Iterator[tuple]:
            total, page, failures = None, 1, 0
            while page <= total if total else failures < most_failures:
                body, status = None, None
                for attempt in range(1, tries + 1):
                    try:
                        body = fetch(partition.start, partition.end, page)
                        status = "ok"
                        break
                    except Exception as exc:  # a failed page is reported as a row, not raised
                        status = f"failed: {type(exc).__name__}: {exc}"[:200]
                        if attempt < tries and backoff_seconds > 0:
                            time.sleep(backoff_seconds * attempt)
                pid = partition.value * PAGES_PER_WINDOW + page
                yield (pid, partition.start, partition.end, page, dt.datetime.now(), body, status)
                page += 1
                if body is None:
                    failures += 1
                    continue
                failures = 0
                total = total or _total_pages(body)
                if not _has_results(body):
                    return

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return _Reader(self.options)

    return _Source
