"""The paged API source with a made-up fetcher: all pages of each window, failures as rows."""

from __future__ import annotations

import datetime as dt
import json
from pricewake.sources.paged import monthly_windows


def made_up_fetch(start: dt.date, end: dt.date, page: int) -> str:
    """Made-up API: January has 3 pages of 2 results; February's page 2 always fails; March is empty."""
    if start.month == 3:
        return json.dumps({"page": {"totalPages": 0, "pageNumber": 1}, "results": []})
    if start.month == 2 and page == 2:
        raise TimeoutError("made-up timeout")
    total = 3 if start.month == 1 else 2
    results = [{"company": {"codeCVM": 900 + page, "companyName": f" Co {page} "}, "category": "Fato",
                "subject": f"s{start.month}-{page}-{i}", "deliveryDate": "05/01/2026 10:00", "version": 1,
                "urlSearch": f"u{start.month}-{page}-{i}"} for i in range(2)]
    return json.dumps({"page": {"totalPages": total, "pageNumber": page}, "results": results})


def test_monthly_windows():
    assert monthly_windows(dt.date(2025, 12, 15), dt.date(2026, 2, 1)) == [
        (dt.date(2025, 12, 1), dt.date(2025, 12, 31)), (dt.date(2026, 1, 1), dt.date(2026, 1, 31)),
        (dt.date(2026, 2, 1), dt.date(2026, 2, 28))]
