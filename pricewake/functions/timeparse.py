"""Time parsing and calendar arithmetic.

All analytic times are exchange wall clock held as ``timestamp_ntz``. Parsing
goes through ``try_make_timestamp_ntz`` on extracted fields and offsets are
applied as interval arithmetic, so no result depends on the session time zone
and an impossible date ('31/02/2025') gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS
from pricewake.functions.text import strip_ws

_DAY_FIRST_MINUTES = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
_ISO_SECONDS_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_ISO_SECONDS_T = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
_DAY_FIRST_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
_BAR_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?$"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# Fields of the fixed-width layouts as (start, length), 1-based: y, M, d, h, m, s.
_DAY_FIRST_MINUTES_SPANS = ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2))
_ISO_SPANS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
_DAY_FIRST_DATE_SPANS = ((7, 4), (4, 2), (1, 2))


def _make(s: Column, pattern: str, spans: tuple[tuple[int, int], ...]) -> Column:
    """try_make_timestamp_ntz from fixed-width fields, when ``s`` matches the layout ``pattern``.

    One regular-expression test checks the layout; the fields are then cut by
    position, which is far cheaper than one regular-expression group each.
    """
    parts = [F.substring(s, start, length).cast("int") for start, length in spans]
    while len(parts) < 6:
        parts.append(F.lit(0))
    return F.when(s.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_filing_time(c: Column) -> Column:
    """'dd/MM/yyyy HH:mm', else 'yyyy-MM-dd HH:mm:ss', else null (trimmed first)."""
    s = strip_ws(c)
    return F.coalesce(
        _make(s, _DAY_FIRST_MINUTES, _DAY_FIRST_MINUTES_SPANS),
        _make(s, _ISO_SECONDS_SPACE, _ISO_SPANS),
    )


def parse_iso_local(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' as a naive timestamp, else null."""
    s = strip_ws(c)
    return _make(s, _ISO_SECONDS_T, _ISO_SPANS)


def parse_day_first_date(c: Column) -> Column:
    """'dd/MM/yyyy' as a date, else null."""
    s = strip_ws(c)
    return _make(s, _DAY_FIRST_DATE, _DAY_FIRST_DATE_SPANS).cast("date")


def exchange_wall_clock(c: Column, naive_offset_minutes: int = 0,
                        exchange_offset_minutes: int = DEFAULTS.exchange_offset_minutes) -> Column:
    """Bar time text -> exchange wall clock.

    Accepts 'yyyy-MM-dd HH:mm:ss' (space or 'T') with an optional offset
    ('+HH:MM', '-HH:MM' or 'Z'). A given offset is honoured; text without one
    is read at ``naive_offset_minutes`` (0 = UTC). Unparseable text is null.
    """
    s = strip_ws(c)
    local = _make(s, _BAR_TIME, _ISO_SPANS)
    off = F.substring(s, 20, 6)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_min = F.when(off == "", F.lit(naive_offset_minutes)).when(off == "Z", F.lit(0)).otherwise(
        sign * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int"))
    )
    shift = F.lit(exchange_offset_minutes) - off_min
    return local + F.make_dt_interval(F.lit(0), F.lit(0), shift, F.lit(0))


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp (a sortable long)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)


def business_day_shift(ts: Column, n: int) -> Column:
    """Shift by n Monday-Friday days keeping the time of day; no holidays.

    A weekend day first rolls to the adjacent business day in the direction of
    travel, which counts as one step. For n = +5/-5: a weekday moves +7/-7
    calendar days, Saturday +6/-5 and Sunday +5/-6.
    """
    if n == 0:
        return ts
    wd = F.weekday(ts)  # 0 = Monday .. 6 = Sunday
    k = abs(n)
    weeks, rest = divmod(k, 5)
    if n > 0:
        on_weekday = 7 * weeks + rest + F.when(wd + rest > 4, 2).otherwise(0)
    else:
        on_weekday = 7 * weeks + rest + F.when(wd - rest < 0, 2).otherwise(0)
    w2, r2 = divmod(k - 1, 5)
    after_roll = 7 * w2 + r2  # from Monday forward / Friday backward, never crosses a weekend
    if n > 0:
        sat, sun = 2 + after_roll, 1 + after_roll
    else:
        sat, sun = 1 + after_roll, 2 + after_roll
    days = F.when(wd == 5, F.lit(sat)).when(wd == 6, F.lit(sun)).otherwise(on_weekday)
    sign = 1 if n > 0 else -1
    return ts + F.make_dt_interval(days * sign, F.lit(0), F.lit(0), F.lit(0))
