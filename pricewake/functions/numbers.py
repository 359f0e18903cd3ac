"""Locale number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewake.functions.text import strip_ws

# '.' thousands mark, ',' decimal mark, optional trailing '%': '1.234,56', '-3,20', '15,2%'.
_LOCALE_NUMBER = r"^[+-]?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?%?$"


def parse_locale_number(c: Column) -> Column:
    """'2.345,6%' -> 2345.6 (percent units kept); '-', '' or junk -> null."""
    s = strip_ws(c)
    plain = F.regexp_replace(F.regexp_replace(s, r"[.%]", ""), ",", ".")
    return F.when(s.rlike(_LOCALE_NUMBER), plain.try_cast("double"))
