"""Column builders: native Spark expressions applied to whole tables."""

from pricewake.functions.text import (
    canonical_code,
    fold_key,
    fold_text,
    strip_ws,
)
from pricewake.functions.timeparse import (
    business_day_shift,
    epoch_micros,
    exchange_wall_clock,
    parse_day_first_date,
    parse_filing_time,
    parse_iso_local,
)
from pricewake.functions.numbers import parse_locale_number

__all__ = [
    "business_day_shift",
    "canonical_code",
    "epoch_micros",
    "exchange_wall_clock",
    "fold_key",
    "fold_text",
    "parse_day_first_date",
    "parse_filing_time",
    "parse_iso_local",
    "parse_locale_number",
    "strip_ws",
]
