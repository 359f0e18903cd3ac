"""Text folding and code canonicalisation as native column expressions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for Latin letters, built by rule.

    A character maps to its NFKD decomposition with combining marks removed,
    when that leaves exactly one ASCII character (so 'á' -> 'a', 'ª' -> 'a').
    """
    src, dst = [], []
    for cp in range(0xA0, 0x250):
        ch = chr(cp)
        base = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if len(base) == 1 and base.isascii() and base != ch and base.isalnum():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


# The characters Java's \s matches: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def fold_text(c: Column) -> Column:
    """Lower case with accents removed ('Água' -> 'agua')."""
    src, dst = accent_map()
    return F.lower(F.translate(c, src, dst))


def fold_key(c: Column) -> Column:
    """Folded text reduced to a-z and 0-9 ('Água Azul S.A.' -> 'aguaazulsa')."""
    return F.regexp_replace(fold_text(c), "[^a-z0-9]", "")


def canonical_code(c: Column) -> Column:
    """Issuer code trimmed and without leading zeros ('000' -> '')."""
    return F.regexp_replace(strip_ws(c), "^0+", "")


@lru_cache(maxsize=1)
def plain_letters() -> dict[str, str]:
    """Characters whose compatibility decomposition, without its combining marks, is other ASCII text."""
    out = {}
    for cp in range(0xA0, 0x10000):
        ch = chr(cp)
        parts = unicodedata.normalize("NFKD", ch)
        base = "".join(c for c in parts if not unicodedata.combining(c) and c.isascii())
        if base and parts != ch:
            out[ch] = base
    return out


LEGAL_FORMS = ("S.A. - EM RECUPERACAO", "S.A.", "S.A", "S/A", "LTDA.", "LTDA")
INNER_LEGAL_FORMS = ("SA",)


def company_slug(c: Column, legal_forms: Sequence[str] = LEGAL_FORMS, inner_forms: Sequence[str] = INNER_LEGAL_FORMS,
                 max_chars: int = 40) -> Column:
    """File-name key of a company: its words in plain capitals, joined by '_', without legal forms.

    ``legal_forms`` go wherever they stand between blanks or the ends of the
    name, the longest first; ``inner_forms`` only where another word follows.
    """
    single = {k: v for k, v in plain_letters().items() if len(v) == 1}
    several = {k: v for k, v in plain_letters().items() if len(v) > 1}
    name = F.translate(F.coalesce(c, F.lit("")), "".join(single), "".join(single.values()))
    spelled = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])
    in_full = F.array_join(F.transform(F.split(name, ""), lambda x: F.coalesce(F.try_element_at(spelled, x), x)), "")
    name = F.when(name.rlike("[" + "".join(several) + "]"), in_full).otherwise(name)
    name = F.regexp_replace(F.upper(F.regexp_replace(name, r"\p{M}+", "")), r"\s+", " ")
    forms = [re.escape(f) for f in sorted(legal_forms, key=len, reverse=True)]
    forms += [re.escape(f) + "(?= [^A-Z0-9]*[A-Z0-9])" for f in inner_forms]
    if forms:
        name = F.regexp_replace(name, rf"(?<!\S)(?:{'|'.join(forms)})(?!\S)", "")
    words = F.btrim(F.regexp_replace(F.regexp_replace(name, "[^A-Z0-9 ]", ""), " +", " "))
    return F.substring(F.replace(words, F.lit(" "), F.lit("_")), 1, max_chars)
