"""Filings -> analysable events: company, keyword category, tone, intensity, labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import CATEGORIES, DEFAULTS, MODERATE_CATEGORIES, StudyConfig
from pricewake.functions import canonical_code, fold_text, strip_ws
from pricewake.operators.dedup import keep_one
from pricewake.operators.joins import broadcast_if_small

EVENT_COLUMNS = ("event_id", "symbol", "sector", "event_ts", "category", "sentiment",
                 "intensity", "materiality", "subject", "ingest_seq")


@dataclass(frozen=True)
class Lexicon:
    """Keyword terms per rule; category rules listed in priority order."""

    category_rules: tuple[tuple[str, tuple[str, ...]], ...]
    positive: tuple[str, ...]
    negative: tuple[str, ...]
    strong: tuple[str, ...]


def load_lexicon(terms: DataFrame, cfg: StudyConfig = DEFAULTS) -> Lexicon:
    """Collect the lexicon table; it is a small parameter table, checked by size."""
    rows = terms.select("rule", "priority", "term").limit(cfg.max_lexicon_terms + 1).collect()
    if len(rows) > cfg.max_lexicon_terms:
        raise ValueError(f"keyword lexicon holds more than {cfg.max_lexicon_terms} terms")
    by_rule: dict[str, set[str]] = {}
    prio: dict[str, int] = {}
    for r in rows:
        by_rule.setdefault(r["rule"], set()).add(r["term"])
        prio[r["rule"]] = min(prio.get(r["rule"], r["priority"]), r["priority"])
    cats = [c for c in CATEGORIES if c != "operational" and c in by_rule]
    cats.sort(key=lambda c: (prio[c], CATEGORIES.index(c)))
    return Lexicon(
        category_rules=tuple((c, tuple(sorted(by_rule[c]))) for c in cats),
        positive=tuple(sorted(by_rule.get("positive", ()))),
        negative=tuple(sorted(by_rule.get("negative", ()))),
        strong=tuple(sorted(by_rule.get("strong", ()))),
    )


def _any_term(text: Column, terms: tuple[str, ...]) -> Column:
    if not terms:
        return F.lit(False)
    out = text.contains(terms[0])
    for t in terms[1:]:
        out = out | text.contains(t)
    return out


def _count_terms(text: Column, terms: tuple[str, ...]) -> Column:
    out = F.lit(0)
    for t in terms:
        out = out + text.contains(t).cast("int")
    return out


def keyword_category(category: Column, subject: Column, lex: Lexicon) -> Column:
    """First category rule with a term in folded 'category subject'; else operational."""
    text = fold_text(F.concat(F.coalesce(category, F.lit("")), F.lit(" "), F.coalesce(subject, F.lit(""))))
    out = F.lit("operational")
    for name, terms in reversed(lex.category_rules):
        out = F.when(_any_term(text, terms), F.lit(name)).otherwise(out)
    return out


def _tone_text(category: Column, subject: Column) -> Column:
    return fold_text(F.concat(F.coalesce(subject, F.lit("")), F.lit(" "), F.coalesce(category, F.lit(""))))


def keyword_sentiment(category: Column, subject: Column, lex: Lexicon) -> Column:
    """Sign of distinct positive minus distinct negative terms in folded 'subject category'."""
    text = _tone_text(category, subject)
    score = _count_terms(text, lex.positive) - _count_terms(text, lex.negative)
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def keyword_intensity(kw_category: Column, category: Column, subject: Column, lex: Lexicon) -> Column:
    """Severe on any strong term; else moderate for weighty categories; else mild."""
    text = _tone_text(category, subject)
    return (F.when(_any_term(text, lex.strong), "severe")
            .when(kw_category.isin(*MODERATE_CATEGORIES), "moderate")
            .otherwise("mild"))


def compact_stamp(ts: Column) -> Column:
    """yyyyMMddHHmmss of a naive timestamp, built from its fields (zone-free)."""
    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")
    return F.concat(pad(F.year(ts), 4), pad(F.month(ts), 2), pad(F.dayofmonth(ts), 2),
                    pad(F.hour(ts), 2), pad(F.minute(ts), 2), pad(F.second(ts), 2))


def event_key(document_url: Column, symbol: Column, ts: Column) -> Column:
    """The filing's link, or symbol_yyyyMMddHHmmss when the link is empty."""
    return F.when(F.coalesce(strip_ws(document_url), F.lit("")) != "", document_url).otherwise(
        F.concat(symbol, F.lit("_"), compact_stamp(ts)))


def attach_company(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join on canonical issuer code; unknown issuers drop."""
    dim = companies.select(
        canonical_code(F.col("issuer_code")).alias("issuer_code"),
        "symbol",
        strip_ws(F.col("sector")).alias("sector"),
        strip_ws(F.col("name")).alias("company_name"),
    )
    return filings.join(broadcast_if_small(dim), "issuer_code", "inner")


def keyword_events(silver: DataFrame, companies: DataFrame, lex: Lexicon) -> DataFrame:
    """Events before the label overlay: one row per event id, first arrival kept."""
    f = attach_company(silver.filter(F.col("filed_ts").isNotNull()), companies)
    cat = keyword_category(F.col("category"), F.col("subject"), lex)
    f = f.select(
        event_key(F.col("document_url"), F.col("symbol"), F.col("filed_ts")).alias("event_id"),
        "symbol", "sector", F.col("filed_ts").alias("event_ts"),
        cat.alias("category"),
        keyword_sentiment(F.col("category"), F.col("subject"), lex).alias("kw_sentiment"),
        keyword_intensity(cat, F.col("category"), F.col("subject"), lex).alias("kw_intensity"),
        "subject", "ingest_seq", "company", "document_url", "download_url",
        F.col("category").alias("filing_category"), "issuer_code", "company_name",
    )
    return keep_one(f, ("event_id",), [F.col("ingest_seq").asc()])


def label_overlay(events: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Successful model labels replace keyword tone and intensity; materiality else 0."""
    ok = merged_labels.filter(F.col("ok")).select(
        "event_id", F.col("sentiment").alias("_ls"), F.col("intensity").alias("_li"),
        F.col("materiality").alias("_lm"))
    return (events.join(ok, "event_id", "left")
            .withColumn("sentiment", F.coalesce("_ls", "kw_sentiment"))
            .withColumn("intensity", F.coalesce("_li", "kw_intensity"))
            .withColumn("materiality", F.coalesce("_lm", F.lit(0.0)))
            .drop("_ls", "_li", "_lm"))
