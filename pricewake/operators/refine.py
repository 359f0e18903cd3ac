"""Bronze -> silver refinement of filings, bars and ratio snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import (
    canonical_code,
    exchange_wall_clock,
    parse_day_first_date,
    parse_filing_time,
    parse_iso_local,
    parse_locale_number,
)
from pricewake.operators.dedup import keep_one

FILING_KEY = ("document_url", "filed_at", "company")

SILVER_FILING_COLUMNS = (
    "ingest_seq", "company", "trading_name", "issuer_code", "category", "subject", "type",
    "kind", "status", "reference_day", "filed_at", "filed_ts", "version", "document_url",
    "download_url", "year", "quarter", "collected_ts", "company_original",
)


def clean_filings(records: DataFrame) -> DataFrame:
    """Typed filing rows (no dedup): canonical issuer code and parsed times."""
    return records.select(
        "ingest_seq", "company", "trading_name",
        canonical_code(F.col("issuer_code")).alias("issuer_code"),
        "category", "subject", "type", "kind", "status",
        parse_day_first_date(F.col("reference_date")).alias("reference_day"),
        "filed_at",
        parse_filing_time(F.col("filed_at")).alias("filed_ts"),
        "version", "document_url", "download_url", "year", "quarter",
        parse_iso_local(F.col("collected_at")).alias("collected_ts"),
        "company_original",
    )


def latest_per_filing_key(df: DataFrame) -> DataFrame:
    """One row per filing key (link, filed_at text, company): the latest arrival."""
    return keep_one(df, FILING_KEY, [F.col("ingest_seq").desc()])


def silver_filings(records: DataFrame) -> DataFrame:
    """Clean raw filing records and keep the latest arrival of each filing."""
    return latest_per_filing_key(clean_filings(records)).select(*SILVER_FILING_COLUMNS)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def clean_bars(price_bars: DataFrame, naive_offset_minutes: int = 0,
               cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Symbol from the file name, exchange wall clock, NaN prices as null."""
    return price_bars.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("symbol"),
        exchange_wall_clock(F.col("bar_time"), naive_offset_minutes,
                            cfg.exchange_offset_minutes).alias("ts"),
        *[_nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        "volume", "ingest_seq",
    ).filter(F.col("ts").isNotNull())


def silver_bars(price_bars: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """One row per (symbol, ts): the latest arrival; unparseable times dropped."""
    return keep_one(clean_bars(price_bars, 0, cfg), ("symbol", "ts"), [F.col("ingest_seq").desc()])


def with_month(bars: DataFrame) -> DataFrame:
    """Partition column for the silver bars table."""
    return bars.withColumn("month", F.date_format(F.col("ts").cast("date"), "yyyy-MM"))


def bar_series(silver: DataFrame) -> DataFrame:
    """Analysis series (symbol, ts, close): bars with a usable close, index included."""
    return silver.filter(F.col("ts").isNotNull() & F.col("close").isNotNull()).select(
        "symbol", "ts", "close")


def daily_close(silver: DataFrame) -> DataFrame:
    """Last non-null close of each symbol per local calendar day."""
    return (
        silver.filter(F.col("close").isNotNull())
        .groupBy("symbol", F.col("ts").cast("date").alias("day"))
        .agg(F.max_by("close", "ts").alias("close"))
    )


RATIO_COLUMNS = ("pe", "pb", "ev_ebitda", "roe", "roic", "net_margin", "net_debt_equity",
                 "dividend_yield", "equity")


def fundamentals_ingest(snapshots: DataFrame) -> DataFrame:
    """Typed ratios, one row per (symbol, period_end): latest scrape wins."""
    typed = snapshots.select(
        "snapshot_id", "symbol", "period_end", "collected_on", "price",
        *[parse_locale_number(F.col(c)).alias(c) for c in RATIO_COLUMNS],
    ).withColumn("debt_ebitda", F.col("net_debt_equity"))
    latest = keep_one(typed, ("symbol", "period_end"),
                      [F.col("collected_on").desc(), F.col("snapshot_id").desc()])
    return latest.select("symbol", "period_end", "collected_on", "price", *RATIO_COLUMNS,
                         "debt_ebitda")
