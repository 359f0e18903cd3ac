"""Named queries of the gold marts, display feeds and event encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricewake.operators import encode, gold, sampling
from pricewake.plans import layers
from pricewake.plans.run import Run

SUMMARY_AS_OF = dt.datetime(2026, 4, 1)


def event_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close around each filing and percent changes (gold, partitioned by symbol)."""
    return layers.price_impact(Run.of(spark, data_dir)).select(
        "ingest_seq", "symbol", "filed_ts", "close_before", "close_at", "close_after", "pct_before", "pct_after")


def company_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = SUMMARY_AS_OF) -> DataFrame:
    """Per company: last close and time, last daily change, filings in 7 and 30 days (written)."""
    run = Run.of(spark, data_dir)
    return run.table(f"company_summary_{as_of:%Y%m%d%H%M}", lambda: gold.company_summary(
        run.raw("companies"), layers.silver_bars(run), layers.daily_close(run), layers.silver_filings(run), as_of))


def price_series(spark: SparkSession, data_dir: str, symbol: str = "ZBNK4",
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One symbol's display bars between optional dates."""
    run = Run.of(spark, data_dir)
    return gold.price_series(layers.silver_bars(run), symbol, start, end, run.cfg)


def company_filings(spark: SparkSession, data_dir: str, issuer_code: str = "913",
                    start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One issuer's filing feed, newest first."""
    return gold.company_filings(layers.silver_filings(Run.of(spark, data_dir)), issuer_code, start, end)


def latest_events(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """The k most recent study events."""
    return sampling.latest_events(layers.study_events(Run.of(spark, data_dir)), k)


def spread_sample(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """k study events spread evenly over time."""
    run = Run.of(spark, data_dir)
    return sampling.spread_sample(spark, layers.study_events(run), k, run.cfg)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, companies, time span and value counts of the events."""
    return encode.dataset_profile(layers.events(Run.of(spark, data_dir)))


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-session flags of each event."""
    return encode.session_timing(layers.events(Run.of(spark, data_dir)))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator and ordinal encodings of each event."""
    return encode.encode_categoricals(layers.events(Run.of(spark, data_dir)))
