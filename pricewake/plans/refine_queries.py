"""Named queries of the refinement layer; each takes (spark, input folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewake.operators import labels as lb
from pricewake.operators.events import EVENT_COLUMNS
from pricewake.operators.refine import RATIO_COLUMNS, SILVER_FILING_COLUMNS
from pricewake.plans import layers
from pricewake.plans.run import Run
from pricewake.sources import html_ratios

# Header labels of the fetched ratio screen and the column each becomes.
RATIO_SCREEN = {"Symbol": "symbol", "Price": "price", "P/E": "pe", "P/B": "pb", "EV/EBITDA": "ev_ebitda", "ROE": "roe",
                "ROIC": "roic", "Net Mrg.": "net_margin", "Net Debt/Equity": "net_debt_equity", "Div.Yield": "dividend_yield",
                "Equity": "equity"}


def silver_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned filings, one row per filing key with the latest arrival (written)."""
    return layers.silver_filings(Run.of(spark, data_dir)).select(*SILVER_FILING_COLUMNS)


def silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hourly bars in exchange wall clock, written partitioned by month."""
    return layers.silver_bars(Run.of(spark, data_dir)).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "ingest_seq")


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis price series (symbol, ts, close), index included."""
    return layers.bar_series(Run.of(spark, data_dir))


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last non-null close per symbol and local day."""
    return layers.daily_close(Run.of(spark, data_dir)).select("symbol", "day", "close")


def fundamentals_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quarterly ratios, one row per symbol and period."""
    return layers.fundamentals(Run.of(spark, data_dir)).select(
        "symbol", "period_end", "collected_on", "price", *RATIO_COLUMNS, "debt_ebitda")


def sanitize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label cache rows normalised to valid values or marked as errors."""
    return layers.sanitized_labels(Run.of(spark, data_dir)).select(*lb.LABEL_COLUMNS)


def merge_label_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per event (written): success beats error, then latest arrival."""
    return layers.merged_labels(Run.of(spark, data_dir))


def pending_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that still need a model label."""
    run = Run.of(spark, data_dir)
    return lb.pending_labels(layers.keyword_events(run), layers.merged_labels(run))


def prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysable events with symbol, sector, category, tone, intensity (written)."""
    return layers.events(Run.of(spark, data_dir)).select(*EVENT_COLUMNS)


def fundamentals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fundamentals of the listed companies from the fetched ratio screens (written), one row per company and day.

    Pages without a ratio table are listed in the run's ``ratio_pages_without_table``.
    """
    run = Run.of(spark, data_dir)
    read = run.table("ratio_pages_read", lambda: html_ratios.read_ratio_pages(run.raw("ratio_pages"), RATIO_SCREEN))
    run.table("ratio_pages_without_table", lambda: read.filter("not has_table").select("page_id"))
    return run.table("fundamentals_daily", lambda: html_ratios.daily_ratios(read, run.raw("companies"), RATIO_SCREEN))
