"""Named queries of the point-in-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewake.operators import fundamentals as fu
from pricewake.operators import peers as pe
from pricewake.plans import layers
from pricewake.plans.run import Run


def fundamentals_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quarterly ratios visible at each event (45-day lag)."""
    run = Run.of(spark, data_dir)
    return fu.fundamentals_asof(layers.events(run), layers.quarters(run), run.cfg)


def margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net-margin direction over the last three visible quarters."""
    run = Run.of(spark, data_dir)
    return fu.margin_trend(layers.events(run), layers.quarters(run), run.cfg)


def sector_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """P/E, ROE and leverage gaps to the sector median at each event."""
    run = Run.of(spark, data_dir)
    return fu.sector_relative(layers.events(run), layers.quarters(run), run.cfg)


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of hourly log returns over the last 60 days."""
    return layers.peers(Run.of(spark, data_dir))


def peer_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative news of a close peer in the previous day, and mean peer correlation."""
    run = Run.of(spark, data_dir)
    return pe.peer_contagion(layers.events(run), layers.peers(run), run.cfg)
