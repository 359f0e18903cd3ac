"""Named queries of the event study: market model, CARs, thresholds, targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewake.plans import layers
from pricewake.plans.run import Run


def market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha and beta of each event's stock over the 60 days before it."""
    ar = layers.abnormal_returns(Run.of(spark, data_dir))
    return ar.select("event_id", "symbol", "n_bars", "alpha", "beta")


def abnormal_return_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAR over the next 1, 6 and 24 bars under the market model (written)."""
    run = Run.of(spark, data_dir)
    ar = layers.abnormal_returns(run)
    return ar.select("event_id", "symbol", "event_ts", *[f"car_{h}" for h in run.cfg.horizons])


def dynamic_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event move threshold: 1.5 x the spread of earlier abnormal returns."""
    return layers.thresholds(Run.of(spark, data_dir)).select("event_id", "sigma", "threshold")


def reaction_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up / flat / down reaction of each event against its threshold."""
    return layers.targets(Run.of(spark, data_dir)).select("event_id", "car_6", "threshold", "target", "moved")


def similar_event_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean earlier car_6 of the same company, category and tone."""
    from pricewake.operators.history import similar_event_mean as f
    run = Run.of(spark, data_dir)
    return f(layers.study_frame(run), run.cfg)


def reaction_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the company's earlier abnormal returns."""
    from pricewake.operators.history import reaction_volatility as f
    run = Run.of(spark, data_dir)
    return f(layers.study_frame(run), run.cfg)


def negative_count_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's negative events in the year before each event."""
    from pricewake.operators.history import negative_count_12m as f
    run = Run.of(spark, data_dir)
    return f(layers.events(run), run.cfg)


def category_speed_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and recovery of earlier same-category reactions."""
    from pricewake.operators.history import category_speed_recovery as f
    run = Run.of(spark, data_dir)
    return f(layers.study_frame(run), run.cfg)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered train / validation / test and production train / test."""
    return layers.labelled(Run.of(spark, data_dir)).select("event_id", "rank", "split", "prod_split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding-window time folds."""
    from pricewake.operators.splits import expanding_folds as f
    run = Run.of(spark, data_dir)
    return f(layers.labelled(run), run.cfg)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training weights for the three-class and gate models."""
    from pricewake.operators.splits import class_weights as f
    return f(layers.labelled(Run.of(spark, data_dir)))


def reaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over labelled events."""
    from pricewake.operators.marts import reaction_overview as f
    return f(layers.labelled(Run.of(spark, data_dir)))


def reaction_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company reaction counts ranked by percent moved."""
    from pricewake.operators.marts import reaction_by_company as f
    return f(layers.labelled(Run.of(spark, data_dir)))


def category_reaction_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories move prices: movers and mean reaction per category."""
    from pricewake.operators.marts import category_reaction_study as f
    return f(layers.labelled(Run.of(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with most labelled events and their percent moved."""
    from pricewake.operators.marts import top_categories as f
    return f(layers.labelled(Run.of(spark, data_dir)))


def event_study_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average abnormal return path from 6 bars before to 24 bars after events."""
    from pricewake.operators.placebo import event_study_curve as f
    run = Run.of(spark, data_dir)
    return run.table("event_study_curve", lambda: f(layers.study_events(run), layers.bar_series(run), run.cfg))


def placebo_events(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Random pseudo-events on bar times with their six-bar abnormal return (written)."""
    from pricewake.operators.placebo import placebo_events as f
    run = Run.of(spark, data_dir)
    return run.table(f"placebo_events_{n}_{seed}", lambda: f(layers.bar_series(run), n, seed, run.cfg))


def placebo_test(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Welch's test of real against placebo absolute six-bar abnormal returns."""
    from pricewake.operators.placebo import placebo_test as f
    run = Run.of(spark, data_dir)
    return f(layers.abnormal_returns(run).select("car_6"), placebo_events(spark, data_dir, n, seed))


def abnormal_return_arma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal returns against an automatically chosen ARMA forecast (written)."""
    from pricewake.operators.arma import abnormal_return_arma as f
    run = Run.of(spark, data_dir)
    return run.table("abnormal_returns_arma", lambda: f(layers.study_events(run), layers.bar_series(run), run.cfg))


def abnormal_return_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-model and ARMA abnormal returns per horizon, their mean, and car_6 coverage."""
    from pricewake.operators.arma import abnormal_return_combined as f
    run = Run.of(spark, data_dir)
    return f(layers.abnormal_returns(run), abnormal_return_arma(spark, data_dir), run.cfg)
