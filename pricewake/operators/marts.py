"""Reports over labelled events: overall, per company and per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.operators.ranking import sorted_rank


def _pct(part: Column, whole: Column) -> Column:
    return F.bround(F.lit(100.0) * part / whole, 1)


def reaction_overview(labelled: DataFrame) -> DataFrame:
    """One row: events, movers, percent moved (1 decimal, half even) and class counts."""
    t = F.col("target")
    agg = labelled.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t != 0).alias("moved"),
        F.count_if(t == 1).alias("ups"),
        F.count_if(t == 0).alias("flats"),
        F.count_if(t == -1).alias("downs"),
    )
    return agg.select("events", "moved",
                      F.when(F.col("events") > 0, _pct(F.col("moved"), F.col("events"))).alias("pct_moved"),
                      "ups", "flats", "downs")


def reaction_by_company(labelled: DataFrame) -> DataFrame:
    """Per symbol: events, movers, percent moved, ups, downs, ranked by percent moved."""
    t = F.col("target")
    agg = labelled.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(t != 0).alias("moved"),
        F.count_if(t == 1).alias("ups"), F.count_if(t == -1).alias("downs"))
    agg = agg.withColumn("pct_moved", _pct(F.col("moved"), F.col("events")))
    ranked = sorted_rank(agg, [F.col("pct_moved").desc(), F.col("events").desc(), F.col("symbol").asc()])
    return ranked.select("symbol", "events", "moved", "pct_moved", "ups", "downs", "rank")


def category_reaction_study(labelled: DataFrame) -> DataFrame:
    """Per category: events, movers, ups, downs, percent moved, mean and mean absolute car_6."""
    t = F.col("target")
    agg = labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(t != 0).alias("moved"),
        F.count_if(t == 1).alias("ups"), F.count_if(t == -1).alias("downs"),
        F.avg("car_6").alias("mean_car_6"), F.avg(F.abs(F.col("car_6"))).alias("mean_abs_car_6"))
    return agg.select("category", "events", "moved", "ups", "downs",
                      _pct(F.col("moved"), F.col("events")).alias("pct_moved"), "mean_car_6", "mean_abs_car_6")


def top_categories(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most labelled events (ties by name) and their percent moved."""
    agg = labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("target") != 0).alias("moved"))
    return (agg.orderBy(F.col("events").desc(), F.col("category").asc()).limit(k)
            .select("category", "events", _pct(F.col("moved"), F.col("events")).alias("pct_moved")))
