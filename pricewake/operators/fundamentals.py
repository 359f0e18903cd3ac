"""Point-in-time fundamentals: as-of ratios, margin trend and sector gaps.

A quarter becomes visible ``publication_lag_days`` after its period end; an
event on that day (from 00:00) sees it. Visibility dates are unique per
symbol and ordered like period ends, so "the latest visible quarter" is the
k-th quarter of the symbol, where k counts its visibility dates up to the
event's date. One two-level running count gives k for every event; the rows
themselves are fetched by equi-joins on (symbol, ordinal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.operators.encode import attach_row
from pricewake.operators.prefix import running_totals, time_rank

ASOF_COLUMNS = ("pe", "debt_ebitda", "roe", "net_margin")


def _epoch_day(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long")


def ordered_quarters(fund: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Fundamentals with visibility day ``vis`` and per-symbol ordinal ``q`` (1-based)."""
    lag = cfg.publication_lag_days
    d = fund.withColumn("vis", _epoch_day(F.col("period_end")) + F.lit(lag))
    ranked = time_rank(d, "vis", [], cfg.bucket_days * 20, keys=["symbol"])
    return ranked.withColumn("q", F.col("rank") + 1).drop("rank")


def visible_count(events: DataFrame, quarters: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """(event_id, symbol, k): number of the symbol's quarters visible on the event's date."""
    data = quarters.select("symbol", F.col("vis").alias("_o"), F.lit(1).cast("long").alias("_n"),
                           F.lit(None).cast("string").alias("event_id"))
    probes = events.select("symbol", _epoch_day(F.col("event_ts").cast("date")).alias("_o"),
                           F.lit(0).cast("long").alias("_n"), "event_id")
    r = running_totals(data.unionByName(probes), ["symbol"], "_o", ["_n"], cfg.bucket_days, frames=("le",))
    return r.filter(F.col("_n") == 0).select("event_id", "symbol", F.col("_n_le").alias("k"))


def fundamentals_asof(events: DataFrame, quarters: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Latest visible quarter of each event's symbol: period_end, pe, debt_ebitda, roe, net_margin."""
    k = visible_count(events, quarters, cfg)
    rows = quarters.select("symbol", F.col("q").alias("k"), "period_end", *ASOF_COLUMNS)
    return k.join(rows, ["symbol", "k"], "left").select("event_id", "period_end", *ASOF_COLUMNS)


def margin_trend(events: DataFrame, quarters: DataFrame, cfg: StudyConfig = DEFAULTS, last_n: int = 3) -> DataFrame:
    """+1 if the last visible net margins (nulls dropped) strictly rise, -1 if they fall, else 0."""
    k = visible_count(events, quarters, cfg)
    req = k.select("event_id", "symbol", F.explode(F.sequence(F.col("k") - (last_n - 1), F.col("k"))).alias("q"))
    req = req.filter(F.col("q") >= 1)
    got = req.join(quarters.select("symbol", "q", "net_margin"), ["symbol", "q"], "left")
    vals = got.groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct("q", "net_margin"))).alias("_s"))
    v = F.filter(F.transform("_s", lambda s: s["net_margin"]), lambda x: x.isNotNull())
    n = F.size(v)
    head = F.slice(v, 1, F.greatest(n - 1, F.lit(1)))
    tail = F.slice(v, 2, F.greatest(n - 1, F.lit(1)))
    pairs = F.zip_with(tail, head, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    rising = F.forall(pairs, lambda p: p["a"] > p["b"])
    falling = F.forall(pairs, lambda p: p["a"] < p["b"])
    trend = F.when(n < 2, 0).when(rising, 1).when(falling, -1).otherwise(0).cast("int")
    out = vals.select("event_id", trend.alias("margin_trend"))
    return events.select("event_id").join(out, "event_id", "left").select(
        "event_id", F.coalesce(F.col("margin_trend"), F.lit(0)).cast("int").alias("margin_trend"))


def sector_medians(events: DataFrame, quarters: DataFrame,
                   metrics: tuple[str, ...] = ("pe", "roe", "debt_ebitda")) -> tuple[DataFrame, DataFrame]:
    """Sector median of each metric at every change point of the sector's visible quarters.

    Change points ``g`` number the distinct visibility days (a calendar-bounded
    set). Each quarter row is valid from its visibility day until the next
    quarter of its symbol and is exploded over the change points it spans, so
    the state of a sector at g is exactly its members' latest visible rows.
    One null value of a metric among them makes that median null.
    Returns ((sector, g, median_<metric>...), (vis, g)).
    """
    members = events.filter(F.col("sector").isNotNull()).select("sector", "symbol").distinct()
    cps = quarters.select("vis").distinct()
    cps = cps.select("vis", F.row_number().over(Window.orderBy("vis")).alias("g"))
    g_max = cps.agg(F.max("g").alias("g_max"))
    w = Window.partitionBy("symbol").orderBy("vis")
    q = quarters.select("symbol", "vis", *metrics).withColumn("vis_next", F.lead("vis").over(w))
    q = (q.join(F.broadcast(cps), "vis")
         .join(F.broadcast(cps.select(F.col("vis").alias("vis_next"), F.col("g").alias("g_next"))), "vis_next", "left"))
    q = attach_row(q, g_max)
    q = q.withColumn("g_end", F.coalesce(F.col("g_next") - 1, F.col("g_max")))
    state = q.join(members, "symbol").select(
        "sector", "symbol", *metrics, F.explode(F.sequence(F.col("g"), F.col("g_end"))).alias("g"))
    aggs = []
    for m in metrics:
        aggs.append(F.when(F.count_if(F.col(m).isNull()) > 0, F.lit(None).cast("double"))
                    .otherwise(F.percentile(F.col(m), F.lit(0.5))).alias(f"median_{m}"))
    return state.groupBy("sector", "g").agg(*aggs), cps


def sector_relative(events: DataFrame, quarters: DataFrame, cfg: StudyConfig = DEFAULTS,
                    members: DataFrame | None = None) -> DataFrame:
    """Own P/E, ROE and leverage minus the sector median as of the event; null gaps are 0.

    The symbols of a sector are those in ``members`` (sector, symbol), by default in ``events``.
    """
    medians, cps = sector_medians(events if members is None else members, quarters)
    # Change point of each event date: number of visibility days up to it.
    data = cps.select(F.lit("").alias("_k"), F.col("vis").alias("_o"), F.lit(1).cast("long").alias("_n"))
    day = _epoch_day(F.col("event_ts").cast("date")).alias("_o")
    probes = events.select(day).distinct().select(F.lit("").alias("_k"), "_o", F.lit(0).cast("long").alias("_n"))
    r = running_totals(data.unionByName(probes), ["_k"], "_o", ["_n"], cfg.bucket_days, frames=("le",))
    points = r.filter(F.col("_n") == 0).select("_o", F.col("_n_le").alias("g"))
    own = fundamentals_asof(events, quarters, cfg)
    d = (events.select("event_id", "sector", day).join(points, "_o", "left")
         .join(medians, ["sector", "g"], "left").join(own, "event_id", "left"))

    def gap(own_c: str, med: str) -> Column:
        return F.coalesce(F.col(own_c) - F.col(med), F.lit(0.0))

    return d.select("event_id", gap("pe", "median_pe").alias("pe_gap"), gap("roe", "median_roe").alias("roe_gap"),
                    gap("debt_ebitda", "median_debt_ebitda").alias("debt_gap"))
