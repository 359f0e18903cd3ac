"""Market model and cumulative abnormal returns, in closed form.

For an event at t on symbol s, with P the stock's bar closes and M the
index's, both counted in *bars*:

* P0 is the stock's last bar strictly before t and Ph its h-th bar strictly
  after t, however distant; M0 and Mh likewise on the index, independently.
* alpha, beta come from least squares of stock on index log returns over the
  aligned bars (stock and index at equal ts) in [t - 60 days, t).
* car_h = ln(Ph / P0) - h * alpha - beta * ln(Mh / M0), because log returns
  telescope.

Nothing fans out per bar. All of this depends on t only by how many bars lie
before it, so a two-level running count over bars and times gives each distinct
(symbol, time) its place among the bars, and prices and prefix moments are then
fetched by an equi-join on (symbol, ordinal). The regression comes from
differences of prefix moments (n, sum x, sum y, sum x^2, sum xy), so the cost
is a sort of bars and times rather than their product. Times before a symbol's
first bar have no price to start from and are left out at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.operators.joins import broadcast_if_small
from pricewake.operators.prefix import along, running_totals

MICROS_PER_DAY = 86_400_000_000
# Rows of one key per bucket when buckets are cut by ordinal.
ORDINAL_BUCKET = 4096
# Relative size of the centred index variance under which it counts as zero.
ZERO_VARIANCE = 1e-12

MOMENTS = ("r", "sx", "sy", "sxx", "sxy")
# Bars of the stock before and up to a time, of the index likewise, and aligned bars before the window and the time.
PLACE = ("lt", "le", "index_lt", "index_le", "first", "last")


@dataclass(frozen=True)
class Market:
    """Bars by ordinal: ``stocks`` (symbol, k, close), ``index`` (k, close) and prefix ``moments`` (symbol, j, ...)."""

    stocks: DataFrame
    index: DataFrame
    moments: DataFrame


def _prefix_moments(aligned: DataFrame) -> DataFrame:
    """(symbol, j, moments...) summed over the returns up to the j-th aligned bar of (symbol, j, close, m)."""
    logs = aligned.select("symbol", "j", F.ln("close").alias("lc"), F.ln("m").alias("lm"))
    ret = along(logs, ["symbol"], "j", {"lc_p": ("lc", -1), "lm_p": ("lm", -1)})
    x = F.col("lm") - F.col("lm_p")
    y = F.col("lc") - F.col("lc_p")
    has = x.isNotNull() & y.isNotNull()
    ret = ret.select(
        "symbol", "j", has.cast("long").alias("r"),
        *[F.when(has, v).otherwise(0.0).alias(n) for n, v in (("sx", x), ("sy", y), ("sxx", x * x), ("sxy", x * y))])
    mom = running_totals(ret, ["symbol"], "j", list(MOMENTS), ORDINAL_BUCKET, frames=("le",))
    return mom.select("symbol", "j", *[F.col(f"{v}_le").alias(v) for v in MOMENTS])


def place_times(bars: DataFrame, times: DataFrame, cfg: StudyConfig = DEFAULTS) -> tuple[DataFrame, Market]:
    """The place among the bars of each distinct (symbol, us) of ``times`` after the symbol's first bar.

    ``bars``: (symbol, ts, close), one row per (symbol, ts), index included; ``us``: epoch microseconds.
    Returns (symbol, us, PLACE...) and the bars to look prices and moments up in.
    """
    bucket = cfg.bucket_days * MICROS_PER_DAY
    b = bars.select("symbol", epoch_micros(F.col("ts")).alias("us"), "close")
    index = b.filter(F.col("symbol") == cfg.index_symbol).select("us", F.col("close").alias("m"), F.lit(1).alias("aligned"))
    stock = b.filter(F.col("symbol") != cfg.index_symbol)
    begin = stock.groupBy("symbol").agg(F.min("us").alias("begin"))
    at = (times.select("symbol", "us").distinct().join(broadcast_if_small(begin), "symbol")
          .filter(F.col("us") > F.col("begin")).select("symbol", F.col("us").alias("at")))
    data = stock.join(broadcast_if_small(index), "us", "left").select(
        "symbol", "us", "close", "m", F.lit(1).alias("bar"), F.coalesce("aligned", F.lit(0)).alias("aligned"))
    probes = at.select("symbol", "at", F.explode(F.array(F.lit(0), F.lit(cfg.estimation_days))).alias("days")).select(
        "symbol", (F.col("at") - F.col("days") * F.lit(MICROS_PER_DAY)).alias("us"), F.lit(0).alias("bar"),
        F.lit(0).alias("aligned"), "at", (F.col("days") > 0).alias("start"))
    # The counts feed several lookups below: materialise them once instead of sorting again per use.
    r = running_totals(data.unionByName(probes, allowMissingColumns=True), ["symbol"], "us", ["bar", "aligned"],
                       bucket, frames=("lt", "le")).checkpoint(eager=True)
    now = lambda c: F.max(F.when(~F.col("start"), F.col(c)))
    places = r.filter("bar = 0").groupBy("symbol", "at").agg(
        now("bar_lt").alias("lt"), now("bar_le").alias("le"), now("aligned_lt").alias("last"),
        F.max(F.when(F.col("start"), F.col("aligned_lt"))).alias("first"))

    # All symbols look up the same index, so it is asked once for each distinct time.
    asked = at.select(F.col("at").alias("us"), F.lit(0).alias("bar")).distinct()
    i = running_totals(index.select("us", F.col("m").alias("close"), F.lit(1).alias("bar")).unionByName(
        asked, allowMissingColumns=True), [], "us", ["bar"], bucket, frames=("lt", "le")).checkpoint(eager=True)
    of_index = i.filter("bar = 0").select(F.col("us").alias("at"), F.col("bar_lt").alias("index_lt"), F.col("bar_le").alias("index_le"))
    market = Market(
        stocks=r.filter("bar = 1").select("symbol", F.col("bar_le").alias("k"), "close"),
        index=i.filter("bar = 1").select(F.col("bar_le").alias("k"), "close"),
        moments=_prefix_moments(r.filter("bar = 1 and aligned = 1").select(
            "symbol", F.col("aligned_le").alias("j"), "close", "m")).checkpoint(eager=True))
    return places.join(of_index, "at").select("symbol", F.col("at").alias("us"), *PLACE), market


def _prices(series: DataFrame, keys: list[str], horizons: Iterable[int], names: tuple[str, str]) -> DataFrame:
    """(keys..., k, close, before, later): closes at, one before and h after each ordinal; named for a join."""
    hs = list(horizons)
    p = along(series, keys, "k", {"before": ("close", -1), **{f"h{h}": ("close", h) for h in hs}})
    later = F.create_map(*chain.from_iterable((F.lit(h), F.col(f"h{h}")) for h in hs))
    price, after = names
    return p.select(*keys, F.col("k").alias(f"{price}_k"), F.col("close").alias(f"{price}_at"),
                    F.col("before").alias(f"{price}_before"), later.alias(after))


def returns_at(places: DataFrame, market: Market, horizons: Iterable[int], cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """``places`` (symbol, PLACE..., any others) with n_bars, alpha, beta, p0, m0, ph map<int,double>, mh map<int,double>.

    Use :func:`car` to form the abnormal returns.
    """
    hs = list(horizons)
    moments = lambda j, side: market.moments.select(
        "symbol", F.col("j").alias(j), *[F.col(v).alias(f"{side}_{v}") for v in MOMENTS])
    d = (places.withColumns({"p_k": F.col("le"), "m_k": F.col("index_le"), "e_j": F.col("last"), "s_j": F.col("first") + 1})
         .join(moments("e_j", "e"), ["symbol", "e_j"], "left").join(moments("s_j", "s"), ["symbol", "s_j"], "left")
         .join(_prices(market.stocks, ["symbol"], hs, ("p", "ph")), ["symbol", "p_k"], "left")
         .join(broadcast_if_small(_prices(market.index, [], hs, ("m", "mh"))), "m_k", "left"))
    # A bar at the time itself is not before it.
    p0 = F.when(F.col("lt") == F.col("le"), F.col("p_at")).otherwise(F.col("p_before"))
    m0 = F.when(F.col("index_lt") == F.col("index_le"), F.col("m_at")).otherwise(F.col("m_before"))
    n_bars = F.col("last") - F.col("first")
    m = {v: F.col(f"e_{v}") - F.col(f"s_{v}") for v in MOMENTS}
    n = m["r"].cast("double")
    sxx_c = m["sxx"] - m["sx"] * m["sx"] / n
    sxy_c = m["sxy"] - m["sx"] * m["sy"] / n
    fitted = (n_bars >= cfg.min_aligned_bars) & (m["r"] >= cfg.min_returns)
    flat = sxx_c <= F.lit(ZERO_VARIANCE) * m["sxx"]
    beta = F.when(fitted, F.when(flat, F.lit(0.0)).otherwise(sxy_c / sxx_c))
    d = d.select(*places.columns, n_bars.alias("n_bars"), beta.alias("beta"), m["sx"].alias("_sx"), m["sy"].alias("_sy"),
                 n.alias("_n"), fitted.alias("_fit"), p0.alias("p0"), m0.alias("m0"), "ph", "mh")
    alpha = F.when(F.col("_fit"), (F.col("_sy") - F.col("beta") * F.col("_sx")) / F.col("_n"))
    return d.withColumn("alpha", alpha).drop("_sx", "_sy", "_n", "_fit")


def car(h: int | Column) -> Column:
    """Cumulative abnormal return over h bars from a probe row; null if anything is missing."""
    hc = h if isinstance(h, Column) else F.lit(h)
    ph = F.try_element_at(F.col("ph"), hc)
    mh = F.try_element_at(F.col("mh"), hc)
    return (F.ln(ph) - F.ln(F.col("p0")) - hc * F.col("alpha")
            - F.col("beta") * (F.ln(mh) - F.ln(F.col("m0"))))


def timed(events: DataFrame) -> DataFrame:
    """(event_id, symbol, event_ts, us): events with their time in epoch microseconds."""
    return events.select("event_id", "symbol", "event_ts", epoch_micros(F.col("event_ts")).alias("us"))


def abnormal_returns(events: DataFrame, bars: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Per event: n_bars, alpha, beta and car_h for each configured horizon."""
    ev = timed(events)
    places, market = place_times(bars, ev, cfg)
    found = returns_at(places, market, cfg.horizons, cfg).select(
        "symbol", "us", "n_bars", "alpha", "beta", *[car(h).alias(f"car_{h}") for h in cfg.horizons])
    return ev.join(found, ["symbol", "us"], "left").select(
        "event_id", "symbol", "event_ts", F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"), "alpha", "beta",
        *[f"car_{h}" for h in cfg.horizons])
