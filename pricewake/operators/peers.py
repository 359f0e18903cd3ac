"""Peer graph: pairwise return correlation and negative-news contagion.

Correlation is all-pairs by nature (its output has one row per ordered pair).
It is computed like a distributed matrix product: symbols are hashed into
blocks, each task receives the returns of two blocks and forms the
pairwise-complete sums (n, sum x, sum y, sum x^2, sum y^2, sum xy) for every
pair across them with a few masked matrix products. A task's memory is two
blocks of returns, whatever the number of symbols.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions.shipping import ship_by_value
from pricewake.functions import epoch_micros
from pricewake.operators.encode import attach_row
from pricewake.operators.joins import broadcast_if_small
from pricewake.operators.prefix import time_rank

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

ship_by_value(__name__)

PAIR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("peer", T.StringType()),
    T.StructField("correlation", T.DoubleType()),
])


def grid_returns(bars: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Log returns on the union time grid of the last ``peer_days`` (index excluded).

    Returns (symbol, gi, r): r at grid point gi is ln(close_gi / close_gi-1),
    present only when the symbol has both grid points.
    """
    b = bars.filter(F.col("symbol") != cfg.index_symbol)
    latest = b.agg(F.max("ts").alias("_latest"))
    b = (attach_row(b, latest)
         .filter(F.col("ts") >= F.col("_latest") - F.make_dt_interval(F.lit(cfg.peer_days), F.lit(0), F.lit(0), F.lit(0)))
         .groupBy("symbol", "ts").agg(F.avg("close").alias("close")))
    grid = b.select("ts").distinct().withColumn("_o", epoch_micros(F.col("ts")))
    grid = time_rank(grid, "_o", [], cfg.bucket_days * MICROS_PER_DAY).select("ts", F.col("rank").alias("gi"))
    g = b.join(grid, "ts").select("symbol", "gi", F.ln("close").alias("lc"))
    prev = g.select("symbol", (F.col("gi") + 1).alias("gi"), F.col("lc").alias("lc_p"))
    return g.join(prev, ["symbol", "gi"]).select("symbol", "gi", (F.col("lc") - F.col("lc_p")).alias("r")).filter(
        F.col("r").isNotNull())


def _pair_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """All cross pairs of one block pair: pairwise-complete Pearson correlation."""
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = pdf.pivot_table(index="gi", columns="symbol", values="r", aggfunc="first")
    syms = np.array(wide.columns)
    blk = pdf.drop_duplicates("symbol").set_index("symbol")["blk"].reindex(syms).to_numpy()
    x = wide.to_numpy(dtype=float)
    m = ~np.isnan(x)
    x0 = np.where(m, x, 0.0)
    mf = m.astype(float)
    a_idx = np.where(blk == bi)[0]
    b_idx = np.where(blk == bj)[0]
    xa, xb, ma, mb = x0[:, a_idx], x0[:, b_idx], mf[:, a_idx], mf[:, b_idx]
    n = ma.T @ mb
    sx = xa.T @ mb
    sy = ma.T @ xb
    sxx = (xa * xa).T @ mb
    syy = ma.T @ (xb * xb)
    sxy = xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        cov = n * sxy - sx * sy
        ok = (n >= 2) & (vx > 1e-12 * n * sxx) & (vy > 1e-12 * n * syy)
        corr = cov / np.sqrt(vx * vy)
    ia, ib = np.nonzero(ok)
    sa, sb = syms[a_idx][ia], syms[b_idx][ib]
    keep = sa != sb
    if bi == bj:
        keep &= sa < sb
    c = np.clip(corr[ia, ib][keep], -1.0, 1.0)
    sa, sb = sa[keep], sb[keep]
    return pd.DataFrame({"symbol": np.concatenate([sa, sb]), "peer": np.concatenate([sb, sa]),
                         "correlation": np.concatenate([c, c])})


def peer_correlation(bars: DataFrame, cfg: StudyConfig = DEFAULTS, block_symbols: int = 256) -> DataFrame:
    """(symbol, peer, correlation) for every ordered pair with >= 2 common returns."""
    r = grid_returns(bars, cfg)
    n_sym = r.select("symbol").distinct().count()
    nb = max(1, math.ceil(n_sym / block_symbols))
    r = r.withColumn("blk", F.pmod(F.xxhash64("symbol"), F.lit(nb)).cast("int"))
    # Each row goes to every block pair (min, max) that contains its block.
    other = F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("other")
    rep = r.select("symbol", "gi", "r", "blk", other)
    rep = rep.select("symbol", "gi", "r", "blk", F.least("blk", "other").alias("bi"),
                     F.greatest("blk", "other").alias("bj"))
    return rep.groupBy("bi", "bj").applyInPandas(_pair_block, PAIR_SCHEMA)


REACH_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("sid", "cell", "first", "last")])
# Times that stand for "never" in a cell.
NEVER_FIRST, NEVER_LAST = 2**63 - 1, -(2**63) + 1
# Rows of news that one task receives at most, about.
NEWS_PER_TASK = 1_000_000


def _reach_block(news: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Earliest ``first`` and latest ``last`` over the linked peers of each symbol of a block, per cell."""
    if news.empty or links.empty:
        return pd.DataFrame({f.name: np.empty(0, dtype=np.int64) for f in REACH_SCHEMA})
    links = links.sort_values("pid")
    sids, at = np.unique(links["sid"].to_numpy(), return_inverse=True)
    pids, begin, length = np.unique(links["pid"].to_numpy(), return_index=True, return_counts=True)
    news = news[news["pid"].isin(pids)].sort_values("cell")
    found = []
    for cell, rows in news.groupby("cell"):
        p = np.searchsorted(pids, rows["pid"].to_numpy())
        n = length[p]
        # Positions in ``at`` of every link of every peer with news, one peer after the other.
        reached = at[np.repeat(begin[p] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        first, last = np.full(len(sids), NEVER_FIRST), np.full(len(sids), NEVER_LAST)
        np.minimum.at(first, reached, np.repeat(rows["first"].to_numpy(), n))
        np.maximum.at(last, reached, np.repeat(rows["last"].to_numpy(), n))
        hit = np.unique(reached)
        found.append(pd.DataFrame({"sid": sids[hit], "cell": cell, "first": first[hit], "last": last[hit]}))
    return pd.concat(found) if found else _reach_block(news, links.iloc[:0])


def peer_contagion(events: DataFrame, edges: DataFrame, cfg: StudyConfig = DEFAULTS,
                   block_symbols: int = 2048, asked: DataFrame | None = None) -> DataFrame:
    """contagion = 1 if a peer with correlation > cutoff had a negative event in [t - 24 h, t).

    Time is cut into cells as long as that span, so an event at t is hit if the
    earliest bad news of its peers in t's own cell is before t, or the latest
    in the cell before is not before t - 24 h. Bad news is not copied to every
    peer that it reaches: a task takes the news of some cells and the links of
    one block of symbols and keeps those two times per symbol and cell. Also
    the mean correlation over all the symbol's peers. ``asked`` are the events that get
    an answer, by default all.
    """
    width = cfg.contagion_hours * MICROS_PER_HOUR
    cell = lambda us: F.floor(us / F.lit(width)).cast("long")
    # One row per symbol: numbers stand for symbols in what the tasks receive.
    symbols = edges.groupBy("symbol").agg(F.avg("correlation").alias("_mc")).withColumn(
        "sid", F.row_number().over(Window.orderBy("symbol")).cast("long")).checkpoint(eager=True)
    ids = broadcast_if_small(symbols.select("symbol", "sid"))
    peer_ids = ids.select(F.col("symbol").alias("peer"), F.col("sid").alias("pid"))
    us = epoch_micros(F.col("event_ts"))
    news = (events.filter(F.col("sentiment") == "negative").select(F.col("symbol").alias("peer"), us.alias("us"))
            .join(peer_ids, "peer").select("pid", F.explode(F.array(
                F.struct(cell(F.col("us")).alias("cell"), F.col("us").alias("first"), F.lit(NEVER_LAST).alias("last")),
                F.struct((cell(F.col("us")) + 1).alias("cell"), F.lit(NEVER_FIRST).alias("first"), F.col("us").alias("last"))))
                .alias("n")).groupBy("pid", "n.cell").agg(F.min("n.first").alias("first"), F.max("n.last").alias("last"))
            .checkpoint(eager=True))
    blocks = max(1, math.ceil(symbols.count() / block_symbols))
    spans = max(math.ceil(32 / blocks), math.ceil(news.count() / NEWS_PER_TASK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    links = (edges.filter(F.col("correlation") > cfg.peer_cutoff).join(ids, "symbol").join(peer_ids, "peer")
             .select("sid", "pid", F.pmod("sid", F.lit(blocks)).cast("int").alias("block"), every(spans).alias("span")))
    news = news.select("*", every(blocks).alias("block"), F.pmod("cell", F.lit(spans)).cast("int").alias("span"))
    reach = news.groupBy("block", "span").cogroup(links.groupBy("block", "span")).applyInPandas(_reach_block, REACH_SCHEMA)
    ev = (events if asked is None else asked).select("event_id", "symbol", us.alias("us")).join(broadcast_if_small(symbols), "symbol", "left").select(
        "event_id", "us", "_mc", "sid", cell(F.col("us")).alias("cell"))
    hit = (F.col("first") < F.col("us")) | (F.col("last") >= F.col("us") - width)
    return ev.join(reach, ["sid", "cell"], "left").select(
        "event_id", F.coalesce(hit, F.lit(False)).cast("int").alias("contagion"),
        F.coalesce(F.col("_mc"), F.lit(0.0)).alias("peer_corr_mean"))
