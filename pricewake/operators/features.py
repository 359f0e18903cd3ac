"""The training dataset: every point-in-time feature of each event in one row.

Features are computed over all events (unlabelled ones still feed the
histories) and joined on event_id; nulls left by missing inputs become 0.
The model input is one array column ``x``: the numeric features in
:data:`FEATURE_COLUMNS` order followed by the sector indicators and the
filing-kind indicators in the order of a frozen vocabulary, which is stored
with every model.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import CATEGORIES, DEFAULTS, StudyConfig
from pricewake.operators import encode, fundamentals, history, peers
from pricewake.operators.splits import class_weights

FEATURE_COLUMNS = (
    *[f"cat_{c}" for c in CATEGORIES],
    "sentiment_ord", "intensity_ord",
    "in_session", "off_hours", "weekend", "hour",
    "pe", "debt_ebitda", "roe", "net_margin", "margin_trend",
    "pe_gap", "roe_gap", "debt_gap",
    "contagion", "peer_corr_mean",
    "similar_mean", "negative_12m", "reaction_vol", "speed", "recovery",
    "materiality", "kw_sentiment_ord", "tone_strength", "move_threshold",
)


def filing_kind(category: Column) -> Column:
    """The regulator's filing category, lower case with single blanks."""
    return F.lower(F.trim(F.regexp_replace(category, r"\s+", " ")))


def feature_vocabulary(events: DataFrame) -> DataFrame:
    """One row: sorted ``sectors`` and ``filing_kinds`` of all events, frozen with each model."""
    sectors = encode.sector_vocabulary(events)
    kinds = events.filter(F.col("filing_category").isNotNull()).agg(
        F.array_sort(F.collect_set(filing_kind(F.col("filing_category")))).alias("filing_kinds"))
    return encode.attach_row(sectors, kinds)


def event_features(events: DataFrame, study: DataFrame, quarters: DataFrame, edges: DataFrame,
                   vocabulary: DataFrame, thresholds: DataFrame, cfg: StudyConfig = DEFAULTS,
                   members: DataFrame | None = None) -> DataFrame:
    """(event_id, symbol, event_ts, feature columns..., sectors, x) for every row of ``study``.

    ``events``: all prepared events (histories of negative news); ``study``:
    events with their abnormal returns (car_1, car_6, car_24), whose rows get
    features; ``vocabulary``: one row with the frozen ``sectors`` and
    ``filing_kinds`` lists (:func:`feature_vocabulary`); ``thresholds``:
    (event_id, threshold), the move threshold from strictly earlier reactions.
    Rows without a car_6 add nothing to the histories of others, so ``study`` may leave them
    out if they need no features; ``members`` (sector, symbol) then tells whom a sector has.
    """
    enc = encode.encode_categoricals(study, vocabulary)
    timing = encode.session_timing(study)
    own = fundamentals.fundamentals_asof(study, quarters, cfg).drop("period_end")
    trend = fundamentals.margin_trend(study, quarters, cfg)
    rel = fundamentals.sector_relative(study, quarters, cfg, members)
    contagion = peers.peer_contagion(events, edges, cfg, asked=study)
    sim = history.similar_event_mean(study, cfg)
    neg = history.negative_count_12m(events, cfg, asked=study)
    vol = history.reaction_volatility(study, cfg)
    spd = history.category_speed_recovery(study, cfg)
    kw = encode.sentiment_ord(F.col("kw_sentiment"))
    d = encode.attach_row(study.select(
        "event_id", "symbol", "event_ts", "materiality", kw.alias("kw_sentiment_ord"),
        F.abs(kw).alias("tone_strength"), filing_kind(F.col("filing_category")).alias("_kind")),
        vocabulary.select("filing_kinds"))
    d = d.withColumn("kind_onehot", F.transform(F.coalesce(F.col("filing_kinds"), F.array().cast("array<string>")),
                                                lambda k: F.coalesce(k == F.col("_kind"), F.lit(False)).cast("int")))
    thr = thresholds.select("event_id", F.col("threshold").alias("move_threshold"))
    for part in (enc, timing, own, trend, rel, contagion, sim, neg, vol, spd, thr):
        d = d.join(part, "event_id", "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    d = d.select("event_id", "symbol", "event_ts", *filled, "sectors", "sector_onehot", "filing_kinds", "kind_onehot")

    def doubles(c: str) -> Column:
        return F.transform(F.coalesce(F.col(c), F.array().cast("array<int>")), lambda v: v.cast("double"))

    x = F.concat(F.array(*[F.col(c) for c in FEATURE_COLUMNS]), doubles("sector_onehot"), doubles("kind_onehot"))
    return d.withColumn("x", x).drop("sector_onehot", "kind_onehot")


def training_dataset(features: DataFrame, labelled: DataFrame) -> DataFrame:
    """Labelled rows with features, target, moved, splits and class weights."""
    lab = labelled.select("event_id", "rank", "split", "prod_split", "target", "moved", "car_6")
    w = class_weights(labelled).select("event_id", "weight_3", "weight_gate")
    return features.join(lab, "event_id", "inner").join(w, "event_id", "left")


def feature_names(sectors: list[str], kinds: list[str]) -> list[str]:
    """Names of the slots of ``x`` for a vocabulary of sectors and filing kinds."""
    return [*FEATURE_COLUMNS, *[f"sector_{s}" for s in sectors], *[f"kind_{k}" for k in kinds]]


def as_vector(x: Column) -> Column:
    """The model input vector of an ``x`` array."""
    return array_to_vector(x)
