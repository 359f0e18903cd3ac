"""Where each collected filing record ends on its way to a labelled event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions import canonical_code
from pricewake.operators.joins import broadcast_if_small

# In the order in which a record can fail; the last is success.
OUTCOMES = ("superseded", "undated", "unknown_issuer", "repeated_event", "no_bars", "no_model", "no_return",
            "no_threshold", "labelled")


def filing_outcomes(records: DataFrame, silver: DataFrame, companies: DataFrame, events: DataFrame,
                    symbols: DataFrame, returns: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(ingest_seq, outcome) for every row of ``records``.

    ``silver`` are the cleaned filings, ``symbols`` those with bars to study,
    ``returns`` has alpha and car_6 and ``thresholds`` threshold by event_id. A
    record may give an event for each company with its issuer code; the event that
    came furthest counts.
    """
    step = {name: F.lit(i) for i, name in enumerate(OUTCOMES)}
    studied = (events.select("ingest_seq", "event_id", "symbol")
               .join(broadcast_if_small(symbols.select("symbol", F.lit(True).alias("_bars"))), "symbol", "left")
               .join(returns.select("event_id", "alpha", "car_6"), "event_id", "left")
               .join(thresholds.select("event_id", "threshold"), "event_id", "left"))
    reached = (F.when(F.col("_bars").isNull(), step["no_bars"]).when(F.col("alpha").isNull(), step["no_model"])
               .when(F.col("car_6").isNull(), step["no_return"]).when(F.col("threshold").isNull(), step["no_threshold"])
               .otherwise(step["labelled"]))
    of_events = studied.groupBy("ingest_seq").agg(F.max(reached).alias("_reached"))
    known = companies.select(canonical_code(F.col("issuer_code")).alias("issuer_code"), F.lit(True).alias("_known")).distinct()
    cleaned = silver.join(broadcast_if_small(known), "issuer_code", "left").select(
        "ingest_seq", F.when(F.col("filed_ts").isNull(), step["undated"]).when(F.col("_known").isNull(), step["unknown_issuer"])
        .otherwise(step["repeated_event"]).alias("_cleaned"))
    last = F.coalesce("_reached", "_cleaned", step["superseded"])
    return (records.select("ingest_seq").join(cleaned, "ingest_seq", "left").join(of_events, "ingest_seq", "left")
            .select("ingest_seq", F.element_at(F.array(*map(F.lit, OUTCOMES)), last + 1).alias("outcome")))
