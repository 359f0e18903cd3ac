"""The history of filings: each version with the span of arrivals in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewake.operators.refine import FILING_KEY

# These differ between two collections of an unchanged filing.
ARRIVAL_COLUMNS = ("ingest_seq", "collected_at")


def filing_versions(records: DataFrame) -> DataFrame:
    """One row per version of a filing, with all columns of its first record.

    ``records`` with the same filing key are read in order of arrival. A record
    that differs from the one before it starts a version; unchanged repeats extend
    it. from_seq and to_seq bound the arrivals at which it was the latest state
    (to_seq: the next version's start, null for the last), copies counts its
    records and ``changed`` names the columns that differ from the version before.

    Every step is dealt by the filing key, so records are shuffled once. A key
    holds the collections of a single filing, which stay few.
    """
    contents = [c for c in records.columns if c not in (*FILING_KEY, *ARRIVAL_COLUMNS)]
    arrivals = Window.partitionBy(*FILING_KEY).orderBy("ingest_seq")
    before = F.lag(F.struct(F.lit(1).alias("_any"), *contents)).over(arrivals)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(contents)]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    marked = (records.withColumns({"_before": before, "_place": F.row_number().over(arrivals),
                                   "_all": F.count("*").over(Window.partitionBy(*FILING_KEY))})
              .withColumn("changed", changed).filter(F.col("_before").isNull() | (F.size("changed") > 0)))
    following = F.lead("_place").over(arrivals)
    return marked.select(
        F.col("ingest_seq").alias("from_seq"), F.lead("ingest_seq").over(arrivals).alias("to_seq"),
        F.row_number().over(arrivals).alias("version_no"),
        (F.coalesce(following, F.col("_all") + 1) - F.col("_place")).cast("long").alias("copies"), "changed",
        *[c for c in records.columns if c != "ingest_seq"])


def filings_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The versions that were current once everything up to arrival ``seq`` was collected."""
    return versions.filter((F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq)))
