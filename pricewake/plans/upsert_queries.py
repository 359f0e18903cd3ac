"""Named queries of incremental loads: filing and bar upserts, and the storage audit."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.operators import upsert as up
from pricewake.operators.encode import attach_row
from pricewake.operators.ranking import sorted_rank
from pricewake.plans import layers
from pricewake.plans.run import Run

FILINGS_CUTOFF = dt.datetime(2026, 3, 25)


def upsert_filings(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FILINGS_CUTOFF) -> DataFrame:
    """Merge the filings collected from ``cutoff`` on into those collected before; the newest row wins per key.

    The filings table (partitioned by filing month) is loaded with the history
    and then upserted with the batch, rewriting only the touched months; the
    inserted rows are written as a side table. Returns one row per key with
    ``inserted`` = a batch key that history did not hold.
    """
    run = Run.of(spark, data_dir)
    history, batch = up.split_by_collection(run.raw("filing_records"), cutoff)
    table, inserted = run.path("filings_table"), run.path("filings_inserted")

    def land() -> bool:
        up.land_filings(spark, history, table)
        up.land_filings(spark, batch, table, inserted)
        return True

    run.memo(f"filings_landed_{cutoff:%Y%m%d%H%M}", land)
    return run.table(f"filings_upsert_{cutoff:%Y%m%d%H%M}", lambda: up.upsert_filings(history, batch).select(
        "ingest_seq", "document_url", "filed_at", "company", "issuer_code", "inserted"))


def median_seq_cut(records: DataFrame) -> DataFrame:
    """Rows whose ingest_seq is at most the median one (the lower middle for an even count)."""
    ranked = sorted_rank(records, [F.col("ingest_seq")], name="_pos")
    n = records.agg(F.count(F.lit(1)).alias("_n"))
    return attach_row(ranked, n).withColumn("_stored", F.col("_pos") <= F.ceil(F.col("_n") / 2)).drop("_pos", "_n")


def upsert_bars(spark: SparkSession, data_dir: str, cutoff_seq: int | None = None) -> DataFrame:
    """Bars that arrived up to ``cutoff_seq`` (the median, if None) are stored; the rest are new and merged per symbol.

    The bars table (partitioned by symbol) is loaded with the stored part and
    then upserted with the new part, rewriting only the touched symbols.
    """
    run = Run.of(spark, data_dir)

    def build() -> DataFrame:
        bars = run.raw("price_bars")
        marked = (median_seq_cut(bars) if cutoff_seq is None else
                  bars.withColumn("_stored", F.col("ingest_seq") <= cutoff_seq)).checkpoint(eager=True)
        stored = marked.filter("_stored").drop("_stored")
        new = marked.filter(~F.col("_stored")).drop("_stored")
        table = run.path(f"bars_table_{cutoff_seq}")
        up.land_bars(spark, stored, table, run.cfg, default_day=None)
        up.land_bars(spark, new, table, run.cfg)
        return up.upsert_bars(stored, new, run.cfg)

    return run.table(f"bars_upsert_{cutoff_seq}", build).select("symbol", "ts", "close", "volume", "ingest_seq")


AUDITED = {
    "bronze": {name: partial(Run.raw, name=name) for name in (
        "filing_records", "price_bars", "ratio_snapshots", "label_cache", "source_pages", "filing_files")},
    "silver": {"silver_filings": layers.silver_filings, "silver_bars": layers.silver_bars,
               "fundamentals": layers.fundamentals, "label_cache_merged": layers.merged_labels,
               "events": layers.events},
    "gold": {"price_impact": layers.price_impact, "abnormal_returns": layers.abnormal_returns},
}


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage layer and table: files, rows, last update and pass or fail.

    Raw inputs count as bronze; the run's silver and gold tables are built if
    needed. A table that is missing, or whose inputs are, has no files and fails.
    """
    run = Run.of(spark, data_dir)
    kinds = "layer string, table string, files long, rows long, last_update timestamp"
    out = []
    for layer, named in AUDITED.items():
        for name, build in named.items():
            try:
                df = build(run)
            except AnalysisException as error:
                if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
                out.append(spark.createDataFrame([(layer, name, 0, 0, None)], kinds))
                continue
            out.append(df.agg(F.count("*").alias("rows"), F.max("_metadata.file_modification_time").alias("last_update")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table"),
                F.lit(len(df.inputFiles())).cast("long").alias("files"), "rows", "last_update"))
    ok = (F.col("files") > 0) & (F.col("rows") > 0)
    return reduce(DataFrame.unionByName, out).withColumn("status", F.when(ok, "pass").otherwise("fail"))
