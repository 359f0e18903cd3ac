"""A filing feed without the copies that each collection brings again.

Every hourly collection returns the filings of the last days once more. Per
distinct filing the stream remembers when a copy last passed; copies collected
within ``bound`` of it are held back. What is remembered expires by event time once
the bound is over, so state holds only recent filings and no stored table is read.
Filings are dealt into ``GROUPS`` groups by a hash of their content, as a call of the
state function costs far more than a filing in it.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricewake.functions.shipping import ship_by_value
from pricewake.sources.sinks import read_if_there

BOUND = dt.timedelta(days=2)
GROUPS = 256
FILING = ("ingest_seq", "collected_at", "document_url", "filed_at", "company", "subject")


def collected_time() -> Column:
    """The time in ``collected_at``, null if it is none; read as UTC, which has no missing hours."""
    return F.try_to_timestamp(F.concat("collected_at", F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def held_back(bound: dt.timedelta, columns: Sequence[str]):
    """The state function for a group of filings.

    The state holds, for each filing, 32 bytes that tell its content and 8 with the microsecond at which a copy last passed.
    """
    width = bound // dt.timedelta(microseconds=1)
    entry = "<32sq"

    def passing(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).sort_values(["micros", "ingest_seq"])
        now = state.getCurrentWatermarkMs()
        seen = dict(struct.iter_unpack(entry, state.get[0])) if state.exists else {}
        kept = []
        for copy, at in zip(rows["copy"], rows["micros"]):
            last = seen.get(copy)
            kept.append(last is None or at - last > width)
            if kept[-1]:
                seen[copy] = at
        # No later row can be within the bound of what passed longer before the watermark.
        recent = {copy: last for copy, last in seen.items() if last + width >= now * 1000}
        state.update((b"".join(struct.pack(entry, *e) for e in recent.items()),))
        state.setTimeoutTimestamp(max((max(recent.values(), default=0) + width) // 1000, now) + 1)
        yield rows.loc[kept, list(columns)]

    return passing


def replay_free(stream: DataFrame, bound: dt.timedelta = BOUND, columns: Sequence[str] = FILING) -> DataFrame:
    """``columns`` of the rows of ``stream`` that are no copy of one that passed at most ``bound`` earlier.

    Rows are copies if all columns but ingest_seq and collected_at are equal. The stream comes in the order of
    collected_at; rows without a valid one are not for this function.
    """
    content = sorted(c for c in stream.columns if c not in ("ingest_seq", "collected_at"))
    rows = stream.select(*columns, collected_time().alias("at"), F.unhex(F.sha2(F.to_json(F.struct(*content)), 256)).alias("copy"))
    rows = rows.withColumn("micros", F.unix_micros("at")).filter("at is not null").withWatermark(
        "at", f"{int(bound.total_seconds())} seconds")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.select(*columns).schema)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("copy"), F.lit(GROUPS)))
    return rows.groupBy("_group").applyInPandasWithState(
        held_back(bound, columns), schema, "seen binary", "append", GroupStateTimeout.EventTimeTimeout)


def drain_replay_free(spark: SparkSession, landing: str, schema, folder: str, bound: dt.timedelta = BOUND,
                      files_per_batch: int = 1) -> DataFrame:
    """Pass all files that are new in ``landing`` and return everything that passed so far.

    Progress and state are checkpointed in ``folder``, so a later call, or one after a stop, goes on from there.
    """
    source = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    undated = source().filter(collected_time().isNull()).select(*FILING)
    for name, rows in (("dated", replay_free(source(), bound)), ("undated", undated)):
        (rows.writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress-{name}")
         .trigger(availableNow=True).start(f"{folder}/{name}").awaitTermination())
    parts = [read_if_there(spark, f"{folder}/{name}") for name in ("dated", "undated")]
    parts = [p.select(*FILING) for p in parts if p is not None]
    return parts[0].union(parts[1]) if len(parts) == 2 else parts[0] if parts else spark.createDataFrame([], schema).select(*FILING)


ship_by_value(__name__)
