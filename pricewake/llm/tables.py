"""Tables written between steps, so that a lost executor never restarts a job from its input."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a fresh scratch folder; on a
    cluster that would lose files, so it is an error there.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """64-bit hash of a text (null counts as empty), to tell rows with equal ids apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def broadcast_within(df: DataFrame, row_bytes: Column | int, limit_bytes: int = 32 << 20) -> DataFrame:
    """Broadcast ``df`` if summing its rows' bytes proves it small; else leave the join to a shuffle.

    ``df`` is read for the sum, so it should be a written table.
    """
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    return F.broadcast(df) if (df.agg(F.sum(width)).first()[0] or 0) <= limit_bytes else df


def columns_of(df: DataFrame, *more: str) -> str:
    """The schema of ``df`` with ``more`` columns, for functions that map batches."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def beside(*used: str) -> Callable:
    """Decorate a function that takes rows and returns them, perhaps fewer or with more columns.

    It sees the columns other than ``used`` under neutral names, so that no name of the
    caller's clashes with one of its own. A column that it adds replaces one of that name.
    """
    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(rows: DataFrame, *args, **options) -> DataFrame:
            names = [c if c in used else f"_beside_{i}" for i, c in enumerate(rows.columns)]
            done = work(rows.toDF(*names), *args, **options)
            added = [c for c in done.columns if c not in names]
            return done.select(*[F.col(n).alias(c) for n, c in zip(names, rows.columns) if c not in added], *added)

        return run

    return decorate


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of at most ``rows`` rows, fewer where these are large."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, rows)
            part = part.slice(0, max(1, int(part.num_rows * min(1, size / max(1, part.nbytes)))))
            yield part
            at += part.num_rows


def lookup(rows: DataFrame, table: DataFrame, key: str, heavy: int = 1000) -> DataFrame:
    """Left join ``rows`` with ``table``, which has at most one row per ``key``, however uneven the keys of ``rows``.

    At most ``heavy`` keys can each hold a ``heavy``-th of all rows. Their rows of ``table`` are
    broadcast, so that no task gets all rows of such a key; the others meet by a shuffle.
    Both should be written tables, as they are read more than once.
    """
    least = max(1, rows.count() // heavy)
    often = F.broadcast(rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > least).select(key))
    hot = F.broadcast(table.join(often, key, "left_semi"))
    return (rows.join(often, key, "left_semi").join(hot, key, "left")
            .unionByName(rows.join(often, key, "left_anti").join(table, key, "left")))
