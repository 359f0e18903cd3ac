"""Two-level running aggregates.

A window partitioned by a business key sends all rows of that key to one task,
and one busy symbol or issuer may hold a third of a table. These helpers
instead partition by (key, bucket), where a bucket is a slice of the ordering
column, run the window inside each bucket, total each bucket into a small
table, take an exclusive prefix over those totals per key, and join the
offsets back. The result equals the plain running window for any skew, while
no task holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Sequence[str],
    bucket_width: int,
    frames: Sequence[str] = ("le",),
) -> DataFrame:
    """Add ``{value}_{frame}`` = sum of ``value`` over rows with the same keys.

    ``frame`` 'lt' sums rows whose ``order_col`` (a long) is strictly smaller,
    'le' rows with a smaller or equal one; ties are all in or all out. Keys
    must not be null. Missing sums are 0.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long")
    d = df.withColumn("_bkt", b)
    part = [*keys, "_bkt"]
    for fr in frames:
        hi = -1 if fr == "lt" else 0
        w = Window.partitionBy(*part).orderBy(order_col).rangeBetween(Window.unboundedPreceding, hi)
        for v in values:
            d = d.withColumn(f"_in_{v}_{fr}", F.sum(v).over(w))
    totals = d.groupBy(*part).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    wb = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bkt").rowsBetween(
        Window.unboundedPreceding, -1)
    offs = totals.select(*part, *[F.sum(f"_t_{v}").over(wb).alias(f"_o_{v}") for v in values])
    out = d.join(offs, part, "left")
    for fr in frames:
        for v in values:
            out = out.withColumn(
                f"{v}_{fr}",
                F.coalesce(F.col(f"_o_{v}"), F.lit(0)) + F.coalesce(F.col(f"_in_{v}_{fr}"), F.lit(0)),
            )
    drop = [c for c in out.columns if c.startswith("_in_") or c.startswith("_o_")] + ["_bkt"]
    return out.drop(*drop)


def shared_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Sequence[str],
    bucket_width: int,
    frames: Sequence[str] = ("le",),
) -> DataFrame:
    """:func:`running_totals` for keys that very many rows share, such as none at all.

    Rows are first summed per key and ``order_col``, with partial sums before
    the shuffle, so a window task holds the distinct times of a bucket rather
    than its rows. Rows with a null time or key get null totals.
    """
    at = [*keys, order_col]
    sums = df.groupBy(*at).agg(*[F.sum(v).alias(v) for v in values])
    totals = running_totals(sums, keys, order_col, values, bucket_width, frames).drop(*values)
    return df.join(totals, at, "left")


def along(df: DataFrame, keys: Sequence[str], ordinal: str, taken: dict[str, tuple[str, int]],
          slice_rows: int = 4096) -> DataFrame:
    """Add columns ``{name: (column, offset)}`` from the row ``offset`` ordinals later (earlier if negative).

    ``ordinal`` counts the rows of each key without gaps. Windows run over slices of
    ``slice_rows`` ordinals, each with copies of the neighbouring rows that it looks at.
    """
    offsets = [0, *(offset for _, offset in taken.values())]
    of = lambda o: F.floor(o / slice_rows)
    o = F.col(ordinal)
    d = df.withColumn("_slice", F.explode(F.sequence(
        F.greatest(of(o - max(offsets)), F.lit(0)), of(o - min(offsets)))))
    w = Window.partitionBy(*keys, "_slice").orderBy(ordinal)
    d = d.select("*", *[F.lead(c, offset).over(w).alias(name) for name, (c, offset) in taken.items()])
    return d.filter(F.col("_slice") == of(o)).drop("_slice")


def time_rank(df: DataFrame, ts_us_col: str, tiebreak: Sequence[str], bucket_width: int,
              keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (0-based) by (ts, tiebreak...) within ``keys`` (global if empty).

    A row's rank is the number of rows at earlier times plus its place among
    the rows of its own time, so a task sorts the rows of single times only.
    """
    w = Window.partitionBy(*keys, ts_us_col).orderBy(*(tiebreak or [ts_us_col]))
    d = df.withColumns({"_one": F.lit(1).cast("long"), "_rn": F.row_number().over(w) - 1})
    d = shared_totals(d, keys, ts_us_col, ["_one"], bucket_width, frames=("lt",))
    return d.withColumn("rank", (F.col("_one_lt") + F.col("_rn")).cast("long")).drop("_one", "_one_lt", "_rn")
