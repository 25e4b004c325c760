"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A window function partitioned by device alone sends every row of a device to one task; a device
with a third of a log would sort in one task. Here each key's rows are cut into time buckets
(``bucket = floor(ts / width)``), and every ordered quantity is computed in two levels:

1. inside each ``(key, bucket)`` with an ordinary window function (many small tasks), and
2. across buckets from one summary row per ``(key, bucket)`` (a key has at most one summary
   per bucket of its time span), which is joined back on ``(key, bucket)``.

Buckets are wide enough that most hold many rows, so there are few summary rows. Each scan reads its
rows twice: several values are carried in one scan, not in scans of scans. Where reading is costly and the
summaries need all columns, rows repartitioned by ``(key, bucket)`` beforehand are read and shuffled once.

The join reuses the ``(key, bucket)`` hash partitioning of the rows, so the large side is
shuffled once, as with a plain window. Ordering columns must begin with the bucketed time, so
bucket order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.timebins import SECOND_US, bin_index, micros

# Default bucket width of ordered per-key scans.
BUCKET_US = 3600 * SECOND_US
BUCKET = "_bucket"


def with_bucket(df: DataFrame, time_col: str, width_us: int = BUCKET_US) -> DataFrame:
    return df.withColumn(BUCKET, bin_index(micros(time_col), width_us))


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], **carried: tuple[str, Column]) -> DataFrame:
    """Add a column for each of ``carried``, a kind and a value, in per-key order ``order``.

    ``last`` is the last non-null value before each row, ``latest`` the last one before or at it, ``next``
    the first one after it, and ``sum`` the sum up to and including the row. ``df`` must carry the bucket
    column. Ties in ``order`` are numbered by row, so the order must be total where it matters.
    """
    df = df.withColumns({f"_v_{out}": value for out, (_, value) in carried.items()})
    inside, summaries, across = {}, [], []
    for out, (kind, _) in carried.items():
        value, ahead = F.col(f"_v_{out}"), kind == "next"
        # Looking ahead is looking back in falling order, which Spark does in one pass over a bucket.
        turned = [F.desc(c) if ahead else F.asc(c) for c in (*order, BUCKET)]
        rows = Window.partitionBy(*keys, BUCKET).orderBy(*turned[:-1]).rowsBetween(
            Window.unboundedPreceding, 0 if kind in ("latest", "sum") else -1)
        buckets = Window.partitionBy(*keys).orderBy(turned[-1]).rowsBetween(Window.unboundedPreceding, -1)
        if kind == "sum":
            inside[f"_in_{out}"] = F.sum(value).over(rows)
            summaries.append(F.sum(value).alias(f"_s_{out}"))
            across.append(F.coalesce(F.sum(f"_s_{out}").over(buckets), F.lit(0)).alias(f"_c_{out}"))
        else:
            inside[f"_in_{out}"] = F.last(value, ignorenulls=True).over(rows)
            outermost = F.when(value.isNotNull(), F.struct(*order, value.alias("v")))
            summaries.append((F.min if ahead else F.max)(outermost).getField("v").alias(f"_s_{out}"))
            across.append(F.last(f"_s_{out}", ignorenulls=True).over(buckets).alias(f"_c_{out}"))
    places = [*keys, BUCKET]
    carry = df.groupBy(*places).agg(*summaries).select(*[F.col(k).alias(f"_k_{k}") for k in places], *across)
    # A plain equality would filter nulls on the summaries' side only, and both sides could not share one shuffle.
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in places])
    known = reduce(and_, [F.col(k).isNotNull() for k in places])
    before = {out: F.when(known, F.col(f"_c_{out}")) for out in carried}
    both = {out: F.col(f"_in_{out}") + before[out] if kind == "sum" else F.coalesce(F.col(f"_in_{out}"), before[out])
            for out, (kind, _) in carried.items()}
    return (df.withColumns(inside).join(carry, same, "left").withColumns(both)
            .drop(*[f"_k_{k}" for k in places], *[f"_{part}_{out}" for out in carried for part in ("v", "in", "c")]))


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               out: str, include_current: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` before each row (or at it, with
    ``include_current``) in per-key order ``order``. ``df`` must carry the bucket column."""
    return scan(df, keys, order, **{out: ("latest" if include_current else "last", value)})


def carry_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` strictly after each row in per-key order."""
    return scan(df, keys, order, **{out: ("next", value)})


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including each row in per-key
    order (ties in ``order`` are numbered by row, so the order must be total where it matters)."""
    return scan(df, keys, order, **{out: ("sum", value)})


def next_within(df: DataFrame, keys: Sequence[str], time_col: str, horizon_us: int, out: str) -> DataFrame:
    """Add ``out``: the time of the next row of the same keys, null if it is more than ``horizon_us`` later or there is none.

    Rows near the start of a bucket are also shown to the bucket before it, so no summaries are needed. Of
    rows at the same time, all but one have that time as their next.
    """
    at, bucket = micros(time_col), lambda us: bin_index(us, BUCKET_US)
    shown = df.withColumn(BUCKET, F.explode(F.sequence(bucket(at - horizon_us), bucket(at))))
    following = F.lead(time_col).over(Window.partitionBy(*keys, BUCKET).orderBy(time_col))
    return (shown.withColumn(out, following).where(F.col(BUCKET) == bucket(at)).drop(BUCKET)
            .withColumn(out, F.when(micros(out) - at <= horizon_us, F.col(out))))
