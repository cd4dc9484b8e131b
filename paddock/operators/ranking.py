"""Rank helpers: ``rank()`` semantics, ties share a rank and leave a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, name: str, order: Sequence[Column], partition: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1 plus the number of rows of the same partition ordered strictly before.

    Without a partition the rank runs in one task, so callers rank aggregated
    groups (a bounded number of rows), never raw facts.
    """
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(window).cast("int"))


def rank_by_counting(df: DataFrame, name: str, partition: Sequence[str], order_col: str,
                     descending: bool = True) -> DataFrame:
    """``rank()`` within a partition, computed without sorting whole partitions.

    Rows are first counted per (partition, value), so a partition holding a
    large share of the rows is reduced by partial aggregation before the
    shuffle; the running count then runs over distinct values only and is
    joined back. NULL values rank after every value and tie with each other.
    """
    counts = df.groupBy(*partition, order_col).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    running = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*partition, order_col]
    ranks = counts.select(*[F.col(c).alias(f"__r_{c}") for c in keys],
                          (F.coalesce(F.sum("__n").over(running), F.lit(0)) + 1).cast("int").alias(name))
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return df.join(ranks, cond, "left").select(*df.columns, name)


def top_k(df: DataFrame, k: int, order: Sequence[Column], tiebreak: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of an ordering, made deterministic by unique tie-break columns.

    Spark plans ``orderBy(...).limit(k)`` as a top-k (each task keeps k rows),
    never a full sort.
    """
    return df.orderBy(*order, *[F.col(c).asc_nulls_last() for c in tiebreak]).limit(k)


def global_rank(df: DataFrame, name: str, order_col: str, descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole DataFrame by one numeric column, without a single-task window.

    Range bounds of the ordering column come from ``approxQuantile`` (a few
    values at the driver); each row's bucket is a function of its value, so
    equal values share a bucket and the buckets are ordered like the values.
    Rows are counted per bucket (one small count per bucket), ranked within
    their bucket by a window partitioned by bucket, and offset by the rows of
    the buckets before. NULLs rank after every value and tie with each other.
    """
    # Read three times (bounds, counts, ranks); buckets depend only on values,
    # so a recomputed partition lands in the same buckets.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    value = F.col(order_col)
    above = sum((F.when(value > b, 1).otherwise(0) for b in bounds), F.lit(0))
    position = (F.lit(len(bounds)) - above) if descending else above
    bucket = F.when(value.isNull(), F.lit(len(bounds) + 1)).otherwise(position).cast("int")
    keyed = df.withColumn("__bucket", bucket)
    counts = dict(keyed.groupBy("__bucket").count().collect())
    offsets, running = [], 0
    for b in range(len(bounds) + 2):
        offsets += [F.lit(b), F.lit(running)]
        running += counts.get(b, 0)
    key = value.desc_nulls_last() if descending else value.asc_nulls_last()
    local = F.rank().over(Window.partitionBy("__bucket").orderBy(key))
    ranked = keyed.withColumn(name, (local + F.create_map(*offsets)[F.col("__bucket")]).cast("int"))
    return ranked.drop("__bucket")
