"""Data-quality checks and audits, as aggregations that report and never drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import PLAIN_DECIMAL


def _unpivot(df: DataFrame, ids: Sequence[str], names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One output row per name: ``column_name`` plus one column per field (``<field>__<name>`` in the input)."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names
    ])
    return df.select(*ids, F.inline(entries))


def validation_counts(feed: DataFrame, feed_name: str, required: Sequence[str],
                      numeric_text: Sequence[str] = ()) -> DataFrame:
    """Per delivery and checked column: rows breaking the rule and all rows.

    A value breaks the rule if it is NULL or, for a numeric text field, not a
    plain decimal. One aggregation per feed covers every column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in required:
        bad: Column = F.col(c).isNull()
        if c in numeric_text:
            bad = bad | ~F.col(c).rlike(PLAIN_DECIMAL)
        aggs.append(F.count_if(bad).alias(f"bad_rows__{c}"))
    grouped = feed.groupBy("file_date").agg(*aggs)
    for c in required:
        grouped = grouped.withColumn(f"total_rows__{c}", F.col("total_rows"))
    out = _unpivot(grouped, ["file_date"], required, ["bad_rows", "total_rows"])
    return out.select(F.lit(feed_name).alias("feed"), "file_date", "column_name", "bad_rows", "total_rows")


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, as DOUBLE, one row per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"count__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"stddev__{c}"), F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}")]
    return _unpivot(df.agg(*aggs), [], columns, ["count", "mean", "stddev", "min", "max"])


def rows_per_key(df: DataFrame, key: str, distinct_of: str | None = None, name: str = "rows") -> DataFrame:
    """Row count per key value, highest first; optionally distinct non-NULL values of another column."""
    aggs = [F.count(F.lit(1)).alias(name)]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias(f"{distinct_of}s"))
    return df.groupBy(key).agg(*aggs).orderBy(F.col(name).desc())


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Rows whose key occurs more than once, with the number of rows sharing it.

    Counted by aggregation and joined back (a broadcast when few keys repeat).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
    return df.join(counts, list(keys))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts side by side (two one-row aggregates)."""
    return source.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
        target.agg(F.count(F.lit(1)).alias("target_rows")))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each row beside the same key's row just before it in ``order`` (``old_<col>``)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select("*", *[F.lag(c).over(w).alias(f"old_{c}") for c in cols],
                     F.lag(order).over(w).alias(f"previous_{order}"))
