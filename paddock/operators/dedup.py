"""One row per key, chosen by an ordering, as aggregations.

``min_by``/``max_by`` aggregates are partially evaluated before the shuffle,
so a key holding a large share of the rows is first reduced on every map task
instead of being sorted in one reducer, as a ``row_number`` window would do.
Rows that tie on the ordering must be copies (the feeds promise that), so any
of them may be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PICK = "__pick"
_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
          T.DateType, T.TimestampType, T.TimestampNTZType)


def _order(order_by: str | Column | Sequence[str | Column]) -> Column:
    if isinstance(order_by, (str, Column)):
        return F.col(order_by) if isinstance(order_by, str) else order_by
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def _fixed_width(dtype) -> bool:
    return isinstance(dtype, _FIXED)


def _pick(df: DataFrame, keys: Sequence[str], order_by, fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order = _order(order_by)
    order_type = df.select(order.alias("__o")).schema["__o"].dataType
    if _fixed_width(order_type) and all(_fixed_width(df.schema[c].dataType) for c in rest):
        # Fixed-width values and ordering fit Spark's hash aggregation buffers, so
        # each column is picked on its own; rows tying on the ordering are copies.
        picked = df.groupBy(*keys).agg(*[fn(F.col(c), order).alias(c) for c in rest])
        return picked.select(*df.columns)
    picked = df.groupBy(*keys).agg(fn(F.struct(*rest), order).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by) -> DataFrame:
    """The row with the lowest ordering value per key; NULL keys group together."""
    return _pick(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by) -> DataFrame:
    """The row with the highest ordering value per key; NULL keys group together."""
    return _pick(df, keys, order_by, F.max_by)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()
