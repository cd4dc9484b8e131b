"""Row-level changes as functions from DataFrames to the new table state.

Keys compare with ``=``: a NULL key never matches and is inserted. Unmatched
target rows stay. A source NULL overwrites a target value, so matches are
detected with presence flags, never with ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = target[k] == source[k]
        cond = term if cond is None else cond & term
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job if two source rows share a non-NULL key.

    The check runs inside the plan (no extra action): a window counts rows per
    key and ``raise_error`` fires on the first duplicate.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    all_set = F.lit(True)
    for k in keys:
        all_set = all_set & F.col(k).isNotNull()
    counted = source.withColumn("__n", n)
    # A filter predicate is always evaluated, so the check cannot be pruned away.
    ok = F.when(all_set & (F.col("__n") > 1), F.raise_error(F.lit("several source rows match one target row")))
    return counted.filter(ok.otherwise(F.lit(True))).drop("__n")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows take every source column; new rows are inserted.

    Source keys must be unique. The plan is an anti join of the target against
    the source keys plus a union, so only the keys cross the shuffle (or a
    broadcast when the batch is small).
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is absent from the target; change nothing else."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_partial(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str],
                  now: Column, created: str = "created_date", updated: str = "updated_date") -> DataFrame:
    """Merge that updates only the listed columns and stamps audit columns.

    A match takes the source's ``update`` columns and ``updated = now``; its
    other columns keep the target's values. A new key is inserted with
    ``created = now`` and ``updated`` NULL; source columns missing from the
    source are NULL. Target rows without a match are unchanged.
    """
    t = target.withColumn(_IN_TARGET, F.lit(True))
    s = source.withColumn(_IN_SOURCE, F.lit(True))
    joined = t.alias("t").join(s.alias("s"), _key_match(t.alias("t"), s.alias("s"), keys), "full_outer")
    in_t = F.col(f"t.{_IN_TARGET}").isNotNull()
    in_s = F.col(f"s.{_IN_SOURCE}").isNotNull()
    source_cols = set(source.columns)
    out = []
    for c in target.columns:
        src = F.col(f"s.{c}") if c in source_cols else F.lit(None)
        if c == created:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(now)
        elif c == updated:
            value = F.when(in_t & in_s, now).when(in_t, F.col(f"t.{c}"))
        elif c in update:
            value = F.when(in_s, src).otherwise(F.col(f"t.{c}"))
        else:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(src)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns from the old row where the condition is TRUE (NULL leaves the row)."""
    hit = F.coalesce(condition, F.lit(False))
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is TRUE; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast to a target schema the way a table write would, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
