"""Row history with validity intervals, from a keyed change feed applied in versions.

A change feed holds, per key and version, at most one winning change: an
upsert carrying the new values, or a delete. The state after version ``v`` is
each key's last winning change at or before ``v``, absent if that was a delete.

The history has one row per state a key went through: ``valid_from`` is the
version that started it (an insert, or an upsert changing any value, compared
NULL-safe) and ``valid_to`` the version that changed or deleted it, NULL while
current. All windows run per key over at most one row per version, so their
size is bounded by the number of versions, not by the number of raw changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRESENT = "__present"


def _same_values(values: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in values:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def change_events(winners: DataFrame, key: str, values: Sequence[str], version: str = "version") -> DataFrame:
    """The winning changes that alter a key's state, with the state before them.

    ``winners`` holds ``key``, ``version``, the ``values`` and a boolean
    ``__present`` (upsert = True, delete = False). Output adds
    ``__was_present`` and ``__kind`` ('insert', 'update' or 'delete').
    """
    w = Window.partitionBy(key).orderBy(version)
    prev = winners.select(
        "*",
        F.coalesce(F.lag(PRESENT).over(w), F.lit(False)).alias("__was_present"),
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in values],
    )
    # The previous winner's values are the key's state only if it was present;
    # consecutive upserts compare with the previous upsert's values.
    kind = (F.when(F.col(PRESENT) & ~F.col("__was_present"), F.lit("insert"))
            .when(F.col(PRESENT) & F.col("__was_present") & ~_same_values(values, "__prev_"), F.lit("update"))
            .when(~F.col(PRESENT) & F.col("__was_present"), F.lit("delete")))
    events = prev.withColumn("__kind", kind).filter(F.col("__kind").isNotNull())
    return events.drop(*[f"__prev_{c}" for c in values])


def history(winners: DataFrame, key: str, values: Sequence[str], version: str = "version") -> DataFrame:
    """Type-2 history: one row per state with ``valid_from`` and ``valid_to``."""
    return spans(change_events(winners, key, values, version), key, values, version)


def spans(events: DataFrame, key: str, values: Sequence[str], version: str = "version") -> DataFrame:
    """Validity intervals from an append-only log of state changes (inserts, updates, deletes)."""
    w = Window.partitionBy(key).orderBy(version)
    spans = events.select(key, *values, PRESENT, F.col(version).alias("valid_from"),
                          F.lead(version).over(w).alias("valid_to"))
    return spans.filter(F.col(PRESENT)).select(
        key, *values, F.col("valid_from").cast("int"), F.col("valid_to").cast("int"))


def as_of_version(hist: DataFrame, v: int) -> DataFrame:
    """The state right after version ``v``."""
    return hist.filter((F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (F.col("valid_to") > v)))


def current(hist: DataFrame) -> DataFrame:
    return hist.filter(F.col("valid_to").isNull())


def describe_versions(events: DataFrame, versions: DataFrame, version: str = "version") -> DataFrame:
    """Per version: inserted, updated and deleted keys (versions without changes count zero)."""
    counts = events.groupBy(version).agg(
        F.count_if(F.col("__kind") == "insert").alias("inserted"),
        F.count_if(F.col("__kind") == "update").alias("updated"),
        F.count_if(F.col("__kind") == "delete").alias("deleted"),
    )
    out = versions.join(counts, [version], "left")
    return out.select(*versions.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("inserted", "updated", "deleted")])


def expire(hist: DataFrame, commits: DataFrame, cutoff: Column, version: str = "version",
           committed: str = "committed_at") -> DataFrame:
    """Drop closed rows whose closing version was committed before ``cutoff``."""
    closing = commits.select(F.col(version).alias("valid_to"), F.col(committed).alias("__closed_at"))
    joined = hist.join(closing, ["valid_to"], "left")
    keep = F.col("valid_to").isNull() | (F.col("__closed_at") >= cutoff)
    return joined.filter(keep).select(*hist.columns)


def record_version(history: DataFrame, new_state: DataFrame, version: int) -> DataFrame:
    """Record a table's new full state as ``version`` in a type-2 history of whole rows.

    ``history`` holds the table's columns plus ``valid_from``/``valid_to``
    (NULL while current). Open rows and new rows are matched NULL-safe on all
    columns and on their occurrence number among equal rows, so a row appended
    twice is two rows: unmatched open rows close at ``version``, unmatched new
    rows open at it, matched rows stay as they are. Equal rows form one window
    group, whose size is the number of copies of one row.
    """
    cols = list(new_state.columns)
    closed = history.filter(F.col("valid_to").isNotNull()).select(*cols, "valid_from", "valid_to")
    old = history.filter(F.col("valid_to").isNull()).select(
        *cols, "valid_from", F.row_number().over(Window.partitionBy(*cols).orderBy("valid_from")).alias("__occ"))
    new = new_state.select(*cols, F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1))).alias("__occ"))
    on = None
    for c in cols + ["__occ"]:
        term = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        on = term if on is None else on & term
    joined = old.alias("o").join(new.alias("n"), on, "full_outer")
    in_old = F.col("o.__occ").isNotNull()
    in_new = F.col("n.__occ").isNotNull()
    values = [F.when(in_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in cols]
    step = joined.select(
        *values,
        F.when(in_old, F.col("o.valid_from")).otherwise(F.lit(version)).cast("int").alias("valid_from"),
        F.when(in_old & ~in_new, F.lit(version)).cast("int").alias("valid_to"),
    )
    return closed.unionByName(step)


def empty_history(state_schema, spark) -> DataFrame:
    """A history with no rows for a table of the given schema."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    fields = list(state_schema.fields) + [StructField("valid_from", IntegerType()),
                                          StructField("valid_to", IntegerType())]
    return spark.createDataFrame([], StructType(fields))
