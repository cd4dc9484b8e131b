"""The driver master kept from its daily change files.

Version 0 is empty; version ``k`` applies the ``k``-th change file (distinct
``change_date``) in date order. Within a file exact repeats count once and
each driver's change with the latest ``updated_at`` wins; a later file wins
even over a newer ``updated_at``. A winning delete removes the driver, a
winning upsert inserts it or replaces forename, surname and dob (a NULL
overwrites).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import history as hist
from paddock.operators.dedup import first_per_key, last_per_key
from paddock.sinks.buckets import BucketedTable

VALUES = ["forename", "surname", "dob"]
MASTER_SCHEMA = "driver_id BIGINT, forename STRING, surname STRING, dob DATE, updated_at TIMESTAMP"
RETENTION_HOURS = 168


def versions(updates: DataFrame) -> DataFrame:
    """One row per change file: ``version`` (1 = earliest), ``change_date`` and its commit instant.

    A version counts as committed at the last microsecond of its change date,
    UTC. The window ranks distinct file dates only, one row per day.
    """
    dates = updates.select("change_date").distinct()
    numbered = dates.select("change_date", F.row_number().over(Window.orderBy("change_date")).cast("int").alias(
        "version"))
    text = F.concat(F.date_format("change_date", "yyyy-MM-dd"), F.lit(" 23:59:59.999999 +00:00"))
    committed = F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSS XXX")
    return numbered.select("version", "change_date", committed.alias("committed_at"))


def winners(updates: DataFrame) -> DataFrame:
    """Per driver and file, the winning change (latest ``updated_at``)."""
    rows = updates.select(F.col("driverId").alias("driver_id"), *VALUES, "change_type", "change_date", "updated_at")
    per_file = last_per_key(rows, ["driver_id", "change_date"], "updated_at")
    numbered = per_file.join(versions(updates).select("change_date", "version"), ["change_date"])
    return numbered.withColumn(hist.PRESENT, F.col("change_type") == F.lit("upsert"))


def master_history(updates: DataFrame) -> DataFrame:
    """Every state of every driver with ``valid_from``/``valid_to`` versions."""
    return hist.history(winners(updates), "driver_id", VALUES)


def current_master(updates: DataFrame) -> DataFrame:
    """The driver master after the last file, with the ``updated_at`` of the change that last wrote it."""
    last = last_per_key(winners(updates), ["driver_id"], "version")
    return last.filter(F.col(hist.PRESENT)).select("driver_id", *VALUES, "updated_at")


def store_file(master: BucketedTable, file_winners: DataFrame, version: int) -> list[int]:
    """Write one version of the stored master: the file's winning upserts go in, its winning deletes go out."""
    return master.merge(file_winners, version, deleted=~F.col(hist.PRESENT))


def partial_merge_state(updates: DataFrame) -> DataFrame:
    """The master with ``created_date``/``updated_date`` stamped by the file dates.

    An insert sets ``created_date`` to its file's date; an upsert of a present
    driver keeps it and sets ``updated_date`` (even when no value changed); a
    driver deleted and upserted again starts over.
    """
    w = winners(updates)
    order = Window.partitionBy("driver_id").orderBy("version")
    prev_present = F.coalesce(F.lag(hist.PRESENT).over(order), F.lit(False))
    stepped = w.select("*", prev_present.alias("__was_present"))
    # A presence run starts at an upsert following an absence; number the runs per driver.
    starts = (F.col(hist.PRESENT) & ~F.col("__was_present")).cast("int")
    runs = stepped.withColumn("__run", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = last_per_key(runs, ["driver_id"], "version").filter(F.col(hist.PRESENT))
    run_rows = runs.join(last.select("driver_id", F.col("__run").alias("__last_run")), ["driver_id"]).filter(
        (F.col("__run") == F.col("__last_run")) & F.col(hist.PRESENT))
    span = run_rows.groupBy("driver_id").agg(
        F.min("change_date").alias("created_date"), F.max("change_date").alias("last_date"))
    out = last.join(span, ["driver_id"])
    return out.select("driver_id", *VALUES, "created_date",
                      F.when(F.col("last_date") > F.col("created_date"), F.col("last_date")).alias("updated_date"))


def insert_missing_state(updates: DataFrame) -> DataFrame:
    """Drivers as first inserted: the first winning upsert per driver, never changed later."""
    ups = winners(updates).filter(F.col(hist.PRESENT))
    first = first_per_key(ups.select("driver_id", *VALUES, "change_date", "version"), ["driver_id"], "version")
    return first.select("driver_id", *VALUES, F.col("change_date").alias("created_date"))


def history_versions(updates: DataFrame) -> DataFrame:
    """Per version: its date and how many drivers it inserted, updated and deleted."""
    events = hist.change_events(winners(updates), "driver_id", VALUES)
    return hist.describe_versions(events, versions(updates).select("version", "change_date")).orderBy("version")


def last_version(spark: SparkSession, updates: DataFrame) -> int:
    """Number of change files (a single scalar)."""
    return updates.select("change_date").distinct().count()


def as_of_version(spark: SparkSession, updates: DataFrame, v: int) -> DataFrame:
    """The master right after version ``v``; a version beyond the last is an error."""
    if v < 0 or v > last_version(spark, updates):
        raise ValueError(f"version {v} does not exist")
    return hist.as_of_version(master_history(updates), v).select("driver_id", *VALUES)


def as_of_time(updates: DataFrame, instant: datetime | Column) -> DataFrame:
    """The master after the last version committed at or before an instant (empty if none)."""
    t = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    chosen = versions(updates).filter(F.col("committed_at") <= t).agg(F.max("version").alias("__v"))
    h = master_history(updates).crossJoin(F.broadcast(chosen))
    live = (F.col("valid_from") <= F.col("__v")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("__v")))
    return h.filter(live).select("driver_id", *VALUES)


def restore_missing(updates: DataFrame, v: int) -> DataFrame:
    """Current rows unchanged plus drivers present at version ``v`` but missing now (``restored``)."""
    h = master_history(updates)
    now_rows = hist.current(h).select("driver_id", *VALUES)
    then = hist.as_of_version(h, v).select("driver_id", *VALUES)
    back = then.join(now_rows.select("driver_id"), ["driver_id"], "left_anti")
    return now_rows.withColumn("restored", F.lit(False)).unionByName(back.withColumn("restored", F.lit(True)))


def expire_history(updates: DataFrame, hours: int = RETENTION_HOURS) -> DataFrame:
    """History rows still current or closed by a version committed within the retention."""
    vs = versions(updates)
    now = vs.agg(F.max("committed_at").alias("__now"))
    cutoff_commits = vs.crossJoin(F.broadcast(now)).select(
        "version", "committed_at", (F.col("__now") - F.expr(f"INTERVAL {hours} HOURS")).alias("__cutoff"))
    h = master_history(updates)
    closing = cutoff_commits.select(F.col("version").alias("valid_to"), "committed_at", "__cutoff")
    joined = h.join(closing, ["valid_to"], "left")
    keep = F.col("valid_to").isNull() | (F.col("committed_at") >= F.col("__cutoff"))
    return joined.filter(keep).select(*h.columns)


def stamp(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def oldest_readable_version(updates: DataFrame, hours: int = RETENTION_HOURS) -> int:
    """The first version committed within the retention window; earlier ones are purged by ``expire_history``."""
    vs = versions(updates)
    now = vs.agg(F.max("committed_at")).first()[0]
    cutoff = now - timedelta(hours=hours)
    first = vs.filter(F.col("committed_at") >= F.lit(cutoff)).agg(F.min("version")).first()[0]
    return int(first) if first is not None else int(vs.agg(F.max("version")).first()[0])


def as_of_version_retained(updates: DataFrame, v: int, hours: int = RETENTION_HOURS) -> DataFrame:
    """``as_of_version`` on the purged history: versions committed before the cutoff can no longer be read."""
    oldest = oldest_readable_version(updates, hours)
    if v < oldest:
        raise ValueError(f"version {v} was committed before the retention cutoff (oldest readable: {oldest})")
    return hist.as_of_version(expire_history(updates, hours), v).select("driver_id", *VALUES)
