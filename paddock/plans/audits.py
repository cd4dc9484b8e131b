"""Audits of the feeds and of the processed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.quality import duplicate_keys, previous_in_order, profile, rows_per_key, validation_counts
from paddock.sources.feeds import FeedSpec

RESULT_NUMERIC = ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionOrder",
                  "points", "laps", "milliseconds", "fastestLap", "rank", "statusId"]


def feed_validation(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per feed, delivery and declared non-null field: breaking rows and all rows."""
    parts = [validation_counts(df, spec.name, spec.required, spec.numeric_text) for spec, df in feeds
             if spec.required]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_profile(results_feed: DataFrame, file_date: str | Column) -> DataFrame:
    """Summary statistics of the numeric columns of one results delivery (repeats included)."""
    day = file_date if isinstance(file_date, Column) else F.lit(file_date)
    return profile(results_feed.filter(F.col("file_date") == day), RESULT_NUMERIC)


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    """Result rows whose (race, driver) pair appears more than once."""
    rows = results.filter(F.col("driver_id").isNotNull()).select("result_id", "race_id", "driver_id", "file_date")
    return duplicate_keys(rows, ["race_id", "driver_id"]).select(
        "result_id", "race_id", "driver_id", "copies", "file_date")


def rows_per_race(results: DataFrame) -> DataFrame:
    """Rows and distinct drivers per race, highest first."""
    out = rows_per_key(results, "race_id", "driver_id", name="result_rows")
    return out.withColumnRenamed("driver_ids", "drivers")


def _present(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key).alias(f"__{key}")).distinct().withColumn(flag, F.lit(True))


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results lacking a race, a driver or a team; NULL ids never match."""
    r = results.select("result_id", "race_id", "driver_id", "constructor_id")
    r = r.join(_present(races, "race_id", "has_race"), r["race_id"] == F.col("__race_id"), "left")
    r = r.join(_present(drivers, "driver_id", "has_driver"), r["driver_id"] == F.col("__driver_id"), "left")
    r = r.join(_present(constructors, "constructor_id", "has_team"),
               r["constructor_id"] == F.col("__constructor_id"), "left")
    flagged = r.select(
        "result_id", "race_id",
        F.col("has_race").isNull().alias("missing_race"),
        F.col("has_driver").isNull().alias("missing_driver"),
        F.col("has_team").isNull().alias("missing_constructor"),
    )
    return flagged.filter(F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor"))


def result_corrections(results_feed: DataFrame) -> DataFrame:
    """Results re-sent in a later delivery with a changed position or points.

    Repeats of a delivery collapse first; each delivery's row is then compared
    with the same key's row of the closest earlier delivery (NULL equals NULL).
    A key's rows span at most one row per delivery, so the window is small.
    """
    rows = results_feed.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                               "file_date", "position", "points").dropDuplicates(["result_id", "race_id", "file_date"])
    compared = previous_in_order(rows, ["result_id", "race_id"], "file_date", ["position", "points"])
    changed = F.col("previous_file_date").isNotNull() & (
        ~F.col("position").eqNullSafe(F.col("old_position")) | ~F.col("points").eqNullSafe(F.col("old_points")))
    return compared.filter(changed).select(
        "result_id", "race_id", "file_date", "old_position", F.col("position").alias("new_position"),
        "old_points", F.col("points").alias("new_points"))


def late_results(results_feed: DataFrame, races: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """Result rows that arrived after the delivery due to carry their race.

    A race is due in the earliest delivery dated on or after its start date (UTC).
    The delivery dates are a handful of values, inlined as an array literal.
    """
    dates = F.array(*[F.lit(d) for d in sorted(deliveries)])
    start = F.date_format(F.to_utc_timestamp("race_timestamp", F.current_timezone()), "yyyy-MM-dd")
    due = F.when(start.isNotNull(), F.array_min(F.filter(dates, lambda d: d >= start)))
    race_due = races.select("race_id", "race_year", due.alias("due_date")).filter(F.col("due_date").isNotNull())
    counts = results_feed.groupBy("file_date", F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("rows"))
    late = counts.join(race_due, ["race_id"]).filter(F.col("file_date") > F.col("due_date"))
    return late.select("file_date", "race_id", "race_year", "due_date", "rows")
