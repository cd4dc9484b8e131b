"""Reporting tables: race results, season standings and era-neutral scores.

The row builders are pure DataFrame functions. ``by_delivery=True`` joins each
delivery's results to the dimensions as they stood when it was loaded, that is
to each dimension's latest delivery up to that date, which lets one plan cover
every delivery at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_by

RACE_RESULTS_COLUMNS = [
    "race_id", "driver_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date",
]
RACE_RESULTS_SCHEMA = (
    "race_id BIGINT, driver_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
    "grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, "
    "created_date TIMESTAMP"
)
CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, nationality STRING, driver_id BIGINT, driver_name STRING, "
    "race_id BIGINT, position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP"
)
CALCULATED_DESCRIPTIVE = ["race_year", "team_name", "nationality", "driver_name"]
CALCULATED_SCORES = ["position", "points", "calculated_points"]
DRIVER_STANDINGS_KEYS = ["race_year", "driver_name", "driver_nationality"]
CONSTRUCTOR_STANDINGS_KEYS = ["race_year", "team"]


def _join(rows: DataFrame, dimension: DataFrame, key: str, by_delivery: bool) -> DataFrame:
    """Add a dimension's columns; by delivery, from its latest delivery up to that of each row."""
    if not by_delivery:
        return rows.join(dimension, key)
    # One row: the dates on which the dimension was sent.
    dates = F.broadcast(dimension.agg(F.collect_set("file_date").alias("dates")))
    latest = F.array_max(F.filter("dates", lambda d: d <= F.col("file_date")))
    return rows.crossJoin(dates).withColumn("sent", latest).drop("dates").join(dimension.withColumnRenamed("file_date", "sent"), [key, "sent"]).drop("sent")


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, now: datetime, by_delivery: bool = False) -> DataFrame:
    """Results with race, circuit, driver and team; rows without a match drop.

    A fact joined to four dimensions; the planner broadcasts each dimension
    whose measured size is under the broadcast threshold and shuffles
    otherwise, so no hint is forced on a table that may grow.
    """
    d = ["file_date"] if by_delivery else []
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id", *d)
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *d)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), *d)
    co = constructors.select("constructor_id", F.col("name").alias("team"), *d)
    joined = r
    for dimension, key in ((ra, "race_id"), (ci, "circuit_id"), (dr, "driver_id"), (co, "constructor_id")):
        joined = _join(joined, dimension, key, by_delivery)
    return joined.select(
        *[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
        F.lit(now).cast("timestamp").alias("created_date"),
    )


def standings(race_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: ``total_points`` (DOUBLE sum), ``wins`` (rows at position 1) and ``rank``.

    The rank is taken within the season by points, then wins, highest first;
    ties share a rank and leave a gap; a NULL total ranks below every number.
    Groups are aggregated first (partial aggregation before the shuffle), so
    the ranking window only sees one row per group.
    """
    grouped = race_results.groupBy(*keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_by(grouped, "rank", [F.col("total_points").desc_nulls_last(), F.col("wins").desc()],
                   partition=["race_year"])


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per race year, driver name and nationality."""
    return standings(race_results, DRIVER_STANDINGS_KEYS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per race year and team name."""
    return standings(race_results, CONSTRUCTOR_STANDINGS_KEYS)


def calculated_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                    by_delivery: bool = False) -> DataFrame:
    """Top-ten finishes scored ``11 - position`` so that eras compare.

    ``points`` is stored as INT (the fraction is dropped), as the table declares.
    """
    d = ["file_date"] if by_delivery else []
    r = results.filter(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), "nationality", *d)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *d)
    ra = races.select("race_id", "race_year", *d)
    joined = r
    for dimension, key in ((dr, "driver_id"), (co, "constructor_id"), (ra, "race_id")):
        joined = _join(joined, dimension, key, by_delivery)
    return joined.select(
        "race_year", "team_name", "nationality", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"),
        "file_date",
    )
