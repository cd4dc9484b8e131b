"""Specifications of the eight results feeds.

A feed arrives as dated deliveries. Each spec says how a delivery is laid out
as raw files, which schema it is declared with, how it is conformed into its
processed table, and how the processed table is keyed and partitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.expressions import full_name, plain_decimal, race_start

# Width of the race-id ranges that partition the fact tables. Races are numbered
# in calendar order, so a delivery of new races touches only the newest ranges.
RACE_RANGE_WIDTH = 100
PARTITION_COLUMN = "race_range"


def _keep(df: DataFrame) -> list[str]:
    """Columns passed through conform unchanged (the delivery date, when present)."""
    return ["file_date"] if "file_date" in df.columns else []


def race_range(race_id: str | Column = "race_id", width: int = RACE_RANGE_WIDTH) -> Column:
    """Partition value of a race: its id divided by the range width."""
    rid = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.coalesce(F.floor(rid / width), F.lit(-1)).cast("bigint")


def suggest_range_width(rows_per_race: float, target_rows: int = 2_000_000) -> int:
    """A range width giving partitions of about ``target_rows`` rows.

    Rows per race stay flat as the data grows (the number of races grows), so
    the width, not the number of partitions, is what scales: at cluster size
    it should hold partitions of a few hundred MB.
    """
    return max(1, int(target_rows // max(rows_per_race, 1.0)))


@dataclass(frozen=True)
class FeedSpec:
    name: str
    kind: str  # "dimension": replaced whole; "fact": upserted by key
    raw_format: str  # "csv" or "json"
    raw_path: str  # path of a delivery's files, relative to <raw root>/<file_date>/
    raw_options: dict
    raw_schema: str  # declared schema of the raw files (no file_date)
    conform: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()
    dedup: str = "none"  # "none", "exact" or "race_driver"
    required: tuple[str, ...] = ()  # fields the feed declares non-null
    numeric_text: tuple[str, ...] = ()  # text fields that must hold plain decimals
    partition_by: tuple[str, ...] = field(default=())

    @property
    def landing_schema(self) -> str:
        return f"{self.raw_schema}, file_date STRING"


def _circuits(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        *_keep(df),
    )


def _races(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        race_start("date", "time").alias("race_timestamp"),
        *_keep(df),
    )


def _constructors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
        *_keep(df),
    )


def _drivers(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name("name.forename", "name.surname").alias("name"),
        F.col("dob").alias("date_of_birth"),
        "nationality",
        *_keep(df),
    )


RESULT_RENAMES = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}
RESULT_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
    "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
    "fastest_lap_speed",
]


def _results(df: DataFrame) -> DataFrame:
    return df.drop("statusId").withColumnsRenamed(RESULT_RENAMES).select(*RESULT_COLUMNS, *_keep(df))


def _pit_stops(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        plain_decimal("duration").alias("duration"),
        "milliseconds",
        *_keep(df),
    )


def _lap_times(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        *_keep(df),
    )


def _qualifying(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
        *_keep(df),
    )


CIRCUITS = FeedSpec(
    name="circuits", kind="dimension", raw_format="csv", raw_path="circuits.csv", raw_options={"header": True},
    raw_schema=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat DOUBLE, lng DOUBLE, alt INT, url STRING"),
    conform=_circuits, keys=("circuit_id",), required=("circuitId",),
)
RACES = FeedSpec(
    name="races", kind="dimension", raw_format="csv", raw_path="races.csv", raw_options={"header": True},
    raw_schema=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
                "time STRING, url STRING"),
    conform=_races, keys=("race_id",), required=("raceId",),
)
CONSTRUCTORS = FeedSpec(
    name="constructors", kind="dimension", raw_format="json", raw_path="constructors.json", raw_options={},
    raw_schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    conform=_constructors, keys=("constructor_id",),
)
DRIVERS = FeedSpec(
    name="drivers", kind="dimension", raw_format="json", raw_path="drivers.json", raw_options={},
    raw_schema=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
                "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"),
    conform=_drivers, keys=("driver_id",), required=("driverId",),
)
RESULTS = FeedSpec(
    name="results", kind="fact", raw_format="json", raw_path="results.json", raw_options={},
    raw_schema=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
                "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
                "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, "
                "statusId BIGINT"),
    conform=_results, keys=("result_id", "race_id"), dedup="race_driver", required=("resultId",),
    partition_by=(PARTITION_COLUMN,),
)
PIT_STOPS = FeedSpec(
    name="pit_stops", kind="fact", raw_format="json", raw_path="pit_stops.json", raw_options={"multiLine": True},
    raw_schema=("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
                "milliseconds INT"),
    conform=_pit_stops, keys=("race_id", "driver_id", "stop"), dedup="exact",
    required=("raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds"),
    numeric_text=("duration",), partition_by=(PARTITION_COLUMN,),
)
LAP_TIMES = FeedSpec(
    name="lap_times", kind="fact", raw_format="csv", raw_path="lap_times", raw_options={},
    raw_schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    conform=_lap_times, keys=("race_id", "driver_id", "lap"), dedup="exact",
    required=("raceId", "driverId", "lap", "position", "time", "milliseconds"),
    partition_by=(PARTITION_COLUMN,),
)
QUALIFYING = FeedSpec(
    name="qualifying", kind="fact", raw_format="json", raw_path="qualifying",
    raw_options={"multiLine": True},
    raw_schema=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                "position INT, q1 STRING, q2 STRING, q3 STRING"),
    conform=_qualifying, keys=("qualify_id", "race_id"), required=("qualifyId",),
    partition_by=(PARTITION_COLUMN,),
)

# The order in which a delivery's feeds are loaded.
FEEDS: tuple[FeedSpec, ...] = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
FEEDS_BY_NAME = {spec.name: spec for spec in FEEDS}
AUDIT_COLUMNS = ("data_source", "file_date", "ingestion_date")
