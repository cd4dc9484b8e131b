"""Circuits against one season's races, in every join kind.

``S`` is the races of one season and ``C`` the circuits numbered below a bound;
both sides are filtered before joining, so each plan reads two small slices.
Ids compare with ``=``: a race with a NULL circuit never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 2019
CIRCUIT_BOUND = 70
COLUMNS = ["circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round"]


def season_races(races: DataFrame, season: int = SEASON) -> DataFrame:
    return races.filter(F.col("race_year") == season).select(
        "race_id", F.col("name").alias("race_name"), "round", F.col("circuit_id").alias("race_circuit_id"))


def low_circuits(circuits: DataFrame, bound: int = CIRCUIT_BOUND) -> DataFrame:
    return circuits.filter(F.col("circuit_id") < bound).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country")


def venue_join(circuits: DataFrame, races: DataFrame, how: str) -> DataFrame:
    """Circuits joined to the season's races on circuit id with the given join kind."""
    c, s = low_circuits(circuits), season_races(races)
    joined = c.join(s, c["circuit_id"] == s["race_circuit_id"], how)
    return joined.select(*COLUMNS)


def circuits_with_races(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Circuits that held at least one race of the season, each once (semi join)."""
    c, s = low_circuits(circuits), season_races(races)
    return c.join(s, c["circuit_id"] == s["race_circuit_id"], "left_semi")


def circuits_without_races(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Circuits that held no race of the season (anti join)."""
    c, s = low_circuits(circuits), season_races(races)
    return c.join(s, c["circuit_id"] == s["race_circuit_id"], "left_anti")


def circuit_race_pairs(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Every (circuit, race) pairing with a flag for the actual venue.

    The product is the feature asked for. The circuit side holds at most
    ``CIRCUIT_BOUND`` rows (ids below the bound are unique per delivery), so it
    is broadcast and the races stream past it; the output is at most that
    bound times the season's races.
    """
    c = F.broadcast(low_circuits(circuits).select("circuit_id"))
    s = season_races(races).select("race_id", "race_circuit_id")
    pairs = s.crossJoin(c)
    hosted = F.coalesce(F.col("race_circuit_id") == F.col("circuit_id"), F.lit(False))
    return pairs.select("circuit_id", "race_id", hosted.alias("hosted"))
