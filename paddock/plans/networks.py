"""Approximate lap statistics and the team-mate network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.components import connected_components
from paddock.session import materialize

# percentile_approx accuracy: rank error at most laps / ACCURACY (here 0.01% of the laps, under the 1% allowed).
QUANTILE_ACCURACY = 10000
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time per circuit, with the exact lap count.

    ``percentile_approx`` keeps a bounded summary per circuit and merges them
    after partial aggregation, so a busy circuit costs no more memory than a quiet one.
    """
    timed = laps.filter(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
    placed = timed.join(races.filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), ["race_id"])
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = placed.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
    return out.select("circuit_id", "laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                      F.col("q")[2].alias("p99_ms"))


def distinct_drivers(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate distinct drivers per circuit and season (HyperLogLog++), with the exact lap count."""
    placed = laps.select("race_id", "driver_id").join(races.select("race_id", "circuit_id", "race_year"), ["race_id"])
    return placed.groupBy("circuit_id", "race_year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).alias("drivers"), F.count(F.lit(1)).alias("laps"))


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected networks of team-mates: each driver with the smallest driver id it reaches.

    Every driver of an entry (race, team) is linked to the entry's lowest
    driver id, not to each team-mate, which keeps the links linear in the rows.
    """
    entered = results.filter(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()).select(
        "driver_id", F.struct("race_id", "constructor_id").alias("entry"))
    # Both sides are as large as the results; their file size says little about that, so they are never broadcast.
    entered = materialize(entered.distinct(), "entries")
    lowest = entered.groupBy("entry").agg(F.min("driver_id").alias("lowest"))
    roots = connected_components(entered.join(lowest.hint("merge"), ["entry"]).select("driver_id", "lowest"))
    labels = entered.select("driver_id").distinct().join(roots.withColumnRenamed("node", "driver_id"), ["driver_id"], "left").select(
        "driver_id", F.coalesce("root", "driver_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["component_id"]).select("driver_id", "component_id", "size")
