"""Driver ratings with the strength of the car taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root

#: How much of a mean residual counts; the rest is put down to chance. Each round closes at least 1 - SHRINK ** 2 of the error.
SHRINK = 0.8
ROUNDS_PER_CHECK = 4


def entry_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """Entries and total score per driver and car (a team in one season).

    An entry scores 11 minus its place in the top ten, else nothing, less the mean of its race.
    """
    raw = F.when(F.col("position").between(1, 10), 11 - F.col("position")).otherwise(0)
    rows = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(races.select("race_id", "race_year"), "race_id") \
        .select("race_id", "driver_id", "constructor_id", "race_year", raw.alias("raw"))
    mean = rows.groupBy("race_id").agg(F.avg("raw").alias("mean"))
    return rows.join(mean, "race_id").groupBy("driver_id", "constructor_id", "race_year").agg(
        F.count("*").alias("n"), F.sum(F.col("raw") - F.col("mean")).alias("score"))


def driver_car_strength(spark: SparkSession, results: DataFrame, races: DataFrame, precision: float = 0.005) -> DataFrame:
    """Rate drivers by what they add to their cars, and cars by what they add to their drivers.

    A driver's strength is ``SHRINK`` times the mean of their scores less the
    strengths of the cars they drove, and the same holds for cars. The two are
    worked out in turn until no rating can be further than ``precision``
    from the solution. Only entries summed per driver and car take part, a
    table that grows with drivers and seasons and not with races.
    """
    checkpoint_root(spark)
    car = ["constructor_id", "race_year"]
    pairs = entry_scores(results, races).checkpoint()
    drivers = pairs.groupBy("driver_id").agg(F.sum("n").alias("entries"), F.lit(0.0).alias("strength"))
    drivers = drivers.withColumn("before", F.col("strength")).checkpoint()
    mean_rest = lambda other: SHRINK * F.sum(F.col("score") - F.col("n") * F.col(other)) / F.sum("n")
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            cars = pairs.join(drivers.select("driver_id", "strength"), "driver_id").groupBy(*car).agg(mean_rest("strength").alias("car_strength"))
            after = pairs.join(cars, car).groupBy("driver_id").agg(F.sum("n").alias("entries"), mean_rest("car_strength").alias("after"))
            drivers = after.join(drivers.select("driver_id", F.col("strength").alias("before")), "driver_id") \
                .select("driver_id", "entries", F.col("after").alias("strength"), "before")
        drivers = drivers.checkpoint()
        moved = drivers.agg(F.max(F.abs(F.col("strength") - F.col("before")))).first()[0] or 0.0
        # What is left of the error is at most this multiple of the last step.
        if 10 * moved * SHRINK ** 2 / (1 - SHRINK ** 2) <= precision:
            return drivers.select("driver_id", "entries", (100 + 10 * F.col("strength")).alias("rating"))
