"""What happened on the track, lap by lap: gaps and overtakes from the lap times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import lap_time_ms

ENTRY = ["race_id", "driver_id"]


def race_gaps(laps: DataFrame) -> DataFrame:
    """Time since the start after every lap, with the gaps to the leader and to the next car ahead.

    A driver's time is unknown from the first lap that is missing or has no
    time; such laps have no place and no gaps. Drivers level on time share them.
    """
    so_far = Window.partitionBy(*ENTRY).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    time = F.coalesce(F.col("milliseconds").cast("bigint"), lap_time_ms("time"))
    timed = laps.where("lap >= 1").select(*ENTRY, "lap", time.alias("ms"))
    # As many timed laps as the lap's number: none is missing.
    known = F.count("ms").over(so_far) == F.col("lap")
    timed = timed.select(*ENTRY, "lap", F.when(known, F.sum("ms").over(so_far)).alias("elapsed_ms"))
    field = Window.partitionBy("race_id", "lap").orderBy(F.col("elapsed_ms").asc_nulls_last())
    ahead = F.max("elapsed_ms").over(field.rangeBetween(Window.unboundedPreceding, -1))
    placed = lambda value: F.when(F.col("elapsed_ms").isNotNull(), value)
    return timed.select(
        *ENTRY, "lap", "elapsed_ms", placed(F.rank().over(field)).cast("int").alias("place"),
        placed(F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"), placed(F.col("elapsed_ms") - ahead).alias("interval_ms"))


def overtakes(laps: DataFrame, stops: DataFrame, tasks: int = 200) -> DataFrame:
    """Per race and driver: passes made and suffered on the track, and how many different rivals were passed.

    A pass is a change of order between two laps in a row that both drivers
    finished, neither of them with a pit stop on either lap. The laps' fields
    are dealt to ``tasks`` tasks.
    """
    before = Window.partitionBy(*ENTRY).orderBy("lap")
    follows = F.lag("lap").over(before) == F.col("lap") - 1
    moves = laps.select(*ENTRY, "lap", "position", F.when(follows, F.lag("position").over(before)).alias("was"))
    # The stops of a driver in a race join on the key by which the laps are dealt out already.
    stopped = stops.select(*ENTRY, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).groupBy(*ENTRY).agg(F.collect_set("lap").alias("stopped"))
    racing = moves.where("position is not null and was is not null").join(stopped, ENTRY, "left").where(
        ~F.coalesce(F.array_contains("stopped", F.col("lap")), F.lit(False)))
    # A lap's field is a few dozen cars; only the passes leave it.
    field = racing.repartition(tasks, "race_id", "lap").groupBy("race_id", "lap").agg(F.collect_list(F.struct("driver_id", "position", "was")).alias("field"))
    passed = F.filter("field", lambda rival: (F.col("car.was") > rival["was"]) & (F.col("car.position") < rival["position"]))
    pairs = field.select("race_id", "field", F.explode("field").alias("car")).select(
        "race_id", F.col("car.driver_id").alias("driver_id"), F.explode(passed).alias("rival")).groupBy(
        *ENTRY, F.col("rival.driver_id").alias("rival_id")).agg(F.count("*").alias("n"))
    made = F.struct("driver_id", F.col("n").alias("made"), F.lit(0).cast("bigint").alias("suffered"), F.lit(1).alias("rivals"))
    suffered = F.struct(F.col("rival_id").alias("driver_id"), F.lit(0).cast("bigint").alias("made"), F.col("n").alias("suffered"), F.lit(0).alias("rivals"))
    nothing = laps.select(*ENTRY, *[F.lit(0).alias(c) for c in ("made", "suffered", "rivals")])
    counts = pairs.select("race_id", F.inline(F.array(made, suffered))).unionByName(nothing)
    return counts.groupBy(*ENTRY).agg(*[F.sum(c).alias(c) for c in ("made", "suffered", "rivals")])
