"""Final table states computed from all deliveries at once, without writing.

Loading deliveries one after another with upserts ends in a state that a
single declarative plan can compute directly: per key, the row of the latest
delivery that carried it. These functions build that plan over the landing
zone, so read-only reports and backfills need no intermediate tables. The
incremental jobs in ``ingestion`` and ``reports`` must end in the same state;
the tests check that law.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import utc_now
from paddock.operators.dedup import first_per_key, last_per_key
from paddock.sources.feeds import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    RACE_RANGE_WIDTH,
    FeedSpec,
    race_range,
)
from paddock.sources.readers import read_landing, task_count


def with_audit(df: DataFrame, data_source: str, now: datetime, file_date=None) -> DataFrame:
    """Append ``data_source``, ``file_date`` and ``ingestion_date`` (one instant per run)."""
    fd = F.col("file_date") if file_date is None else F.lit(file_date)
    return df.select(
        *[c for c in df.columns if c != "file_date"],
        F.lit(data_source).cast("string").alias("data_source"),
        fd.cast("string").alias("file_date"),
        F.lit(now).cast("timestamp").alias("ingestion_date"),
    )


def prepare_batch(spec: FeedSpec, batch: DataFrame, cluster: str | None = None,
                  width: int = RACE_RANGE_WIDTH, tasks: int | None = None) -> DataFrame:
    """Conform one delivery and apply the feed's per-batch de-duplication.

    ``cluster`` names a column derived from ``race_id`` (the partition column):
    the batch is partitioned by it once and the column joins the
    de-duplication keys, which leaves the groups unchanged but lets the
    de-duplication and the partitioned write share that single shuffle. With
    ``tasks``, the column's values are dealt to so many tasks in turn.
    """
    conformed = spec.conform(batch)
    extra = []
    if cluster is not None:
        conformed = conformed.withColumn(cluster, race_range("race_id", width))
        extra = [cluster]
        if tasks:
            conformed = conformed.withColumn("__task", F.pmod(cluster, F.lit(tasks)).cast("int")).repartitionById(tasks, F.col("__task"))
            extra = [cluster, "__task"]
        else:
            conformed = conformed.repartition(cluster)
    if spec.dedup == "race_driver":
        # One row per race and driver, the lowest result id; NULL driver ids of a race form one key.
        return first_per_key(conformed, [*extra, "race_id", "driver_id"], "result_id").select(*conformed.columns).drop("__task")
    if spec.dedup == "exact":
        return conformed.dropDuplicates().drop("__task")
    return conformed.drop("__task")


def dimension_state(spark: SparkSession, landing: str, spec: FeedSpec, data_source: str = "",
                    now: datetime | None = None) -> DataFrame:
    """A dimension as its last delivery left it (each delivery replaces it whole).

    The last delivery date is a scalar subquery inside the plan, which Spark
    evaluates first and pushes into the Parquet scan as a filter.
    """
    feed = read_landing(spark, spec, landing)
    last = read_landing(spark, spec, landing).select(F.max("file_date")).scalar()
    return with_audit(spec.conform(feed.filter(F.col("file_date") == last)), data_source, now or utc_now())


def dimension_by_delivery(spark: SparkSession, landing: str, spec: FeedSpec) -> DataFrame:
    """Every delivery of a dimension, conformed, keyed by ``file_date`` as well."""
    return spec.conform(read_landing(spark, spec, landing))


def results_batches(spark: SparkSession, landing: str, columns: list[str] | None = None) -> DataFrame:
    """Each delivery's results after its per-batch de-duplication, all deliveries together.

    ``columns`` keeps only what a report needs besides the keys, so the scan
    reads fewer columns and, when they are fixed-width, the pick runs as a
    hash aggregation.
    """
    conformed = RESULTS.conform(read_landing(spark, RESULTS, landing))
    if columns is not None:
        conformed = conformed.select(*dict.fromkeys(["file_date", "race_id", "driver_id", "result_id", *columns]))
    return first_per_key(conformed, ["file_date", "race_id", "driver_id"], "result_id")


def delivery_order(file_date: str = "file_date"):
    """The delivery date as a DATE: orders like the text but is fixed-width for aggregation buffers."""
    return F.try_to_date(F.col(file_date))


def fact_state(spark: SparkSession, landing: str, spec: FeedSpec, data_source: str = "",
               now: datetime | None = None, columns: list[str] | None = None,
               cluster_by: list[str] | None = None) -> DataFrame:
    """A fact table after upserting every delivery in date order.

    Per merge key the row of the latest delivery wins; exact repeats collapse
    because the aggregation keeps one row per key. ``columns`` keeps only the
    columns a report needs (so the pick carries less); ``cluster_by`` names a
    prefix of the key to shuffle on once, so that a following aggregation on
    that prefix needs no second exchange (use it only with keys that cannot be
    hot, such as race and driver).
    """
    if spec is RESULTS:
        batches = results_batches(spark, landing, columns)
    else:
        batches = spec.conform(read_landing(spark, spec, landing))
    keyed = batches.withColumn("__delivery", delivery_order())
    if columns is not None:
        keyed = keyed.select(*dict.fromkeys([*spec.keys, *columns, "__delivery"]))
    if cluster_by:
        keyed = keyed.repartition(task_count(spark, spec, landing), *cluster_by)
    final = last_per_key(keyed, list(spec.keys), "__delivery").drop("__delivery")
    if columns is not None:
        return final
    return with_audit(final, data_source, now or utc_now())


def race_results_state(spark: SparkSession, landing: str, now: datetime | None = None) -> DataFrame:
    """``race_results`` after every delivery's refresh, computed in one plan.

    Each delivery's results join the dimensions as that delivery left them
    (one that isn't sent again stays as it was); then per
    (race_id, driver_id) the latest delivery wins, as the upserts would leave it.
    """
    from paddock.plans.reports import race_results_rows

    batches = results_batches(spark, landing, ["constructor_id", "grid", "fastest_lap", "time", "points", "position"])
    joined = race_results_rows(
        batches,
        dimension_by_delivery(spark, landing, RACES),
        dimension_by_delivery(spark, landing, CIRCUITS),
        dimension_by_delivery(spark, landing, DRIVERS),
        dimension_by_delivery(spark, landing, CONSTRUCTORS),
        now or utc_now(),
        by_delivery=True,
    )
    return last_per_key(joined, ["race_id", "driver_id"], "file_date")


def calculated_state(spark: SparkSession, landing: str, now: datetime | None = None) -> DataFrame:
    """``calculated_race_results`` after merging every delivery, computed in one plan.

    Descriptive columns come from the delivery that first inserted the key;
    position, points and score from the latest delivery that matched it;
    ``updated_date`` is set only if a later delivery matched.
    """
    from paddock.plans.reports import CALCULATED_DESCRIPTIVE, CALCULATED_SCORES, calculated_rows

    stamp = F.lit(now or utc_now()).cast("timestamp")
    source = calculated_rows(
        results_batches(spark, landing, ["constructor_id", "position", "points"]),
        dimension_by_delivery(spark, landing, DRIVERS),
        dimension_by_delivery(spark, landing, CONSTRUCTORS),
        dimension_by_delivery(spark, landing, RACES),
        by_delivery=True,
    )
    grouped = source.groupBy("race_id", "driver_id").agg(
        F.min_by(F.struct(*CALCULATED_DESCRIPTIVE), "file_date").alias("first"),
        F.max_by(F.struct(*CALCULATED_SCORES), "file_date").alias("last"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return grouped.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        F.col("first.nationality").alias("nationality"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        stamp.alias("created_date"),
        F.when(F.col("deliveries") > 1, stamp).alias("updated_date"),
    )


def affected_seasons_state(spark: SparkSession, landing: str) -> DataFrame:
    """Per delivery, the seasons it touches and how many race_results rows each holds right after it.

    A (race, driver) adds a row to its season with the first delivery that
    carries it, and moves the row if a later delivery puts the race in another
    season. The season's size is the running total of those changes, over one
    row per season and delivery, so the input is read once however many
    deliveries there are.
    """
    from paddock.plans.reports import race_results_rows

    joined = race_results_rows(
        results_batches(spark, landing, ["constructor_id", "grid", "fastest_lap", "time", "points", "position"]),
        dimension_by_delivery(spark, landing, RACES),
        dimension_by_delivery(spark, landing, CIRCUITS),
        dimension_by_delivery(spark, landing, DRIVERS),
        dimension_by_delivery(spark, landing, CONSTRUCTORS),
        utc_now(),
        by_delivery=True,
    )
    carried = joined.groupBy("race_id", "driver_id", "file_date").agg(F.max("race_year").alias("race_year"))
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("file_date")
    carried = carried.withColumn("before", F.lag(F.struct("race_year")).over(earlier))
    stays = F.col("before").isNotNull() & F.col("before.race_year").eqNullSafe(F.col("race_year"))
    arrival = F.struct("race_year", F.when(stays, 0).otherwise(1).alias("change"), F.lit(True).alias("touched"))
    departure = F.struct(F.col("before.race_year").alias("race_year"), F.lit(-1).alias("change"), F.lit(False).alias("touched"))
    moves = F.when(stays | F.col("before").isNull(), F.array(arrival)).otherwise(F.array(arrival, departure))
    changes = carried.select("file_date", F.inline(moves)).groupBy("file_date", "race_year").agg(
        F.sum("change").alias("change"), F.max("touched").alias("touched"))
    so_far = Window.partitionBy("race_year").orderBy("file_date")
    return changes.withColumn("season_rows", F.sum("change").over(so_far)).filter("touched").select(
        "file_date", "race_year", "season_rows")
