"""Incremental loads read as streams of deliveries.

Each query reads a feed of the landing zone as a file stream, checkpoints its
progress under the session's checkpoint folder, and writes with
``foreachBatch`` sinks that are idempotent per micro-batch id, so a restart
from the checkpoint neither loses nor repeats a delivery.

* Results: each micro-batch is kept in an inbox partitioned by race range and
  batch id (overwriting the same batch id again is harmless); the processed
  results of the touched race ranges are then recomputed from the inbox with
  the batch rules (lowest result id per race and driver per delivery, latest
  delivery per result). Because every rule is local to a race, recomputing a
  range from its inbox gives the same table however deliveries are split into
  micro-batches.
* Lap times: each micro-batch is merged into the race ranges it touches, and
  the row of the latest delivery stays.
* The driver master: a streaming aggregation keeps each driver's winning
  change in Spark's state store; each micro-batch's updated drivers are
  upserted into their key buckets.
* Live standings: after the results of a micro-batch land, the seasons it
  touches are recomputed from the stored results, which retracts the old
  version of a corrected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import utc_now
from paddock.operators.dedup import first_per_key, last_per_key
from paddock.operators.ranking import rank_by
from paddock.plans.replay import with_audit
from paddock.session import run_folder
from paddock.sinks.buckets import BucketedTable
from paddock.sinks.files import path_exists, read_marker, write_marker
from paddock.sinks.tables import read_back, read_partitions, staged_rewrite, table_exists, write_path
from paddock.sources.feeds import LAP_TIMES, PARTITION_COLUMN, RESULTS, FeedSpec, race_range

SOURCE_LABEL = "results-service"
LAP_KEYS = ["race_id", "driver_id", "lap"]
MASTER_SCHEMA = ("driver_id BIGINT, forename STRING, surname STRING, dob DATE, updated_at TIMESTAMP, "
                 "change_date DATE, deleted BOOLEAN")
UPDATES_SCHEMA = ("driverId BIGINT, forename STRING, surname STRING, dob DATE, change_type STRING, "
                  "change_date DATE, updated_at TIMESTAMP")


def stream_path(spark: SparkSession, landing: str, name: str) -> str:
    """Path a file stream can watch: the dataset folder, or a glob matching a single-file dataset."""
    single = f"{landing.rstrip('/')}/{name}.parquet"
    if path_exists(spark, single):
        return f"{landing.rstrip('/')}/{name}.[p]arquet"
    return f"{landing.rstrip('/')}/{name}"


def read_feed_stream(spark: SparkSession, landing: str, spec: FeedSpec | None = None, name: str | None = None,
                     schema: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema or spec.landing_schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, landing, name or spec.name))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class ResultsStreamSink:
    """foreachBatch sink keeping the processed results current from an inbox of raw rows."""

    def __init__(self, spark: SparkSession, root: str, on_results=None):
        self.spark = spark
        self.root = root
        self.inbox = f"{root}/inbox/results"
        self.table = f"{root}/processed/results"
        self.journal = f"{root}/_journal/results_stream"
        self.on_results = on_results

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        marker = f"{self.journal}/{batch_id}"
        if read_marker(spark, marker) is not None:
            return
        rows = RESULTS.conform(batch).withColumn(PARTITION_COLUMN, race_range("race_id")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        rows = rows.persist()
        ranges = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
        if ranges:
            write_path(rows, self.inbox, [PARTITION_COLUMN, "batch_id"], mode="overwrite",
                       dynamic=table_exists(spark, self.inbox))
            inbox = read_partitions(spark, self.inbox, [PARTITION_COLUMN], [(r,) for r in ranges],
                                    rows.schema).drop("batch_id")
            batches = first_per_key(inbox, ["file_date", "race_id", "driver_id"], "result_id")
            state = last_per_key(batches, ["result_id", "race_id"], "file_date")
            state = with_audit(state.drop(PARTITION_COLUMN), SOURCE_LABEL, utc_now()).withColumn(
                PARTITION_COLUMN, race_range("race_id"))
            write_path(state, self.table, [PARTITION_COLUMN], mode="overwrite",
                       dynamic=table_exists(spark, self.table))
            if self.on_results is not None:
                self.on_results(rows.select("race_id").distinct())
        rows.unpersist()
        write_marker(spark, marker, "done")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table).drop(PARTITION_COLUMN)


def results_stream_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the processed results table current from the results feed read as a stream."""
    root = run_folder(spark, "results-stream")
    sink = ResultsStreamSink(spark, root)
    _run(read_feed_stream(spark, landing, RESULTS).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.read()


def lap_times_stream_dedup(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """One row per race, driver and lap from the lap feed read as a stream with repeats and late laps.

    The table itself, partitioned by race range, says which laps were seen: a
    micro-batch is merged with the ranges it touches and the row of the latest
    delivery stays, in whatever order they come. No state outlives a micro-batch.
    """
    root = run_folder(spark, "laps-stream")
    table = f"{root}/processed/lap_times"
    columns = [*LAP_KEYS, "position", "time", "milliseconds", "file_date", PARTITION_COLUMN]

    def upsert_latest(batch: DataFrame, batch_id: int) -> None:
        laps = LAP_TIMES.conform(batch).withColumn(PARTITION_COLUMN, race_range("race_id")).select(*columns)
        # One shuffle by race range serves the pick and the write.
        laps = last_per_key(laps.repartition(PARTITION_COLUMN), [*LAP_KEYS, PARTITION_COLUMN], "file_date").persist()
        ranges = [(r[0],) for r in laps.select(PARTITION_COLUMN).distinct().collect()]
        if not table_exists(spark, table):
            write_path(laps, table, [PARTITION_COLUMN], clustered=True)
        elif ranges:
            seen = read_partitions(spark, table, [PARTITION_COLUMN], ranges, laps.schema)
            merged = last_per_key(seen.unionByName(laps), [*LAP_KEYS, PARTITION_COLUMN], "file_date")
            staged_rewrite(spark, merged, table, f"{root}/_staging/lap_times/{batch_id}", [PARTITION_COLUMN])
        laps.unpersist()

    laps_feed = read_feed_stream(spark, landing, LAP_TIMES, files_per_trigger=files_per_trigger)
    _run(laps_feed.writeStream.foreachBatch(upsert_latest), f"{root}/_checkpoint")
    return read_back(spark, table).drop(PARTITION_COLUMN)


def driver_updates_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The driver master kept current from the change feed read as a stream.

    Per driver, the change with the greatest (file date, updated_at) is the
    one in force, whatever order micro-batches arrive in; the state store
    keeps it, and the master keeps deleted drivers as tombstones so a late
    older change cannot bring them back.
    """
    root = run_folder(spark, "drivers-stream")
    table = BucketedTable(spark, f"{root}/presentation/drivers_master", MASTER_SCHEMA, "driver_id")
    updates = read_feed_stream(spark, landing, name="driver_updates", schema=UPDATES_SCHEMA, files_per_trigger=files_per_trigger)
    winning = updates.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.max_by(F.struct("forename", "surname", "dob", "updated_at", "change_date", "change_type"),
                 F.struct("change_date", "updated_at")).alias("w"))
    flat = winning.select("driver_id", "w.forename", "w.surname", "w.dob", "w.updated_at", "w.change_date",
                          (F.col("w.change_type") != F.lit("upsert")).alias("deleted"))

    def upsert_changed(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed, batch_id + 1)

    _run(flat.writeStream.outputMode("update").foreachBatch(upsert_changed), f"{root}/_checkpoint")
    return table.read().filter(~F.col("deleted")).select("driver_id", "forename", "surname", "dob", "updated_at")


def live_driver_standings(spark: SparkSession, landing: str, races: DataFrame) -> DataFrame:
    """Season standings by driver id, recomputed for the seasons each micro-batch touches.

    ``races`` is the processed races table (race_id, race_year).
    """
    root = run_folder(spark, "live-standings")
    table = f"{root}/presentation/live_driver_standings"
    seasons_of = races.select("race_id", "race_year")
    holder: dict = {}

    def refresh(touched_races: DataFrame) -> None:
        sink = holder["sink"]
        seasons = [r[0] for r in touched_races.join(seasons_of, ["race_id"]).select("race_year").distinct().collect()]
        if not seasons:
            return
        season_races = seasons_of.filter(F.col("race_year").isin(seasons))
        ranges = [(r[0],) for r in season_races.select(race_range("race_id")).distinct().collect()]
        results = read_partitions(spark, sink.table, [PARTITION_COLUMN], ranges,
                                  spark.read.parquet(sink.table).schema)
        rows = results.filter(F.col("driver_id").isNotNull()).join(season_races, ["race_id"])
        grouped = rows.groupBy("race_year", "driver_id").agg(
            F.sum("points").cast("double").alias("total_points"),
            F.count_if(F.col("position") == 1).alias("wins"))
        ranked = rank_by(grouped, "rank", [F.col("total_points").desc_nulls_last(), F.col("wins").desc()],
                         partition=["race_year"])
        write_path(ranked, table, ["race_year"], mode="overwrite", dynamic=table_exists(spark, table))

    sink = ResultsStreamSink(spark, root, on_results=refresh)
    holder["sink"] = sink
    _run(read_feed_stream(spark, landing, RESULTS).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return read_back(spark, table, "driver_id BIGINT, total_points DOUBLE, wins BIGINT, rank INT, race_year INT") \
        .select("race_year", "driver_id", "total_points", "wins", "rank")
