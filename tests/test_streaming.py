"""Streams of deliveries end in the same tables as the batch loads."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.streaming import loads
from tests.compare import rows_of


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "odd")


def test_results_stream_equals_batch_load(spark, landing):
    cols = ["result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date"]
    assert rows_of(jobs.results_stream_upsert(spark, landing), cols) == rows_of(jobs.ingest_results(spark, landing), cols)


def test_lap_stream_equals_batch_load(spark, landing):
    cols = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]
    assert rows_of(jobs.lap_times_stream_dedup(spark, landing), cols) == rows_of(
        jobs.ingest_lap_times(spark, landing), cols)


def test_lap_stream_in_several_micro_batches(spark, landing, tmp_path):
    from paddock.sources.feeds import LAP_TIMES
    from paddock.sources.readers import read_landing
    from paddock.streaming.loads import lap_times_stream_dedup

    # Repeats and later deliveries of a lap fall into different files, in no order.
    read_landing(spark, LAP_TIMES, landing).repartition(4).write.parquet(str(tmp_path / "lap_times.parquet"))
    cols = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]
    assert rows_of(lap_times_stream_dedup(spark, str(tmp_path), files_per_trigger=1), cols) == rows_of(
        jobs.ingest_lap_times(spark, landing), cols)


def test_driver_stream_equals_merge(spark, landing):
    assert rows_of(jobs.driver_updates_stream(spark, landing)) == rows_of(jobs.driver_updates_merge(spark, landing))


def test_live_standings_equal_batch_standings(spark, landing):
    results = jobs.ingest_results(spark, landing).filter(F.col("driver_id").isNotNull())
    races = jobs.ingest_races(spark, landing).select("race_id", "race_year")
    grouped = results.join(races, ["race_id"]).groupBy("race_year", "driver_id").agg(
        F.sum("points").cast("double").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins"))
    from paddock.operators.ranking import rank_by
    want = rank_by(grouped, "rank", [F.col("total_points").desc_nulls_last(), F.col("wins").desc()], ["race_year"])
    assert rows_of(jobs.live_driver_standings(spark, landing)) == rows_of(want)


def test_results_sink_survives_replays_and_split_deliveries(spark, landing):
    from paddock.session import run_folder
    from paddock.sources.feeds import RESULTS
    from paddock.sources.readers import read_landing
    from paddock.streaming.loads import ResultsStreamSink

    feed = read_landing(spark, RESULTS, landing)
    dates = sorted(r.file_date for r in feed.select("file_date").distinct().collect())
    sink = ResultsStreamSink(spark, run_folder(spark, "sink-test"))
    first = feed.filter(F.col("file_date") == dates[0])
    sink(first, 0)
    sink(first, 0)  # the same micro-batch again after a restart: skipped by its journal entry
    later = feed.filter(F.col("file_date").isin(dates[1:]))
    halves = later.randomSplit([0.5, 0.5], seed=7)  # deliveries split across micro-batches
    sink(halves[0], 1)
    sink(halves[1], 2)
    cols = ["result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date"]
    assert rows_of(sink.read(), cols) == rows_of(jobs.ingest_results(spark, landing), cols)


def test_laps_are_picked_where_their_race_range_is_written(spark, data_dir, monkeypatch):
    spread, write = [], loads.write_path

    def checked(df, *args, **options):
        spread.append(df.withColumn("task", F.spark_partition_id()).groupBy("race_range").agg(F.count_distinct("task").alias("n")).agg(F.max("n")).first()[0])
        write(df, *args, **options)

    monkeypatch.setattr(loads, "write_path", checked)
    assert loads.lap_times_stream_dedup(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    assert spread == [1]
