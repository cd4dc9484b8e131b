"""Plan and layout checks: pushdown, pruning, one shuffle where one suffices, untouched partitions unchanged."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.plans.ingestion import LandingSource, Warehouse, ingest_delivery
from paddock.sources import readers
from paddock.sources.feeds import RESULTS
from paddock.sources.readers import read_delivery


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = plan_text(read_delivery(spark, RESULTS, os.path.join(data_dir, "sf0.01"), "2021-03-28"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan


def test_lap_statistics_read_only_needed_columns_with_one_shuffle(spark, data_dir):
    df = jobs.lap_time_stats(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "time:" not in read_schema and "position" not in read_schema
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("report, needed", [
    (jobs.grid_vs_finish, {"grid", "position"}),
    (jobs.pole_conversion, {"grid", "position"}),
    (jobs.driver_career_summary, {"position", "points"}),
])
def test_reports_read_only_the_results_columns_they_need(spark, data_dir, report, needed):
    plan = plan_text(report(spark, os.path.join(data_dir, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "resultId" in line)
    read = {field.split(":")[0] for field in scan.split("ReadSchema: struct<")[1].split(">")[0].split(",")}
    assert read == {"resultId", "raceId", "driverId", "file_date", *needed}
    # Only the latest delivery date, an aggregate without keys, may be sort-based; rows are never picked by sorting.
    assert plan.count("SortAggregate") == plan.count("SortAggregate(key=[]")


def test_seasons_of_deliveries_are_counted_in_one_pass(spark, data_dir):
    plan = plan_text(jobs.affected_seasons(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    dates = [line for line in scans if "ReadSchema: struct<file_date:string>" in line]
    # Results and four dimensions, however many deliveries there are; the dimensions' dates are read apart.
    assert len(scans) - len(dates) == 5 and len(dates) == 4


def test_upsert_leaves_untouched_partitions_alone(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(tempfile.mkdtemp(prefix="untouched-"))
    source = LandingSource(landing)
    dates = source.deliveries(spark, RESULTS)
    ingest_delivery(spark, wh, source, dates[0], feeds=[RESULTS])
    table = wh.processed("results")

    def files():
        out = {}
        for part in os.listdir(table):
            if part.startswith("race_range="):
                for name in os.listdir(os.path.join(table, part)):
                    out[(part, name)] = os.path.getmtime(os.path.join(table, part, name))
        return out

    before = files()
    batch_ranges = {f"race_range={r[0]}" for r in read_delivery(spark, RESULTS, landing, dates[1]).select(
        F.floor(F.col("raceId") / 100).cast("bigint")).distinct().collect()}
    ingest_delivery(spark, wh, source, dates[1], feeds=[RESULTS])
    after = files()
    untouched = {k: v for k, v in before.items() if k[0] not in batch_ranges}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())


def test_range_width_is_stored_with_the_warehouse(spark, data_dir):
    from paddock.plans.ingestion import WIDTH_SETTING, range_width
    from paddock.sources.feeds import suggest_range_width

    wh = Warehouse(tempfile.mkdtemp(prefix="width-"))
    spark.conf.set(WIDTH_SETTING, "1000")
    try:
        assert range_width(spark, wh) == 1000
        spark.conf.set(WIDTH_SETTING, "7")
        assert range_width(spark, wh) == 1000
    finally:
        spark.conf.unset(WIDTH_SETTING)
    landing = os.path.join(data_dir, "odd")
    source = LandingSource(landing)
    ingest_delivery(spark, wh, source, source.deliveries(spark, RESULTS)[0], feeds=[RESULTS])
    table = wh.processed("results")
    assert all(int(n.split("=")[1]) < 10 or int(n.split("=")[1]) > 10**9
               for n in os.listdir(table) if n.startswith("race_range="))
    assert suggest_range_width(600.0) == 3333 and suggest_range_width(0.0) == 2_000_000


@pytest.mark.parametrize("job", [jobs.lap_time_stats, jobs.stint_pace, jobs.overtakes])
def test_tasks_of_lap_reports_grow_with_the_feed(spark, data_dir, monkeypatch, job):
    landing = os.path.join(data_dir, "sf0.001")
    size = os.path.getsize(os.path.join(landing, "lap_times.parquet"))
    monkeypatch.setattr(readers, "TASK_BYTES", size // 37 + 1)
    plan = job(spark, landing)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(race_id#\d+L, driver_id#\d+L, 37\), REPARTITION_BY_NUM", plan)


def test_joining_stops_leaves_laps_where_they_are(spark, data_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "211"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = jobs.stint_pace(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin" in plan and not re.search(r"hashpartitioning\(race_id#\d+L, driver_id#\d+L, 211\)", plan)


def test_race_ranges_widen_with_the_number_of_races(spark, tmp_path):
    from paddock.plans.ingestion import range_width, read_processed
    from paddock.sources.feeds import LAP_TIMES

    laps = spark.range(13_000).selectExpr("id AS raceId", "id % 7 AS driverId", "1 AS lap", "'2021-03-21' AS file_date")
    schema = spark.createDataFrame([], LAP_TIMES.landing_schema).schema
    laps.select(*[F.col(f.name).cast(f.dataType) if f.name in laps.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]) \
        .write.parquet(f"{tmp_path}/lap_times")
    wh = Warehouse(f"{tmp_path}/wh")
    ingest_delivery(spark, wh, LandingSource(str(tmp_path)), "2021-03-21", feeds=[LAP_TIMES], counts=False)
    assert 180 < range_width(spark, wh) < 230  # some 64 ranges
    assert read_processed(spark, wh, LAP_TIMES).select("race_id").distinct().count() == 13_000
