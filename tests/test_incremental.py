"""Laws of the incremental loads: they end where the one-plan replay ends, and restarts change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from tests.compare import assert_same, duck, rows_of


@pytest.fixture(scope="module")
def landing(data_dir):
    return os.path.join(data_dir, "odd")


def test_race_results_incremental_equals_replay(spark, landing):
    cols = [c for c in jobs.race_results_view(spark, landing).columns if c != "created_date"]
    assert rows_of(jobs.race_results(spark, landing), cols) == rows_of(jobs.race_results_view(spark, landing), cols)


def test_driver_standings_incremental_equals_full(spark, landing):
    assert rows_of(jobs.standings_incremental(spark, landing)) == rows_of(jobs.driver_standings(spark, landing))


def test_constructor_standings_incremental_equals_full(spark, landing):
    assert rows_of(jobs.constructor_standings_incremental(spark, landing)) == rows_of(
        jobs.constructor_standings(spark, landing))


def test_calculated_incremental_equals_replay(spark, landing):
    inc = jobs.calculated_race_results(spark, landing).withColumn("was_updated", F.col("updated_date").isNotNull())
    rep = jobs.calculated_view(spark, landing).withColumn("was_updated", F.col("updated_date").isNotNull())
    cols = [c for c in inc.columns if c not in ("created_date", "updated_date")]
    assert rows_of(inc, cols) == rows_of(rep, cols)
    assert inc.filter(F.col("created_date").isNull()).count() == 0


def test_reconcile_counts_follow_the_table(spark, landing):
    rows = sorted(jobs.calculated_reconcile(spark, landing).collect())
    assert len(rows) == 3
    assert rows[-1].table_rows == jobs.calculated_view(spark, landing).count()
    assert all(a.table_rows <= b.table_rows for a, b in zip(rows, rows[1:]))


def test_restart_reports_like_an_uninterrupted_run(spark, landing):
    assert rows_of(jobs.ingest_restart(spark, landing)) == rows_of(jobs.ingest_all(spark, landing))


def test_ingest_all_counts(spark, landing):
    report = jobs.ingest_all(spark, landing)
    con = duck(landing)
    for r in report.collect():
        raw = con.execute(f"SELECT count(*) FROM {r.feed} WHERE file_date = '{r.file_date}'").fetchall()[0][0]
        assert r.batch_rows == raw
    assert report.count() == 24


def test_refresh_delivery_reports_every_table(spark, landing):
    sizes = {(r.table_name, r.file_date): r.table_rows for r in jobs.refresh_delivery(spark, landing).collect()}
    assert len(sizes) == 36
    last = max(d for _, d in sizes)
    assert sizes[("race_results", last)] == jobs.race_results_view(spark, landing).count()
    assert sizes[("driver_standings", last)] == jobs.driver_standings(spark, landing).count()


def test_affected_seasons_match_incremental_counts(spark, landing):
    got = jobs.affected_seasons(spark, landing)
    assert got.filter(F.col("season_rows") <= 0).count() == 0
    last = got.agg(F.max("file_date")).first()[0]
    final = jobs.race_results_view(spark, landing).groupBy("race_year").count()
    touched = got.filter(F.col("file_date") == last).select("race_year", F.col("season_rows").alias("count"))
    assert rows_of(touched) == rows_of(final.join(touched.select("race_year"), ["race_year"]))


def test_partition_reload_replaces_whole_races(spark, landing):
    sql = """
    WITH b AS (SELECT * EXCLUDE (rn) FROM (SELECT r.*, row_number() OVER (
                 PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn FROM results r) WHERE rn = 1),
    last_load AS (SELECT raceId, max(file_date) AS d FROM b GROUP BY raceId)
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
           position, points, file_date
    FROM b JOIN last_load USING (raceId) WHERE b.file_date = last_load.d
    """
    assert_same(jobs.results_partition_reload(spark, landing), duck(landing), sql)


def test_rescore_in_place(spark, landing):
    got = jobs.results_rescore(spark, landing)
    assert got.filter((F.col("position") <= 10) & (F.col("points") != 11 - F.col("position"))).count() == 0
    before = jobs.ingest_results(spark, landing).select("result_id", "race_id", "position", "points")
    untouched = before.filter(~F.coalesce(F.col("position") <= 10, F.lit(False)))
    assert rows_of(untouched) == rows_of(got.filter(~F.coalesce(F.col("position") <= 10, F.lit(False))))


def test_purge_in_place(spark, landing):
    got = jobs.results_purge(spark, landing)
    before = jobs.ingest_results(spark, landing)
    keep = before.filter(~F.coalesce(F.col("position") > 10, F.lit(False))).filter(
        ~F.coalesce(F.col("points") == 0, F.lit(False)))
    cols = ["result_id", "race_id", "driver_id", "position", "points"]
    assert rows_of(got, cols) == rows_of(keep, cols)
