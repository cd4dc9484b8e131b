"""Edge cases of the analyses and loads, on small rows made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import analysis, jobs
from paddock.plans.ingestion import LandingSource, Warehouse, ingest_delivery, read_processed
from paddock.sources.feeds import CONSTRUCTORS, DRIVERS, RACES, RESULTS

CALC = "race_year INT, team_name STRING, driver_name STRING, calculated_points INT"


def test_finish_count_thresholds(spark):
    rows = []
    for name, n in (("d49", 49), ("d50", 50), ("d51", 51), ("d99", 99), ("d100", 100)):
        rows += [(2000, name, name, 5)] * n
    calc = spark.createDataFrame(rows, CALC)
    assert {r.driver_name for r in analysis.dominant_drivers(calc).collect()} == {"d51", "d99", "d100"}
    assert {r.driver_name for r in analysis.ranked_drivers(calc).collect()} == {"d50", "d51", "d99", "d100"}
    assert {r.team_name for r in analysis.ranked_teams(calc).collect()} == {"d100"}
    assert {r.team_name for r in analysis.dominant_teams(calc).collect()} == {"d50", "d51", "d99", "d100"}


def test_means_equal_after_rounding_rank_apart(spark):
    # a: 2/3 = 0.6667, b: 666/1000 = 0.666 -> both round to 0.67 but rank 1 and 2.
    rows = [(2000, "t", "a", 1)] * 2 + [(2000, "t", "a", 0)] + [(2000, "t", "b", 1)] * 666 + [(2000, "t", "b", 0)] * 334
    got = {r.driver_name: (r.avg_points, r.driver_rank)
           for r in analysis.ranked(spark.createDataFrame(rows, CALC), "driver_name", 1, "driver_rank").collect()}
    assert got == {"a": (0.67, 1), "b": (0.67, 2)}


def _landing(spark, results_by_delivery):
    root = tempfile.mkdtemp(prefix="edge-")
    dates = sorted(results_by_delivery)
    races, drivers, constructors, results = [], [], [], []
    for d in dates:
        races.append((1, 2020, 1, 1, "Race", dt.date(2020, 6, 1), "14:00:00", "u", d))
        drivers.append((1, "a", 1, "A", ("Ann", "Alpha"), dt.date(1990, 1, 1), "Nat", "u", d))
        constructors.append((1, "t", "Team", "Nat", "u", d))
        for rid, pos, pts in results_by_delivery[d]:
            results.append((rid, 1, 1, 1, 1, 1, pos, str(pos), pos or 20, pts, 50, "\\N", None, None, None,
                            "\\N", "\\N", 1, d))
    for spec, rows in ((RACES, races), (DRIVERS, drivers), (CONSTRUCTORS, constructors), (RESULTS, results)):
        spark.createDataFrame(rows, spec.landing_schema).write.parquet(os.path.join(root, f"{spec.name}.parquet"))
    return root


def test_result_corrected_out_of_top_ten_keeps_old_score(spark):
    landing = _landing(spark, {"2021-03-21": [(1, 10, 1.0)], "2021-03-28": [(1, 11, 0.0)]})
    calc = jobs.calculated_race_results(spark, landing).collect()
    assert [(r.position, r.calculated_points, r.updated_date) for r in calc] == [(10, 1, None)]
    assert [r.position for r in jobs.ingest_results(spark, landing).collect()] == [11]


def test_empty_fact_batch_leaves_table_unchanged(spark):
    landing = _landing(spark, {"2021-03-21": [(1, 1, 25.0)], "2021-03-28": []})
    wh = Warehouse(tempfile.mkdtemp(prefix="empty-"))
    source = LandingSource(landing)
    ingest_delivery(spark, wh, source, "2021-03-21", feeds=[RESULTS])
    before = sorted(tuple(r) for r in read_processed(spark, wh, RESULTS).drop("ingestion_date").collect())
    report = ingest_delivery(spark, wh, source, "2021-03-28", feeds=[RESULTS])
    after = sorted(tuple(r) for r in read_processed(spark, wh, RESULTS).drop("ingestion_date").collect())
    assert before == after and report[0][2:] == (0, 1)
    assert read_processed(spark, wh, RESULTS).filter(F.col("file_date") == "2021-03-21").count() == 1
