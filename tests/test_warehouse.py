"""The lasting warehouse: runs continue each other, deliveries can be sent again, and reports can be rebuilt."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.plans.analysis_sql import CALCULATED_STATE_SQL
from paddock.plans.ingestion import WIDTH_SETTING
from paddock.plans.racing_sql import PROCESSED_SQL
from paddock.sources.feeds import RESULTS
from paddock.sources.readers import read_delivery
from tests.compare import FEED_TABLES, assert_same, duck

DRIFT_SQL = f"""
WITH {PROCESSED_SQL}, {CALCULATED_STATE_SQL},
rebuilt AS (
  SELECT race_id, r.driverId AS driver_id, race_year, c.name AS team_name, d.nationality, d.name AS driver_name, position,
         trunc(points)::INTEGER AS points, 11 - position AS calculated_points,
         row_number() OVER (PARTITION BY race_id, r.driverId ORDER BY r.file_date DESC) AS nth
  FROM p_results r JOIN p_races ON r.raceId = race_id JOIN p_drivers d ON d.driver_id = r.driverId
  JOIN p_constructors c ON c.constructorId = r.constructorId WHERE position <= 10
)
SELECT race_id, driver_id,
       CASE WHEN b.nth IS NULL THEN 'kept only' WHEN a.position IS NULL THEN 'rebuilt only' ELSE 'changed' END AS drift,
       a.calculated_points AS kept_score, b.calculated_points AS rebuilt_score
FROM calculated a FULL JOIN (SELECT * FROM rebuilt WHERE nth = 1) b USING (race_id, driver_id)
WHERE (a.race_year, a.team_name, a.nationality, a.driver_name, a.position, a.points, a.calculated_points)
  IS DISTINCT FROM (b.race_year, b.team_name, b.nationality, b.driver_name, b.position, b.points, b.calculated_points)
"""


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """Every eighth race of the odd tables, in few partitions: these tests load all feeds many times."""
    folder, con = tmp_path_factory.mktemp("landing"), duck(f"{data_dir}/odd")
    for name in FEED_TABLES:
        some = "WHERE raceId % 8 = 0" if name in ("results", "lap_times", "pit_stops", "qualifying") else ""
        con.execute(f"COPY (SELECT * FROM {name} {some}) TO '{folder}/{name}.parquet'")
    spark.conf.set(WIDTH_SETTING, "5000")
    yield str(folder)
    spark.conf.unset(WIDTH_SETTING)


def test_corrected_delivery_replaces_its_results(spark, landing):
    # The correction is made up for this test: one more point for every entry.
    file = read_delivery(spark, RESULTS, landing, "2021-03-28").withColumn("points", (F.col("points") + 1).cast("float"))
    points = lambda rows: {(r.race_id, r.driver_id): r.points for r in rows.where("file_date = '2021-03-28'").collect()}
    before, after = points(jobs.race_results_view(spark, landing)), points(jobs.reload_corrected(spark, landing, "2021-03-28", file))
    assert before and before.keys() <= after.keys()
    assert all(after[k] == (None if v is None else v + 1) for k, v in before.items())


def test_rebuilt_reports_differ_where_dimensions_changed(spark, landing):
    assert_same(jobs.full_rebuild_drift(spark, landing), duck(landing), DRIFT_SQL)
