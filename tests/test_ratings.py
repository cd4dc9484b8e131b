import numpy as np

from paddock.plans import jobs
from tests.compare import duck

ENTRIES = """
WITH kept AS (
  SELECT r.raceId, r.driverId, (r.constructorId, ra.year) AS car, CASE WHEN position <= 10 THEN 11 - position ELSE 0 END AS raw
  FROM (SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS latest
        FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS nth FROM results)
        WHERE nth = 1) r
  JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra USING (raceId)
  WHERE latest = 1 AND driverId IS NOT NULL AND constructorId IS NOT NULL
)
SELECT driverId, car::VARCHAR, raw - avg(raw) OVER (PARTITION BY raceId) FROM kept
"""


def test_strengths_solve_the_equations(spark, data_dir):
    landing = f"{data_dir}/odd"
    entries = duck(landing).execute(ENTRIES).fetchall()
    places = {key: i for i, key in enumerate(dict.fromkeys([("driver", d) for d, _, _ in entries] + [("car", c) for _, c, _ in entries]))}
    matrix, right = np.zeros((len(places), len(places))), np.zeros(len(places))
    for driver, car, score in entries:
        d, c = places["driver", driver], places["car", car]
        matrix[d, d] += 1 / 0.8
        matrix[c, c] += 1 / 0.8
        matrix[d, c] += 1
        matrix[c, d] += 1
        right[d] += score
        right[c] += score
    solved = np.linalg.solve(matrix, right)
    rows = jobs.driver_car_strength(spark, landing).collect()
    assert sum(r.entries for r in rows) == len(entries)
    assert {r.driver_id for r in rows} == {d for d, _, _ in entries}
    assert max(abs(r.rating - 100 - 10 * solved[places["driver", r.driver_id]]) for r in rows) < 0.01


def test_no_entries_give_no_ratings(spark, data_dir):
    from paddock.plans.ratings import driver_car_strength

    results = spark.createDataFrame([], "race_id bigint, driver_id bigint, constructor_id bigint, position int")
    assert driver_car_strength(spark, results, spark.createDataFrame([], "race_id bigint, race_year int")).count() == 0
